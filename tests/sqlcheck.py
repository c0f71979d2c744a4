"""Compare a Spark query with a DuckDB statement of the same result."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None)
        elif df[c].dtype == object:
            first = df[c].dropna().head(1)
            if len(first) and hasattr(first.iloc[0], "year"):
                df[c] = pd.to_datetime(df[c])
    return df.sort_values(keys).reset_index(drop=True)


def compare(spark_df, con, sql: str, keys: list[str], atol: float = 1e-6, rtol: float = 1e-6) -> int:
    """Assert equal row sets (numbers within tolerance); return the row count."""
    got = _norm(spark_df.toPandas(), keys)
    want = _norm(con.execute(sql).df(), keys)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            na, nb = np.isnan(a), np.isnan(b)
            assert (na == nb).all(), f"{c}: null mismatch at rows {np.where(na != nb)[0][:5]}"
            ok = np.isclose(a[~na], b[~nb], atol=atol, rtol=rtol)
            assert ok.all(), f"{c}: {int((~ok).sum())} values differ, e.g. {a[~na][~ok][:3]} vs {b[~nb][~ok][:3]}"
        else:
            assert (a.astype(str).to_numpy() == b.astype(str).to_numpy()).all(), f"{c}: values differ"
    return len(got)
