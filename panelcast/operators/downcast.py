"""Checking whether a numeric column survives narrowing to single precision."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.values import finite_or_null

MAX_DOWNCAST_ERROR = 5e-4


def downcast_error(col: str) -> F.Column:
    """Absolute change of a finite value when rounded to float; null for non-finite values."""
    v = finite_or_null(col)
    return F.abs(v - v.cast("float").cast("double"))


def downcast_report(tables: Mapping[str, DataFrame], columns: Sequence[str],
                    tolerance: float = MAX_DOWNCAST_ERROR) -> DataFrame:
    """One row per table and column: the largest rounding error and whether it is within ``tolerance``.

    Each table is reduced by one aggregate; the per-table rows are unioned.
    """
    parts = []
    for name, df in tables.items():
        for c in columns:
            parts.append(df.agg(F.coalesce(F.max(downcast_error(c)), F.lit(0.0)).alias("max_error"))
                         .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "max_error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("downcast", F.col("max_error") <= F.lit(tolerance))
