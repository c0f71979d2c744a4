"""Typed scans of the panel inputs.

Each loader reads Parquet, checks the schema against what the operators
expect, and fails loudly on a mismatch instead of producing silent nulls.
Reading only the named columns lets the scan prune everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.values import finite_or_null, float_finite_or_null

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)


class SchemaError(ValueError):
    """The input does not have the columns and types an operator needs."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise SchemaError(f"missing column {name!r}; have {df.columns}")


def require(df: DataFrame, **kinds) -> None:
    """Check that each named column exists with a type of the given kind.

    Kinds: ``"integral"``, ``"numeric"`` (strings holding numbers also pass;
    they are parsed strictly later), ``"date"``, ``"time"`` and ``"string"``.
    """
    for name, kind in kinds.items():
        dt = _field(df, name).dataType
        ok = {
            "integral": isinstance(dt, INTEGRAL),
            "numeric": isinstance(dt, NUMERIC) or isinstance(dt, T.StringType),
            "date": isinstance(dt, T.DateType),
            "time": isinstance(dt, TIMES),
            "timestamp": isinstance(dt, (T.TimestampNTZType, T.TimestampType)),
            "string": isinstance(dt, T.StringType),
        }[kind]
        if not ok:
            raise SchemaError(f"column {name!r} has type {dt.simpleString()}, expected {kind}")


def strict_number(df: DataFrame, name: str) -> DataFrame:
    """Parse a string column as double, failing on text that is not a number."""
    if not isinstance(_field(df, name).dataType, T.StringType):
        return df
    raw = F.col(name)
    parsed = raw.try_cast("double")
    return df.withColumn(
        name,
        F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"not a number in {name}: "), raw)))
        .otherwise(parsed),
    )


def typed(df: DataFrame, **types: str) -> list[Column]:
    """The named columns, cast where they have another type.

    A column of the right type is left as it is: Spark drops a needless cast but may keep its new name
    in one of several uses of the table, and then no longer sees that they can share a shuffle.
    """
    found = dict(df.dtypes)
    return [F.col(c) if found[c] == t else F.col(c).cast(t).alias(c) for c, t in types.items()]


def clean_panel(df: DataFrame, key: str = "companyid", time: str = "date", value: str = "returns",
                narrow: bool = True) -> DataFrame:
    """Check a panel's schema and null out non-finite values; keys pass through.

    With ``narrow`` the value is first cast to float, as the batch jobs store
    it; without, it stays double.
    """
    require(df, **{key: "integral", time: "date", value: "numeric"})
    df = strict_number(df, value)
    clean = float_finite_or_null(value) if narrow else finite_or_null(value)
    return df.select(*typed(df, **{key: "bigint"}), F.col(time), clean.alias(value))


def load_company_returns(spark: SparkSession, tables_dir: str, narrow: bool = True) -> DataFrame:
    """The sparse company panel: ``companyid bigint, date date, returns float``.

    Repeated rows and weekend dates are kept; NaN and infinities become null.
    ``narrow=False`` keeps the values in double precision.
    """
    return clean_panel(read_table(spark, tables_dir, "company_returns"), narrow=narrow)


def prepare_market(df: DataFrame, value: str = "returns", narrow: bool = True) -> DataFrame:
    """Check a market series and give it the shape ``date date, returns float``.

    The series must have exactly one date column (renamed ``date``) and one
    numeric column. Repeated dates are rejected by :func:`check_unique_dates`.
    """
    dates = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
    nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC + (T.StringType,))]
    if len(dates) != 1 or len(nums) != 1 or len(df.columns) != 2:
        raise SchemaError(f"a market series needs one date and one numeric column; got {df.schema.simpleString()}")
    df = strict_number(df, nums[0])
    clean = float_finite_or_null(nums[0]) if narrow else finite_or_null(nums[0])
    return df.select(F.col(dates[0]).alias("date"), clean.alias(value))


def check_unique_dates(market: DataFrame, max_rows: int | None = None) -> int:
    """Fail if a date occurs twice; return the number of rows.

    One aggregate over the (calendar-sized) series answers both the uniqueness
    and the size question that decides whether it may be broadcast.
    """
    row = market.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("date").alias("d"),
                     F.count(F.col("date")).alias("nn")).first()
    if row["nn"] != row["n"]:
        raise ValueError("market series has a null date")
    if row["d"] != row["n"]:
        raise ValueError(f"market series repeats a date ({row['n'] - row['d']} repeated rows)")
    if max_rows is not None and row["n"] > max_rows:
        raise ValueError(f"market series has {row['n']} rows, more than {max_rows}")
    return int(row["n"])


def load_market_returns(spark: SparkSession, tables_dir: str, check: bool = True, narrow: bool = True) -> DataFrame:
    """The market benchmark: ``date date, returns float``, one row per date.

    A repeated date is an error. ``narrow=False`` keeps double precision.
    """
    market = prepare_market(read_table(spark, tables_dir, "market_returns"), narrow=narrow)
    if check:
        check_unique_dates(market)
    return market


MEASURES = ("total_return", "price_return", "volume_change")


def load_company_measures(spark: SparkSession, tables_dir: str, measures=MEASURES, narrow: bool = True) -> DataFrame:
    """The multi-measure panel with each measure cleaned (and narrowed to float)."""
    df = read_table(spark, tables_dir, "company_measures")
    require(df, companyid="integral", date="date", **{m: "numeric" for m in measures})
    for m in measures:
        df = strict_number(df, m)
    return df.select(*typed(df, companyid="bigint"), "date",
                     *[(float_finite_or_null(m) if narrow else finite_or_null(m)).alias(m) for m in measures])


def load_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick feed, checked: tick_id, companyid, ts, returns, received_at."""
    df = read_table(spark, tables_dir, "intraday_returns")
    require(df, tick_id="integral", companyid="integral", ts="timestamp", returns="numeric", received_at="timestamp")
    return df.select(*typed(df, tick_id="bigint", companyid="bigint", ts="timestamp_ntz", returns="double", received_at="timestamp_ntz"))


def load_market_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "market_minutes")
    require(df, ts="timestamp", returns="numeric")
    return df.select(F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("returns").cast("double").alias("returns"))


def load_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "market_holidays")
    require(df, holiday="date")
    return df.select("holiday")


def load_late_returns(spark: SparkSession, tables_dir: str, narrow: bool = True) -> DataFrame:
    """Late rows shaped like the company panel (arrival time dropped)."""
    df = read_table(spark, tables_dir, "late_returns")
    require(df, arrived_at="timestamp")
    return clean_panel(df, narrow=narrow)


# ---- reference SQL (DuckDB) --------------------------------------------------

LOAD_COMPANY_RETURNS_SQL = """
SELECT companyid, date, CASE WHEN isfinite(returns::FLOAT) THEN returns::FLOAT END AS returns FROM company_returns
"""
LOAD_MARKET_RETURNS_SQL = """
SELECT date, CASE WHEN isfinite(returns::FLOAT) THEN returns::FLOAT END AS returns FROM market_returns
"""
