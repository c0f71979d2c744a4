"""Repeatable synthetic inputs: a sparse company panel and a market series.

Both are generated on a calendar: a table of dates, or all business days
between two bounds. Every
value is a hash of ``(seed, purpose, company, date)`` turned into a normal
draw, so the same parameters give the same rows on any cluster layout or
partitioning, and generation is fully parallel: companies come from
``spark.range`` and never pass through the driver.

Each company draws exactly ``n_dates`` distinct dates uniformly without
replacement: every calendar date of the company gets a hashed sort key and
the ``n_dates`` smallest are kept. The per-company window spans one calendar
(bounded by its length), and ``spark.range`` already clusters rows by
company, so the ranking needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.random import hashed_normal, hashed_uniform
from panelcast.sources.calendars import MAX_CALENDAR_ROWS, business_day_calendar

DEFAULT_SEED = 42
COMPANY_SD = 0.012
MARKET_SD = 0.008


def _numbered(spark: SparkSession, start, end, calendar: DataFrame | None) -> tuple[DataFrame, int]:
    """The calendar's distinct dates with their positions from 0, and how many there are."""
    if calendar is None:
        calendar = business_day_calendar(spark, start, end)
    dates = calendar.select(F.to_date(calendar.columns[0]).alias("date")).where("date is not null").distinct()
    numbered = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("__b"))
    return numbered, numbered.count()


def generate_market(spark: SparkSession, start=None, end=None, seed: int = DEFAULT_SEED, sd: float = MARKET_SD,
                    calendar: DataFrame | None = None) -> DataFrame:
    """One Normal(0, sd) return per date of ``calendar``, or per business day between the inclusive bounds."""
    dates, _ = _numbered(spark, start, end, calendar)
    return dates.select("date", hashed_normal(seed, "market", 0.0, sd, F.unix_date("date")).alias("returns"))


def generate_panel(spark: SparkSession, start=None, end=None, n_companies: int = 500, n_dates: int = 4000,
                   seed: int = DEFAULT_SEED, sd: float = COMPANY_SD, num_partitions: int | None = None,
                   calendar: DataFrame | None = None) -> DataFrame:
    """Companies ``0..n-1``, each with ``n_dates`` distinct dates and Normal(0, sd) returns.

    The dates come from the first column of ``calendar``, which may have gaps, or
    else are the business days between the inclusive bounds. Asking for more
    dates than the calendar holds raises before any company is generated.
    """
    dates, length = _numbered(spark, start, end, calendar)
    if n_dates > length:
        raise ValueError(f"cannot draw {n_dates} distinct dates from a calendar of {length}")
    companies = spark.range(0, int(n_companies), 1, num_partitions).select(F.col("id").alias("companyid"))
    cand = companies.select("companyid", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("__b"))
    key = hashed_uniform(seed, "panel-dates", F.col("companyid"), F.col("__b"))
    rank = F.row_number().over(Window.partitionBy("companyid").orderBy(key, F.col("__b")))
    chosen = cand.select("companyid", "__b", rank.alias("__r")).where(F.col("__r") <= int(n_dates))
    dated = chosen.join(F.broadcast(dates) if length <= MAX_CALENDAR_ROWS else dates, "__b")
    returns = hashed_normal(seed, "panel-returns", 0.0, sd, F.col("companyid"), F.unix_date("date"))
    return dated.select("companyid", "date", returns.alias("returns"))


def write_inputs(spark: SparkSession, dataset_dir: str, start="2000-01-01", end=None, n_companies: int = 5000,
                 n_dates: int = 4000, seed: int = DEFAULT_SEED, calendar: DataFrame | None = None) -> tuple[str, str]:
    """Generate both inputs on one calendar and write them as Parquet tables; return their paths.

    ``end`` defaults to the current date, resolved once here. The date count
    is checked before anything is written.
    """
    end = end or dt.date.today().isoformat()
    panel_path = f"{dataset_dir.rstrip('/')}/company_returns.parquet"
    market_path = f"{dataset_dir.rstrip('/')}/market_returns.parquet"
    panel = generate_panel(spark, start, end, n_companies, n_dates, seed, calendar=calendar)
    panel.write.mode("errorifexists").parquet(panel_path)
    generate_market(spark, start, end, seed, calendar=calendar).write.mode("errorifexists").parquet(market_path)
    return panel_path, market_path
