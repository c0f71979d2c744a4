"""Named queries that generate synthetic inputs, and the generate-then-run entry point.

The generators take the dates of the given ``market_returns`` table as their
calendar, so generated rows never fall on a day that the benchmark lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.plans.correlation_job import run_correlation_job
from panelcast.plans.jobs import MARKET_CORRELATION_JOB_SQL
from panelcast.session import run_dir
from panelcast.sources import synthetic
from panelcast.sources.tables import clean_panel, load_holidays, prepare_market, read_table, table_path


def market_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates of the market table."""
    return read_table(spark, tables_dir, "market_returns").select("date")


def generate_panel(spark: SparkSession, tables_dir: str, n_companies: int = 500, n_dates: int = 4000,
                   seed: int = 42) -> DataFrame:
    """A repeatable sparse panel on the market's calendar: 500 companies x 4,000 distinct dates."""
    return synthetic.generate_panel(spark, n_companies=n_companies, n_dates=n_dates, seed=seed,
                                    calendar=market_calendar(spark, tables_dir))


def generate_market(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable market series: one Normal(0, 0.008) return per date of the market's calendar."""
    return synthetic.generate_market(spark, seed=seed, calendar=market_calendar(spark, tables_dir))


def generate_on_open_days(spark: SparkSession, tables_dir: str, n_companies: int = 500, n_dates: int = 4000,
                          seed: int = 42) -> DataFrame:
    """A synthetic panel paired with its synthetic market, both on the market dates that aren't holidays."""
    holidays = load_holidays(spark, tables_dir).select(F.col("holiday").alias("date"))
    calendar = market_calendar(spark, tables_dir).join(holidays, "date", "left_anti")
    panel = synthetic.generate_panel(spark, n_companies=n_companies, n_dates=n_dates, seed=seed, calendar=calendar)
    market = synthetic.generate_market(spark, seed=seed, calendar=calendar).withColumnRenamed("returns", "market_returns")
    return panel.join(market, "date").select("companyid", "date", "returns", "market_returns")


def write_inputs(spark: SparkSession, tables_dir: str, n_companies: int = 5000, n_dates: int = 4000,
                 seed: int = 42) -> DataFrame:
    """Generate and write both inputs (5,000 x 4,000 panel and the market); return the written panel."""
    out = run_dir(spark, "write_inputs")
    panel_path, _ = synthetic.write_inputs(spark, out, n_companies=n_companies, n_dates=n_dates, seed=seed,
                                           calendar=market_calendar(spark, tables_dir))
    return spark.read.parquet(panel_path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def generate_and_run_at(spark: SparkSession, inputs_dir: str, out_dir: str, **generate_args):
    """Reuse both inputs if present, generate both if absent, fail if only one exists; then run the job."""
    have_panel = _exists(spark, table_path(inputs_dir, "company_returns"))
    have_market = _exists(spark, table_path(inputs_dir, "market_returns"))
    if have_panel != have_market:
        missing = "market_returns" if have_panel else "company_returns"
        raise FileNotFoundError(f"only one input exists in {inputs_dir}; {missing} is missing")
    if not have_panel:
        synthetic.write_inputs(spark, inputs_dir, **generate_args)
    company = clean_panel(read_table(spark, inputs_dir, "company_returns"))
    market = prepare_market(read_table(spark, inputs_dir, "market_returns"))
    return run_correlation_job(company, market, out_dir)


def generate_and_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point: run the correlation job on existing inputs (generating both first if both are absent)."""
    return generate_and_run_at(spark, tables_dir, run_dir(spark, "generate_and_run")).result


# Both inputs exist among the given tables, so the entry point's result is the job's.
GENERATE_AND_RUN_SQL = MARKET_CORRELATION_JOB_SQL

__all__ = ["GENERATE_AND_RUN_SQL", "generate_panel", "generate_market", "write_inputs", "generate_and_run", "generate_and_run_at",
           "market_calendar", "generate_on_open_days"]
