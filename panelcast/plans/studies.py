"""Named studies of the panel: other correlation measures, revisions and a backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.values import float_finite_or_null
from panelcast.operators.align import align_market
from panelcast.operators.cross_section import mean_of_others, ranked
from panelcast.operators.exponential import exponential_corr
from panelcast.operators.resample import ORD, Fill, filled_name, resample
from panelcast.operators.rolling import rolling_corr
from panelcast.plans.correlation_job import TWO_YEARS, correlations
from panelcast.plans.daily import ALIGN_MARKET_SQL, RESAMPLE_INTERPOLATE_SQL, RESAMPLE_ZERO_FILL_SQL
from panelcast.plans.jobs import MARKET_CORRELATION_JOB_SQL, NA_FILL_CORRELATION_SQL, ZERO_FILL_CORRELATION_SQL, job_sql
from panelcast.sources.tables import check_unique_dates, load_company_returns, load_market_returns, read_table


def rolling_correlation_exponential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each company with the market over its whole past, recent days weighing most.

    The weights have the same mean age as a two-year window, but no day drops out at once.
    """
    market = load_market_returns(spark, tables_dir, check=False, narrow=False)
    dense = resample(load_company_returns(spark, tables_dir, narrow=False), "B", Fill.LINEAR, keep_ordinal=True)
    paired = align_market(dense, market, market_rows=check_unique_dates(market))
    found = exponential_corr(paired, ["companyid"], ORD, "returns", "market_returns", TWO_YEARS, TWO_YEARS)
    return found.where("corr is not null").select("companyid", "date", F.col("corr").alias("returns"))


def peer_average_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing two-year correlation of each company with the mean of all others, for panels without a market series."""
    dense = resample(load_company_returns(spark, tables_dir, narrow=False), "B", Fill.LINEAR, keep_ordinal=True)
    found = rolling_corr(mean_of_others(dense), ["companyid"], ORD, ["returns"], "peers", TWO_YEARS)
    return found.where("returns is not null").select("companyid", "date", "returns")


def restated(company: DataFrame, late: DataFrame) -> DataFrame:
    """``company`` with the latest arrived rows of ``late`` in place of its own for the same company and date.

    ``late`` also has ``arrived_at``. Of one company and date, only the rows that arrived last
    count: equal ones once, different ones add up. A null or non-finite return leaves the
    date without a value, but in the company's span.
    """
    arrived = (late.select("companyid", "date", "returns", "arrived_at").distinct()
               .groupBy("companyid", "date", "arrived_at").agg(F.sum(float_finite_or_null("returns").cast("double")).alias("returns"))
               .groupBy("companyid", "date").agg(F.max_by("returns", "arrived_at").alias("returns")))
    return company.join(arrived.select("companyid", "date"), ["companyid", "date"], "left_anti").unionByName(arrived)


def correlation_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market correlations before and after late rows restate the panel, for the companies that have any.

    Both versions of these companies are value columns of one panel, so they share its rows. Late
    rows may go on after a company's own last one, where there is nothing before them to report.
    """
    late = read_table(spark, tables_dir, "late_returns").withColumn("companyid", F.col("companyid").cast("long"))
    company = load_company_returns(spark, tables_dir).join(late.select("companyid").distinct(), "companyid", "left_semi")
    versions = company.withColumn("version", F.lit("before")).unionByName(restated(company, late).withColumn("version", F.lit("after")))
    market = load_market_returns(spark, tables_dir, check=False)
    value = lambda version: F.when(F.col("version") == version, F.col("returns")).alias(version)
    panel = versions.select("companyid", "date", value("before"), value("after"))
    found = correlations(panel, market, value_cols=("before", "after"), market_rows=check_unique_dates(market), require_all=False)
    own = company.groupBy("companyid").agg(F.max("date").alias("last"))
    return (found.join(own, "companyid", "left")
            .select("companyid", "date", F.when(F.col("date") <= F.col("last"), F.col("before")).alias("returns_before"), F.col("after").alias("returns_after"))
            .where("returns_before is not null or returns_after is not null"))


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def correlation_quintile_returns(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Mean return over the next month of companies grouped by their market correlation at each month's last weekday.

    Days without a value count as zero, so a correlation uses nothing that came after its date.
    """
    company, market = load_company_returns(spark, tables_dir), load_market_returns(spark, tables_dir, check=False)
    next_weekday = F.date_add("date", F.when(F.dayofweek("date") == 6, 3).otherwise(1))
    latest = market.agg(F.max("date").alias("date")).select(_month("date")).first()[0]
    formed = (correlations(company, market, strategy=Fill.ZERO, market_rows=check_unique_dates(market))
              .where((F.month(next_weekday) != F.month("date")) & (_month("date") < F.lit(latest)))
              .select("companyid", "date", F.col("returns").cast("double").alias("correlation"), (_month("date") + 1).alias("month")))
    earned = (resample(load_company_returns(spark, tables_dir, narrow=False), "B", Fill.ZERO)
              .groupBy("companyid", _month("date").alias("month")).agg(F.sum("returns").alias("returns")))
    quintile = (F.floor(groups * (F.col("rank") - 1) / F.col("members")) + 1).cast("int").alias("quintile")
    return (ranked(formed, "date", "correlation", "companyid", -1.0, 1.0).join(earned, ["companyid", "month"], "left")
            .groupBy("date", quintile).agg(F.count("*").alias("companies"), F.avg("correlation").alias("correlation"),
                                           F.avg(F.coalesce("returns", F.lit(0.0))).alias("returns")))


def fill_strategy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each company's market correlations depend on the way days without a value are filled.

    One row per company and strategy, also where no window is complete. ``shift`` is the mean
    distance from the interpolated panel's correlation over the dates that have both. All
    strategies share one resample and one window, so a date's correlations come in one row.
    """
    company, market = load_company_returns(spark, tables_dir), load_market_returns(spark, tables_dir, check=False)
    found = correlations(company, market, market_rows=check_unique_dates(market), beside=(Fill.ZERO, Fill.NA), require_all=False)
    names = {"linear": "returns", "zero": filled_name("returns", Fill.ZERO), "na": filled_name("returns", Fill.NA)}
    by_date = found.select("companyid", *[F.col(c).cast("double").alias(name) for name, c in names.items()])
    strategies = {"zero-fill": "zero", "na-fill": "na", "interpolate-linear": "linear"}
    summary = lambda label, name: F.struct(
        F.lit(label).alias("strategy"), F.count(name).alias("windows"), F.min(name).alias("lowest"), F.avg(name).alias("average"),
        F.max(name).alias("highest"), F.avg(F.abs(F.col(name) - F.col("linear"))).alias("shift"))
    # a row without a date keeps companies that have no complete window
    everyone = company.select("companyid").distinct()
    return (by_date.unionByName(everyone, allowMissingColumns=True).groupBy("companyid")
            .agg(F.array(*[summary(label, name) for label, name in strategies.items()]).alias("found"))
            .select("companyid", F.inline("found")))


# ---- reference SQL (DuckDB) --------------------------------------------------

ROLLING_CORRELATION_EXPONENTIAL_SQL = f"""
WITH placed AS (
  SELECT companyid, date, returns AS x, market_returns AS y, row_number() OVER (PARTITION BY companyid ORDER BY date) AS i FROM ({ALIGN_MARKET_SQL})),
weighed AS (SELECT *, CASE WHEN x + y IS NOT NULL THEN pow(1 - 2.0 / 525, -i) END AS w FROM placed),
sums AS (
  SELECT companyid, date, count(w) OVER s AS n, sum(w) OVER s AS w, sum(w * x) OVER s AS x, sum(w * y) OVER s AS y,
         sum(w * x * x) OVER s AS xx, sum(w * y * y) OVER s AS yy, sum(w * x * y) OVER s AS xy,
         min(x) FILTER (w > 0) OVER s < max(x) FILTER (w > 0) OVER s AND min(y) FILTER (w > 0) OVER s < max(y) FILTER (w > 0) OVER s AS varies
  FROM weighed WINDOW s AS (PARTITION BY companyid ORDER BY date))
SELECT companyid, date, (w * xy - x * y) / sqrt((w * xx - x * x) * (w * yy - y * y)) AS returns FROM sums WHERE n >= 524 AND varies
"""

PEER_AVERAGE_CORRELATION_SQL = f"""
WITH dense AS ({RESAMPLE_INTERPOLATE_SQL}),
paired AS (SELECT companyid, date, returns AS x,
                  (sum(returns) OVER d - coalesce(returns, 0)) / nullif(count(returns) OVER d - (returns IS NOT NULL)::INT, 0) AS y
           FROM dense WINDOW d AS (PARTITION BY date))
SELECT companyid, date, corr(x, y) OVER w AS returns FROM paired
WINDOW w AS (PARTITION BY companyid ORDER BY date ROWS 523 PRECEDING)
QUALIFY count(x + y) OVER w = 524 AND min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
"""

_RESTATED = """(
  WITH latest AS (SELECT DISTINCT companyid, date, returns FROM late_returns
                  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY companyid, date))
  SELECT companyid, date, returns FROM company_returns ANTI JOIN late_returns USING (companyid, date)
  UNION ALL SELECT * FROM latest)"""
CORRELATION_REVISION_REPORT_SQL = f"""
SELECT companyid, date, b.returns AS returns_before, a.returns AS returns_after
FROM ({MARKET_CORRELATION_JOB_SQL}) b FULL JOIN ({job_sql("linear", _RESTATED)}) a USING (companyid, date)
WHERE companyid IN (SELECT companyid FROM late_returns)
"""

CORRELATION_QUINTILE_RETURNS_SQL = f"""
WITH formed AS (
  SELECT companyid, date::DATE AS date, returns::DOUBLE AS r FROM ({ZERO_FILL_CORRELATION_SQL})
  WHERE date = last_day(date) - greatest(isodow(last_day(date)) - 5, 0)::INT
    AND date_trunc('month', date) < (SELECT date_trunc('month', max(date)) FROM market_returns)),
earned AS (SELECT companyid, date_trunc('month', date) AS month, sum(returns) AS v FROM ({RESAMPLE_ZERO_FILL_SQL}) GROUP BY ALL),
placed AS (SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY date ORDER BY r, companyid) - 1) // count(*) OVER (PARTITION BY date))::INT AS quintile FROM formed)
SELECT date, quintile, count(*) AS companies, avg(r) AS correlation, avg(coalesce(v, 0)) AS returns
FROM placed LEFT JOIN earned ON earned.companyid = placed.companyid AND month = date_trunc('month', date) + INTERVAL 1 MONTH GROUP BY date, quintile
"""

FILL_STRATEGY_COMPARISON_SQL = f"""
WITH linear AS MATERIALIZED ({MARKET_CORRELATION_JOB_SQL}),
found AS (SELECT 'zero-fill' AS strategy, companyid, date, returns FROM ({ZERO_FILL_CORRELATION_SQL})
          UNION ALL SELECT 'na-fill', companyid, date, returns FROM ({NA_FILL_CORRELATION_SQL})
          UNION ALL SELECT 'interpolate-linear', companyid, date, returns FROM linear),
wanted AS (SELECT companyid, strategy FROM (SELECT DISTINCT companyid FROM company_returns),
                  (VALUES ('zero-fill'), ('na-fill'), ('interpolate-linear')) v(strategy))
SELECT w.companyid, w.strategy, count(f.returns) AS windows, min(f.returns)::DOUBLE AS lowest, avg(f.returns::DOUBLE) AS average,
       max(f.returns)::DOUBLE AS highest, avg(abs(f.returns::DOUBLE - l.returns::DOUBLE)) AS shift
FROM wanted w LEFT JOIN found f USING (companyid, strategy) LEFT JOIN linear l ON l.companyid = f.companyid AND l.date = f.date
GROUP BY w.companyid, w.strategy
"""
