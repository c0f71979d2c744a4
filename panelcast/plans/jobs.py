"""Named batch jobs: the market-correlation job, its variants and the store queries.

Jobs write below a fresh run folder in the session's shared folder and return
their result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.functions.frequency import frequency
from panelcast.operators.buckets import bucket_of
from panelcast.operators.resample import Fill
from panelcast.plans.correlation_job import TWO_YEARS, build_store, correlations, run_correlation_job, store_settings
from panelcast.session import run_dir, shared_dir
from panelcast.sources import calendars
from panelcast.sources.store import (BUCKET_COL, begin_refresh, fingerprint, holds, keeps_source, overwrite_buckets, read_company,
                                     read_manifest, read_source, read_store, write_manifest, write_source)
from panelcast.sources.tables import (MEASURES, check_unique_dates, load_company_measures, load_company_returns,
                                      load_holidays, load_late_returns, load_market_returns)
from panelcast.operators.resample import resample
from panelcast.plans.daily import _B, _bins_sql, _rolling_sql

LOOKUP_COMPANY = 100004242


def _job(spark, tables_dir, name, strategy=Fill.LINEAR, freq="B", company: DataFrame | None = None):
    company = company if company is not None else load_company_returns(spark, tables_dir)
    market = load_market_returns(spark, tables_dir, check=False)
    return run_correlation_job(company, market, run_dir(spark, name), freq=freq, strategy=strategy)


def market_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job: fill to business days, store bucketed, export trailing two-year correlations."""
    return _job(spark, tables_dir, "market_correlation_job").result


def zero_fill_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with days lacking a company value counted as zero return."""
    return _job(spark, tables_dir, "zero_fill_correlation", Fill.ZERO).result


def na_fill_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with days lacking a company value left missing (no look-ahead)."""
    return _job(spark, tables_dir, "na_fill_correlation", Fill.NA).result


def holiday_calendar_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on exchange open days, holidays taken from the calendar table."""
    company = load_company_returns(spark, tables_dir)
    cal = calendars.OpenDayCalendar.covering(company, load_holidays(spark, tables_dir))
    return _job(spark, tables_dir, "holiday_calendar_correlation", Fill.LINEAR, freq=cal, company=company).result


def market_correlation_with_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on the main extract plus every late-arriving row (repeats kept)."""
    company = load_company_returns(spark, tables_dir).unionByName(load_late_returns(spark, tables_dir))
    return _job(spark, tables_dir, "market_correlation_with_late_rows", company=company).result


def latest_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's most recent complete two-year correlation."""
    company = load_company_returns(spark, tables_dir)
    market = load_market_returns(spark, tables_dir, check=False)
    corr = correlations(company, market, market_rows=check_unique_dates(market))
    latest = corr.groupBy("companyid").agg(F.max(F.struct("date", "returns")).alias("__last"))
    return latest.select("companyid", F.col("__last.date").alias("date"), F.col("__last.returns").alias("returns"))


def correlation_cross_section_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per day: how many companies have a correlation, and its approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` merges fixed-size sketches, so each day's quantiles
    come from partial aggregates and no day's values are gathered in one place.
    Each percentile is one of the day's values, with a rank at most
    ``n / accuracy`` positions from the exact one (0.1% of the day's companies
    by default).
    """
    company = load_company_returns(spark, tables_dir)
    market = load_market_returns(spark, tables_dir, check=False)
    corr = correlations(company, market, market_rows=check_unique_dates(market))
    q = F.percentile_approx(F.col("returns").cast("double"), [0.05, 0.5, 0.95], accuracy)
    agg = corr.groupBy("date").agg(F.count(F.lit(1)).alias("companies"), q.alias("__q"))
    return agg.select("date", F.col("companies").cast("long"), F.col("__q")[0].alias("p05"),
                      F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95"))


def multi_measure_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job on the multi-measure panel, one correlation column per measure."""
    measures = load_company_measures(spark, tables_dir)
    market = load_market_returns(spark, tables_dir, check=False)
    out = run_correlation_job(measures, market, run_dir(spark, "multi_measure_correlation_job"), value_cols=MEASURES)
    return out.result


# ---- the store -----------------------------------------------------------------

PANELS_SCHEMA = "path string, source_rows long, source_checksum string, settings string"


def _panels(spark: SparkSession) -> str:
    """The list of stored company panels in the session's shared folder; a stored panel adds a row."""
    return f"{shared_dir(spark)}/panelcast/company-panels"


def stored_panel(spark: SparkSession, company: DataFrame) -> str | None:
    """A complete store that ``store_company_panel`` made from exactly these rows, if there is one."""
    source, settings = fingerprint(company), store_settings()
    try:
        listed = spark.read.schema(PANELS_SCHEMA).json(_panels(spark))
    except AnalysisException:
        return None
    same = listed.where((F.col("source_rows") == source[0]) & (F.col("source_checksum") == source[1]) & (F.col("settings") == settings))
    return next((r.path for r in same.toLocalIterator() if holds(read_manifest(spark, r.path), source, settings)), None)


def store_company_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill company returns to business days, replace the bucketed store, and read it back."""
    company = load_company_returns(spark, tables_dir)
    store_dir = f"{run_dir(spark, 'store_company_panel')}/store/company_data"
    source = fingerprint(company)
    build_store(company, store_dir, source=source)
    (spark.createDataFrame([(store_dir, *source, store_settings())], PANELS_SCHEMA).coalesce(1)
     .write.mode("append").json(_panels(spark)))
    return read_store(spark, store_dir)


def company_lookup(spark: SparkSession, tables_dir: str, companyid: int = LOOKUP_COMPANY) -> DataFrame:
    """One company's dense stored series, read from its bucket only."""
    company = load_company_returns(spark, tables_dir)
    store_dir = f"{run_dir(spark, 'company_lookup')}/store/company_data"
    n = build_store(company, store_dir)
    return read_company(spark, store_dir, companyid, n)


def resume_correlation_from_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restart of the job: reuse a complete store built from the same rows, else rebuild it, then correlate.

    Looks for the store in ``out_dir`` if it is given, else among those of ``store_company_panel``.
    """
    company = load_company_returns(spark, tables_dir)
    market = load_market_returns(spark, tables_dir, check=False)
    store_dir = None if out_dir else stored_panel(spark, company)
    out_dir = out_dir or run_dir(spark, "resume_correlation_from_store")
    return run_correlation_job(company, market, out_dir, reuse_store=True, store_dir=store_dir).result


def refresh_store_buckets(spark: SparkSession, late: DataFrame, store_dir: str, batch: int) -> None:
    """Add ``late`` rows to a store that keeps its source rows, and rebuild the buckets that they fall in.

    The bucket count is kept from the store's manifest. Each changed bucket is
    refilled from all its source rows, the late ones included, so these add to
    same-day values and may extend spans. Other buckets are neither read nor
    written. While buckets change, and after a refresh that broke off, the store isn't
    complete. Such a refresh can be repeated under the same ``batch`` number, which
    each new set of late rows needs one of its own (0 is the first extract).
    """
    manifest = read_manifest(spark, store_dir)
    if manifest is None or not keeps_source(spark, store_dir):
        raise FileNotFoundError(f"no complete store with its source rows at {store_dir}")
    if late.isEmpty():
        return
    n = int(manifest["buckets"])
    begin_refresh(spark, store_dir)
    write_source(late, store_dir, n, batch)
    rows = read_source(spark, store_dir, late.select(bucket_of("companyid", n).alias(BUCKET_COL)), n)
    overwrite_buckets(resample(rows, "B", Fill.LINEAR).select("companyid", "date", F.col("returns").cast("float")), store_dir, n)
    added = fingerprint(late)
    source = int(manifest["source_rows"]) + added[0], str(int(manifest["source_checksum"]) + int(added[1]))
    write_manifest(spark, store_dir, n, source, manifest["settings"])


def refresh_changed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the store from the main extract, then merge the late rows into the changed buckets only."""
    store_dir = f"{run_dir(spark, 'refresh_changed_buckets')}/store/company_data"
    build_store(load_company_returns(spark, tables_dir), store_dir, keep_source=True)
    refresh_store_buckets(spark, load_late_returns(spark, tables_dir), store_dir, 1)
    return read_store(spark, store_dir)


# ---- reference SQL (DuckDB) --------------------------------------------------
# Independent statements of the jobs' results over the input tables registered
# as views under their own names: values narrowed to float on entry, filled in
# double, stored as float, correlated in double, given as float.

_PANEL_UNION_LATE = """(SELECT companyid, date, returns FROM company_returns
   UNION ALL SELECT companyid, date, returns FROM late_returns)"""
_FLOAT_MARKET = "SELECT date, returns::FLOAT::DOUBLE AS returns FROM market_returns"


def _dense_float_sql(fill: str, table: str = "company_returns", value: str = "returns") -> str:
    dense = _bins_sql(*_B, fill, value=f"{value}::FLOAT::DOUBLE", table=table)
    return f"SELECT companyid, date, returns::FLOAT::DOUBLE AS returns FROM ({dense})"


def job_sql(fill: str, table: str = "company_returns") -> str:
    corr = _rolling_sql(_dense_float_sql(fill, table), TWO_YEARS, True, _FLOAT_MARKET)
    return f"SELECT companyid, date, returns::FLOAT AS returns FROM ({corr})"


MARKET_CORRELATION_JOB_SQL = job_sql("linear")
ZERO_FILL_CORRELATION_SQL = job_sql("zero")
NA_FILL_CORRELATION_SQL = job_sql("na")
MARKET_CORRELATION_WITH_LATE_ROWS_SQL = job_sql("linear", _PANEL_UNION_LATE)
RESUME_CORRELATION_FROM_STORE_SQL = MARKET_CORRELATION_JOB_SQL
LATEST_MARKET_CORRELATION_SQL = f"""
SELECT companyid, max(date) AS date, arg_max(returns, date) AS returns FROM ({MARKET_CORRELATION_JOB_SQL})
GROUP BY companyid
"""

N_BUCKETS_SQL = "(SELECT greatest(1, count(DISTINCT companyid) // 16) FROM company_returns)"
STORE_COMPANY_PANEL_SQL = f"""
SELECT companyid, date, returns::FLOAT AS returns, (((companyid % {N_BUCKETS_SQL}) + {N_BUCKETS_SQL}) % {N_BUCKETS_SQL})::INT AS partition
FROM ({_dense_float_sql("linear")})
"""
COMPANY_LOOKUP_SQL = f"SELECT * FROM ({STORE_COMPANY_PANEL_SQL}) WHERE companyid = {LOOKUP_COMPANY}"
REFRESH_CHANGED_BUCKETS_SQL = f"""
SELECT companyid, date, returns::FLOAT AS returns, (((companyid % {N_BUCKETS_SQL}) + {N_BUCKETS_SQL}) % {N_BUCKETS_SQL})::INT AS partition
FROM ({_dense_float_sql("linear", _PANEL_UNION_LATE)})
"""


def _open_day_job_sql() -> str:
    cal = """
cal AS (SELECT d::DATE AS day, isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM market_holidays) AS open
        FROM generate_series(DATE '1950-01-01', DATE '2100-12-31', INTERVAL 1 DAY) t(d)),
pos AS (SELECT day, open, (sum(open::INT) OVER (ORDER BY day) - 1)::BIGINT AS p FROM cal)"""
    return f"""
WITH {cal},
obs AS (SELECT c.companyid AS k, CASE WHEN isfinite(returns::FLOAT) THEN returns::FLOAT::DOUBLE END AS v, pos.p AS b
        FROM company_returns c JOIN pos ON c.date = pos.day),
bins AS (SELECT k, b, sum(v) AS v FROM obs GROUP BY k, b),
grid AS (SELECT k, unnest(generate_series(min(b), max(b))) AS i FROM bins GROUP BY k),
filled AS (
  SELECT g.k, g.i,
         CASE WHEN p.b IS NULL THEN NULL WHEN p.b = g.i THEN p.v WHEN n.b IS NULL THEN p.v
              ELSE p.v + (n.v - p.v) / (n.b - p.b) * (g.i - p.b) END AS v
  FROM grid g
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) p ON g.k = p.k AND g.i >= p.b
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) n ON g.k = n.k AND g.i <= n.b),
paired AS (
  SELECT f.k AS companyid, pos.day AS date, f.v::FLOAT::DOUBLE AS x,
         CASE WHEN isfinite(m.returns::FLOAT) THEN m.returns::FLOAT::DOUBLE END AS y
  FROM filled f JOIN pos ON pos.open AND pos.p = f.i LEFT JOIN market_returns m ON m.date = pos.day),
win AS (
  SELECT companyid, date, corr(x, y) OVER w AS r, count(x + y) OVER w AS n,
         min(x) OVER w AS x_lo, max(x) OVER w AS x_hi, min(y) OVER w AS y_lo, max(y) OVER w AS y_hi
  FROM paired WINDOW w AS (PARTITION BY companyid ORDER BY date ROWS {TWO_YEARS - 1} PRECEDING)
  QUALIFY n = {TWO_YEARS} AND x_lo < x_hi AND y_lo < y_hi)
SELECT companyid, date, greatest(-1.0, least(1.0, r))::FLOAT AS returns FROM win
"""


HOLIDAY_CALENDAR_CORRELATION_SQL = _open_day_job_sql()


def _multi_measure_sql() -> str:
    parts = []
    for m in MEASURES:
        dense = _dense_float_sql("linear", "company_measures", m)
        parts.append(f"SELECT companyid, date, returns AS {m} FROM ("
                     f"{_rolling_sql(dense, TWO_YEARS, True, _FLOAT_MARKET)})")
    a, b, c = parts
    return f"""
SELECT a.companyid, a.date, a.{MEASURES[0]}::FLOAT AS {MEASURES[0]}, b.{MEASURES[1]}::FLOAT AS {MEASURES[1]},
       c.{MEASURES[2]}::FLOAT AS {MEASURES[2]}
FROM ({a}) a JOIN ({b}) b USING (companyid, date) JOIN ({c}) c USING (companyid, date)
"""


MULTI_MEASURE_CORRELATION_JOB_SQL = _multi_measure_sql()

__all__ = [n for n in dir() if not n.startswith("_")]
