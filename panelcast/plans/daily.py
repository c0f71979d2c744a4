"""Named queries on daily panels: calendars, resampling, alignment and rolling correlations.

Each function takes ``(spark, tables_dir)``, reads what it needs from the
Parquet tables there and returns a lazy DataFrame.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.frequency import frequency
from panelcast.operators.align import align_market as align_with_market
from panelcast.operators.buckets import assign_buckets as assign_to_buckets
from panelcast.operators.buckets import bucket_count as count_buckets
from panelcast.operators.buckets import bucket_count_value
from panelcast.operators.downcast import downcast_report
from panelcast.operators.resample import ORD, Fill, resample
from panelcast.operators.rolling import rolling_beta
from panelcast.plans.correlation_job import TWO_YEARS, MARKET, correlate_panel, market_bins
from panelcast.sources import calendars
from panelcast.sources.tables import (MEASURES, check_unique_dates, load_company_measures, load_company_returns,
                                      load_holidays, load_market_returns, prepare_market, read_table)

ONE_YEAR = 262
HISTORY_START = "2000-01-01"


def _latest_market_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_returns").agg(F.max("date").alias("__end"))


# ---- calendars -------------------------------------------------------------

def business_day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays from 2000-01-01 to the latest market date, inclusive."""
    return calendars.business_day_calendar(spark, HISTORY_START, end_from=_latest_market_date(spark, tables_dir))


def month_end_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month ends from 2000-01-01 to the latest market date, inclusive."""
    return calendars.month_end_calendar(spark, HISTORY_START, end_from=_latest_market_date(spark, tables_dir))


def custom_business_calendar(spark: SparkSession, tables_dir: str, start: str = HISTORY_START,
                             end: str = "2023-03-20") -> DataFrame:
    """Exchange open days: weekdays between the bounds not listed as holidays."""
    return calendars.open_days(spark, load_holidays(spark, tables_dir), start, end)


FREQUENCIES = ["B", "D", "2D", "7H", "90min", "5000S", "W", "W-WED", "M", "MS", "Q", "QS", "A", "AS", "BM", "BMS"]


def frequency_calendars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of every kind of frequency from 2000-01-01 to the latest market date."""
    end = _latest_market_date(spark, tables_dir).first()[0]
    if end is None:
        return spark.createDataFrame([], "frequency string, date timestamp_ntz")
    listed = [calendars.dates_of(spark, f, HISTORY_START, end).select(F.lit(f).alias("frequency"), "date") for f in FREQUENCIES]
    return functools.reduce(DataFrame.unionByName, listed)


# ---- buckets and downcast check ----------------------------------------------

def bucket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct companies of the raw panel and the store's bucket count."""
    return count_buckets(read_table(spark, tables_dir, "company_returns").select("companyid"))


def assign_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct company with its store bucket."""
    ids = read_table(spark, tables_dir, "company_returns").select(F.col("companyid").cast("long"))
    return assign_to_buckets(ids, bucket_count_value(ids))


def checked_downcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each returns column can be stored as float without moving a value by more than 5e-4."""
    return downcast_report({
        "company_returns": read_table(spark, tables_dir, "company_returns"),
        "market_returns": read_table(spark, tables_dir, "market_returns"),
    }, ["returns"])


# ---- resampling ----------------------------------------------------------------

def _resample_returns(spark, tables_dir, freq, strategy) -> DataFrame:
    company = load_company_returns(spark, tables_dir, narrow=False)
    return resample(company, freq, strategy)


def resample_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-day sums per company over its own span, gaps filled linearly."""
    return _resample_returns(spark, tables_dir, "B", Fill.LINEAR)


def resample_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-day sums per company over its own span, zero where a day has no value."""
    return _resample_returns(spark, tables_dir, "B", Fill.ZERO)


def resample_na_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-day sums per company over its own span, null where a day has no value."""
    return _resample_returns(spark, tables_dir, "B", Fill.NA)


def resample_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-day sums, weekends included, zero where a day has no value."""
    return _resample_returns(spark, tables_dir, "D", Fill.ZERO)


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-to-Sunday weekly sums labelled by the Sunday, zero-filled."""
    return _resample_returns(spark, tables_dir, "W-SUN", Fill.ZERO)


def resample_week_ending_wednesday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thursday-to-Wednesday weekly sums labelled by the Wednesday, zero-filled."""
    return _resample_returns(spark, tables_dir, "W-WED", Fill.ZERO)


def resample_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month sums labelled by the month's last day, zero-filled."""
    return _resample_returns(spark, tables_dir, "ME", Fill.ZERO)


def resample_business_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-month sums ending on the month's last weekday, zero-filled."""
    return _resample_returns(spark, tables_dir, "BME", Fill.ZERO)


def resample_business_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-month sums starting on the month's first weekday, zero-filled."""
    return _resample_returns(spark, tables_dir, "BMS", Fill.ZERO)


def resample_quarter_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-quarter sums labelled by the quarter's last day, null where a quarter has no value."""
    return _resample_returns(spark, tables_dir, "QE", Fill.NA)


def resample_year_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year sums labelled January 1, zero-filled."""
    return _resample_returns(spark, tables_dir, "YS", Fill.ZERO)


def resample_custom_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange open-day values (holidays from the calendar table), gaps filled linearly."""
    days = read_table(spark, tables_dir, "company_returns").select("date")
    cal = calendars.OpenDayCalendar.covering(days, load_holidays(spark, tables_dir))
    return _resample_returns(spark, tables_dir, cal, Fill.LINEAR)


def resample_fortnights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per 14 days counted from each company's own first day, zero-filled."""
    return _resample_returns(spark, tables_dir, "14D", Fill.ZERO)


def resample_expiry_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per monthly expiry cycle, which starts on a third Friday, zero-filled."""
    first, last = read_table(spark, tables_dir, "company_returns").agg(F.to_date(F.min("date")), F.to_date(F.max("date"))).first()
    first, last = first or HISTORY_START, last or HISTORY_START
    return _resample_returns(spark, tables_dir, calendars.BinTable(calendars.third_fridays(spark, first, last), last), Fill.ZERO)


# ---- alignment and rolling correlations -------------------------------------

def _market_double(spark, tables_dir) -> tuple[DataFrame, int]:
    market = prepare_market(read_table(spark, tables_dir, "market_returns"), narrow=False)
    return market, check_unique_dates(market)


def align_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled business-day company returns paired with the same date's market return."""
    market, rows = _market_double(spark, tables_dir)
    dense = resample_interpolate(spark, tables_dir)
    return align_with_market(dense, market, market_rows=rows).select("companyid", "date", "returns", "market_returns")


def _rolling_daily(spark, tables_dir, window: int, complete_only: bool) -> DataFrame:
    market, rows = _market_double(spark, tables_dir)
    company = load_company_returns(spark, tables_dir, narrow=False)
    dense = resample(company, "B", Fill.LINEAR, keep_ordinal=True)
    mk = market_bins(market, frequency("B"), "date")
    return correlate_panel(dense, mk, frequency("B"), window, market_rows=rows, complete_only=complete_only) \
        .select("companyid", "date", "returns")


def rolling_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 524-business-day correlation for every company day, null where incomplete."""
    return _rolling_daily(spark, tables_dir, TWO_YEARS, complete_only=False)


def rolling_market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 524-business-day beta: covariance with the market over the market's variance, complete windows only."""
    market, rows = _market_double(spark, tables_dir)
    dense = resample(load_company_returns(spark, tables_dir, narrow=False), "B", Fill.LINEAR, keep_ordinal=True)
    paired = align_with_market(dense, market, market_rows=rows)
    return rolling_beta(paired, ["companyid"], ORD, "returns", "market_returns", TWO_YEARS).where("beta is not null") \
        .select("companyid", "date", "beta")


def rolling_correlation_one_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 262-business-day correlation, complete windows only."""
    return _rolling_daily(spark, tables_dir, ONE_YEAR, complete_only=True)


def rolling_correlation_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 524-business-day correlation of every measure with the market, nulls kept."""
    market, rows = _market_double(spark, tables_dir)
    measures = load_company_measures(spark, tables_dir, narrow=False)
    dense = resample(measures, "B", Fill.LINEAR, value_cols=MEASURES, keep_ordinal=True)
    mk = market_bins(market, frequency("B"), "date")
    return correlate_panel(dense, mk, frequency("B"), TWO_YEARS, MEASURES, market_rows=rows, complete_only=False) \
        .select("companyid", "date", *MEASURES)


def _periodic_correlation(spark, tables_dir, freq: str, window: int) -> DataFrame:
    market, rows = _market_double(spark, tables_dir)
    f = frequency(freq)
    company = load_company_returns(spark, tables_dir, narrow=False)
    dense = resample(company, f, Fill.LINEAR, keep_ordinal=True)
    mk = market_bins(market, f, "sum")
    # summing into coarser bins never adds rows, so the checked daily count bounds it
    return correlate_panel(dense, mk, f, window, market_rows=rows).select("companyid", "date", "returns")


def weekly_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-year (104-week) rolling correlation of weekly company and market sums."""
    return _periodic_correlation(spark, tables_dir, "W-SUN", 104)


def monthly_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-year (24-month) rolling correlation of monthly company and market sums."""
    return _periodic_correlation(spark, tables_dir, "ME", 24)



# ---- reference SQL (DuckDB) --------------------------------------------------
# Independent statements of what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.

def _bins_sql(bin_expr: str, label_expr: str, fill: str, value: str = "returns", table: str = "company_returns") -> str:
    """Per-company bin sums over each company's own span, filled by ``fill``."""
    if fill == "linear":
        filled = """
  SELECT g.k, g.i,
         CASE WHEN p.b IS NULL THEN NULL WHEN p.b = g.i THEN p.v WHEN n.b IS NULL THEN p.v
              ELSE p.v + (n.v - p.v) / (n.b - p.b) * (g.i - p.b) END AS v
  FROM grid g
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) p ON g.k = p.k AND g.i >= p.b
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) n ON g.k = n.k AND g.i <= n.b"""
    else:
        empty = "0.0" if fill == "zero" else "NULL"
        filled = f"""
  SELECT g.k, g.i, coalesce(s.v, {empty}) AS v FROM grid g LEFT JOIN bins s ON g.k = s.k AND g.i = s.b"""
    return f"""
WITH obs AS (
  SELECT companyid AS k, CASE WHEN isfinite({value}) THEN {value} END AS v, date AS d
  FROM {table}),
binned AS (SELECT k, v, {bin_expr} AS b FROM obs),
bins AS (SELECT k, b, sum(v) AS v FROM binned GROUP BY k, b),
grid AS (SELECT k, unnest(generate_series(min(b), max(b))) AS i FROM bins GROUP BY k),
filled AS ({filled})
SELECT k AS companyid, {label_expr} AS date, v AS returns FROM filled
"""


_B = ("5 * floor((d - DATE '1969-12-29') / 7)::BIGINT + least(isodow(d) - 1, 4)",
      "DATE '1969-12-29' + (7 * floor(i / 5)::BIGINT + i % 5)::INT")
_D = ("(d - DATE '1970-01-01')", "DATE '1970-01-01' + i::INT")
_W_SUN = ("floor((d - DATE '1969-12-29' - 7) / 7)::BIGINT", "DATE '1969-12-29' + (7 * i + 13)::INT")
_W_WED = ("floor((d - DATE '1969-12-29' - 3) / 7)::BIGINT", "DATE '1969-12-29' + (7 * i + 9)::INT")
_MO = "(year(d) * 12 + month(d) - 1)"
_M_START = "make_date((i // 12)::INT, (i % 12 + 1)::INT, 1)"
_ME = (_MO, f"last_day({_M_START})")
_LASTWD = "(last_day({x}) - greatest(isodow(last_day({x})) - 5, 0)::INT)"
_FIRSTWD = "(date_trunc('month', {x})::DATE + (CASE isodow(date_trunc('month', {x})) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END)::INT)"
_BME = (f"{_MO} + CASE WHEN d > {_LASTWD.format(x='d')} THEN 1 ELSE 0 END", _LASTWD.format(x=_M_START))
_BMS = (f"{_MO} - CASE WHEN d < {_FIRSTWD.format(x='d')} THEN 1 ELSE 0 END", _FIRSTWD.format(x=_M_START))
_QE = (f"{_MO} // 3", "last_day(make_date(((i * 3) // 12)::INT, ((i * 3) % 12 + 3)::INT, 1))")
_YS = ("year(d)", "make_date(i::INT, 1, 1)")

RESAMPLE_INTERPOLATE_SQL = _bins_sql(*_B, "linear")
RESAMPLE_ZERO_FILL_SQL = _bins_sql(*_B, "zero")
RESAMPLE_NA_FILL_SQL = _bins_sql(*_B, "na")
RESAMPLE_CALENDAR_DAYS_SQL = _bins_sql(*_D, "zero")
RESAMPLE_WEEKLY_SQL = _bins_sql(*_W_SUN, "zero")
RESAMPLE_WEEK_ENDING_WEDNESDAY_SQL = _bins_sql(*_W_WED, "zero")
RESAMPLE_MONTH_END_SQL = _bins_sql(*_ME, "zero")
RESAMPLE_BUSINESS_MONTH_END_SQL = _bins_sql(*_BME, "zero")
RESAMPLE_BUSINESS_MONTH_START_SQL = _bins_sql(*_BMS, "zero")
RESAMPLE_QUARTER_END_SQL = _bins_sql(*_QE, "na")
RESAMPLE_YEAR_START_SQL = _bins_sql(*_YS, "zero")

ALIGN_MARKET_SQL = f"""
WITH dense AS ({RESAMPLE_INTERPOLATE_SQL})
SELECT c.companyid, c.date, c.returns, CASE WHEN isfinite(m.returns) THEN m.returns END AS market_returns
FROM dense c LEFT JOIN market_returns m ON c.date = m.date
"""


def _rolling_sql(dense_sql: str, window: int, complete_only: bool, market_sql: str = "market_returns") -> str:
    keep = f"QUALIFY n = {window} AND x_lo < x_hi AND y_lo < y_hi" if complete_only else ""
    value = f"CASE WHEN n = {window} AND x_lo < x_hi AND y_lo < y_hi THEN greatest(-1.0, least(1.0, r)) END"
    return f"""
WITH dense AS ({dense_sql}),
paired AS (
  SELECT c.companyid, c.date, c.returns AS x, CASE WHEN isfinite(m.returns) THEN m.returns END AS y
  FROM dense c LEFT JOIN ({market_sql}) m ON c.date = m.date),
win AS (
  SELECT companyid, date, corr(x, y) OVER w AS r, count(x + y) OVER w AS n,
         min(x) OVER w AS x_lo, max(x) OVER w AS x_hi, min(y) OVER w AS y_lo, max(y) OVER w AS y_hi
  FROM paired
  WINDOW w AS (PARTITION BY companyid ORDER BY date ROWS {window - 1} PRECEDING)
  {keep})
SELECT companyid, date, {value} AS returns FROM win
"""


ROLLING_MARKET_CORRELATION_SQL = _rolling_sql(RESAMPLE_INTERPOLATE_SQL, 524, complete_only=False)
ROLLING_CORRELATION_ONE_YEAR_SQL = _rolling_sql(RESAMPLE_INTERPOLATE_SQL, 262, complete_only=True)
ROLLING_MARKET_BETA_SQL = f"""
WITH paired AS (
  SELECT c.companyid, c.date, c.returns AS x, CASE WHEN isfinite(m.returns) THEN m.returns END AS y
  FROM ({RESAMPLE_INTERPOLATE_SQL}) c LEFT JOIN market_returns m ON c.date = m.date)
SELECT companyid, date, covar_pop(x, y) OVER w / var_pop(y) OVER w AS beta FROM paired
WINDOW w AS (PARTITION BY companyid ORDER BY date ROWS 523 PRECEDING)
QUALIFY count(x + y) OVER w = 524 AND min(y) OVER w < max(y) OVER w
"""
_WEEKLY_MARKET = """SELECT DATE '1969-12-29' + (7 * b + 13)::INT AS date, sum(v) AS returns FROM (
  SELECT floor((date - DATE '1969-12-29' - 7) / 7)::BIGINT AS b, CASE WHEN isfinite(returns) THEN returns END AS v
  FROM market_returns) GROUP BY b"""
_MONTHLY_MARKET = """SELECT last_day(date) AS date, sum(CASE WHEN isfinite(returns) THEN returns END) AS returns
  FROM market_returns GROUP BY last_day(date)"""
WEEKLY_MARKET_CORRELATION_SQL = _rolling_sql(_bins_sql(*_W_SUN, "linear"), 104, True, _WEEKLY_MARKET)
MONTHLY_MARKET_CORRELATION_SQL = _rolling_sql(_bins_sql(*_ME, "linear"), 24, True, _MONTHLY_MARKET)

def _multi_rolling_sql(window: int) -> str:
    """Each measure filled and correlated on its own, joined back by company and date."""
    parts = [f"SELECT companyid, date, returns AS {m} FROM ("
             f"{_rolling_sql(_bins_sql(*_B, 'linear', value=m, table='company_measures'), window, False)})"
             for m in MEASURES]
    a, b, c = parts
    return f"""
SELECT companyid, date, {MEASURES[0]}, {MEASURES[1]}, {MEASURES[2]}
FROM ({a}) JOIN ({b}) USING (companyid, date) JOIN ({c}) USING (companyid, date)
"""


RESAMPLE_FORTNIGHTS_SQL = """
WITH firsts AS (SELECT companyid, min(date)::DATE AS first, max(date)::DATE AS last FROM company_returns GROUP BY companyid),
bins AS (SELECT companyid, first, unnest(generate_series(0, (last - first) // 14)) AS b FROM firsts),
sums AS (SELECT companyid, (date::DATE - first) // 14 AS b, sum(CASE WHEN isfinite(returns) THEN returns END) AS v
         FROM company_returns JOIN firsts USING (companyid) GROUP BY ALL)
SELECT companyid, first + (14 * b)::INT AS date, coalesce(v, 0.0) AS returns FROM bins LEFT JOIN sums USING (companyid, b)
"""

RESAMPLE_EXPIRY_CYCLES_SQL = """
WITH starts AS (SELECT d::DATE AS date FROM generate_series(DATE '1900-01-01', DATE '2199-12-31', INTERVAL 1 DAY) t(d)
                WHERE isodow(d) = 5 AND day(d) BETWEEN 15 AND 21),
placed AS (SELECT c.companyid, s.date, CASE WHEN isfinite(returns) THEN returns END AS v
           FROM company_returns c ASOF JOIN starts s ON c.date >= s.date),
sums AS (SELECT companyid, date, sum(v) AS v FROM placed GROUP BY ALL),
spans AS (SELECT companyid, min(date) AS first, max(date) AS last FROM sums GROUP BY companyid)
SELECT p.companyid, s.date, coalesce(v, 0.0) AS returns FROM spans p JOIN starts s ON s.date BETWEEN p.first AND p.last
LEFT JOIN sums ON sums.companyid = p.companyid AND sums.date = s.date
"""

ROLLING_CORRELATION_MULTI_SQL = _multi_rolling_sql(TWO_YEARS)

# Open days as consecutive positions; a closed day takes the position of the
# open day before it.
RESAMPLE_CUSTOM_BUSINESS_DAYS_SQL = """
WITH cal AS (SELECT d::DATE AS day, isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM market_holidays) AS open
             FROM generate_series(DATE '1950-01-01', DATE '2100-12-31', INTERVAL 1 DAY) t(d)),
pos AS (SELECT day, open, (sum(open::INT) OVER (ORDER BY day) - 1)::BIGINT AS p FROM cal),
obs AS (SELECT c.companyid AS k, CASE WHEN isfinite(returns) THEN returns END AS v, pos.p AS b
        FROM company_returns c JOIN pos ON c.date = pos.day),
bins AS (SELECT k, b, sum(v) AS v FROM obs GROUP BY k, b),
grid AS (SELECT k, unnest(generate_series(min(b), max(b))) AS i FROM bins GROUP BY k),
filled AS (
  SELECT g.k, g.i,
         CASE WHEN p.b IS NULL THEN NULL WHEN p.b = g.i THEN p.v WHEN n.b IS NULL THEN p.v
              ELSE p.v + (n.v - p.v) / (n.b - p.b) * (g.i - p.b) END AS v
  FROM grid g
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) p ON g.k = p.k AND g.i >= p.b
  ASOF LEFT JOIN (SELECT * FROM bins WHERE v IS NOT NULL) n ON g.k = n.k AND g.i <= n.b)
SELECT f.k AS companyid, pos.day AS date, f.v AS returns FROM filled f JOIN pos ON pos.open AND pos.p = f.i
"""


BUSINESS_DAY_CALENDAR_SQL = """
SELECT d::DATE AS date FROM generate_series(DATE '2000-01-01', (SELECT max(date) FROM market_returns), INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5
"""
MONTH_END_CALENDAR_SQL = """
SELECT d::DATE AS date FROM generate_series(DATE '2000-01-01', (SELECT max(date) FROM market_returns), INTERVAL 1 DAY) t(d)
WHERE d::DATE = last_day(d::DATE)
"""
CUSTOM_BUSINESS_CALENDAR_SQL = """
SELECT d::DATE AS date FROM generate_series(DATE '2000-01-01', DATE '2023-03-20', INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM market_holidays)
"""
BUCKET_COUNT_SQL = """
SELECT count(DISTINCT companyid) AS companies, greatest(1, count(DISTINCT companyid) // 16)::INT AS buckets
FROM company_returns
"""
ASSIGN_BUCKETS_SQL = """
SELECT DISTINCT companyid, (((companyid % b) + b) % b)::INT AS partition
FROM company_returns, (SELECT greatest(1, count(DISTINCT companyid) // 16) AS b FROM company_returns)
"""
CHECKED_DOWNCAST_SQL = """
SELECT *, max_error <= 5e-4 AS downcast FROM (
SELECT 'company_returns' AS table_name, 'returns' AS column_name,
       coalesce(max(CASE WHEN isfinite(returns) THEN abs(returns - returns::FLOAT::DOUBLE) END), 0.0) AS max_error
FROM company_returns
UNION ALL
SELECT 'market_returns', 'returns',
       coalesce(max(CASE WHEN isfinite(returns) THEN abs(returns - returns::FLOAT::DOUBLE) END), 0.0)
FROM market_returns)
"""

__all__ = [n for n in dir() if not n.startswith("_")]
