"""Calendars: plain date lists and table-driven bin rules.

Plain calendars (business days, month ends, exchange open days) are generated
with ``explode(sequence(start, end))``, so their size is the number of days
between the bounds, never the size of any data table.

``OpenDayCalendar`` and ``SessionCalendar`` are :class:`Frequency` objects whose
ordinals come from a lookup table instead of arithmetic: exchange open days
(weekdays minus listed holidays) and intraday trading-session bins. Their
tables are calendar-sized, so they are broadcast once their size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.frequency import FixedWidth, Frequency, frequency
from panelcast.functions.values import floor_div
from panelcast.session import shared_dir

# Calendar lookup tables at or below this many rows are broadcast.
MAX_CALENDAR_ROWS = 1_000_000


def _as_date(x) -> Column:
    """A bound as a date column; a missing bound is today (resolved once per query)."""
    if x is None:
        return F.current_date()
    if isinstance(x, Column):
        return F.to_date(x)
    return F.lit(dt.date.fromisoformat(str(x)[:10]))


def days_between(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive (bounds may be columns of a one-row plan)."""
    return spark.range(1).select(F.explode(F.sequence(_as_date(start), _as_date(end))).alias(name))


def _bounded(spark: SparkSession, start, end_from: DataFrame | None, end) -> DataFrame:
    if end_from is not None:
        # the end comes from a one-row aggregate of a table, resolved inside the plan
        return end_from.select(F.explode(F.sequence(_as_date(start), F.col("__end"))).alias("date"))
    return days_between(spark, start, end)


def business_day_calendar(spark: SparkSession, start="2000-01-01", end=None, end_from: DataFrame | None = None) -> DataFrame:
    """Every weekday from ``start`` to ``end`` inclusive; no holidays removed.

    ``end`` defaults to today. A weekend start moves forward to the next Monday. ``end_from`` may supply
    the end as column ``__end`` of a one-row DataFrame (for example the latest
    date of a table), so a job resolves it once inside its plan.
    """
    days = _bounded(spark, start, end_from, end)
    return days.where(F.weekday("date") < 5)


def month_end_calendar(spark: SparkSession, start="2000-01-01", end=None, end_from: DataFrame | None = None) -> DataFrame:
    """Every last day of a calendar month between the inclusive bounds."""
    days = _bounded(spark, start, end_from, end)
    return days.where(F.col("date") == F.last_day("date"))


def third_fridays(spark: SparkSession, first, last) -> DataFrame:
    """Third Fridays of the calendar months, from the last one on or before ``first`` to the last on or before ``last``."""
    first = dt.date.fromisoformat(str(first)[:10])
    # Two third Fridays lie at most 35 days apart.
    fridays = days_between(spark, first - dt.timedelta(34), last).where((F.weekday("date") == 4) & F.dayofmonth("date").between(15, 21))
    following = F.lead("date").over(Window.orderBy("date"))
    return fridays.withColumn("__next", following).where(F.col("__next").isNull() | (F.col("__next") > F.lit(first))).drop("__next")


def dates_of(spark: SparkSession, freq: str | Frequency, start, end) -> DataFrame:
    """All points of a frequency between two inclusive dates, as timestamps in column ``date``.

    Fixed widths that don't divide a day, and intraday ones, step from ``start``.
    Of all others the points are the days that label their own bin.
    """
    freq = frequency(freq)
    if isinstance(freq, FixedWidth):
        first, last = (F.lit(str(d)[:10]).cast("timestamp_ntz") for d in (start, end))
        steps = F.sequence(F.lit(0).cast("long"), F.floor(F.timestamp_diff("SECOND", first, last) / freq.seconds))
        return spark.range(1).select(F.explode(steps).alias("__step")).select(
            F.timestamp_add("SECOND", F.col("__step") * freq.seconds, first).alias("date"))
    days = days_between(spark, start, end)
    return days.where(freq.label(freq.ordinal(F.col("date"))) == F.col("date")).select(F.col("date").cast("timestamp_ntz"))


def open_days(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    """Weekdays between the bounds whose date the holiday table does not list.

    Every listed date closes the exchange whatever its label; listed weekend
    days change nothing because weekends are closed anyway.
    """
    s, e = _as_date(start), _as_date(end)
    # holidays inside the bounds are at most one per day of the span, so the
    # lookup is broadcast only when that span is within the calendar bound
    hol = holidays.select(F.col("holiday").alias("date")).where(F.col("date").between(s, e)).distinct()
    days = days_between(spark, start, end).where(F.weekday("date") < 5)
    span = _span_days(start, end)
    if span is not None and span <= MAX_CALENDAR_ROWS:
        hol = F.broadcast(hol)
    return days.join(hol, on="date", how="left_anti")


def _span_days(start, end) -> int | None:
    """Days between literal bounds, inclusive; None when a bound is a column."""
    if start is None or end is None or isinstance(start, Column) or isinstance(end, Column):
        return None
    d0, d1 = dt.date.fromisoformat(str(start)[:10]), dt.date.fromisoformat(str(end)[:10])
    return max(0, (d1 - d0).days + 1)


class DayLookup(Frequency):
    """Bins given by two calendar-sized tables: ``ordinals`` names each day's bin and ``labels`` each bin's date."""

    ordinals: DataFrame
    labels: DataFrame
    start: dt.date
    end: dt.date

    @property
    def _broadcast(self) -> bool:
        return (self.end - self.start).days < MAX_CALENDAR_ROWS

    def _b(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._broadcast else df

    def attach_ordinal(self, df, time_col, out_col):
        j = df.join(self._b(self.ordinals), F.to_date(df[time_col]) == F.col("__day"), "left")
        missing = F.raise_error(F.lit(f"date outside the calendar {self.start}..{self.end}"))
        return j.withColumn(out_col, F.when(F.col("__pos").isNull(), missing.cast("long")).otherwise(F.col("__pos"))) \
                .drop("__day", "__pos")

    def attach_label(self, df, ordinal_col, out_col):
        j = df.join(self._b(self.labels), df[ordinal_col] == F.col("__pos"), "left")
        return j.withColumn(out_col, F.col("__label")).drop("__pos", "__label")


class BinTable(DayLookup):
    """Bins that the caller lists by their first days, in a table of one date column.

    A bin ends the day before the next one starts, and the last bin on ``end``.
    Each is labelled by its first day. Data outside raises an error.
    """

    def __init__(self, starts: DataFrame, end):
        shared_dir(starts.sparkSession)
        self.end = dt.date.fromisoformat(str(end)[:10])
        days = starts.select(F.to_date(starts.columns[0]).alias("__label")).where(F.col("__label") <= F.lit(self.end)).distinct()
        order = Window.orderBy("__label")
        bins = days.select("__label", (F.row_number().over(order) - 1).cast("long").alias("__pos"),
                           F.coalesce(F.date_sub(F.lead("__label").over(order), 1), F.lit(self.end)).alias("__last")).checkpoint()
        first, checksum = bins.agg(F.min("__label"), F.sum(F.xxhash64("__label").cast("decimal(38,0)"))).first()
        self.start, self.name = first or self.end, f"bins-{checksum}"
        self.labels = bins.select("__pos", "__label")
        self.ordinals = bins.select(F.explode(F.sequence("__label", "__last")).alias("__day"), "__pos")


class OpenDayCalendar(DayLookup):
    """Exchange open days as bins; a weekend or holiday joins the preceding open day.

    The lookup covers ``start`` to ``end``; ``covering`` takes these from the data.
    Data outside raises an error rather than being dropped. The lookup is
    calendar-sized and written once to the session's checkpoint folder.
    """

    def __init__(self, spark: SparkSession, holidays: DataFrame, start, end):
        shared_dir(spark)
        self.start, self.end = dt.date.fromisoformat(str(start)[:10]), dt.date.fromisoformat(str(end)[:10])
        closed = holidays.where(F.col("holiday").between(F.lit(self.start), F.lit(self.end))).select("holiday").distinct()
        hol = closed.select(F.col("holiday").alias("__day"), F.lit(True).alias("__closed"))
        days = days_between(spark, self.start, self.end, "__day")
        days = days.join(self._b(hol), on="__day", how="left")
        is_open = (F.weekday("__day") < 5) & F.col("__closed").isNull()
        # a calendar-sized running count: position of the latest open day at or before each day
        w = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        days = days.select("__day", is_open.alias("__open"),
                           (F.sum(F.when(is_open, 1).otherwise(0)).over(w) - 1).cast("long").alias("__pos")).checkpoint()
        self.name = f"open-days-{days.where('__open').agg(F.sum(F.xxhash64('__day').cast('decimal(38,0)'))).first()[0]}"
        self.ordinals = days.where(F.col("__pos") >= 0).select("__day", "__pos")
        self.labels = days.where("__open").select("__pos", F.col("__day").alias("__label"))

    @classmethod
    def covering(cls, panel: DataFrame, holidays: DataFrame, time_col: str = "date") -> OpenDayCalendar:
        """The calendar from the open day before the first row of ``panel`` to its last row."""
        first, last = panel.agg(F.to_date(F.min(time_col)), F.to_date(F.max(time_col))).first()
        first, last = first or dt.date.today(), last or dt.date.today()
        # So many days before the first row hold more weekdays than there are holidays, hence an open day.
        back = 7 * (holidays.where(F.col("holiday") <= F.lit(first)).count() // 5 + 2)
        start = max(dt.date.min, first - dt.timedelta(min(back, first.toordinal() - 1)))
        return cls(panel.sparkSession, holidays, start, last)


class SessionCalendar(Frequency):
    """Intraday bins of trading sessions, consecutive across open days.

    Each day in ``session_days`` (one row per open date, column ``date``) has
    ``(close - open) / width`` bins starting at ``open``; bin ordinals run
    ``day_index * bins_per_day + slot``. Times outside a session, or on other
    days, get no ordinal: ``attach_ordinal`` drops those rows.
    """

    name = "session"
    time_type = "timestamp_ntz"

    def __init__(self, session_days: DataFrame, open_s: int = 9 * 3600 + 1800, close_s: int = 16 * 3600,
                 width_s: int = 300, max_days: int | None = None):
        self.open_s, self.width_s = int(open_s), int(width_s)
        self.bins_per_day = (int(close_s) - self.open_s) // self.width_s
        days = session_days.select(F.to_date("date").alias("__sday")).distinct()
        # calendar-sized numbering of the open days
        self.days = days.select("__sday", (F.row_number().over(Window.orderBy("__sday")) - 1).cast("long").alias("__didx"))
        n = max_days if max_days is not None else self.days.count()
        self._broadcast = n <= MAX_CALENDAR_ROWS
        self.bins = n * self.bins_per_day

    def _b(self, df):
        return F.broadcast(df) if self._broadcast else df

    def slot(self, t: Column) -> Column:
        sod = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
        return floor_div((sod - self.open_s).cast("long"), self.width_s)

    def attach_ordinal(self, df, time_col, out_col):
        s = self.slot(F.col(time_col))
        df = df.withColumn("__slot", s).where((F.col("__slot") >= 0) & (F.col("__slot") < self.bins_per_day))
        j = df.join(self._b(self.days), F.to_date(df[time_col]) == F.col("__sday"), "inner")
        return j.withColumn(out_col, F.col("__didx") * self.bins_per_day + F.col("__slot")).drop("__slot", "__sday", "__didx")

    def attach_label(self, df, ordinal_col, out_col):
        d = floor_div(F.col(ordinal_col), self.bins_per_day)
        slot = F.pmod(F.col(ordinal_col), F.lit(self.bins_per_day))
        df = df.withColumn("__d", d).withColumn("__s", slot)
        j = df.join(self._b(self.days), F.col("__d") == F.col("__didx"), "left")
        secs = F.lit(self.open_s) + F.col("__s") * self.width_s
        label = F.timestamp_add("SECOND", secs, F.col("__sday").cast("timestamp_ntz"))
        return j.withColumn(out_col, label).drop("__d", "__s", "__sday", "__didx")


def session_days_from_minutes(minutes: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Open days of a minute benchmark: every date with at least one bar."""
    return minutes.select(F.to_date(ts_col).alias("date")).distinct()


__all__ = ["business_day_calendar", "month_end_calendar", "open_days", "days_between", "OpenDayCalendar", "BinTable",
           "third_fridays", "dates_of",
           "SessionCalendar", "session_days_from_minutes", "FixedWidth"]
