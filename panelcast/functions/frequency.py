"""Resampling frequencies as pairs of column expressions.

A frequency maps a time value to an integer *ordinal* (its bin) and an ordinal
back to the bin's *label*. Consecutive bins have consecutive ordinals, so gap
filling, interpolation and rolling windows work on plain integers at every
frequency, and all of it stays inside whole-stage code generation.

Supported aliases (pandas-style offset names):

========================  ==================================================
``B``                     weekdays; Saturday and Sunday join the preceding Friday
``D``                     calendar days
``W`` / ``W-SUN`` ...     weeks ending on the given weekday, labelled by that day
``M`` / ``ME``            calendar months, labelled by the last day
``MS``                    calendar months, labelled by the first day
``Q`` / ``QE`` / ``QS``   calendar quarters, last or first day
``A`` ``Y`` ``YE``        calendar years, labelled December 31
``AS`` / ``YS``           calendar years, labelled January 1
``BM`` / ``BME``          months ending on their last weekday
``BMS``                   months starting on their first weekday
``<n>min`` ``<n>T``       fixed-width intraday bins aligned to midnight
``<n>h`` ``<n>H``         (likewise hours, seconds, and ``<n>D`` for days)
``<n>s`` ``<n>S``
========================  ==================================================

Bins whose width doesn't divide a day, such as ``2D`` or ``7h``, can't all start at
midnight. ``resample`` counts them from each series' first day (``FromFirstDay``).

Table-driven calendars (exchange open days, trading sessions) live in
:mod:`panelcast.sources.calendars` and implement the same two hooks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.values import floor_div

# Weekday names in pandas anchor suffixes, Monday first (Spark's weekday() order).
WEEKDAY_NAMES = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]

# Monday 1969-12-29 is three days before the Unix epoch; offsets from it make
# week arithmetic start on Mondays.
_MONDAY_SHIFT = 3

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _days_from_monday(d: Column) -> Column:
    return F.unix_date(d).cast("long") + F.lit(_MONDAY_SHIFT)


def _month_index(d: Column) -> Column:
    return F.year(d).cast("long") * 12 + F.month(d) - 1


def _month_start(mo: Column) -> Column:
    return F.make_date(floor_div(mo, 12).cast("int"), (F.pmod(mo, F.lit(12)) + 1).cast("int"), F.lit(1))


def _last_weekday(month_end: Column) -> Column:
    return F.date_sub(month_end, F.greatest(F.weekday(month_end) - 4, F.lit(0)))


def _first_weekday(month_start: Column) -> Column:
    wd = F.weekday(month_start)
    return F.date_add(month_start, F.when(wd == 5, 2).when(wd == 6, 1).otherwise(0))


class Frequency:
    """A bin rule: ``ordinal(time) -> long`` and ``label(ordinal) -> time``.

    ``attach_ordinal`` and ``attach_label`` are the hooks operators call; the
    default implementations evaluate the expressions, while table-driven
    calendars override them with broadcast lookups.
    """

    name: str = "?"
    time_type: str = "date"  # "date" or "timestamp_ntz"

    def ordinal(self, t: Column) -> Column:
        raise NotImplementedError

    def label(self, b: Column) -> Column:
        raise NotImplementedError

    def attach_ordinal(self, df: DataFrame, time_col: str, out_col: str) -> DataFrame:
        return df.withColumn(out_col, self.ordinal(F.col(time_col)))

    def attach_label(self, df: DataFrame, ordinal_col: str, out_col: str) -> DataFrame:
        return df.withColumn(out_col, self.label(F.col(ordinal_col)))

    def __repr__(self) -> str:
        return f"Frequency({self.name})"


class BusinessDay(Frequency):
    """Weekdays; a Saturday or Sunday observation joins the preceding Friday."""

    name = "B"

    def ordinal(self, t):
        d = F.to_date(t)
        m = _days_from_monday(d)
        return floor_div(m, 7) * 5 + F.least(F.weekday(d), F.lit(4)).cast("long")

    def label(self, b):
        b = b.cast("long")
        return F.date_from_unix_date((floor_div(b, 5) * 7 + F.pmod(b, F.lit(5)) - _MONDAY_SHIFT).cast("int"))


class CalendarDay(Frequency):
    name = "D"

    def ordinal(self, t):
        return F.unix_date(F.to_date(t)).cast("long")

    def label(self, b):
        return F.date_from_unix_date(b.cast("int"))


@dataclass(repr=False)
class Weekly(Frequency):
    """Seven-day weeks ending on ``end_weekday`` (0 = Monday ... 6 = Sunday)."""

    end_weekday: int = 6

    def __post_init__(self):
        self.name = f"W-{WEEKDAY_NAMES[self.end_weekday]}"

    def ordinal(self, t):
        m = _days_from_monday(F.to_date(t))
        return floor_div(m - (self.end_weekday + 1), 7)

    def label(self, b):
        end_m = b.cast("long") * 7 + self.end_weekday + 7
        return F.date_from_unix_date((end_m - _MONDAY_SHIFT).cast("int"))


@dataclass(repr=False)
class MonthBased(Frequency):
    """Months grouped ``months_per_bin`` at a time, labelled by the first or last day."""

    months_per_bin: int = 1
    label_end: bool = True

    def __post_init__(self):
        base = {1: "M", 3: "Q", 12: "A"}[self.months_per_bin]
        self.name = base + ("E" if self.label_end else "S")

    def ordinal(self, t):
        return floor_div(_month_index(F.to_date(t)), self.months_per_bin)

    def label(self, b):
        first_month = b.cast("long") * self.months_per_bin
        if self.label_end:
            return F.last_day(_month_start(first_month + (self.months_per_bin - 1)))
        return _month_start(first_month)


class BusinessMonthEnd(Frequency):
    """Months ending on their last weekday; a trailing weekend joins the next month."""

    name = "BME"

    def ordinal(self, t):
        d = F.to_date(t)
        after = d > _last_weekday(F.last_day(d))
        return _month_index(d) + F.when(after, 1).otherwise(0)

    def label(self, b):
        return _last_weekday(F.last_day(_month_start(b.cast("long"))))


class BusinessMonthStart(Frequency):
    """Months starting on their first weekday; a leading weekend joins the previous month."""

    name = "BMS"

    def ordinal(self, t):
        d = F.to_date(t)
        before = d < _first_weekday(F.trunc(d, "month"))
        return _month_index(d) - F.when(before, 1).otherwise(0)

    def label(self, b):
        return _first_weekday(_month_start(b.cast("long")))


@dataclass(repr=False)
class FixedWidth(Frequency):
    """Left-closed bins of ``seconds`` width aligned to midnight, labelled by their start.

    Seconds are derived from the date and the wall-clock fields of a
    ``TIMESTAMP_NTZ``, so binning never depends on the session time zone.
    """

    seconds: int = 300

    def __post_init__(self):
        self.name = f"{self.seconds}s"
        self.time_type = "timestamp_ntz"

    @staticmethod
    def epoch_seconds(t: Column) -> Column:
        days, t = F.unix_date(F.to_date(t)).cast("long"), t.cast("timestamp_ntz")
        return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    def ordinal(self, t):
        return floor_div(self.epoch_seconds(t), self.seconds)

    def label(self, b):
        return F.timestamp_add("SECOND", b.cast("long") * self.seconds, F.expr(_EPOCH_NTZ))


class FromFirstDay(Frequency):
    """Fixed-width bins that start at midnight of each series' own first day, labelled by their start.

    Series are told apart by ``keys``. ``panel`` supplies their first days, whether
    or not the values there are null.
    """

    def __init__(self, panel: DataFrame, seconds: int, keys: Sequence[str] = ("companyid",), time_col: str = "date"):
        self.seconds, self.keys = int(seconds), list(keys)
        self.name = f"{self.seconds}s from first day"
        self.whole_days = self.seconds % 86400 == 0 and panel.schema[time_col].dataType.typeName() == "date"
        self.time_type = "date" if self.whole_days else "timestamp_ntz"
        self.firsts = panel.groupBy(*keys).agg(F.to_date(F.min(time_col)).alias("__first"))

    def attach_ordinal(self, df, time_col, out_col):
        since = FixedWidth.epoch_seconds(F.col(time_col)) - F.unix_date("__first").cast("long") * 86400
        return df.join(self.firsts, self.keys).withColumn(out_col, floor_div(since, self.seconds)).drop("__first")

    def attach_label(self, df, ordinal_col, out_col):
        b = F.col(ordinal_col)
        if self.whole_days:
            label = F.date_add("__first", (b * (self.seconds // 86400)).cast("int"))
        else:
            label = F.timestamp_add("SECOND", b * self.seconds, F.col("__first").cast("timestamp_ntz"))
        return df.join(self.firsts, self.keys).withColumn(out_col, label).drop("__first")


_FIXED_UNITS = {"s": 1, "S": 1, "min": 60, "T": 60, "h": 3600, "H": 3600}

_ALIASES = {
    "B": BusinessDay,
    "D": CalendarDay,
    "W": lambda: Weekly(6),
    "M": lambda: MonthBased(1, True),
    "ME": lambda: MonthBased(1, True),
    "MS": lambda: MonthBased(1, False),
    "Q": lambda: MonthBased(3, True),
    "QE": lambda: MonthBased(3, True),
    "QS": lambda: MonthBased(3, False),
    "A": lambda: MonthBased(12, True),
    "Y": lambda: MonthBased(12, True),
    "YE": lambda: MonthBased(12, True),
    "AS": lambda: MonthBased(12, False),
    "YS": lambda: MonthBased(12, False),
    "BM": BusinessMonthEnd,
    "BME": BusinessMonthEnd,
    "BMS": BusinessMonthStart,
}


def frequency(spec: str | Frequency) -> Frequency:
    """Resolve a pandas-style alias (``"B"``, ``"W-WED"``, ``"5min"``, ...) to a Frequency."""
    if isinstance(spec, Frequency):
        return spec
    if spec in _ALIASES:
        return _ALIASES[spec]()
    m = re.fullmatch(r"W-(MON|TUE|WED|THU|FRI|SAT|SUN)", spec)
    if m:
        return Weekly(WEEKDAY_NAMES.index(m.group(1)))
    m = re.fullmatch(r"(\d*)(min|T|h|H|s|S|D)", spec)
    if m:
        n = int(m.group(1) or 1)
        if m.group(2) == "D":
            if n == 1:
                return CalendarDay()
            return FixedWidth(n * 86400)
        return FixedWidth(n * _FIXED_UNITS[m.group(2)])
    raise ValueError(f"unsupported frequency: {spec!r}")
