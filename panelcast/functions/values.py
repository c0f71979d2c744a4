"""Value cleaning expressions shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col: Column | str) -> Column:
    """Return the value as double, with NaN and +/-infinity turned into null.

    Spark's ``sum`` propagates NaN where a missing value should simply be
    skipped, so every operator cleans its measures with this first.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def float_finite_or_null(col: Column | str) -> Column:
    """Narrow to single precision, then null out NaN and infinities.

    Values beyond the float range become infinite when narrowed and are
    therefore nulled as well.
    """
    c = F.col(col) if isinstance(col, str) else col
    f = c.cast("float")
    return F.when(F.isnan(f) | (F.abs(f) == F.lit(float("inf")).cast("float")), F.lit(None).cast("float")).otherwise(f)


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity (exact for longs)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")
