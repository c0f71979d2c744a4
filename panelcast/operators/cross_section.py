"""Comparing all series of one date without gathering the date in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 32


def mean_of_others(panel: DataFrame, key: str = "companyid", time_col: str = "date", value: str = "returns", out_col: str = "peers",
                   groups: int = GROUPS) -> DataFrame:
    """Add the plain mean of all other series' non-null values of the same time, null if there are none.

    The sum of the others is put together from the rows before and after each one, so
    a series' own huge value leaves no rounding error in it. ``panel`` has one row
    per series and time. The series of a time are dealt over ``groups``, whose sums are
    added the same way.
    """
    before = (Window.unboundedPreceding, -1)

    def others(window: Window, order: str):
        parts = [F.sum(value).over(window.orderBy(o).rowsBetween(*before)) for o in (F.asc(order), F.desc(order))]
        return F.coalesce(parts[0], F.lit(0.0)) + F.coalesce(parts[1], F.lit(0.0))

    dealt = panel.withColumn("__group", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
    sums = (dealt.groupBy(time_col, "__group").agg(F.sum(value).alias(value), F.count(value).alias("__n"))
            .select(time_col, "__group", others(Window.partitionBy(time_col), "__group").alias("__elsewhere"),
                    F.sum("__n").over(Window.partitionBy(time_col)).alias("__n")))
    n = F.col("__n") - F.col(value).isNotNull().cast("long")
    return (dealt.withColumn("__here", others(Window.partitionBy(time_col, "__group"), key)).join(sums, [time_col, "__group"])
            .select(*panel.columns, F.when(n > 0, (F.col("__here") + F.col("__elsewhere")) / n).alias(out_col)))


def ranked(rows: DataFrame, group: str, value: str, tie: str, low: float, high: float, bins: int = 1024) -> DataFrame:
    """Add ``rank`` from 1 by rising ``value``, ties by ``tie``, and ``members``, the group's row count.

    Values between ``low`` and ``high`` fall into ``bins``. Counts per bin tell where each
    one's ranks start, so only the rows of one bin are sorted together.
    """
    binned = rows.withColumn("__bin", F.floor((F.col(value) - low) / (high - low) * bins).cast("int"))
    counts = (binned.groupBy(group, "__bin").agg(F.count("*").alias("__n"))
              .select(group, "__bin", (F.sum("__n").over(Window.partitionBy(group).orderBy("__bin")) - F.col("__n")).alias("__before"),
                      F.sum("__n").over(Window.partitionBy(group)).alias("members")))
    return (binned.withColumn("__place", F.row_number().over(Window.partitionBy(group, "__bin").orderBy(value, tie))).join(counts, [group, "__bin"])
            .select(*rows.columns, (F.col("__before") + F.col("__place")).alias("rank"), "members"))
