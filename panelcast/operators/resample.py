"""Resampling a sparse panel onto a regular grid of bins.

``resample`` sums each key's values per bin and emits every bin from the key's
first to its last, filling empty bins with zero, null or a linear
interpolation by bin position.

Plan shape: one partial + final hash aggregate on ``(key, bin)``, one exchange
on ``(key, chunk)``, a windowed scan inside each chunk, a small per-chunk
summary that carries values across chunk boundaries, then ``explode`` of each
gap, chunk by chunk. Work is split by ``(key, chunk)`` instead of by key alone, so a key holding
a large share of the rows still spreads over many tasks, and no window ever
buffers more than one chunk of a key's bins.
"""

from __future__ import annotations

from enum import Enum
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.frequency import FixedWidth, Frequency, FromFirstDay, frequency
from panelcast.functions.values import finite_or_null, floor_div

ORD = "__bin"
_CHUNK = "__chunk"
DEFAULT_CHUNK_BINS = 4096


class Fill(str, Enum):
    """How bins without a value are filled."""

    ZERO = "zero-fill"
    NA = "na-fill"
    LINEAR = "interpolate-linear"


def _fill(strategy) -> Fill:
    if isinstance(strategy, Fill):
        return strategy
    try:
        return Fill(strategy)
    except ValueError:
        aliases = {"zero": Fill.ZERO, "na": Fill.NA, "null": Fill.NA, "linear": Fill.LINEAR, "interpolate": Fill.LINEAR}
        if strategy in aliases:
            return aliases[strategy]
        raise NotImplementedError(f"unknown fill strategy: {strategy!r}")


def filled_name(value_col: str, strategy: Fill) -> str:
    """Name of a value column filled by a strategy other than the main one."""
    return f"{value_col}_{strategy.name.lower()}"


def bin_sums(df: DataFrame, freq: Frequency | str, keys: Sequence[str], time_col: str,
             value_cols: Sequence[str], ordinal_col: str = ORD) -> DataFrame:
    """Sum each key's non-null values per bin; a bin whose rows are all null is null.

    Repeated rows and repeated ``(key, time)`` pairs all add. NaN and
    infinities are nulled first. The aggregate is partial on the map side, so
    a hot key is pre-reduced before it is shuffled.
    """
    freq = frequency(freq)
    df = df.select(*keys, time_col, *[finite_or_null(v).alias(v) for v in value_cols])
    df = freq.attach_ordinal(df, time_col, ordinal_col)
    # A row without a key or a time has no place on any series' grid. Dropping
    # it here, before the shuffle, also gives every consumer of the bins the
    # same plan, so Spark reuses one exchange for all of them.
    placed = F.col(ordinal_col).isNotNull()
    for k in keys:
        placed = placed & F.col(k).isNotNull()
    return df.where(placed).groupBy(*keys, ordinal_col).agg(*[F.sum(v).alias(v) for v in value_cols])


def _struct(ordinal_col: str, v: str) -> Column:
    return F.when(F.col(v).isNotNull(), F.struct(F.col(ordinal_col).alias("b"), F.col(v).alias("v")))


def _lead_non_null(expr_sql: str) -> Column:
    return F.expr(f"lead({expr_sql}) IGNORE NULLS")


def fill_bins(binned: DataFrame, keys: Sequence[str], value_cols: Sequence[str], strategy=Fill.LINEAR,
              ordinal_col: str = ORD, chunk_bins: int = DEFAULT_CHUNK_BINS, beside: Sequence[Fill] = ()) -> DataFrame:
    """Expand per-bin sums to one row per bin of each key's span and fill the gaps.

    ``binned`` has one row per ``(keys, ordinal)``. Returns ``keys, ordinal,
    values``. Zero fill puts 0 in empty and all-null bins; NA fill leaves them
    null; linear fill interpolates between the nearest non-null bins before
    and after, leaves bins before the first value null and repeats the last
    value after it. Keys never borrow values from each other.

    Each further strategy in ``beside`` adds its own columns, named by :func:`filled_name`.
    """
    strategy = _fill(strategy)
    linear = Fill.LINEAR in (strategy, *beside)
    keys = list(keys)
    b = F.col(ordinal_col)
    # One exchange serves both uses of ``df`` below. The explicit (always true) filter keeps them on one plan.
    # The number of tasks is given, since a bin takes many times the memory while it is sorted that it takes
    # in a well compressed shuffle file, by whose size Spark would put partitions together.
    parts = int(binned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = binned.withColumn(_CHUNK, floor_div(b, chunk_bins)).where(F.col(_CHUNK).isNotNull()).repartition(parts, *keys, _CHUNK)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(ordinal_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = [F.lead(ordinal_col).over(w).alias("__next_b")]
    summary_aggs = [F.min(ordinal_col).alias("__first_b")]
    if linear:
        for v in value_cols:
            sv = f"if(`{v}` IS NULL, NULL, named_struct('b', `{ordinal_col}`, 'v', `{v}`))"
            local.append(F.last(_struct(ordinal_col, v), ignorenulls=True).over(running).alias(f"__p_{v}"))
            local.append(_lead_non_null(sv).over(w).alias(f"__n_{v}"))
            summary_aggs.append(F.min(_struct(ordinal_col, v)).alias(f"__fnn_{v}"))
            summary_aggs.append(F.max(_struct(ordinal_col, v)).alias(f"__lnn_{v}"))
    scanned = df.select("*", *local)

    # Values crossing chunk boundaries: one summary row per (key, chunk).
    summary = df.groupBy(*keys, _CHUNK).agg(*summary_aggs)
    wk = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = [F.lead("__first_b").over(wk).alias("__carry_next_b")]
    if linear:
        upto = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = wk.rowsBetween(Window.unboundedPreceding, -1)
        for v in value_cols:
            carry.append(F.last(f"__lnn_{v}", ignorenulls=True).over(before).alias(f"__cp_{v}"))
            carry.append(F.last(f"__lnn_{v}", ignorenulls=True).over(upto).alias(f"__P_{v}"))
            carry.append(_lead_non_null(f"`__fnn_{v}`").over(wk).alias(f"__cn_{v}"))
    summary = summary.select(*keys, _CHUNK, *carry)

    # A bin with rows opens the gap up to the next one, but only to the end of its chunk.
    joined = scanned.join(summary.drop(*[f"__P_{v}" for v in value_cols]), on=[*keys, _CHUNK], how="inner")
    chunk_end = F.when(F.col("__carry_next_b").isNotNull(), (F.col(_CHUNK) + 1) * chunk_bins - 1)
    last = F.coalesce(F.col("__next_b") - 1, chunk_end, b)
    i = "__i"
    pre = [F.col(k) for k in keys] + [b.alias("__b0")] + [F.col(v) for v in value_cols]
    if linear:
        for v in value_cols:
            pre.append(F.coalesce(F.col(f"__p_{v}"), F.col(f"__cp_{v}")).alias(f"__P_{v}"))
            pre.append(F.coalesce(F.col(f"__n_{v}"), F.col(f"__cn_{v}")).alias(f"__N_{v}"))
    exploded = joined.select(*pre, F.explode(F.sequence(b, last)).alias(i))

    # The rest of a gap that reaches into later chunks is cut into one piece per chunk. The
    # pieces are dealt out before their bins are listed, so a long gap is no single task's work.
    # Their number is given too, since they are so small until then that Spark would put them together.
    next_b, piece = F.col("__carry_next_b"), F.col("__piece")
    pieces = (summary.where(next_b.isNotNull())
              .select("*", F.explode(F.sequence(F.col(_CHUNK) + 1, floor_div(next_b, chunk_bins))).alias("__piece"))
              .where(piece * chunk_bins < next_b).repartition(parts, *keys, "__piece"))
    rest = [F.col(k) for k in keys] + [F.lit(None).cast("long").alias("__b0")] + [F.lit(None).cast("double").alias(v) for v in value_cols]
    if linear:
        for v in value_cols:
            rest += [F.col(f"__P_{v}"), F.col(f"__cn_{v}").alias(f"__N_{v}")]
    bins = F.sequence(piece * chunk_bins, F.least((piece + 1) * chunk_bins, next_b) - 1)
    exploded = exploded.unionByName(pieces.select(*rest, F.explode(bins).alias(i)))

    at_obs = F.col(i) == F.col("__b0")

    def filled(v: str, how: Fill) -> Column:
        if how is Fill.ZERO:
            return F.when(at_obs, F.coalesce(F.col(v), F.lit(0.0))).otherwise(F.lit(0.0))
        if how is Fill.NA:
            return F.when(at_obs, F.col(v))
        p, n = F.col(f"__P_{v}"), F.col(f"__N_{v}")
        interp = p["v"] + (n["v"] - p["v"]) / (n["b"] - p["b"]).cast("double") * (F.col(i) - p["b"]).cast("double")
        return (F.when(at_obs & F.col(v).isNotNull(), F.col(v))
                .when(p.isNull(), F.lit(None).cast("double"))
                .when(n.isNull(), p["v"])
                .otherwise(interp))

    out = [F.col(k) for k in keys] + [F.col(i).alias(ordinal_col)]
    out += [filled(v, strategy).cast("double").alias(v) for v in value_cols]
    out += [filled(v, how).cast("double").alias(filled_name(v, how)) for how in beside for v in value_cols]
    return exploded.select(*out)


def resample(df: DataFrame, freq: Frequency | str = "B", strategy=Fill.ZERO, keys: Sequence[str] = ("companyid",),
             time_col: str = "date", value_cols: Sequence[str] = ("returns",), keep_ordinal: bool = False,
             chunk_bins: int = DEFAULT_CHUNK_BINS, beside: Sequence[Fill] = ()) -> DataFrame:
    """Resample each key's sparse series to ``freq`` over its own first-to-last bin.

    Values sharing a bin are summed (repeats included); the output has one row
    per key and bin with the bin's label in ``time_col``. With
    ``keep_ordinal`` the integer bin ordinal is kept in column ``__bin`` for
    operators that need row positions (rolling windows). ``beside`` adds columns
    filled in other ways (see :func:`fill_bins`).

    Linear filling depends on the *next* observation of a key, which may lie
    arbitrarily far ahead; it is not suitable for point-in-time backtests.
    """
    freq = frequency(freq)
    if isinstance(freq, FixedWidth) and 86400 % freq.seconds:
        freq = FromFirstDay(df, freq.seconds, keys, time_col)
    binned = bin_sums(df, freq, keys, time_col, value_cols)
    filled = fill_bins(binned, keys, value_cols, strategy, chunk_bins=chunk_bins, beside=beside)
    labelled = freq.attach_label(filled, ORD, time_col)
    cols = [*keys, time_col, *value_cols, *[filled_name(v, how) for how in beside for v in value_cols]] + ([ORD] if keep_ordinal else [])
    return labelled.select(*cols)
