"""Trailing-window correlation and beta at a cost linear in rows.

Spark evaluates a sliding ``rowsBetween(-(w-1), 0)`` frame by re-aggregating
the whole frame for every row, which costs rows x window. Here each key's rows
fall into blocks one window long. Every window is then the end of one block and
the start of the next, and the moments of both parts come from growing frames:
one from the block's first row on, one from its last row back.

Numerics: no value is ever subtracted from a sum again, so a huge value leaves
no rounding error in windows that don't hold it. The parts' moments are taken
around their own means. Results are clamped to [-1, 1].

Scaling: rows are partitioned by ``(key, chunk)`` where a chunk is a run of
consecutive ordinals. The last ``w - 1`` rows of each chunk are copied into the
next chunk as a halo, so every window is complete inside one partition while no
task ever holds more than ``chunk + w - 1`` rows of a key, however long or hot
the key is.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.values import floor_div

_CHUNK = "__rchunk"
_SLOT = "__rslot"
_BLOCK = "__rblock"
TASKS_PER_PARTITION = 2  # window tasks for each of the session's shuffle partitions


def default_chunk(spark, window: int) -> int:
    """Chunk length whose window partitions (chunk plus halo) stay within Spark's in-memory window buffer.

    ``WindowExec`` buffers each partition group and spills it to disk beyond
    ``spark.sql.windowExec.buffer.in.memory.threshold`` rows, so chunks are
    sized to keep a group under it (never shorter than the window itself).
    """
    threshold = int(spark.conf.get("spark.sql.windowExec.buffer.in.memory.threshold", "4096"))
    return max(window, threshold - (window - 1))


def _part_moments(x_cols: Sequence[str], y_col: str, frame) -> Column:
    """Counts, means, variances and covariances of all columns over one growing frame."""
    y = F.col(y_col).cast("double")
    fields = [F.avg(y).over(frame).alias("my"), F.var_pop(y).over(frame).alias("vy")]
    for i, x_col in enumerate(x_cols):
        x = F.col(x_col).cast("double")
        fields += [F.count(x + y).over(frame).alias(f"n{i}"), F.avg(x).over(frame).alias(f"mx{i}"),
                   F.var_pop(x).over(frame).alias(f"vx{i}"), F.covar_pop(x, y).over(frame).alias(f"c{i}")]
    return F.struct(*fields)


def _trailing_moments(df: DataFrame, keys: Sequence[str], ordinal_col: str, x_cols: Sequence[str], y_col: str,
                      window: int, chunk_rows: int | None) -> tuple[DataFrame, list[tuple[Column, ...]]]:
    """``df`` with helper columns, and per ``x`` the columns ``(covariance, x variance, y variance)``.

    All three are sums of squares over the trailing ``window`` rows: null unless
    every pair is complete, and exactly zero for a side that is constant. They are
    generated as a row of their own: what follows reads each several times, filters
    included, and Spark would otherwise write out their terms at every place.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = int(window)
    chunk = max(int(chunk_rows or default_chunk(df.sparkSession, w)), w)
    o = F.col(ordinal_col)

    df = df.withColumn(_SLOT, floor_div(o, chunk)).withColumn(_BLOCK, floor_div(o, w))
    in_halo = F.pmod(o, F.lit(chunk)) >= chunk - (w - 1)
    slots = F.when(in_halo, F.array(F.col(_SLOT), F.col(_SLOT) + 1)).otherwise(F.array(F.col(_SLOT)))
    # One exchange by (key, chunk) serves the windows by chunk and by block. Its number is given, since the windows
    # need many times the memory of the small, well compressed rows by whose size Spark would put partitions together.
    # Each row takes more memory with more columns, so every second column adds as many tasks again.
    parts = TASKS_PER_PARTITION * ((len(x_cols) + 1) // 2) * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.select("*", F.explode(slots).alias(_CHUNK)).repartition(parts, *keys, _CHUNK)

    block = Window.partitionBy(*keys, _CHUNK, _BLOCK)
    growing = (Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("__to_end", _part_moments(x_cols, y_col, block.orderBy(F.desc(ordinal_col)).rowsBetween(*growing)))
    df = df.withColumn("__head", _part_moments(x_cols, y_col, block.orderBy(ordinal_col).rowsBetween(*growing)))
    # The window's first row knows the moments from itself to the end of its block.
    firsts = F.struct("__to_end", *[F.col(c).cast("double").alias(f"first_{i}") for i, c in enumerate([y_col, *x_cols])])
    by_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(_BLOCK, ordinal_col)
    df = df.withColumn("__tail", F.lag(firsts, w - 1).over(by_chunk)).where(F.col(_CHUNK) == F.col(_SLOT))

    tail, head = F.col("__tail.__to_end"), F.col("__head")
    n_head = (F.pmod(o, F.lit(w)) + 1).cast("double")
    n_tail = w - n_head

    def joined(spread: str, mean_a: str, mean_b: str) -> Column:
        between = (tail[mean_a] - head[mean_a]) * (tail[mean_b] - head[mean_b]) * n_tail * n_head / w
        return F.when(n_tail > 0, tail[spread] * n_tail + head[spread] * n_head + between).otherwise(head[spread] * n_head)

    def varying(number: int, col: str, spread: str, mean: str) -> Column:
        parts_vary = (head[spread] > 0) | ((n_tail > 0) & (tail[spread] > 0))
        varies = parts_vary | (F.col(f"__tail.first_{number}") != F.col(col).cast("double"))
        return F.when(varies, joined(spread, mean, mean)).otherwise(F.lit(0.0))

    # One step for each column keeps the methods that Spark generates short enough for the JVM to compile.
    df, moments = df.select("*", F.inline(F.array(F.struct(varying(0, y_col, "vy", "my").alias("__vy"))))), []
    for i, x in enumerate(x_cols):
        complete = head[f"n{i}"] + F.when(n_tail > 0, tail[f"n{i}"]).otherwise(0) == w
        out = F.struct(F.when(complete, joined(f"c{i}", f"mx{i}", "my")).alias(f"__c{i}"), F.when(complete, varying(i + 1, x, f"vx{i}", f"mx{i}")).alias(f"__vx{i}"))
        df = df.select("*", F.inline(F.array(out)))
        moments.append((F.col(f"__c{i}"), F.col(f"__vx{i}"), F.when(F.col(f"__vx{i}").isNotNull(), F.col("__vy"))))
    return df, moments


def rolling_corr(df: DataFrame, keys: Sequence[str], ordinal_col: str, x_cols: Sequence[str], y_col: str,
                 window: int, chunk_rows: int | None = None, suffix: str = "") -> DataFrame:
    """Correlation of each ``x`` with ``y`` over the trailing ``window`` rows per key.

    ``df`` has one row per key and ordinal with no gaps in the ordinals (the
    output of :func:`panelcast.operators.resample.resample`). Each output row
    keeps the input columns and replaces every ``x`` column (or adds
    ``x + suffix``) with its correlation: null unless all ``window`` pairs
    ending at that row are non-null and both sides vary within the window.
    """
    kept = [c for c in df.columns if suffix or c not in x_cols]
    df, moments = _trailing_moments(df, keys, ordinal_col, x_cols, y_col, window, chunk_rows)
    out = [F.col(c) for c in kept]
    for x, (cov, vx, vy) in zip(x_cols, moments):
        r = F.try_divide(cov, F.sqrt(F.when((vx > 0) & (vy > 0), vx * vy)))
        out.append(F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(x + suffix))
    return df.select(*out)


def rolling_beta(df: DataFrame, keys: Sequence[str], ordinal_col: str, x_col: str, y_col: str, window: int,
                 chunk_rows: int | None = None, out_col: str = "beta") -> DataFrame:
    """Covariance of ``x`` and ``y`` over the variance of ``y`` in the trailing ``window`` rows per key.

    Takes the same input as :func:`rolling_corr` and adds ``out_col``: null unless
    all pairs are non-null and ``y`` varies, and 0 where only ``x`` is constant.
    """
    kept = df.columns
    df, [(cov, vx, vy)] = _trailing_moments(df, keys, ordinal_col, [x_col], y_col, window, chunk_rows)
    beta = F.when(vx == 0, F.when(vy > 0, F.lit(0.0))).otherwise(cov / F.when(vy > 0, vy))
    return df.select(*kept, beta.alias(out_col))
