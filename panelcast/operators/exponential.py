"""Exponentially weighted correlation of a long series without a single task for it.

The weights of all earlier pairs shrink by the same factor from one row to the next,
so the moments of a stretch of rows can be moved on and merged with those of the
next stretch. Rows fall into chunks, each windowed on its own. The moments at
the chunks' ends, one row each, are merged in order and carried into the chunk after
them. Moments are taken around values of their own chunk and no value
is ever subtracted from a sum again.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.values import floor_div

_PARTS = ("w", "mx", "my", "sxx", "syy", "sxy")
_VANISHED = 745  # exp(-745) is the smallest positive double


def _merged(old: Column, new: Column, decay: float) -> Column:
    """Weight, means and central moments of two stretches, the older one weighing ``decay`` times what it did."""
    before = old["w"] * decay
    share = F.coalesce(F.try_divide(new["w"], before + new["w"]), F.lit(0.0))
    dx, dy, between = new["mx"] - old["mx"], new["my"] - old["my"], before * share
    return F.struct(
        (before + new["w"]).alias("w"),
        (old["mx"] * (1 - share) + new["mx"] * share).alias("mx"), (old["my"] * (1 - share) + new["my"] * share).alias("my"),
        (old["sxx"] * decay + new["sxx"] + dx * dx * between).alias("sxx"), (old["syy"] * decay + new["syy"] + dy * dy * between).alias("syy"),
        (old["sxy"] * decay + new["sxy"] + dx * dy * between).alias("sxy"))


def exponential_corr(df: DataFrame, keys: Sequence[str], ordinal_col: str, x_col: str, y_col: str, span: int, min_pairs: int,
                     out_col: str = "corr", chunk_rows: int | None = None) -> DataFrame:
    """Correlation of ``x`` and ``y`` over all rows up to each one, a pair k rows back weighing ``(1 - a) ** k`` with ``a = 2 / (span + 1)``.

    ``df`` has one row per key and ordinal without gaps. A pair with a null on either
    side is left out, but its row still counts in k. ``out_col`` is null until
    ``min_pairs`` pairs have been seen and both sides have varied.
    """
    kept, keys = df.columns, list(keys)
    factor = 1 - 2 / (span + 1)
    length = int(chunk_rows or max(256, 2 * span))
    place = F.pmod(F.col(ordinal_col), F.lit(length))
    whole = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    df = (df.withColumn("__chunk", floor_div(F.col(ordinal_col), length)).withColumn("__weight", F.when(whole, F.pow(F.lit(1 / factor), place)))
          .withColumn("__x", F.when(whole, F.col(x_col).cast("double"))).withColumn("__y", F.when(whole, F.col(y_col).cast("double"))))

    running = Window.partitionBy(*keys, "__chunk").orderBy(ordinal_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("__x0", F.first("__x", ignorenulls=True).over(running)).withColumn("__y0", F.first("__y", ignorenulls=True).over(running))
    w, dx, dy = F.col("__weight"), F.col("__x") - F.col("__x0"), F.col("__y") - F.col("__y0")
    sums = {"n": F.count("__x"), "w": F.sum(w), "x": F.sum(w * dx), "y": F.sum(w * dy), "xx": F.sum(w * dx * dx), "yy": F.sum(w * dy * dy),
            "xy": F.sum(w * dx * dy), "x_low": F.min("__x"), "x_high": F.max("__x"), "y_low": F.min("__y"), "y_high": F.max("__y")}
    df = df.select("*", *(s.over(running).alias(f"__s_{name}") for name, s in sums.items()))
    s = {name: F.col(f"__s_{name}") for name in sums}
    central = [s["w"], F.col("__x0") + s["x"] / s["w"], F.col("__y0") + s["y"] / s["w"], F.greatest(F.lit(0.0), s["xx"] - s["x"] * s["x"] / s["w"]),
               F.greatest(F.lit(0.0), s["yy"] - s["y"] * s["y"] / s["w"]), s["xy"] - s["x"] * s["y"] / s["w"]]
    df = df.withColumn("__head", F.struct(*(F.coalesce(c, F.lit(0.0)).alias(name) for c, name in zip(central, _PARTS))))

    # Chunk ends, weighed as seen from their last row and merged in order. What lies further back than the frame weighs nothing.
    to_end = F.lit(factor ** (length - 1))
    head = F.col("__head")
    end = F.struct(*((head[p] if p in ("mx", "my") else head[p] * to_end).alias(p) for p in _PARTS))
    by_chunk = Window.partitionBy(*keys).orderBy("__chunk")
    near = by_chunk.rowsBetween(-math.ceil(_VANISHED / (-math.log(factor) * length)), 0)
    all_before = by_chunk.rowsBetween(Window.unboundedPreceding, 0)
    nothing = F.struct(*(F.lit(0.0).alias(p) for p in _PARTS))
    ends = df.where(place == length - 1).select(*keys, (F.col("__chunk") + 1).alias("__chunk"), end.alias("__end"), *(s[c] for c in sums))
    carried = ends.select(
        *keys, "__chunk", F.aggregate(F.collect_list("__end").over(near), nothing, lambda old, new: _merged(old, new, factor**length)).alias("__carry"),
        F.sum(s["n"]).over(all_before).alias("__c_n"), *(F.min(s[c]).over(all_before).alias(f"__c_{c}") for c in ("x_low", "y_low")),
        *(F.max(s[c]).over(all_before).alias(f"__c_{c}") for c in ("x_high", "y_high")))

    df = df.join(carried, [*keys, "__chunk"], "left").withColumn("__all", _merged(F.coalesce("__carry", nothing), head, factor))
    pairs = s["n"] + F.coalesce("__c_n", F.lit(0))
    varies = [F.least(s[f"{c}_low"], f"__c_{c}_low") < F.greatest(s[f"{c}_high"], f"__c_{c}_high") for c in "xy"]
    found = F.col("__all")
    r = F.try_divide(found["sxy"], F.sqrt(found["sxx"]) * F.sqrt(found["syy"]))
    return df.select(*kept, F.when((pairs >= min_pairs) & varies[0] & varies[1] & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(out_col))
