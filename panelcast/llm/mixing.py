"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent. One keeps the
shares, smaller exponents lift small sources. The exponent is found by bisection
so that no source is read more often than a limit, or so that the weights have a
given entropy. The token budget is the smallest one that reads every document.

Each source is then read in passes. A pass takes the source's blocks, each a
4,096th of its documents, in an order of its own, and shuffles the documents
inside a block. The last pass stops where the source's budget ends. So only block
totals and the rows of one block per source are ever put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import shared_dir

MAX_BROADCAST_SOURCES = 200_000  # rows of a few dozen bytes; above it the join shuffles


def word_count(text: str) -> Column:
    """Number of white-space separated words, at least one."""
    return F.coalesce(F.greatest(F.lit(1), F.regexp_count(F.col(text), F.lit(r"\S+"))), F.lit(1)).cast("long")


def _measures(sources: DataFrame, exponents: list[float], measure: str) -> list[float]:
    """Entropy of the weights, or the most passes any source gets, for each exponent."""
    columns = []
    for i, a in enumerate(exponents):
        raised = F.pow("share", F.lit(a))
        # With weights r / sum(r), the entropy is log(sum r) - sum(r log r) / sum(r).
        value = (F.log(F.sum(raised)) - F.sum(raised * a * F.log("share")) / F.sum(raised) if measure == "entropy"
                 else F.max(F.pow(F.col("share") / F.col("largest"), F.lit(a - 1))))
        columns.append(value.alias(f"m{i}"))
    return list(sources.agg(*columns).first())


def exponent_for(sources: DataFrame, entropy: float | None, repetition: float) -> float:
    """Bisect the exponent between 0 and 1; each job tries the next four halvings at once.

    Both measures fall as the exponent grows. Returns the smallest exponent whose
    measure is at most the target: 0 if equal weights do, 1 if none does.
    """
    measure, target = ("repetition", repetition) if entropy is None else ("entropy", entropy)
    low, high = 0.0, 1.0
    if _measures(sources, [low], measure)[0] <= target:
        return low
    for _ in range(6):
        tried = [low + (high - low) * i / 16 for i in range(1, 16)]
        fits = [a for a, m in zip(tried, _measures(sources, tried, measure)) if m <= target]
        low, high = max([low, *(a for a in tried if a not in fits)]), min([high, *fits])
    return high


def _place(number: Column) -> tuple[Column, Column]:
    """Where a pass reads a document: the place of its block, then its place inside."""
    return F.xxhash64("block", number), F.xxhash64("doc_id", number)


def mix(documents: DataFrame, entropy: float | None = None, repetition: float = 2.0) -> DataFrame:
    """Repeat ``documents`` so that their sources reach the tempered weights.

    Reads ``doc_id``, ``text`` and ``source``. Returns all input columns in a
    struct ``document``, with ``tokens`` (words of the text, at least one),
    ``weight`` of the source, ``pass`` (from 1) and ``block_place`` and ``place``;
    ordering by ``pass``, ``block_place`` and ``place`` gives the reading order.
    Every document occurs at least once and at most ``repetition`` times, rounded
    up, unless ``entropy`` (in nats) is given instead. Rows without a source are a
    source of their own. An empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"),
                            F.col("source").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                            word_count("text").alias("tokens")).withColumn("block", F.shiftrightunsigned(F.xxhash64("doc_id"), 52))
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    total, largest = sources.agg(F.sum("total"), F.max("total")).first()
    sources = sources.withColumns({"share": F.col("total") / F.lit(total or 1), "largest": F.lit((largest or 1) / (total or 1))})
    exponent = exponent_for(sources, entropy, repetition) if total else 1.0
    raised = F.pow("share", F.lit(exponent))
    norm = sources.agg(F.sum(raised)).first()[0] or 1.0
    passes = F.pow(F.col("share") / F.col("largest"), F.lit(exponent - 1))
    targets = (sources.select("source", "total", (raised / norm).alias("weight"), passes.alias("passes"))
               .withColumn("whole", F.floor(F.col("passes") + 1e-9))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("passes") - F.col("whole")) * F.col("total"))).checkpoint()

    # The block in which the last pass of a source ends, then the document.
    last = F.col("whole") + 1
    so_far = Window.partitionBy("source").orderBy("block_place", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (_with(blocks, targets, "source").withColumn("block_place", F.xxhash64("block", last))
            .withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens")).where("before <= rest")
            .groupBy("source").agg(F.max_by(F.struct("block", "block_place", "before", "rest", "whole"), F.struct("before", "block_place")).alias("end")))
    inside = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (_with(rows.select("source", "block", "doc_id", "tokens"), ends, "source").where("block = end.block")
           .withColumn("place", F.xxhash64("doc_id", F.col("end.whole") + 1))
           .withColumn("so_far", F.sum("tokens").over(inside) + F.col("end.before")).where("so_far <= end.rest")
           .groupBy("source").agg(F.max("place").alias("last_place")))
    plan = _with(_with(targets, ends.select("source", "end.block_place"), "source").withColumnRenamed("block_place", "last_block"), cut, "source", "left").checkpoint()

    block_place, place = _place(last)
    partly = (block_place < F.col("last_block")) | ((block_place == F.col("last_block")) & F.coalesce(place <= F.col("last_place"), F.lit(False)))
    read = _with(rows, plan, "source").withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), F.col("whole") + partly.cast("long"))))
    block_place, place = _place(F.col("pass"))
    return read.select("document", "tokens", "weight", "pass", block_place.alias("block_place"), place.alias("place"))


def _with(rows: DataFrame, sources: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join facts about sources; they are broadcast only while there are few of them."""
    right = sources.withColumnRenamed(key, "_key")
    if not rows.isStreaming and sources.count() <= MAX_BROADCAST_SOURCES:
        right = F.broadcast(right)
    return rows.join(right, rows[key].eqNullSafe(right["_key"]), how).drop("_key")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading plan of all ``documents``, small sources at most twice."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    plan = mix(documents)
    return plan.select("document.doc_id", "document.source", "tokens", "weight", "pass", "block_place", "place")
