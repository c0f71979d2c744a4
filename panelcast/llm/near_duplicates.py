"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of word shingles. Two collections of half-keys, each made of
two MinHash values, are computed per document. Every pair of one half-key from
each collection is a table key, so ``m * m`` tables cost only ``2 * m``
half-keys. Documents that share a table key are candidates, and every link is
confirmed on the full shingle sets.

A crowded table key isn't expanded into all its pairs:

1. Documents with equal sets are one class and enter the search once.
2. Each member is compared with the key's smallest id. Links found this way
   join most of a group of near copies into one component.
3. Only pairs between different components are left. Two such documents can be
   alike only if they differ from the smallest id in the same way, so just those
   with a common difference are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import text_arrays
from panelcast.llm.components import components, settled
from panelcast.session import shared_dir

MISS = 1e-5  # highest chance that a pair just at the threshold shares no table key
MAX_BROADCAST_IDS = 4_000_000  # about 100 MB once hashed; above it the join shuffles
COPY_PARTS = 32  # tasks that the copies of one text are dealt over
_SIGNATURE = "doc_id long, n_shingles long, digest_1 long, digest_2 long, first array<long>, second array<long>"


def half_keys(percent: int) -> int:
    """Half-keys per collection that keep the chance of a missed pair below ``MISS``."""
    return math.ceil(math.log(MISS / 2) / math.log(1 - (percent / 100) ** 2))


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of ``values`` for the texts that are ``filled``, empty lists for the others."""
    offsets = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel().view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch], width: int, m: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 63, 4 * m, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = random.integers(0, 1 << 63, 4 * m, dtype=np.uint64)
    numbers = np.arange(2 * m, dtype=np.uint64)
    for batch in batches:
        for row, data, offsets in text_arrays.runs(batch.column(1)):
            sets = list(text_arrays.shingle_sets(data, offsets, width))
            sizes = np.array([len(s) for s in sets])
            filled, all_hashes = sizes > 0, np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[filled]
            digests, least = np.zeros((2, len(sets)), np.int64), np.empty((len(starts), 4 * m), np.uint64)
            if len(starts):
                for k in range(2):
                    digests[k, filled] = np.add.reduceat(text_arrays.mix(all_hashes + terms[k]), starts).view(np.int64)
                for k in range(4 * m):
                    least[:, k] = np.minimum.reduceat(all_hashes * factors[k] + terms[k], starts)
            halves = text_arrays.mix(text_arrays.mix(least[:, ::2] + numbers) ^ least[:, 1::2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row : row + len(sets)], pa.array(sizes), pa.array(digests[0]), pa.array(digests[1]),
                 _lists(np.ascontiguousarray(halves[:, :m]), filled), _lists(np.ascontiguousarray(halves[:, m:]), filled)],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "first", "second"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_arrays.runs(batch.column(1)):
            sets = list(text_arrays.shingle_sets(data, offsets, width))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row : row + len(sets)], pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))],
                ["id", "shingles"])


def _alike(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """``100 * overlap >= percent * union``, in whole numbers."""
    return overlap * (100 + percent) >= percent * (size_a + size_b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full sets are alike."""
    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return (pairs.join(one, "a").join(two, "b")
            .where(_alike(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), percent))
            .select("a", "b"))


def _between_components(buckets: DataFrame, links: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one table key that lie in different components.

    The key's members are compared by what sets them apart from a hub h, the
    document with the most links among their components. One of a pair, y, isn't
    alike to h, so it differs from h by more than a share r of both sizes. If x is
    alike to y, the two differ by at most r of their sizes, and so they have more
    than ``(d + r * (|h| - |x|)) / 2`` of the d differences between x and h in
    common. As x and y differ from h by at most as much more or less as they differ
    from each other, they also have all but ``r * (|x| + |y|)`` of either's
    differences in common. With all differences in one order, the rarest first, the
    two texts' first ones up to the rest then hold a common one, and pairs are
    looked up by these.

    Documents alike to h join its component first, so only the others are looked up.
    Of all links between two components, one is returned, between their labels.
    """
    r = (100 - percent) / (100 + percent)
    named = labels.withColumnRenamed("component", "label")
    centres = (links.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("links")).join(named, "id")
               .groupBy("label").agg(F.max(F.struct("links", "id")).alias("centre")))
    single = F.struct(F.struct(F.lit(0).cast("long").alias("links"), "id").alias("centre"), F.col("id").alias("label"))
    labelled = (buckets.select("key", "id").join(named.join(centres, "label").select("id", F.struct("centre", "label").alias("hub")), "id", "left")
                .withColumn("hub", F.coalesce("hub", single)).withColumn("label", F.col("hub.label")))
    mixed = settled(labelled.groupBy("key").agg(F.min("label").alias("one"), F.max("label").alias("other"), F.max("hub").alias("top")).where("one <> other")
                    .select("key", F.col("top.centre.id").alias("hub"), F.col("top.label").alias("hub_label")))
    members = (labelled.drop("hub").join(mixed, "key").where("hub <> id")
               .select("hub", "id", "label", "hub_label", (F.col("label") != F.col("hub_label")).alias("far")).distinct())
    one, two = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("base")), sets.select("id", "shingles")
    differing = settled(members.join(one, "hub").join(two, "id")
                        .select("hub", "id", "label", "hub_label", "far", F.size("base").alias("hub_size"), F.size("shingles").alias("size"),
                                F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles")).alias("differences")))
    overlap = (F.col("hub_size") + F.col("size") - F.size("differences")) / 2
    near = _alike(overlap, F.col("hub_size"), F.col("size"), percent)
    to_hub = differing.where(F.col("far") & near).select(F.col("hub").alias("a"), F.col("id").alias("b"))
    joined = F.when(near, F.col("hub_label")).otherwise(F.col("label"))
    differing = differing.withColumn("label", joined).withColumn("far", F.col("label") != F.col("hub_label"))
    sizes = differing.select("hub", "id", "label", "far", "hub_size", "size", F.size("differences").alias("n_differences"))
    exploded = differing.select("hub", "id", F.explode("differences").alias("difference"))
    frequent = exploded.groupBy("hub", "difference").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = F.array_sort(F.collect_list(F.struct("texts", "difference")))
    rows = settled(exploded.join(frequent, ["hub", "difference"]).groupBy("hub", "id").agg(ordered["difference"].alias("shared"))
                   .join(sizes, ["hub", "id"]).withColumn("alone", F.col("n_differences") - F.size("shared")))
    from_size = F.col("n_differences") - r * F.col("size") * (1 + 100 / percent)
    from_far = (F.col("n_differences") + r * (F.col("hub_size") - F.col("size"))) / 2

    def rarest(common: Column) -> Column:
        """The differences to look a text up by if it has ``common`` ones with any match; those it has alone come first and find nothing."""
        looked_up = F.greatest(F.lit(1), F.col("n_differences") - F.floor(common - 1e-6).cast("int"))
        return F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.least(F.size("shared"), looked_up - F.col("alone"))))).alias("difference")

    x = rows.select("*", rarest(F.greatest(from_size, from_far))).alias("x")
    y = rows.where("far").select("*", rarest(from_size)).alias("y")
    # What x and y have in common follows from their differences from h, so the join itself confirms the links.
    apart = F.col("x.n_differences") + F.col("y.n_differences") - 2 * F.size(F.array_intersect("x.shared", "y.shared"))
    both = F.col("x.size") + F.col("y.size")
    return (x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.difference") == F.col("y.difference")) & (F.col("x.label") != F.col("y.label"))
                   & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
                   & (apart * (100 + percent) <= both * (100 - percent)))
            .select(F.least("x.label", "y.label").alias("a"), F.greatest("x.label", "y.label").alias("b")).unionByName(to_hub).distinct())


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets are alike by at least ``percent`` percent.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct), ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``kept`` (whether the row's id is that smallest one).

    A null or blank text has no shingles and links with nothing. A row without
    ``doc_id`` is kept and has no component. Rows that repeat a ``doc_id`` are one
    document. An empty table gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    m = half_keys(percent)
    signatures = texts.mapInArrow(lambda b: _signatures(b, width, m), _SIGNATURE).checkpoint()
    classes = (signatures.where("n_shingles > 0 and doc_id is not null")
               .groupBy("digest_1", "digest_2", "n_shingles")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("first").alias("first"), F.first("second").alias("second")))

    # Members are counted map-side, and the counts are tables of their own, so Spark can split the rows of a key that very many documents share.
    # Documents whose first half-key nobody shares go before the second expands.
    halves = classes.select("id", F.col("n_shingles").alias("size"), F.explode("first").alias("half"), "second")
    shared = settled(halves.groupBy("half").agg(F.count("*").alias("members")).where("members > 1").select("half"))
    keyed = settled(halves.join(shared, "half").select("id", "size", "half", F.explode("second").alias("other")).select("id", "size", F.xxhash64("half", "other").alias("key")))
    hubs = settled(keyed.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("id", "size")).alias("hub")).where("members > 1").drop("members"))
    buckets = settled(keyed.join(hubs, "key"))
    sets = _sets_of(texts, buckets.select("id").distinct(), width)

    close = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
    pairs = buckets.where(close & (F.col("id") != F.col("hub.id"))).select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
    # A text may have very many copies, so its class is laid out once per part and the copies are dealt over the parts.
    same = ["digest_1", "digest_2", "n_shingles", "part"]
    copied = classes.where("copies > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1)))).select(*same, "id")
    equal = (signatures.where("n_shingles > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"))
             .join(copied, same, "left").select("doc_id", F.coalesce("id", "doc_id").alias("id")))
    links = settled(_confirmed(pairs, sets, percent))
    labels = settled(components(links))
    more = settled(_between_components(buckets, links, labels, sets, percent))
    if not more.isEmpty():
        labels = settled(components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)))

    found = (equal.join(labels, "id", "left").groupBy("doc_id")
             .agg(F.min(F.coalesce("component", "id")).alias("component_id")))
    return (signatures.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def matching(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``documents`` with ``ids (doc_id)``; texts move only if the ids are too many to broadcast."""
    ids = ids.checkpoint()
    return documents.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how)


def _sets_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents in ``ids``."""
    chosen = matching(texts, ids.withColumnRenamed("id", "doc_id"), "left_semi")
    return settled(chosen.mapInArrow(lambda b: _sets(b, width), "id long, shingles array<long>").dropDuplicates(["id"]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``: three-word shingles, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=85)
