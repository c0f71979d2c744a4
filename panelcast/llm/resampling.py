"""Importance resampling of a corpus towards a target collection.

Texts are bags of hashed word features. A feature's gain says how much more
frequent its bucket is in the target than in the corpus, and a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement in proportion to their
weights' exponentials.

Buckets come from CRC-32 checksums. A run's distinct features are grouped by length
into matrices of bytes, whose checksums advance together, one column at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import text_arrays
from panelcast.operators.align import join_small
from panelcast.session import shared_dir

BUCKETS = 10_000
LONGEST_COLUMN = 64  # bytes; longer features are rare, and their checksums are taken one by one
# Digits, letters and all bytes of non-ASCII characters; A-Z reads as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_INSIDE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def checksums(features: pa.Array) -> np.ndarray:
    """Unsigned CRC-32 of every value of a binary array."""
    offsets = np.frombuffer(features.buffers()[1], np.int32, len(features) + 1, features.offset * 4)
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    lengths, found = np.diff(offsets), np.zeros(len(features), np.uint32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length > LONGEST_COLUMN:
            found[rows] = [zlib.crc32(data[offsets[r] : offsets[r + 1]]) for r in rows]
            continue
        matrix = data[offsets[rows, None] + np.arange(length)]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 255] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a run as a binary array, and each text's first position among them."""
    inside = _INSIDE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    letters = np.cumsum(inside)
    ends = np.concatenate([letters[at] - 1, letters[-1:] if len(at) else [0]]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    return words, np.searchsorted(at, offsets)


def buckets(data: np.ndarray, offsets: np.ndarray, longest: int, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature length in words: every feature's bucket, in order, and each text's first position among them."""
    words, first = _words(data, offsets)
    features, texts = words, np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for n in range(1, longest + 1):
        if n > 1:  # a feature of n words is one of n - 1 and the word after it, if that is in the same text
            follows = texts[n - 1 :] == texts[: max(0, len(texts) - n + 1)]
            features = pc.binary_join_element_wise(features[: len(follows)], words[n - 1 :], b" ")
            kept, features = features.filter(pa.array(follows)), features
            at = np.concatenate([[0], np.cumsum(follows)])[first.clip(max=len(follows))]
        else:
            kept, at = features, first
        coded = kept.dictionary_encode()
        yield (checksums(coded.dictionary) % n_buckets)[coded.indices.to_numpy()], at


def _count(batches: Iterator[pa.RecordBatch], longest: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for _, data, offsets in text_arrays.runs(batch.column(0)):
            for found, _ in buckets(data, offsets, longest, n_buckets):
                counts += np.bincount(found, minlength=n_buckets)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int = 1, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    found = (texts.select(F.col("text").cast("string")).mapInArrow(lambda b: _count(b, longest, n_buckets), "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(n_buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share in the target and in the corpus, each count raised by one, rounded down."""
    total, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_arrays.runs(batch.column(1)):
            n_words, n_features, total = None, 0, 0
            for found, at in buckets(data, offsets, longest, len(gain)):
                sums = np.concatenate([[0], np.cumsum(gain[found])])
                n_words = np.diff(at) if n_words is None else n_words
                n_features, total = n_features + np.diff(at), total + np.diff(sums[at])
            yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(n_words)], *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                                             ["doc_id", "n_words", "n_features", "weight"])


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, longest: int = 1,
             n_buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` percent of the documents so that their features resemble those of ``target``.

    Reads ``doc_id`` and ``text`` of the documents and ``text`` of the target. Features
    are all runs of one to ``longest`` words. Returns for every row ``doc_id``,
    ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``: 1, 2, 3... by
    falling score, ties by smaller ``doc_id``, null for documents that aren't drawn.
    Only documents of at least ``min_words`` words can be drawn, and the percentage
    counts these.

    Null texts and texts without words have no features and weight 0. Rows that
    repeat a ``doc_id`` are drawn each on its own; rows without one share their noise
    and come last among equal scores. Empty tables are allowed. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gain = gains(bucket_counts(texts, longest, n_buckets), bucket_counts(target, longest, n_buckets))
    shared = spark.sparkContext.broadcast(gain)
    scored = (texts.mapInArrow(lambda b: _weigh(b, shared.value, longest), "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + _noise(seed)).checkpoint())

    # Scores are whole numbers of a bounded range, so their counts tell every score's first rank.
    eligible = F.col("n_words") >= min_words
    falling = Window.orderBy(F.desc("score"))
    counts = (scored.where(eligible).groupBy("score").count()
              .withColumn("before", F.sum("count").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).checkpoint())
    n_scores, n = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    drawn = n * percent // 100
    placed = join_small(scored, counts.select("score", "before"), ["score"], "left", n_scores)
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    reaches = eligible & (F.col("before") < drawn)
    ranked = placed.where(reaches).withColumn("rank", F.col("before") + within)
    rest = placed.where(~reaches | F.col("before").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return (ranked.unionByName(rest)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all ``documents``, drawn to resemble the benchmark."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(documents, benchmark)
