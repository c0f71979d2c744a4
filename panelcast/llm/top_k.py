"""Exact top-k search by selecting score thresholds from global histograms.

Every query is scored against every vector. Only histograms of the scores leave
the tasks: they tell which range of scores holds a query's k-th highest one, and
the next round counts that range in finer bins, until the k-th score itself is
known. A last pass returns the vectors that reach it. Of those that tie with it,
each task keeps the smallest ids only, which are all that can be among the first k.

Queries go through in blocks of bounded size, so a task holds the histograms of
one block whatever the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import run_dir

QUERY_BLOCK = 4_096  # expected number of queries per block; a task's histograms then take 8 MB
BIN_BITS = 9
SLICE = 1 << 20  # scores held at once
_RESULT = "query_id long, rank int, vec_id long, score long"


def vectors_by_length(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix of floor(scale * x))`` for each vector length; vectors with a null or non-finite component are left out."""
    lengths = pc.if_else(pc.is_valid(ids), pc.list_value_length(vectors), None)
    for length in pc.unique(lengths.drop_null()).to_pylist():
        chosen = pc.fill_null(pc.equal(lengths, length), False)
        numbers = ids.filter(chosen).to_numpy(zero_copy_only=False).astype(np.int64)
        matrix = vectors.filter(chosen).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(numbers), length)
        whole = np.isfinite(matrix).all(1)
        yield numbers[whole], np.floor(matrix[whole] * scale)


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(1))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers, in the fastest arithmetic that leaves no rounding error."""
    largest = _norms(queries).max(initial=0) * _norms(vectors).max(initial=0)
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


class _Block:
    """Queries of one length with the range of scores that holds the k-th highest of each.

    The range starts at ``low`` and is ``2 ** bits`` wide; ``above`` scores lie over it.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, longest: float):
        order = np.argsort(ids)
        self.ids, self.matrix = ids[order], matrix[order]
        reach = np.ceil(_norms(self.matrix) * longest).max(initial=0) + 1
        self.bits = max(1, min(63, int(np.ceil(np.log2(2 * reach)))))
        self.low = np.full(len(ids), max(-(1 << 62), -int(reach)), np.int64)
        self.above = np.zeros(len(ids), np.int64)

    def scored(self, ids: np.ndarray, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first query, scores, which of them count)``; a vector isn't compared with itself."""
        step = max(1, SLICE // max(1, len(ids)))
        for first in range(0, len(self.ids), step):
            queries = self.ids[first : first + step]
            yield first, _scores(self.matrix[first : first + step], matrix), queries[:, None] != ids[None, :]


def _histograms(batches: Iterator[pa.RecordBatch], blocks: dict[int, _Block], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    counts = {length: np.zeros((len(b.ids), 1 << BIN_BITS), np.int32) for length, b in blocks.items()}
    for batch in batches:
        for ids, matrix in vectors_by_length(batch.column(0), batch.column(1), scale):
            block = blocks.get(matrix.shape[1])
            if block is None or not block.bits:
                continue
            shift = max(0, block.bits - BIN_BITS)
            for first, scores, counted in block.scored(ids, matrix):
                place = (scores - block.low[first : first + len(scores), None]) >> shift
                inside = np.flatnonzero((place >= 0) & (place < 1 << min(BIN_BITS, block.bits)) & counted)
                rows = (inside // len(ids) << BIN_BITS) + place.ravel()[inside]
                counts[block.matrix.shape[1]][first : first + len(scores)] += np.bincount(rows, minlength=len(scores) << BIN_BITS).reshape(len(scores), -1).astype(np.int32)
    for length, found in counts.items():
        # Bins below those of a task's own k highest scores can't hold the k-th highest of all.
        higher = np.cumsum(found[:, ::-1], 1, dtype=np.int64)[:, ::-1] - found
        query, place = np.nonzero((found > 0) & (higher < k))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query), length, np.int32)), pa.array(query.astype(np.int32)),
                                          pa.array(place.astype(np.int32)), pa.array(found[query, place].astype(np.int64))], ["length", "query", "bin", "n"])


def _refine(vectors: DataFrame, blocks: dict[int, _Block], scale: int, k: int) -> None:
    """Narrow every query's range to the bin that holds its k-th highest score, or its lowest one if it has fewer."""
    shared = vectors.sparkSession.sparkContext.broadcast(blocks)
    from_top = Window.partitionBy("length", "query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    found = (vectors.mapInArrow(lambda b: _histograms(b, shared.value, scale, k), "length int, query int, bin int, n long")
             .groupBy("length", "query", "bin").agg(F.sum("n").alias("n"))
             .withColumn("above", F.coalesce(F.sum("n").over(from_top), F.lit(0))).where(F.col("above") < k)
             .select("length", "query", "bin", "above").toArrow())
    lengths, query, place, above = (c.to_numpy() for c in found.columns)
    for length, block in blocks.items():
        shift = max(0, block.bits - BIN_BITS)
        rows = np.flatnonzero(lengths == length)
        rows = rows[above[rows] < k - block.above[query[rows]]]
        rows = rows[np.argsort(-place[rows], kind="stable")]
        lowest = np.full(len(block.ids), -1)
        lowest[query[rows]] = rows  # the last one written stays, which is the lowest bin
        narrowed = np.flatnonzero(lowest >= 0)
        block.low[narrowed] += place[lowest[narrowed]].astype(np.int64) << shift
        block.above[narrowed] += above[lowest[narrowed]]
        block.bits = shift
    shared.unpersist()


def _reaching(batches: Iterator[pa.RecordBatch], blocks: dict[int, _Block], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    """Vectors over a query's k-th score, and of those that tie with it the k smallest ids of the batch."""
    for batch in batches:
        for ids, matrix in vectors_by_length(batch.column(0), batch.column(1), scale):
            block, order = blocks.get(matrix.shape[1]), np.argsort(ids)
            if block is None:
                continue
            ids = ids[order]
            for first, scores, counted in block.scored(ids, matrix[order]):
                low = block.low[first : first + len(scores), None]
                ties = (scores == low) & counted
                query, vector = np.nonzero((scores > low) & counted | ties & (np.cumsum(ties, 1) <= k))
                yield pa.RecordBatch.from_arrays([pa.array(block.ids[first + query]), pa.array(ids[vector]), pa.array(scores[query, vector])],
                                                 ["query_id", "vec_id", "score"])


def _longest(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        norms = [_norms(matrix).max(initial=0) for _, matrix in vectors_by_length(batch.column(0), batch.column(1), scale)]
        yield pa.RecordBatch.from_arrays([pa.array([float(max(norms, default=0))])], ["norm"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both tables hold ``vec_id`` and ``embedding``, an array of numbers; each component
    x counts as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores rank by the smaller ``vec_id``. A query isn't
    compared with the vector of its own id, nor with vectors of another length.

    Rows without an id, without a vector or with a null or non-finite component take
    no part. Queries that repeat an id count once, repeated vectors each take a
    rank. With fewer than ``k`` others, all are returned; without queries or vectors
    the result is empty. Other columns are ignored. Scores of 2**61 and above
    aren't exact.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for t in (vectors, queries))
    queries = queries.where("vec_id is not null and embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    path = run_dir(spark, "top-k")
    longest = vectors.mapInArrow(lambda b: _longest(b, scale), "norm double").agg(F.max("norm")).first()[0] or 0.0
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for number in range(n_blocks):
        held = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number).toArrow().combine_chunks()
        parts = vectors_by_length(held["vec_id"].combine_chunks(), held["embedding"].combine_chunks(), scale) if len(held) else ()
        blocks = {matrix.shape[1]: _Block(ids, matrix, longest) for ids, matrix in parts}
        while any(b.bits for b in blocks.values()):
            _refine(vectors, blocks, scale, k)
        shared = spark.sparkContext.broadcast(blocks)
        (vectors.mapInArrow(lambda b: _reaching(b, shared.value, scale, k), "query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{path}/block={number}"))
        shared.unpersist()
    return spark.read.schema(f"{_RESULT}, block int").parquet(path).drop("block")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one, by inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
