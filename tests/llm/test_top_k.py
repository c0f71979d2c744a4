"""Top-k search against a plain ranking of all pairs, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from panelcast.llm.top_k import top_k

SCHEMA = "vec_id long, embedding array<double>"


def ranked(rows, queries, k):
    """``(query, rank, id, score)`` of the k best others of the same length."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for q, a in (r for r in whole if r[0] in queries):
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def found(rows, queries, k):
    return [tuple(r) for r in top_k(rows, rows.where(F.col("vec_id").isin(*queries)), k).select("query_id", "rank", "vec_id", "score").collect()]


def test_same_as_ranking_all_pairs(spark):
    rng = random.Random(1)
    common = [rng.gauss(0, 0.2) for _ in range(8)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(900)]
    rng.shuffle(rows)
    for k in (1, 5, 40):
        result = found(spark.createDataFrame(rows, SCHEMA).repartition(7), [0, 1, 50, 899], k)
        assert len(result) == 4 * k and set(result) == ranked(rows, {0, 1, 50, 899}, k)


def test_large_and_negative_components(spark):
    rng = random.Random(2)
    for size in (1e3, 1e5):  # inner products beyond what single and double precision hold exactly
        rows = [(i, [rng.uniform(-size, size) for _ in range(16)]) for i in range(300)]
        assert set(found(spark.createDataFrame(rows, SCHEMA), [3, 4], 7)) == ranked(rows, {3, 4}, 7)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, None), (5, [math.inf, 0.0]), (None, [9.0, 9.0]), (6, [0.5, 0.5]), (7, []), (8, []),
            (9, [1.0]), (10, [0.5, 0.5]), (1, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, score string")
    assert sorted(found(table, [1, 2, 4, 7, 9], 5)) == [(1, 1, 6, 32768), (1, 2, 10, 32768), (7, 1, 8, 0)]
    assert found(table.limit(0), [1], 5) == []
    assert found(table, [99], 5) == []
