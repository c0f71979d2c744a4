"""Shards of near-equal bytes with gapless slots."""

from collections import defaultdict

from panelcast.llm.sharding import shard


def shards_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    for own in found.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return found


def test_bytes_are_near_equal_with_a_hot_text(spark):
    rows = [(i, "the same text" if i % 3 == 0 else f"é{i}" * (i % 40)) for i in range(6_000)]
    found = shards_of(shard(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect())
    sizes = [sum(r.size for r in own) for own in found.values()]
    assert len(found) == 7 and sum(sizes) == sum(len(t.encode()) + 8 for _, t in rows)
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 7 + 2 * max(len(t.encode()) + 8 for _, t in rows)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "x" * 1_000_000), (3, "a")]
    documents = spark.createDataFrame([(*r, "s", -1) for r in rows], "doc_id long, text string, size string, slot int")
    found = [r for own in shards_of(shard(documents, 3).collect()).values() for r in own]
    assert sorted(r.size for r in found) == [8, 8, 8, 9, 1_000_008]
    empty = shard(documents.limit(0), 3)
    assert empty.count() == 0 and {"size", "shard", "slot"} <= set(empty.columns)
