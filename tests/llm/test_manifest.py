"""The manifest against digests taken in plain Python, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from panelcast.llm.manifest import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The top digest and each node's siblings, level by level."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for member in members[node]:
                    siblings[member].append(("".join(nodes[j] for j in run if j < node), "".join(nodes[j] for j in run if j > node)))
        nodes, members = [digest("".join(nodes[j] for j in run)) for run in runs], [[m for j in run for m in members[j]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for s in sources]
    inner = [tree([leaf(*r[:5]) for r in part]) for part in parts]
    root, outer = tree([top for top, _ in inner])
    found = []
    for part, (subroot, proofs), above in zip(parts, inner, outer):
        for row, proof in zip(part, proofs):
            folded = leaf(*row[:4], row[5])
            for left, right in proof + above:
                folded = digest(left + folded + right)
            found.append((row[0], leaf(*row[:5]), subroot, root, digest("".join(a + b for a, b in proof + above)), folded, folded == root))
    return found


def same(spark, rows):
    key = lambda r: (r[0] is not None, *map(str, r))
    found = sorted(map(tuple, manifest(spark.createDataFrame(rows, SCHEMA), "found").collect()), key=key)
    assert found == sorted(expected(rows), key=key)
    return found


def test_many_small_sources_and_odd_rows(spark):
    rows = [(i, f"s{i % 11}é", "en", i, f"text {i}\n", f"text {i}\n" if i % 2 else f"text {i}") for i in range(100)]
    rows += [(200, None, None, None, None, None), (201, "", "en", 0, "", None), (202, "Z", "x", 1, "long text " * 50_000, "long text " * 50_000)]
    rows += [(7, "Z", "x", 1, "repeated id", "repeated id"), (7, "Z", "x", 1, "repeated id", "repeated id"), (None, "Z", "x", 1, "no id", "no id")]
    found = same(spark, rows)
    assert sum(r[-1] for r in found) == 50 + 5


def test_a_source_of_several_superblocks(spark):
    rows = [(i * 3, "hot" if i % 50 else "cold", "en", 1, str(i), str(i if i % 7 else -i - 1)) for i in range(20_500)]
    found = same(spark, rows)
    assert sum(not r[-1] for r in found) == len(range(0, 20_500, 7))


def test_smallest_tables(spark):
    for n in (1, 2, 3, 4):
        same(spark, [(i, "one", "en", 1, "a", "a") for i in range(n)])
        same(spark, [(i, str(i), "en", 1, "a", "b") for i in range(n)])
    assert manifest(spark.createDataFrame([], SCHEMA).withColumn("tree", F.lit(1))).count() == 0
