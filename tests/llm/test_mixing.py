"""Source mixtures reach their weights and read every document."""

import math
from collections import Counter

import pytest

from panelcast.llm.mixing import mix


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "a b c d e f g h i j", "large" if i % 10 else "small" if i % 20 else None, 0.5) for i in range(4_000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, weight double")


def test_small_sources_are_repeated_up_to_the_limit(documents):
    rows = mix(documents, repetition=2.0).collect()
    times = Counter(r.document.doc_id for r in rows)
    assert len(times) == 4_000 and set(times.values()) == {1, 2}
    tokens = Counter()
    for r in rows:
        tokens[r.document.source] += r.tokens
    for source, weight in {(r.document.source, r.weight) for r in rows}:
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, abs=0.001)
    assert all(n == 1 for i, n in times.items() if i % 10)


def test_weights_meet_an_entropy(documents):
    weights = {r.document.source: r.weight for r in mix(documents, entropy=0.8).collect()}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.8, abs=1e-4)


def test_odd_rows(spark, documents):
    rows = [(None, None, None), (1, "", "s"), (1, "", "s"), (2, "w " * 200_000, "s")]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.document.doc_id for r in found} == {None, 1, 2}
    assert mix(documents.limit(0)).count() == 0


def test_white_space_adds_no_tokens(spark):
    texts = ["if x:\n        return  y\n\n\n", "a\tb", "one", " \n ", "", None]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.document.doc_id: r.tokens for r in found} == {0: 4, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
