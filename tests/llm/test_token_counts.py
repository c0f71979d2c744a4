"""Token counts equal those of the vocabulary's own library, at every prefix."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.token_counts import PrefixCounter, token_counts, tokens_at

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR must name the folder with byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(PATH)


PIECES = st.sampled_from(["the", " house", "  ", "\n", "'s", "'ll", "<|endoftext|>", "é", "日本", "🙂", "123", "!?", "\t x", "zqxj", "\x1c", "\x1f", "\x85", "\u2028", "日本語の文章"])


@settings(max_examples=150, deadline=None)
@given(st.lists(PIECES, max_size=8).map("".join) | st.text(st.characters(exclude_categories=["Cs"]), max_size=20))
def test_every_prefix(encode, counter, text):
    steps = counter.steps(text)
    assert [tokens_at(steps, i) for i in range(len(text) + 1)] == [encode(text[:i]) for i in range(len(text) + 1)]


def test_odd_rows(spark, encode):
    long = "some words and 12 numbers, again " * 20_000
    documents = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, long, 0), (3, "a b", 0), (None, "x", 0)], "doc_id long, text string, n_tokens int")
    found = sorted(token_counts(documents, PATH, limit=100).collect(), key=lambda r: r.n_tokens)
    assert [r.n_tokens for r in found] == [0, 0, 1, 2, encode(long)]
    cut = found[-1].chars_in_limit
    assert encode(long[:cut]) <= 100 < encode(long[: cut + 1])
    assert token_counts(documents.limit(0), PATH).count() == 0
