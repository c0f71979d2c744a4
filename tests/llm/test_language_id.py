"""Languages are recognised in documents that weren't learned from."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.language_id import RUN_BYTES, document_languages, fit, identify


def test_held_out_documents(spark, sf0001):
    known = spark.read.parquet(f"{sf0001}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang")
    found = document_languages(spark, sf0001).where("held_out").join(known, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 30 and right >= 0.97


def test_odd_rows(spark):
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gingen nach Hause"
    learned = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    trees = fit(learned)
    assert trees.languages == ["de", "en"]
    rows = [(1, "the house and the cat"), (2, "die Katze und der Hund"), (3, None), (4, ""), (5, "12 + 3!"), (6, "the dog " * 100_000), (6, "the dog"), (None, "der Hund")]
    texts = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, score double")
    found = [(r.document.doc_id, r.lang_pred) for r in identify(texts, trees).collect()]
    assert sorted(found, key=str) == sorted([(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (None, "de")], key=str)
    assert identify(texts.limit(0), trees).count() == 0
    assert fit(learned.limit(0)) is None
    assert {r.lang_pred for r in identify(texts, None).collect()} == {"und"}


def plain_length(learned, text):
    """Code length of ``text`` after ``learned`` texts: counts of all contexts in dictionaries, byte by byte."""
    shown = defaultdict(Counter)
    for t in learned:
        data = bytes(3) + t.encode()
        for i in range(3, len(data)):
            for order in range(4):
                shown[data[i - order : i]][data[i]] += 1
    total, data = 0.0, bytes(3) + text.encode()
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = shown.get(data[i - order : i], Counter())
            everything = seen.total() + len(seen)
            if seen[data[i]]:
                total += math.log(everything / seen[data[i]])
                break
            total += math.log(everything / len(seen)) if seen else 0
        else:
            total += math.log(256)
    return total


def test_code_lengths_equal_plain_counting(spark):
    rng = random.Random(6)
    texts = {lang: ["".join(rng.choices(letters, k=300)) for _ in range(5)] for lang, letters in (("a", "abcde é"), ("b", "abxyz 数据"))}
    trees = fit(spark.createDataFrame([(i, t, lang) for lang in texts for i, t in enumerate(texts[lang])], "doc_id long, text string, lang string"))
    new = ["abc", "", "éab xyz", "數 Q!", "abcde xyz 数据" * 40_000]
    data = [t.encode() for t in new]
    assert len(data[-1]) > 2 * RUN_BYTES
    found = trees.lengths(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for row, text in zip(found, new):
        assert row.tolist() == pytest.approx([plain_length(texts[lang], text) for lang in "ab"], rel=1e-9)


def test_many_languages_keep_all_they_have_shown(spark):
    rng = random.Random(7)
    alphabets = {f"l{i:02}": [chr(0x4E00 + 40 * i + j) for j in range(40)] for i in range(60)}
    text = lambda lang, n: "".join(rng.choices(alphabets[lang], k=n))
    trees = fit(spark.createDataFrame([(i, text(lang, 2_000), lang) for i, lang in enumerate(alphabets)], "doc_id long, text string, lang string"))
    assert trees.languages == list(alphabets) and sum(len(t.seen[3]) for t in trees.trees) > 12_000
    new = spark.createDataFrame([(lang, text(lang, 20)) for lang in alphabets], "doc_id string, text string")
    assert all(r.document.doc_id == r.lang_pred and r.learned for r in identify(new, trees).collect())
