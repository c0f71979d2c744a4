"""Sketches estimate what texts have in common. The texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm.sketches import KEPT, RUN, as_text, compare_versions, containment, likeness, with_next, with_ranges, with_sketch


def runs(text):
    return {text[i : i + RUN] for i in range(len(text) - RUN + 1)}


def sketched(spark, rows, columns):
    found = spark.createDataFrame(rows, "n int, " + ", ".join(f"{c} string" for c in columns))
    for c in columns:
        found = with_sketch(found, c, f"s_{c}")
    return found.orderBy("n")


def test_estimates_follow_the_texts(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    whole, part, half = " ".join(words), " ".join(words[5_000:7_000]), " ".join(words[:10_000] + [f"x{rng.randrange(10**6)}" for _ in range(10_000)])
    (inside, alike), (_, half_alike) = sketched(spark, [(1, part, whole), (2, half, whole)], "ab").select(containment("s_a", "s_b"), likeness("s_a", "s_b")).collect()
    assert inside == 1 and alike == pytest.approx(0.1, abs=0.03) and half_alike == pytest.approx(1 / 3, abs=0.05)


def test_short_and_unspaced_texts_keep_to_the_stated_error(spark):
    rng, rows, expected = random.Random(5), [], []
    for n in range(200):
        if n % 2:
            whole = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(900))
            part, other = whole[300 : 339 + n], whole[:300]
        else:
            words = [f"w{rng.randrange(10**4)}" for _ in range(400)]
            part, other, whole = " ".join(words[100 : 110 + n // 4]), " ".join(words[:60]), " ".join(words)
        cut = len(part) // 3
        edited = part[: len(part) - cut] + other[:cut]
        rows.append((n, part, edited, whole))
        both, union = len(runs(part) & runs(edited)), len(runs(part) | runs(edited))
        expected.append((both / union, union / 4))
    found = sketched(spark, rows, ["part", "edited", "whole"]).select(containment("s_part", "s_whole"), likeness("s_part", "s_edited")).collect()
    errors = [(alike - s) / (s * (1 - s) / n) ** 0.5 for (_, alike), (s, n) in zip(found, expected)]
    assert all(inside == 1 for inside, _ in found)
    assert max(map(abs, errors)) < 4.5 and sum(e * e for e in errors) / len(errors) < 1.4 and abs(sum(errors)) / len(errors) < 0.3


def test_sketches_merge(spark):
    one, two = "".join(f"a{i} " for i in range(900)), "".join(f"b{i} " for i in range(900))
    merged, joined = sketched(spark, [(1, one, two, one + two)], "abc").select(F.array_union("s_a", "s_b"), "s_c").first()
    assert set(merged) <= set(joined) and len(joined) - len(merged) < RUN  # only the runs across the seam are new


def test_every_run_is_hashed_once_whatever_the_script(spark):
    rng = random.Random(7)
    scripts = {"ascii": "abc \n\0", "accents": "abcdefgh \u00e9", "unspaced": "\u4e00\u4e8c\u4e09", "symbols": "ab\U0001f600\U0001f680", "blocks": "a"}
    texts = ["".join(rng.choice(letters) for _ in range(n)) for letters in scripts.values() for n in (11, 12, 13, 255, 256, 257, 267, 268, 269, 2_000)]
    texts.append("plain " * 100 + "\u00e9\U0001f600" + "plain again " * 100)
    # a character of two UTF-16 units starts a second run, with a question mark in its place
    halves = lambda t: {"?" + t[i + 1 : i + RUN] for i in range(len(t) - RUN + 1) if t[i] > "\uffff"}
    listed = spark.createDataFrame([(i, r) for i, t in enumerate(texts) for r in runs(t) | halves(t)], "i int, run string")
    expected = {i: set() for i in range(len(texts))}
    for i, h in listed.select("i", F.hash("run")).where(F.hash("run") < int((KEPT - 0.5) * 2**32)).collect():
        expected[i].add(h)
    found = with_sketch(spark.createDataFrame([*enumerate(texts)], "i int, t string"), "t", "sketch").collect()
    assert all(r.sketch == sorted(expected[r.i]) for r in found if expected[r.i])
    assert all(len(r.sketch) == 1 for r in found if not expected[r.i])


def test_sketches_are_sorted_as_plain_numbers(spark):
    plan = with_sketch(spark.createDataFrame([("a text",)], "t string"), "t", "sketch")._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "array_sort(" not in plan  # array_sort calls a comparing function for each pair


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "two", "one two three four five", "long text " * 100_000]
    rows = with_sketch(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), "t", "sketch")
    found = [r[0] for r in rows.orderBy("i").select(as_text("sketch")).collect()]
    assert found[:2] == ["", ""] and all(found[2:]) and found[3] == found[4] != found[5]
    assert rows.select(likeness("sketch", "sketch")).distinct().first()[0] == 1
    assert with_sketch(rows.limit(0), "t", "other").count() == 0


def test_each_document_meets_the_next(spark):
    ids = [*range(1_000), 10**15]
    documents = spark.createDataFrame([(i, f"text {i}" if i else None, "x") for i in ids], "doc_id long, text string, next string")
    sizes = [r["count"] for r in with_ranges(documents, 8).groupBy("range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 250  # the far-off id leaves the ranges even
    texts = {i: f"text {i}" if i else "" for i in ids}
    assert {r.doc_id: (r.text, r.next) for r in with_next(documents).collect()} == {i: (texts[i], texts[ids[k - 1]]) for k, i in enumerate(ids)}
    single = with_next(documents.where("doc_id = 5")).withColumn("edited", F.col("text"))
    assert compare_versions(single).select("near_edited", "near_next").first() == (1, 1)
    assert with_next(documents.limit(0)).count() == 0
