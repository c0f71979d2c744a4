"""Benchmark passages, exact and edited, in made-up documents."""

from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.decontamination import benchmark_passages, edit_distance

ITEM = "Which river flows through the old town, and who built the stone bridge that crosses it?"


def smallest_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != c)))
        row = new
    return min(row)


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_distance_equals_the_full_table(pattern, text):
    assert edit_distance(pattern, text, len(pattern)) == smallest_distance(pattern, text)


def test_passages_and_odd_rows(spark):
    edited = ITEM.replace("river", "rivr").replace("stone", "stony")
    documents = [(1, f"Before. {ITEM.upper()} After."), (2, f"x {edited} y"), (3, "Which river flows through the old town? Nobody asked."),
                 (4, None), (5, ""), (6, "filler " * 100_000 + ITEM), (1, ITEM)]
    benchmark = [(10, ITEM), (10, ITEM), (11, "too short"), (12, None), (None, ITEM), (13, "")]
    documents = spark.createDataFrame([(*d, "n") for d in documents], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = sorted(tuple(r) for r in benchmark_passages(documents, benchmark).collect())
    assert found == [(1, 10, 0), (1, 10, 0), (2, 10, 2), (6, 10, 0)]
    assert benchmark_passages(documents, benchmark.limit(0)).count() == 0
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = ["How far is the sun?", "What is 17 times 23?", "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f", "\u05de\u05d4\u05d9 \u05d1\u05d9\u05e8\u05ea \u05e6\u05e8\u05e4\u05ea?",
             "Name the art of war", "On the other hand", "Yes", "the the the the the the"]
    texts = [f"Quiz: {items[0].upper()} Nobody knew.", f"({items[1]})", f"\u8bf7\u56de\u7b54{items[2]}", items[3], "Rename the art of warfare. Name the art of warfare.",
             " ".join(items[5:]), "How far is the sunset? What is 17 times 231?", f"Rename the art of war, or {items[4]}!"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted(tuple(r) for r in benchmark_passages(documents, benchmark).collect())
    assert found == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (7, 4, 0)]
