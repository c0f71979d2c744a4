"""Near duplicates against a comparison of all pairs, on made-up texts."""

import random
import re

from panelcast.llm.near_duplicates import near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets, component = {}, {}
    for i, text in rows:
        sets[i], component[i] = shingles(text, width), i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def varied_texts(seed):
    """Texts of a few families: copies with edits, chains of edits, and texts that share one long passage."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(4):
        base = words(120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(words(1))
            texts.append(copy)
            base = copy if rng.random() < 0.5 else base
    passage = words(70)
    for _ in range(25):
        own = words(rng.randrange(5, 60))
        texts += [passage + own, passage + own[:-1] + ["end"]]
    rng.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_same_groups_as_all_pairs(spark):
    for width, percent in ((3, 85), (5, 80)):
        rows = varied_texts(percent)
        found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()}
        assert found == expected(rows, width, percent)


def test_odd_rows(spark):
    rows = [(5, "One two three"), (3, "one  two\tthree"), (8, None), (9, ""), (10, " \n"), (None, "one two three"), (7, "x"), (7, "x"), (11, "long text " * 40_000)]
    documents = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, component_id string, id int")
    found = sorted(near_duplicates(documents).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found] == [
        (3, 1, 3, True), (5, 1, 3, False), (7, 1, 7, True), (7, 1, 7, True), (8, 0, 8, True), (9, 0, 9, True), (10, 0, 10, True), (11, 2, 11, True), (None, 1, None, True)]
    assert near_duplicates(documents.limit(0)).count() == 0
