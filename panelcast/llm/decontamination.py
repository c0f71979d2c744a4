"""Benchmark passages in documents, found by pigeonhole edit matching.

A test item may differ from a document's passage by a number of edits in
proportion to its length. Cut into one more piece than that, at least one piece
must occur unchanged. An automaton finds all pieces of all items in one pass over
a document, and Myers' bit-parallel edit distance checks the text around the hits.

Short items are searched as they are and must begin and end where words do. Only
those that say too little to tell a passage, such as "on the other hand", are left out.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_RATE = 0.05  # edits allowed per character of an item
EDITED_CHARS = 40  # shorter items must occur unchanged
MIN_WORDS, MIN_TELLING = 4, 2  # different words that a short item needs, and how many of them must be more than grammar
BLOCK_CHARS = 4_000_000  # item text sent to the executors at once; larger benchmarks are searched block by block
LANGUAGES = "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish".split()
_BREAKS = re.compile(r"[\W_]+")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")  # scripts without spaces between words


def normalized(text: str) -> str:
    """Lower-case words with one space between them."""
    return _BREAKS.sub(" ", text.lower()).strip()


@functools.cache
def _grammar() -> list[frozenset[str]]:
    """The stop words of each language that Spark has a list for, normalised."""
    return [frozenset(w for line in StopWordsRemover.loadDefaultStopWords(language) for w in normalized(line).split()) for language in LANGUAGES]


def tells_a_passage(text: str) -> bool:
    """Whether a short normalised text says enough to occur only where it was copied.

    It needs ``MIN_WORDS`` different words, ``MIN_TELLING`` of them outside the stop
    words of any one language. From Hebrew on, scripts leave out vowels or spaces or
    join grammar to words, so two different letters of a word count as one such word.
    """
    words = set(text.split())
    dense = {w for w in words if w[0] >= "\u0590"}
    extra = sum(len(set(w)) for w in dense) / 2
    telling = min(len(words - dense - stops) for stops in _grammar())
    return len(words - dense) + extra >= MIN_WORDS and telling + extra >= MIN_TELLING


def _at_word_ends(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return all(at in (0, len(text)) or " " in text[at - 1 : at + 1] or _UNSPACED.search(text, at - 1, at + 1) for at in (start, end))


def edit_distance(pattern: str, text: str, most: int) -> int | None:
    """Smallest edit distance of ``pattern`` to any passage of ``text``, None above ``most``.

    One bit per pattern character tells whether the distance grows or falls there;
    each character of ``text`` updates all of them at once.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    grows, falls, now = full, 0, len(pattern)
    best = now
    for c in text:
        equal = masks.get(c, 0)
        down = equal | falls
        across = (((equal & grows) + grows) ^ grows) | equal
        more, less = falls | (~(across | grows) & full), grows & across
        now += bool(more & top) - bool(less & top)
        more, less = (more << 1) & full, (less << 1) & full
        grows, falls = less | (~(down | more) & full), more & down
        best = min(best, now)
    return best if best <= most else None


class Items:
    """The normalised items of one block and the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        self.texts = [(item, text, int(len(text) * ERROR_RATE) if len(text) >= EDITED_CHARS else 0) for item, text in items]
        pieces = defaultdict(list)
        for i, (_, text, edits) in enumerate(self.texts):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(item, distance)`` for each item that ``text`` holds within its edits."""
        starts = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for i, offset in places:
                starts[i].add(end + 1 - offset)
        for i, found in starts.items():
            item, pattern, edits = self.texts[i]
            if not edits:
                if any(_at_word_ends(text, start, start + len(pattern)) for start in found):
                    yield item, 0
                continue
            if pattern in text:
                yield item, 0
                continue
            spans: list[list[int]] = []
            for start in sorted(found):  # hits with overlapping surroundings are checked in one go
                low, high = max(0, start - edits), start + len(pattern) + edits
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            distances = [d for low, high in spans if (d := edit_distance(pattern, text[low:high], edits)) is not None]
            if distances:
                yield item, min(distances)


@functools.lru_cache(1)
def _items(stored: tuple[tuple[int, str], ...]) -> Items | None:
    return Items(list(stored)) if stored else None


def _search(batches: Iterator[pa.RecordBatch], stored) -> Iterator[pa.RecordBatch]:
    items = _items(stored.value)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            found = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in rows.columns)) if text
                     for hit in items.find(normalized(text))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["doc_id", "item_id", "distance"])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List which ``benchmark (item_id, text)`` items occur in which ``documents (doc_id, text)``.

    Returns ``doc_id``, ``item_id`` and ``distance``, the fewest edits between the
    normalised item and a passage of the document. Case, punctuation and white
    space don't count. Null texts hold nothing, and items that are null or shorter
    than ``MIN_CHARS`` aren't searched. Repeated rows give repeated results.
    """
    spark = documents.sparkSession
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        stored = tuple(sorted((r.item_id, t) for r in rows if len(t := normalized(r.text)) >= EDITED_CHARS or tells_a_passage(t)))
        if stored:
            shared = spark.sparkContext.broadcast(stored)
            found.append(texts.mapInArrow(lambda b, s=shared: _search(b, s), "doc_id long, item_id long, distance long"))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, distance long")
    return functools.reduce(DataFrame.unionByName, found)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``."""
    return benchmark_passages(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
