"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three long. A context gives a
seen next byte its share of the counts and keeps one count per distinct next byte
for the escape to the next shorter context; below the empty context all 256 bytes
are equally likely. The language that encodes the text in the fewest bits wins.

Statistics are frozen after fitting, so a byte's cost depends on the few bytes
before it only, and equal runs of bytes are looked up once. A tree holds what its
language has shown and nothing else, so its size follows the bounded sample
and not the number of languages or scripts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm import text_arrays

ORDER = 3
RUN_BYTES = 1 << 18  # text looked up at once
SAMPLE_DOCUMENTS = 2_000  # expected number of labelled documents per language that the trees are fitted on
UNKNOWN = "und"
FOREIGN = 3  # a text that takes so many times the usual code length of its language is in another one
SPARE = 150  # nats that any text may take besides, so that one number or address doesn't decide about a short text


def _packed(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte together with the ``ORDER`` bytes before it, which are 0 before a text's start."""
    packed = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        packed[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    for place in range(ORDER):
        at = offsets[:-1] + place
        packed[at[at < offsets[1:]]] &= np.uint32((1 << 8 * (place + 1)) - 1)
    return packed


def _suffixes(grams: np.ndarray, order: int) -> np.ndarray:
    """The last byte of each gram and the ``order`` bytes before it."""
    return grams & np.uint32((1 << 8 * (order + 1)) - 1)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language of each byte with the ``ORDER`` bytes before it."""
    for batch in batches:
        for row, data, offsets in text_arrays.runs(batch.column(1), RUN_BYTES):
            langs = np.array(batch.column(0)[row : row + len(offsets) - 1].to_pylist(), object)
            packed, lengths = _packed(data, offsets), np.diff(offsets)
            for lang in set(langs):
                grams, counts = np.unique(packed[np.repeat(langs == lang, lengths)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` and whether they are there."""
    at = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class ContextTree:
    """What one language has shown after each context: the cost in nats of every seen byte, and of an escape."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.seen, self.costs, self.contexts, self.escapes = [], [], [], []
        unseen = np.full(len(grams), 1 / 256)
        for order in range(ORDER + 1):
            keys, place = np.unique(_suffixes(grams, order), return_inverse=True)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            n = np.bincount(place, counts)
            sums, kinds = np.bincount(parent, n), np.bincount(parent)
            self.seen.append(keys)
            self.costs.append(np.log((sums + kinds)[parent] / n))
            self.contexts.append(contexts)
            self.escapes.append(np.log((sums + kinds) / kinds))
            # The same chances for each learned byte, had it not been counted itself.
            others, rest, distinct = n[place] - 1, sums[parent][place] - 1, kinds[parent][place]
            distinct = distinct - (others == 0)
            chance = np.where(others > 0, others, distinct * unseen) / np.maximum(rest + distinct, 1)
            unseen = np.where(rest > 0, chance, unseen)
        self.usual = -np.average(np.log(unseen), weights=counts)  # nats per byte

    def nats(self, grams: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each gram: from the longest context that has shown it, and one escape per longer one."""
        found, left = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            keys = _suffixes(grams[left], order)
            at, there = _find(self.seen[order], keys)
            found[left[there]] += self.costs[order][at[there]]
            left = left[~there]
            at, there = _find(self.contexts[order], keys[~there] >> np.uint32(8))
            found[left[there]] += self.escapes[order][at[there]]
        found[left] += np.log(256)
        return found


@dataclass
class ContextTrees:
    """One tree per language."""

    languages: list[str]
    trees: list[ContextTree]

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text of a run under each language, in nats. A long text is looked up piece by piece."""
        packed, out = _packed(data, offsets), np.zeros((len(offsets) - 1, len(self.trees)))
        for start in range(0, len(data), RUN_BYTES):
            end = min(start + RUN_BYTES, len(data))
            texts = np.flatnonzero((offsets[:-1] < end) & (offsets[1:] > start) & (offsets[:-1] < offsets[1:]))
            grams, place = np.unique(packed[start:end], return_inverse=True)
            for i, tree in enumerate(self.trees):
                out[texts, i] += np.add.reduceat(tree.nats(grams)[place], np.maximum(offsets[texts] - start, 0))
        return out


def fit(labelled: DataFrame) -> ContextTrees | None:
    """Fit context trees on rows ``(doc_id, text, lang)``; None if no row has both a text and a language.

    At most about ``SAMPLE_DOCUMENTS`` whole documents per language are read,
    chosen by a hash of ``doc_id``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    rows = (sample.select("lang", F.col("text").cast("string")).mapInArrow(_grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).select("lang", "grams.gram", "grams.n").toArrow())
    counts = {lang: (np.array(g, np.uint32), np.array(n, np.int64)) for lang, g, n in zip(*(rows[c].to_pylist() for c in ("lang", "gram", "n")))}
    return ContextTrees(sorted(counts), [ContextTree(*counts[lang]) for lang in sorted(counts)]) if counts else None


def _predict(batches: Iterator[pa.RecordBatch], trees: ContextTrees, kept: Sequence[str]) -> Iterator[pa.RecordBatch]:
    usual = np.array([t.usual for t in trees.trees])
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_arrays.runs(texts, RUN_BYTES):
            n = len(offsets) - 1
            lengths, known = trees.lengths(data, offsets), letters[row : row + n]
            best = lengths.argmin(1)
            scores = 1 / np.exp(lengths.min(1, keepdims=True) - lengths).sum(1)
            learned = known & (lengths.min(1) <= FOREIGN * usual[best] * np.diff(offsets) + SPARE)
            langs = [trees.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            document = pa.StructArray.from_arrays([batch.column(c)[row : row + n] for c in kept], list(kept))
            yield pa.RecordBatch.from_arrays([document, pa.array(langs), pa.array(scores * known), pa.array(learned)],
                                             ["document", "lang_pred", "score", "learned"])


def identify(documents: DataFrame, trees: ContextTrees | None, kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole ``text``: columns ``document`` (the ``kept`` ones), ``lang_pred``, ``score`` and ``learned``.

    ``score`` is the probability of the language given the text, all languages
    being equally likely beforehand. It compares the learned languages only;
    ``learned`` tells whether the text is in one of them at all, by its code length
    beside that of learned texts. Texts that are null or have no letter, and
    all texts without fitted trees, get ``und``, 0 and false.
    """
    if trees is None:
        return documents.select(F.struct(*kept).alias("document"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("learned"))
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    sent = documents.select(*dict.fromkeys([*kept, "text"]))
    schema = (T.StructType().add("document", sent.select(*kept).schema).add("lang_pred", "string").add("score", "double").add("learned", "boolean"))
    return sent.mapInArrow(lambda b: _predict(b, shared.value, kept), schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from those that aren't held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(documents, fit(documents.where(~held_out())))
    return found.select("document.doc_id", held_out("document.doc_id").alias("held_out"), "lang_pred", "score")
