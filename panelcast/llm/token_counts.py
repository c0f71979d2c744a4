"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A text falls into pieces that are encoded on their own. Within a piece, dynamic
programming over its prefixes finds each prefix's last token: the one vocabulary
entry that ends there and stands beside the last token of the rest. Its count is
one more than that of the rest. Pieces recur, so their tables are kept per task.

A text's table holds, for each code point, how much the count changes there, as
one signed byte. Its running sum answers how many tokens any prefix has and how
much text a token budget buys, without encoding again.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PIECES = 1_000_000  # tables kept per task, about 200 MB; they are rebuilt when dropped
_BYTE = (-1, b"", b"")  # a token that no merge makes
_ENDINGS = "s|t|re|ve|m|ll|d"
_RUN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
PIECE = regex.compile(rf"'(?:{_ENDINGS})| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
# As PIECE, but white space of two or more characters comes with the run after it, which decides how it is cut.
_UNIT = regex.compile(rf"'(?:{_ENDINGS})| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?:(?<=\s[^\S ])'(?:{_ENDINGS})|(?<=\s\s)(?:{_RUN}))?")

_BLANK = regex.compile(r"\s*")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter(dict):
    """Token-count steps by unit of text, filled as units appear."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as f:
            stored = json.load(f)
        read = _byte_characters()
        to_bytes = lambda token: bytes(read[c] for c in token)
        special = {t["content"] for t in stored["added_tokens"]}
        self.tokens = {to_bytes(t) for t in stored["model"]["vocab"] if t not in special}
        self.endings = {t[i:] for t in self.tokens for i in range(len(t))}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.adjacent = functools.lru_cache(1 << 18)(self.adjacent)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives just these two tokens.

        Merges are undone from the last one. The tokens stand side by side if at no
        stage the two parts at the border would have merged before.
        """
        before = len(self.ranks)
        while self.ranks.get((left, right), before) >= before:
            (a, _, tail), (b, head, _) = self.merged.get(left, _BYTE), self.merged.get(right, _BYTE)
            if a == b == -1:
                return True
            if a > b:
                before, left = a, tail
            else:  # of equal merges the left one comes first
                before, right = b + 1, head
        return False

    def totals(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, by code point."""
        data = piece.encode()
        last, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            start, token = end - 1, data[end - 1 : end]
            while not (token in self.tokens and (not start or self.adjacent(last[start], token))):
                start -= 1
                token = data[start:end]
                if start < 0 or token not in self.endings:
                    raise ValueError(f"no token of the vocabulary ends at byte {end} of {piece[:50]!r}")
            last.append(token)
            counts.append(counts[start] + 1)
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def _text_totals(self, unit: str) -> list[int]:
        """Token counts of the prefixes of a unit, each cut as a text that ends there."""
        blank = _BLANK.match(unit).end()
        if blank > 1 and blank < len(unit):
            totals = []
            for piece in PIECE.findall(unit):
                before = totals[-1] if totals else 0
                totals += [before + t for t in self.totals(piece)]
            return self.totals(unit[:blank]) + totals[blank:]
        if unit[0] == "'" and unit[1:].isalpha():
            return [sum(self.totals(p)[-1] for p in PIECE.findall(unit[:i])) for i in range(1, len(unit) + 1)]
        return self.totals(unit)

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        totals = self._text_totals(unit)
        steps = bytes([(b - a) & 255 for a, b in zip([0, *totals], totals)])
        if len(unit) < 64:
            self[unit] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """The change of the token count at each code point of ``text``."""
        parts, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            units = _UNIT.findall(text[at : found.start()])
            last = units[-1] if units else ""
            inside = b"".join(map(self.__getitem__, _UNIT.findall(last + found[0][:-1])))[len(last) :]
            parts += [*map(self.__getitem__, units), inside, bytes([(1 - sum(inside)) & 255])]
            at = found.end()
        parts += map(self.__getitem__, _UNIT.findall(text[at:] if at else text))
        return b"".join(parts)


@functools.lru_cache(1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _count(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            steps = [counter.steps(t or "") for t in rows.column(1).to_pylist()]
            changes = [np.frombuffer(s, np.int8) for s in steps]
            totals = [int(c.sum(dtype=np.int64)) for c in changes]
            fits = [len(c) if n <= limit else int(np.flatnonzero(np.cumsum(c, dtype=np.int64) <= limit)[-1:].sum() + (limit > 0))
                    for c, n in zip(changes, totals)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(totals), pa.array(fits), pa.array(steps, pa.binary())],
                                             ["doc_id", "n_tokens", "chars_in_limit", "token_steps"])


def token_counts(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Token tables of all texts under the byte-level BPE vocabulary in ``vocabulary_path``.

    Reads ``doc_id`` and ``text`` and returns, per row, ``doc_id``, ``n_tokens``,
    ``chars_in_limit`` (code points in the longest prefix of at most ``limit``
    tokens) and ``token_steps`` (see ``tokens_at``). A null text counts as empty
    and has no tokens. Every executor must find the vocabulary under the path.
    """
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda b: _count(b, vocabulary_path, limit),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, chars_in_limit long, token_steps binary")


def tokens_at(token_steps: bytes, position: int) -> int:
    """Exact token count of the first ``position`` code points of a text."""
    return int(np.frombuffer(token_steps, np.int8)[:position].sum(dtype=np.int64))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, tokens and whether 1,024 tokens are exceeded, for all ``documents``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("text", F.coalesce("text", F.lit("")))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sized = documents.select(F.struct("doc_id", F.octet_length("text").cast("long").alias("n_bytes")).alias("doc_id"), "text")
    return token_counts(sized, path).select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "chars_in_limit")
