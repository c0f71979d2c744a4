"""Whole texts of an Arrow column as NumPy arrays of bytes and word hashes.

The operators that read every character work inside ``mapInArrow`` on runs of
rows whose texts add up to about two megabytes. Temporary arrays then stay
small however many rows Spark puts into one batch; a longer text is a run of
its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One random 64-bit value per byte, the same for A-Z and a-z, zero for white space.
_BYTE_VALUES = np.random.default_rng(20_240_117).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[_SPACE] = 0
_powers: dict[int, np.ndarray] = {}


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, UTF-8 bytes, offsets)`` for consecutive runs of rows; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run, A-Z lower-cased, and each text's first position among them.

    A word is a longest run of bytes other than space and U+0009 to U+000D.
    """
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(_BYTE_VALUES[data] * _power(_MULTIPLIER, len(data)), at)
    hashes = mix(sums * _power(pow(_MULTIPLIER, -1, 1 << 64), len(data))[at])
    return hashes, np.searchsorted(at, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct ``width``-word shingle hashes.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    words, first = word_hashes(data, offsets)
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = (rolled ^ words[i : i + n]) * np.uint64(_MULTIPLIER)
        rolled ^= rolled >> np.uint64(32)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        else:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mix(np.array([short ^ w]))[0]
            yield np.array([short] if b > a else [], np.uint64)
