"""Splitting UTF-8 text into words and hashing them, many words per numpy call.

A word is a run of bytes other than the space and the control characters tab
to carriage return.  Its hash is a polynomial over random byte values modulo
2**64, taken from prefix sums, so the cost per byte does not depend on how
long the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _VALUES[_LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, needed: int) -> np.ndarray:
    """Powers of ``base`` in steps of doubling size, so tables are reused."""
    return _powers(base, 1 << max(16, int(needed).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(data: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in ``data`` (uint8).  ``gaps`` marks
    the byte values that separate words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gaps[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One uint64 per word of ``text``, in order; ``lower`` folds A-Z only."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends, lower)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the given byte ranges of ``data``."""
    sums = byte_sums(data, lower)
    return sum_hashes(sums, starts, ends)


def byte_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Prefix sums from which the hash of any byte range of ``data`` follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def sum_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from ``byte_sums``."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One uint64 for each run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:count].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k:k + count]
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, ascending.  A shorter, non-empty
    text is one shingle of all its words; an empty one has none."""
    if len(words) == 0:
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given ranges of word hashes, of any lengths."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words))[:len(words)], out=sums[1:])
    return sum_hashes(sums, starts, ends)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z."""
    return _LOWER[data]


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in blocks of about ``size`` bytes of ``text``, so that numpy calls are
    shared by many short texts: the rows, the bytes of their texts with a line
    feed after each, and where each text ends.  Null texts are empty; a longer
    text is a block of its own."""
    for batch in batches:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(text) + 1 for text in texts])
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            data = np.frombuffer(b"\n".join(texts[first:last]) + b"\n", dtype=np.uint8)
            yield batch.slice(first, last - first), data, ends[first:last] - before - 1
            first = last
