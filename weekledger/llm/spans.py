"""Hashing of words and byte spans for whole blocks of texts at once.

Python tasks receive texts in Arrow batches. Working text by text and word by
word costs a few hundred nanoseconds a word; the helpers here lay texts end to
end in one byte array and hash every word, or any span, with a handful of
numpy operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
CACHE_BYTES = 1 << 17  # texts whose arrays stay in a core's cache
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOL = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.ones(256, bool)
_LETTER[[*range(0x30, 0x3A), 0x40, *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_TRIM = getattr(ctypes.pythonapi, "malloc_trim", None)  # only some C libraries have it
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 2)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class SpanHash:
    """64-bit hashes of arbitrary spans of one byte array, constant time each."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOL[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(total + (end - start).astype(np.uint64))


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for count[0] values, then for start[1]."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``limit`` bytes; a
    longer text forms a range of its own and is never cut."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Words:
    """The lower-cased words of a block of texts: separated by white space, or
    with ``letters`` the runs of letters, digits and @. With ``cased`` words
    keep their capitals.

    ``hashes``, ``start`` and ``end`` hold one entry per word; ``first[i]`` to
    ``first[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: list[bytes], letters: bool = False, cased: bool = False):
        joined = b"\n".join(texts)
        self.data = np.frombuffer(joined if cased else joined.lower(), np.uint8)
        gap = np.ones(len(self.data) + 2, bool)
        gap[1:-1] = (_LETTER if letters else _SPACE)[self.data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.spans = SpanHash(self.data)
        self.hashes = self.spans(self.start, self.end)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.start, offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words, and the first shingle of
        each text (one more entry than texts). A shorter text gives its whole
        word sequence as one shingle, a text without words none."""
        counts = np.diff(self.first)
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(sizes)])
        text = np.repeat(np.arange(len(counts)), sizes)
        at = self.first[:-1][text] + np.arange(first[-1]) - first[:-1][text]
        length = np.minimum(counts[text], width)
        total = length.astype(np.uint64)
        for i in range(width):
            inside = length > i
            word = self.hashes[np.where(inside, at + i, 0)] if len(at) else total
            total = np.where(inside, mix(total * np.uint64(_BASE) + word), total)
        return total, first


def encoded(column) -> list[bytes]:
    """An Arrow string or binary column as byte strings; null gives b""."""
    return [v.encode("utf-8", "surrogatepass") if isinstance(v, str) else v or b"" for v in column.to_pylist()]


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps a task's Python process
    for later tasks, and what it holds on to is missing there."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def sliced(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4 * BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches in slices of about ``limit`` text bytes, each with its
    texts, so that memory doesn't grow with the rows of a batch. After the last
    one free memory is released."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + limit, "right")))
            part = batch.slice(low, high - low)
            yield part, encoded(part.column(column))
            low = high
    release_memory()
