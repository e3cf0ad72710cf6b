"""Find benchmark items inside documents.

A document window as long as an item is compared with that item. Windows that
could be similar enough are found from the shingles they share with any item;
their SimHash fingerprints are looked up in a multi-index of Hamming blocks,
which returns every item fingerprint within the radius, and each candidate is
verified by the exact weighted similarity of its shingles. Weights follow from
the whole item table. Documents are never shuffled; only the items, in passes
of bounded size, are sent to the tasks. One pass reads the documents once;
with several, each reads them once more for the weights it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.spans import BLOCK_BYTES, Words, blocks, mix, sliced
from weekledger.llm.storage import stored, without_ids

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ITEMS_PER_PASS = 5_000
# Bags of similarity 0.8 share at least 8/9 of their weight, which makes 9.7
# differing bits on average; about one such pair in 1,500 differs in over 19.
RADIUS = 19
WINDOWS_AT_ONCE = 4_096
BLOCK_BITS = (13, 13, 13, 13, 12)  # one block of five is within 19 // 5 = 3 bits
_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SimHash fingerprints of the rows of ``shingles``: the majority of each
    bit, where a shingle votes with the root of its weight.

    Bags that share a part p of their weight then correlate by p and differ in
    64 * arccos(p) / pi bits on average. A shingle's second occurrence in a row
    votes as a shingle of its own, as the similarity of bags counts it.
    """
    order = np.argsort(shingles, axis=1, kind="stable")
    shingles, votes = (np.take_along_axis(x, order, 1) for x in (shingles, np.sqrt(weights)))
    place = np.tile(np.arange(shingles.shape[1]), (len(shingles), 1))
    fresh = np.ones(shingles.shape, bool)
    fresh[:, 1:] = shingles[:, 1:] != shingles[:, :-1]
    if not fresh.all():
        repeat = place - np.maximum.accumulate(np.where(fresh, place, 0), axis=1)
        shingles = np.where(fresh, shingles, mix(shingles + repeat.astype(np.uint64)))
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    ones = np.einsum("ws,wsb->wb", votes, bits)
    return np.packbits(2 * ones > votes.sum(axis=1)[:, None], axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Multi-index over 64-bit fingerprints.

    Two fingerprints within ``RADIUS`` bits agree to within
    ``RADIUS // len(BLOCK_BITS)`` bits in at least one block. Every item is
    listed under all such neighbours of its blocks, so one lookup a block
    finds all items within the radius.
    """

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.tables = []
        for shift, width in self._blocks():
            flips = np.array([sum(1 << b for b in chosen) for k in range(RADIUS // len(BLOCK_BITS) + 1)
                              for chosen in combinations(range(width), k)])
            keys = (self._block(prints, shift, width)[:, None] ^ flips).ravel()
            order = np.argsort(keys, kind="stable")
            first = np.searchsorted(keys[order], np.arange((1 << width) + 1))
            self.tables.append((first, (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _blocks() -> Iterator[tuple[int, int]]:
        at = 0
        for width in BLOCK_BITS:
            yield at, width
            at += width

    @staticmethod
    def _block(prints: np.ndarray, shift: int, width: int) -> np.ndarray:
        return ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, item) index pairs within the radius, each once."""
        pairs = []
        for (shift, width), (first, items) in zip(self._blocks(), self.tables, strict=True):
            key = self._block(prints, shift, width)
            count = first[key + 1] - first[key]
            query = np.repeat(np.arange(len(prints)), count)
            skip = np.repeat(np.cumsum(count) - count, count)
            item = items[first[key][query] + np.arange(len(query)) - skip]
            close = np.bitwise_count(prints[query] ^ self.prints[item]) <= RADIUS
            pairs.append(query[close] * len(self.prints) + item[close])
        found = np.array(sorted(set(np.concatenate(pairs).tolist())), np.int64)
        return found // len(self.prints), found % len(self.prints)


@dataclass
class ItemGroup:
    """Items of ``size`` words: a row of shingles of ``width`` words for each,
    the least weight of a row, and the index of their fingerprints."""

    width: int
    size: int
    ids: list[int]
    shingles: np.ndarray
    lightest: float
    index: HammingIndex | None = None

    def __post_init__(self):
        self.known = np.unique(self.shingles)


def _among(known: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Which ``shingles`` are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles


class ItemIndex:
    """The items of one pass, by length in words, ready for matching.

    Until ``weigh`` has set the weights of shingles that more than one item
    holds, all weigh 1, and only ``met`` may be used.
    """

    def __init__(self, ids: list[int], texts: list[bytes], least: float):
        words = Words(texts)
        sizes = np.diff(words.first)
        shingles, first = words.shingles(SHINGLE_WORDS)
        self.keys, self.weights = np.zeros(0, np.uint64), np.zeros(0)
        self.known = {}
        self.groups = []
        for width in sorted({min(SHINGLE_WORDS, int(s)) for s in sizes if s}):
            own = np.flatnonzero(np.minimum(sizes, SHINGLE_WORDS) == width)
            self.known[width] = np.sort(np.concatenate([shingles[first[i]:first[i + 1]] for i in own]))
            for size in sorted(set(sizes[own].tolist())):
                same = own[sizes[own] == size]
                rows = shingles[first[same][:, None] + np.arange(size - width + 1)]
                self.groups.append(ItemGroup(width, size, [ids[i] for i in same], rows, least * rows.shape[1]))

    def weigh(self, keys: np.ndarray, weights: np.ndarray) -> None:
        """Set the weights of the shingles ``keys`` and index the items."""
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], weights[order]
        for group in self.groups:
            worth = self.weight(group.shingles)
            group.lightest = worth.sum(axis=1).min()
            group.index = HammingIndex(simhash(group.shingles, worth))

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(shingles.shape)
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        return np.where(self.keys[at] == shingles, self.weights[at], 1.0)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two shingle bags."""
        keys, which = np.unique(np.concatenate([a, b]), return_inverse=True)
        left, right = (np.bincount(w, minlength=len(keys)) for w in (which[:len(a)], which[len(a):]))
        weight = self.weight(keys)
        return float(weight @ np.minimum(left, right) / (weight @ np.maximum(left, right)))

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, similarity, first word, words) of the best window
        for every text and item that match."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, shingles, run, starts, size, group in self._windows(texts):
            windows = np.lib.stride_tricks.sliding_window_view(shingles, run)
            for start in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)):
                rows = windows[start]
                for query, item in zip(*group.index.near(simhash(rows, self.weight(rows))), strict=True):
                    similarity = self.similarity(rows[query], group.shingles[item])
                    found = (similarity, -int(start[query]), size)
                    if similarity >= SIMILARITY and found > best.get((text, group.ids[item]), (0,)):
                        best[text, group.ids[item]] = found
        for (text, item), (similarity, start, size) in best.items():
            yield text, item, similarity, -start, size

    def met(self, texts: list[bytes]) -> np.ndarray:
        """The shingles of all windows that are compared with items."""
        found = [shingles[start[0]:start[-1] + run] for _, shingles, run, start, _, _ in self._windows(texts)]
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))

    def _windows(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, int, np.ndarray, int, ItemGroup]]:
        """For every text and group of items of one length: the text's
        shingles, how many a window has, where windows start that share enough
        weight with the group's items, their words, and the group."""
        words = Words(texts)
        for width, known in self.known.items():
            shingles, first = words.shingles(width)
            hit = np.flatnonzero(_among(known, shingles))
            worth = np.zeros(len(shingles))
            worth[hit] = self.weight(shingles[hit])
            for text in np.unique(np.searchsorted(first, hit, "right") - 1).tolist():
                own, gain = shingles[first[text]:first[text + 1]], worth[first[text]:first[text + 1]]
                total = np.cumsum(np.append(0, gain))
                n_words = int(words.first[text + 1] - words.first[text])
                for group in self.groups:
                    if group.width != width:
                        continue
                    # A text shorter than the item is one window.
                    used = min(group.size, n_words)
                    run = used - width + 1
                    # Similar bags share this part of the item's weight; sums are rounded.
                    least = SIMILARITY * group.lightest - 1e-6
                    if (total[run:] - total[:-run]).max() < least:
                        continue
                    # The same with the shingles of this group's items alone.
                    held = np.cumsum(np.append(0, gain * _among(group.known, own)))
                    start = np.flatnonzero(held[run:] - held[:-run] >= least)
                    if len(start):
                        yield text, own, run, start, used, group


def _repeated_shingles(items: DataFrame) -> DataFrame:
    """(shingle, holders) of the shingles that more than one item holds."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in sliced(batches, 0):
            shingles, first = Words(texts).shingles(SHINGLE_WORDS)
            own = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(np.concatenate(own).view(np.int64))})

    counts = items.select("text").mapInArrow(split, "shingle long").groupBy("shingle").agg(F.count("*").alias("holders"))
    return stored(counts.filter("holders > 1"), "item_shingles")


def _weight(holders: np.ndarray) -> np.ndarray:
    """Shingles that many items share, such as a common instruction, say less
    about a leak than an item's own."""
    return 1 / (1 + np.log(holders))


def _weights(docs: DataFrame, index: ItemIndex, repeated: DataFrame, alone: bool) -> tuple[np.ndarray, np.ndarray]:
    """The shingles and weights of the ``repeated`` shingles that a comparison with the
    items of ``index`` can meet: their own and, unless these are ``alone``,
    those of other items in the windows of documents."""
    own = np.unique(np.concatenate([np.zeros(0, np.uint64), *index.known.values()]))
    wanted = docs.sparkSession.createDataFrame(pa.table({"shingle": own.view(np.int64)}))
    if not alone:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, texts in sliced(batches, 0, BLOCK_BYTES):
                yield pa.RecordBatch.from_pydict({"shingle": pa.array(shared.value.met(texts).view(np.int64))})

        wanted = wanted.unionByName(docs.select("text").mapInArrow(met, "shingle long"))
    found = repeated.join(wanted.distinct(), "shingle", "left_semi").select("shingle", "holders").toArrow()
    keys, holders = (found.column(c).to_numpy() for c in ("shingle", "holders"))
    return keys.view(np.uint64), _weight(holders)


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document and benchmark item with a window of the item's length
    whose weighted shingle similarity is at least ``SIMILARITY``. A document
    shorter than the item is compared as a whole.

    Returns doc_id, item_id, similarity, first_word (counted from 0) and
    n_words of the most similar window. Words are white-space separated and
    compared without regard to the case of A-Z. Null and empty texts and
    items match nothing; repeated document rows give repeated matches.
    """
    usable = items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    passes = -(-usable.count() // ITEMS_PER_PASS)
    if not passes:
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    repeated = _repeated_shingles(usable)
    least = float(_weight(repeated.agg(F.max("holders")).first()[0] or 1))
    found = []
    for number in range(passes):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        if rows:
            index = ItemIndex([r[0] for r in rows], [r[1].encode() for r in rows], least)
            index.weigh(*_weights(docs, index, repeated, passes == 1))
            found.append(_scan(docs, index))
    return reduce(DataFrame.unionByName, found)


def _scan(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, 1):
            ids = batch.column(0).to_pylist()
            rows = [(ids[low + text], *rest) for low, high in blocks(texts)
                    for text, *rest in shared.value.matches(texts[low:high])]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = ("doc_id", "item_id", "similarity", "first_word", "n_words")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCHEMA)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return without_ids(docs, stored(benchmark_matches(docs, items), "leaks"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All leaks of ``benchmark`` items into ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
