"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words one period apart are equal and which
no neighbouring word extends. Runs end in a square: two equal halves followed by
a word that breaks the period. In the suffix array of the words, the two halves
of such a square start suffixes that agree in exactly one half's length, so they
lie in different children of the LCP interval with that depth. Every interval is
therefore split in two, and each suffix of the smaller side looks whether the
suffix one depth before or after it lies on the other side. This takes
n log n steps for n words and needs no tree: intervals are ranges of the suffix
array. The squares found are moved to the left as far as the period holds, and
squares that cover the same words merge into one run of the smallest period.

Many texts are searched at once. Words of different texts count as different, so
no run crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.spans import Words, blocks, mix, ranges, sliced

MIN_WORDS = 6
MIN_REPEATS = 4
_SUFFIXES_AT_ONCE = 1 << 20


class SuffixRanks:
    """The suffix array of a sequence, with the ranks of all its stretches of
    1, 2, 4, ... symbols. Two stretches are equal if their ranks are."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        new = np.append(True, np.diff(symbols[self.order]) != 0)
        rank = np.full(n + 1, -1, np.int64)
        rank[self.order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        self.levels = [rank]
        while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
            members = self.order[tied]
            after = rank[np.minimum(members + (1 << len(self.levels) - 1), n)]
            both = rank[members] * (n + 1) + after + 1
            by_both = np.argsort(both, kind="stable")
            members, both = members[by_both], both[by_both]
            self.order[tied] = members
            new[tied] = first = np.append(True, np.diff(both) != 0)
            rank = rank.copy()
            rank[members] = tied[first][np.cumsum(first) - 1]
            self.levels.append(rank)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            rank = self.levels[level]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << level
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` and before ``b`` are equal (a < b)."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            rank, back = self.levels[level], length + (1 << level)
            same = (a >= back) & (rank[np.maximum(a - back, 0)] == rank[np.maximum(b - back, 0)])
            length += same.astype(np.int64) << level
        return length


def _reach(depths: np.ndarray, at: np.ndarray, step: int, strict: bool) -> np.ndarray:
    """From each place in ``at`` on, how many neighbours in direction ``step``
    have greater depths (at least as great ones, if not ``strict``)."""
    least, width = [depths], 1
    while width < len(depths):
        shifted = np.full(len(depths), -1)
        if step > 0:
            shifted[:-width] = least[-1][width:]
        else:
            shifted[width:] = least[-1][:-width]
        least.append(np.minimum(least[-1], shifted))
        width *= 2
        if least[-1].max() <= 0:
            break
    count = np.zeros(len(at), np.int64)
    limit = depths[at] + strict
    for level in range(len(least) - 1, -1, -1):
        place = at + step * (count + 1)
        inside = (place >= 0) & (place < len(depths))
        count += (inside & (least[level][np.clip(place, 0, len(depths) - 1)] >= limit)).astype(np.int64) << level
    return count


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in ``symbols`` with at least
    ``min_words`` symbols and ``min_repeats`` (two or more) periods, by start
    and period."""
    none = np.zeros(0, np.int64)
    if len(symbols) < 2:
        return none, none, none
    ranks = SuffixRanks(symbols)
    order, place = ranks.order, ranks.levels[-1]
    # depths[j]: what the suffixes at j - 1 and j of the order have in common.
    depths = np.zeros(len(order), np.int64)
    near = np.flatnonzero(np.diff(ranks.levels[0][order]) == 0) + 1
    depths[near] = ranks.common_after(order[near - 1], order[near])
    if not len(near):
        return none, none, none
    before, after = near - 1 - _reach(depths, near, -1, True), near + _reach(depths, near, 1, False)
    # Each of ``near`` splits [before, after] into [before, near) and [near, after].
    left = near - before <= after - near + 1
    first, count = np.where(left, before, near), np.where(left, near - before, after - near + 1)
    low, high = np.where(left, near, before), np.where(left, after, near - 1)
    squares = []
    for part in np.split(np.arange(len(near)), np.flatnonzero(np.diff(np.cumsum(count) // _SUFFIXES_AT_ONCE)) + 1):
        suffix = order[ranges(first[part], count[part])]
        depth, lowest, highest = (np.repeat(x[part], count[part]) for x in (depths[near], low, high))
        for start, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            found = place[np.maximum(other, 0)]
            hit = (other >= 0) & (found >= lowest) & (found <= highest)
            squares.append(np.stack([start[hit], depth[hit]]))
    start, period = np.concatenate(squares, axis=1)
    back = ranks.common_before(start, start + period)
    length = back + 2 * period
    long = length >= np.maximum(min_words, min_repeats * period)
    start, length, period = (start - back)[long], length[long], period[long]
    by_place = np.lexsort((period, length, start))
    start, length, period = start[by_place], length[by_place], period[by_place]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    by_period = np.lexsort((period, start))
    return start[by_period], length[by_period], period[by_period]


def _joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """The words of each text that ``keep`` marks, joined by one space."""
    at, size = words.start[keep], (words.end - words.start)[keep] + 1
    data = np.append(words.data, np.uint8(0x20))[ranges(at, size)]
    ends = np.cumsum(size)
    data[ends - 1] = 0x20
    stops = np.append(0, ends)[np.append(0, np.cumsum(keep))[words.first]]
    raw = data.tobytes()
    return [raw[a:max(a, b - 1)] for a, b in zip(stops[:-1], stops[1:], strict=True)]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The runs of every document, and its text without the repeats.

    Returns doc_id, n_words, runs (start word, length and period in words, by
    start and period) and collapsed: the words joined by one space, without
    those that any run repeats after its first period. Words are separated by
    white space and compared as they are. Null and empty texts have no words
    and an empty collapsed text; repeated rows are returned each. Only doc_id
    and text of ``docs`` are used.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, 1):
            for low, high in blocks(texts):
                words = Words(texts[low:high], cased=True)
                owner = np.repeat(np.arange(high - low), np.diff(words.first))
                start, length, period = find_runs(mix(words.hashes ^ mix(owner.astype(np.uint64))), min_words, min_repeats)
                change = np.zeros(len(owner) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                runs = pa.StructArray.from_arrays([pa.array(start - words.first[owner[start]]), pa.array(length), pa.array(period)],
                                                  ["start", "length", "period"])
                offsets = np.searchsorted(start, words.first).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(low, high - low), "n_words": pa.array(np.diff(words.first)),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
                    "collapsed": pa.array(_joined(words, np.cumsum(change)[:-1] == 0), pa.binary()).cast(pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: the number of runs, the run
    with the most repeats (start, length, period and thousandths of repeats;
    null without runs), and digests of all runs and of the collapsed text, to
    compare results without shipping them.

    Of runs with equally many repeats the first counts, then the one with the
    smaller period.
    """
    # a has more repeats than b if a.length / a.period > b.length / b.period.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
