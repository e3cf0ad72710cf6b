"""Exact removal of long repeated substrings.

A byte is removed when a string of ``WIDTH`` bytes covers it that also starts
anywhere else in the corpus. Equal strings are brought together by anchors:
each window of ``WIDTH`` bytes picks the substring of ``ANCHOR`` bytes with the
smallest hash inside it, so equal windows pick equal anchors at equal places.
Consecutive windows with one anchor form a stretch of at most
``2 * WIDTH - ANCHOR`` bytes.

Stretches that are equal as a whole collapse to one with a count. Different
stretches with a common anchor form small collections, for which the
Burrows-Wheeler order of all suffixes is built column by column: each round
puts one more symbol of every stretch before its suffix and updates order and
common prefixes in one sequential pass. Every window holds its stretch's anchor,
so anchors are folded into a few symbols first. Common prefixes as long as a
folded window are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.spans import CACHE_BYTES, SpanHash, blocks, sliced
from weekledger.llm.storage import IdFilter, stored

WIDTH = 200
ANCHOR = 128
COLLECTION = 2_048  # stretches ordered together; larger groups are split
_PIECE = 1 << 20
_MARK = 0xFE  # a byte that UTF-8 never holds
_PLACE = np.uint64((1 << 24) - 1)


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in each window of ``width``."""
    rows = -(-len(values) // width)
    ranked = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    ranked[:len(values)] = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    table = ranked.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & _PLACE).astype(np.int64)


class Stretches:
    """The stretches of a block of texts, one array entry each: text, anchor
    and content hashes, the first and last window start in the block, and how
    far into the stretch the anchor starts."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.begin = np.cumsum(sizes) - sizes
        empty = np.zeros(0, np.int64)
        self.text = self.first = self.last = self.place = empty
        self.anchor = self.content = empty
        if len(self.data) < WIDTH:
            return
        spans = SpanHash(self.data)
        at = np.arange(len(self.data) - ANCHOR + 1)
        hashes = spans(at, at + ANCHOR)
        pick = _leftmost_least(hashes, WIDTH - ANCHOR + 1)
        text = np.repeat(np.arange(len(texts)), sizes)[:len(pick)]
        inside = np.arange(len(pick)) + WIDTH <= (self.begin + sizes)[text]
        new = np.concatenate([[True], (pick[1:] != pick[:-1]) | (text[1:] != text[:-1])]) & inside
        self.first = np.flatnonzero(new)
        stop = np.concatenate([self.first[1:], [len(pick)]])
        self.text = text[self.first]
        self.last = np.minimum(stop, (self.begin + sizes)[self.text] - WIDTH + 1) - 1
        self.place = pick[self.first] - self.first
        self.anchor = hashes[pick[self.first]].view(np.int64)
        self.content = spans(self.first, self.last + WIDTH).view(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, int, list[bytes]]]:
    """(first text, offset in it, texts) blocks; a very long text comes in
    pieces that overlap so that each window lies in exactly one."""
    for low, high in blocks(texts, CACHE_BYTES):
        if high - low > 1 or len(texts[low]) <= _PIECE:
            yield low, 0, texts[low:high]
        else:
            for at in range(0, len(texts[low]) - WIDTH + 1, _PIECE):
                yield low, at, [texts[low][at:at + _PIECE + WIDTH - 1]]


def column_order(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``parts`` in sorted order, as offsets into their
    concatenation with one separator each, and the common prefix of each with
    the one before.

    Round by round every part gains the symbol before its current suffix. The
    sorted suffixes of the next round are the present ones, distributed by
    the symbol before them; only the places where a new suffix comes between
    two others need a new common prefix, one longer than the least between
    their sources. A part's end sorts before every symbol.
    """
    # The symbol before each offset; 0 before a part's first. UTF-8 has no
    # byte 0xFF, so one can be added to every byte.
    before = np.concatenate([[0], np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8) + np.uint8(1)]).astype(np.uint8)
    sizes = np.array([len(p) for p in parts], np.int32)
    ends = np.cumsum(sizes + 1, dtype=np.int32) - 1
    count = len(parts)
    start, newest, common = ends.copy(), np.ones(count, bool), np.zeros(count + 1, np.uint16)
    for _ in range(int(sizes.max(initial=0))):
        symbol = before[start]
        source = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == 0):]
        new = newest[source]
        after = np.zeros(len(source) + 1, np.uint16)
        after[:-1][~new] = common[count:-1]
        changed = np.flatnonzero(new)
        changed = np.union1d(changed, changed + 1)
        changed = changed[(changed > 0) & (changed < len(source))]
        same = symbol[source[changed]] == symbol[source[changed - 1]]
        after[changed[~same]] = 0
        changed = changed[same]
        changed = changed[np.argsort(source[changed - 1])]
        if len(changed):
            ranges = np.stack([source[changed - 1] + 1, source[changed] + 1], axis=1).ravel()
            after[changed] = np.minimum.reduceat(common, ranges)[::2] + 1
        start = np.concatenate([ends, start[source] - np.int32(1)])
        newest = np.concatenate([np.zeros(count, bool), new])
        common = np.concatenate([np.zeros(count, np.uint16), after])
    return start, common[:-1]


def folded(parts: list[bytes], places: list[int]) -> list[bytes]:
    """``parts`` with the anchor that starts at each one's place folded into
    three symbols: a mark that no text holds and a number, the same for equal
    anchors. Windows around the anchors are equal if their folded forms are."""
    numbers: dict[bytes, int] = {}
    out = []
    for part, at in zip(parts, places, strict=True):
        number = numbers.setdefault(part[at:at + ANCHOR], len(numbers))
        out.append(part[:at] + bytes([_MARK, number >> 7, number & 127]) + part[at + ANCHOR:])
    return out


def repeated_starts(parts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """For each part, which window starts hold a string that starts anywhere
    else in ``parts`` too."""
    start, common = column_order(parts)
    long = common >= width
    found = np.zeros(sum(map(len, parts)) + len(parts), bool)
    found[start[long | np.append(long[1:], False)]] = True
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    return [found[e - len(p):max(e - len(p), e - width + 1)] for p, e in zip(parts, ends, strict=True)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """[start, stop) rows of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, start, stop) byte ranges of ``docs`` that repeat elsewhere;
    ranges may overlap. text_key is the hash of doc_id and text."""
    spark = docs.sparkSession
    texts = docs.select(_text_key().alias("text_key"), "text").filter(F.octet_length("text") >= WIDTH)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in sliced(batches, 0):
            for _, _, part in _pieces(block):
                found = Stretches(part)
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(found.anchor), "content": pa.array(found.content)})

    # Sums and extremes combine inside each task before the shuffle.
    shared = stored(texts.select("text").mapInArrow(count, "anchor long, content long")
                    .groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("x"), F.max("content").alias("y"))
                    .filter("n > 1").select("anchor", (F.col("x") != F.col("y")).alias("varied")), "repeat_anchors")
    wanted = spark.sparkContext.broadcast(IdFilter(shared, "anchor"))
    varied = spark.sparkContext.broadcast(IdFilter(shared.filter("varied"), "anchor"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in sliced(batches, 1):
            keys = batch.column(0).to_numpy()
            for low, offset, part in _pieces(block):
                found = Stretches(part)
                use = np.flatnonzero(wanted.value.keep(found.anchor))
                raw, shift = found.data.tobytes(), offset - found.begin[found.text[use]]
                first, last = found.first[use], found.last[use]
                parts = [raw[a:b + WIDTH] if v else None
                         for a, b, v in zip(first, last, varied.value.keep(found.anchor[use]), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(found.anchor[use]), "content": pa.array(found.content[use]),
                    "text_key": pa.array(keys[low + found.text[use]]), "start": pa.array(first + shift),
                    "windows": pa.array(last - first + 1), "place": pa.array(found.place[use]), "part": pa.array(parts, pa.binary())})

    located = stored(texts.mapInArrow(locate, "anchor long, content long, text_key long, start long, windows long, place long, part binary")
                     .join(shared, "anchor", "left_semi"), "repeat_stretches")
    equal = located.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min("place").alias("place"), F.min("part").alias("part"))
    equal = stored(equal, "repeat_contents")
    whole = equal.filter("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    ranges = whole.unionByName(_partial_repeats(equal.join(shared.filter("varied"), "anchor", "left_semi")))
    return (located.drop("place", "part").join(ranges, ["anchor", "content"])
            .select("text_key", (F.col("start") + F.col("low")).alias("start"),
                    (F.col("start") + F.coalesce("high", "windows") - 1 + WIDTH).alias("stop")))


def _partial_repeats(parts: DataFrame) -> DataFrame:
    """(anchor, content, low, high) window ranges of stretches that occur once
    but share windows with other stretches of their anchor.

    Anchors with more than ``COLLECTION`` stretches are split into several
    collections. Their windows that are new to a collection are then counted
    by hash over all of them, so splitting loses no repeat.
    """
    sized = parts.groupBy("anchor").agg(F.ceil(F.count("*") / COLLECTION).alias("collections"))
    split = parts.join(sized, "anchor").withColumn("collection", F.pmod("content", "collections"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= 512 and row[:2] != held[-1][:2]:
                    yield from resolve(held)
                    held, size = [], 0
                held.append(row)
                size += 1
        if held:
            yield from resolve(held)

    def resolve(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        out = []
        short = folded([r[5] for r in rows], [r[4] for r in rows])
        for (anchor, _, content, n, _, part, collections), repeated in zip(rows, repeated_starts(short, WIDTH - ANCHOR + 3), strict=True):
            if n == 1:
                out += [(anchor, content, int(a), int(b), None) for a, b in _runs(repeated)]
            if collections > 1:
                at = np.arange(len(repeated))
                out += [(anchor, content, int(a), int(a) + 1, int(h)) for a, h in
                        zip(at, SpanHash(np.frombuffer(part, np.uint8))(at, at + WIDTH).view(np.int64), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 5)],
                                         ["anchor", "content", "low", "high", "window"])

    found = stored(split.select("anchor", "collection", "content", "n", "place", "part", "collections")
                   .repartition("anchor", "collection").sortWithinPartitions("anchor", "collection")
                   .mapInArrow(order, "anchor long, content long, low long, high long, window long"), "repeat_windows")
    open_windows = found.filter("window is not null")
    again = open_windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1")
    return (found.filter("window is null").drop("window")
            .unionByName(open_windows.join(again, "window", "left_semi").drop("window")))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_repeats``: its sorted, disjoint byte ranges to
    remove (null for none). Texts without repeats are not shuffled."""
    spans = stored(repeated_spans(docs).groupBy("text_key", "start").agg(F.max("stop").alias("stop"))
                   .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("repeats")), "repeat_spans")
    keyed = docs.withColumn("_text_key", _text_key()).withColumn("_touched", IdFilter(spans, "text_key").holds("_text_key"))
    changed = keyed.filter("_touched").join(spans.toDF("_text_key", "_repeats"), "_text_key", "left")
    return (keyed.filter("not _touched").withColumn("_repeats", F.lit(None).cast(spans.schema["repeats"].dataType))
            .unionByName(changed).drop("_text_key", "_touched"))


def _cut(text: bytes, repeats: list[dict] | None) -> tuple[bytes, int]:
    """The text without its repeats, and the number of removed runs."""
    kept, at, runs = [], 0, 0
    for span in () if repeats is None else repeats:
        if span["start"] > at or runs == 0:
            kept.append(text[at:span["start"]])
            runs += 1
        at = max(at, span["stop"])
    return b"".join([*kept, text[at:]]), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeats removed from
    text. A character cut in two at the edge of a repeat is dropped; a null
    text stays null, and repeated rows lose their common text."""
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else _cut(t.encode(), r)[0].decode("utf-8", "ignore")
                          for t, r in zip(texts, repeats, strict=True)], dtype=object)

    marked = with_spans(docs)
    return marked.withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(shortened("text", "_repeats"))).drop("_repeats")


def removal_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the
    SHA-256 of the bytes that stay. A null text counts as empty."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in sliced(batches, 1):
            rows = []
            for text, repeats in zip(block, batch.column(2).to_pylist(), strict=True):
                kept, runs = _cut(text, repeats)
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            sizes, removed, runs, sums = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept_sha256": pa.array(sums, pa.string())})

    return with_spans(docs).select(F.col("doc_id").cast("long"), "text", "_repeats").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated substrings does to each of ``documents``."""
    return removal_report(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
