"""SentencePiece encoding with the n best segmentations, and decoding.

The lattice of a text has an edge for every vocabulary piece that matches at
some place. A forward Viterbi pass gives the best score from the start to every
position. Those scores are exact heuristics for an A-star search backwards from
the end: every hypothesis taken from the queue leads straight to the next best
segmentation, so the queue never needs more than n entries.

No piece continues across the start of a run of spaces or a line end, so texts
are cut there, equal segments are searched once, and all segments advance
together in numpy. The ranked lists of a text's segments are then merged into
the n best segmentations of the whole text. Bytes without a piece use the model's byte pieces; decoding
therefore returns exactly the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.spans import SpanHash, blocks, ranges, release_memory, sliced

GROUP_BYTES = 1 << 17  # segments that advance together
SEARCH_BYTES = 4 << 20  # texts whose equal segments are searched once
_SLOT_BITS = 18


class Vocabulary:
    """The pieces of a SentencePiece model and their scores."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.byte_ids = np.full(256, -1, np.int32)
        texts, ids = [], []
        self.texts = [b""] * size
        for i in range(size):
            if source.is_byte(i):
                value = int(source.id_to_piece(i)[3:-1], 16)
                self.byte_ids[value], self.texts[i] = i, bytes([value])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.texts[i] = source.id_to_piece(i).replace("▁", " ").encode()
                texts.append(self.texts[i])
                ids.append(i)
        if (self.byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so not every text could be encoded")
        if any(b" " in t.lstrip(b" ") or b"\n" in t for t in texts):
            raise ValueError("the model has pieces that continue after a space or line end")
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.scores = np.array([source.get_score(i) for i in range(size)], np.float64)
        usable = self.scores[ids][self.scores[ids] > -1e8]
        # Runs of spaces carry a placeholder score; rank them with the rarest pieces.
        self.scores = np.maximum(self.scores, usable.min() - 1)
        self.scores[self.byte_ids] = 2 * usable.min() - 2
        self.longest = int(self.lengths[ids].max())
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        hashes = SpanHash(data)(ends - self.lengths[ids], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.first = np.searchsorted(self.hashes >> np.uint64(64 - _SLOT_BITS), np.arange((1 << _SLOT_BITS) + 1, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.diff(self.first).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        at, stop = self.first[slot], self.first[slot + 1]
        found = np.full(len(hashes), -1, np.int32)
        for _ in range(self.most):
            open_ = np.flatnonzero(at < stop)
            if not len(open_):
                break
            hit = self.hashes[at[open_]] == hashes[open_]
            found[open_[hit]] = self.ids[at[open_[hit]]]
            at[open_] += 1
        return found


def _lattice(words: Vocabulary, spans: SpanHash, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position of the given segments, laid end to end with one
    extra position each, the piece of each length that ends there (-1: none);
    and each segment's first position."""
    base = np.cumsum(size + 1) - size - 1
    pieces = np.full((min(words.longest, int(size.max())) + 1, int((size + 1).sum())), -1, np.int32)
    for length in range(1, len(pieces)):
        own = np.flatnonzero(size >= length)
        count = size[own] - length + 1
        source = ranges(start[own], count)
        pieces[length, ranges(base[own] + length, count)] = words.find(spans(source, source + length))
    text = ranges(start, size)
    single = pieces[1, (ends := ranges(base + 1, size))]
    pieces[1, ends] = np.where(single < 0, words.byte_ids[data[text]], single)
    return pieces, base


def best_segmentations(words: Vocabulary, spans: SpanHash, data: np.ndarray, start: np.ndarray, size: np.ndarray,
                       n: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The ``n`` best scores of each segment [start, start + size) (-inf for
    fewer), and the pieces of each rank as (flat ids, counts)."""
    pieces, base = _lattice(words, spans, data, start, size)
    weight = np.where(pieces >= 0, words.scores[pieces], -np.inf)
    best = np.full(pieces.shape[1], -np.inf)
    best[base] = 0
    active = np.arange(len(size))
    for end in range(1, int(size.max()) + 1):
        active = active[size[active] >= end]
        lengths = np.arange(1, min(end, len(pieces) - 1) + 1)[:, None]
        at = base[active] + end
        best[at] = (best[at - lengths] + weight[lengths, at]).max(axis=0)

    rows = len(size)
    # The queue of each segment: total score, score so far, position, history.
    total = np.full((rows, n), -np.inf)
    total[:, 0] = best[base + size]
    behind, place = np.zeros((rows, n)), np.repeat((base + size)[:, None], n, axis=1)
    history = np.full((rows, n), -1, np.int64)
    parents, chosen, made = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
    scores, last, done = np.full((rows, n), -np.inf), np.full((rows, n), -1, np.int64), np.zeros(rows, np.int64)
    active = np.arange(rows)
    lengths = np.arange(1, len(pieces))
    while len(active):
        top = total[active].argmax(axis=1)
        score, so_far, at, past = (x[active, top] for x in (total, behind, place, history))
        total[active, top] = -np.inf
        complete = at == base[active]
        ready = active[complete]
        scores[ready, done[ready]], last[ready, done[ready]] = score[complete], past[complete]
        done[ready] += 1
        grow = active[~complete]
        if len(grow):
            so_far, at, past = (x[~complete] for x in (so_far, at, past))
            source = np.maximum(at[:, None] - lengths, 0)
            piece = np.where(at[:, None] - lengths >= base[grow][:, None], pieces[lengths, at[:, None]], -1)
            step = so_far[:, None] + np.where(piece >= 0, words.scores[piece], -np.inf)
            reach = np.where(piece >= 0, step + best[source], -np.inf)
            keep = np.empty((len(grow), min(n, reach.shape[1])), np.int64)
            reached = np.empty(keep.shape)
            for column, value in zip(keep.T, reached.T, strict=True):
                column[:] = reach.argmax(axis=1)
                value[:] = np.take_along_axis(reach, column[:, None], 1)[:, 0]
                np.put_along_axis(reach, column[:, None], -np.inf, 1)
            parents.append(np.repeat(past, keep.shape[1]))
            chosen.append(np.take_along_axis(piece, keep, 1).ravel())
            number = made + np.arange(keep.size).reshape(keep.shape)
            made += keep.size
            merged = [np.concatenate([old[grow], new], axis=1) for old, new in
                      ((total, reached), (behind, np.take_along_axis(step, keep, 1)),
                       (place, np.take_along_axis(source, keep, 1)), (history, number))]
            order = np.argsort(-merged[0], axis=1, kind="stable")[:, :n]
            for queue, values in zip((total, behind, place, history), merged, strict=True):
                queue[grow] = np.take_along_axis(values, order, 1)
        active = active[(done[active] < n) & (total[active] > -np.inf).any(axis=1)]
    parents, chosen = np.concatenate(parents), np.concatenate(chosen)
    return scores, [_paths(parents, chosen, last[:, rank]) for rank in range(n)]


def _paths(parents: np.ndarray, chosen: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow histories, which run from the text's start to its end."""
    owners, ids, at, own = [], [], last, np.arange(len(last))
    while len(own := own[at >= 0]):
        at = at[at >= 0]
        owners.append(own)
        ids.append(chosen[at])
        at = parents[at]
    if not ids:
        return np.zeros(0, np.int32), np.zeros(len(last), np.int64)
    owner = np.concatenate(owners)
    return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(last))


def _least_losses(loss: np.ndarray, which: np.ndarray, owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` best ways to choose a rank for every segment of a text.

    ``loss[which[s], r]`` is what segment s of text ``owner[s]`` loses by rank
    r against its best. Returns the total losses (inf for fewer ways), the
    segments of each text that may leave their best (-1: none), and the ranks
    these have in each way.
    """
    n = loss.shape[1]
    total, ranks, places = np.full((rows, n), np.inf), np.zeros((rows, n, n - 1), np.int32), np.full((rows, n - 1), -1)
    total[:, 0] = 0
    # Each segment alone gives a way, so the n - 1 that lose least suffice.
    order = np.lexsort((loss[which, 1], owner)) if n > 1 else which
    number = np.bincount(owner, minlength=rows)
    first = np.cumsum(number) - number
    # Of two ranked lists, places i and j are among the n best sums only if
    # fewer than n pairs are at least as good.
    left, right = np.array([(i, j) for i in range(n) for j in range(n // (i + 1))]).T
    for turn in range(n - 1):
        own = np.flatnonzero(number > turn)
        places[own, turn] = order[first[own] + turn]
        sums = total[own][:, left] + loss[which[places[own, turn]]][:, right]
        best = np.argsort(sums, axis=1, kind="stable")[:, :n]
        total[own] = np.take_along_axis(sums, best, 1)
        ranks[own] = np.take_along_axis(ranks[own], left[best][:, :, None], 1)
        ranks[own, :, turn] = right[best]
    return total, places, ranks


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of some texts: the texts laid end to end, each segment's
    place, size, text and hash."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    space, line = data == 0x20, data == 0x0A
    cut = np.concatenate([[True], (space[1:] & ~space[:-1]) | line[1:] | line[:-1]])
    start = np.flatnonzero(cut)
    size = np.diff(np.append(start, len(data)))
    real = ~np.isin(start, ends - 1)  # the line ends that only separate texts
    start, size = start[real], size[real]
    return data, start, size, np.searchsorted(ends, start, "right"), SpanHash(data)(start, start + size)


class _Searched:
    """The ``n`` best segmentations of every different segment of some texts."""

    def __init__(self, words: Vocabulary, hashes: np.ndarray, data: np.ndarray, size: np.ndarray, n: int):
        order = np.argsort(hashes)
        self.hashes, count = hashes[order], len(hashes)
        start, size = (np.cumsum(size) - size)[order], size[order]
        by_size = np.argsort(size, kind="stable")  # segments of one length finish together
        self.scores, flat, made = np.empty((count, n)), [np.zeros(0, np.int32)], 0
        self.counts, self.offset = np.empty((count, n), np.int64), np.empty((count, n), np.int64)
        filled = np.cumsum(size[by_size]) // GROUP_BYTES
        spans = SpanHash(data)
        for group in np.split(by_size, np.flatnonzero(np.diff(filled)) + 1) if count else []:
            self.scores[group], paths = best_segmentations(words, spans, data, start[group], size[group], n)
            for rank, (ids, number) in enumerate(paths):
                flat.append(ids)
                self.counts[group, rank], self.offset[group, rank] = number, made + np.cumsum(number) - number
                made += len(ids)
        self.flat = np.concatenate(flat)

    def joined(self, owner: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """The best segmentations of ``rows`` texts from those of their segments."""
        n = self.scores.shape[1]
        if not len(owner):
            return [(np.zeros(0, np.int32), np.zeros(rows, np.int64))] * n, np.tile([0.0] + [-np.inf] * (n - 1), (rows, 1))
        which = np.searchsorted(self.hashes, hashes)
        loss, places, ranks = _least_losses(self.scores[:, :1] - self.scores, which, owner, rows)
        found, free = [], places >= 0
        for way in range(n):
            chosen = np.zeros(len(owner), np.int64)
            chosen[places[free]] = ranks[:, way][free]
            count = np.where(np.isfinite(loss[:, way])[owner], self.counts[which, chosen], 0)
            found.append((self.flat[ranges(self.offset[which, chosen], count)], np.bincount(owner, count, rows).astype(np.int64)))
        return found, np.bincount(owner, self.scores[which, 0], rows)[:, None] - loss


def encode_texts(words: Vocabulary, texts: list[bytes], n: int) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """The ``n`` best segmentations of all texts, for one range (low, high) of
    them after the other: for every rank the piece ids of the texts in a row
    and each text's number of pieces, and the scores by text and rank (-inf,
    without pieces, for texts with fewer).

    Texts are cut and hashed a range at a time. Of all ranges together only the
    different segments are kept and searched, once each.
    """
    parts, known, kept, sizes = [], np.zeros(0, np.uint64), [], []
    for low, high in blocks(texts):
        data, start, size, owner, hashes = _segments(texts[low:high])
        parts.append((low, high, owner.astype(np.int32), hashes))
        single, first = np.unique(hashes, return_index=True)
        new = ~np.isin(single, known, assume_unique=True)
        kept.append(data[ranges(start[first[new]], size[first[new]])])
        sizes.append(size[first[new]])
        known = np.concatenate([known, single[new]])
    if parts:
        searched = _Searched(words, known, np.concatenate(kept), np.concatenate(sizes), n)
        for low, high, owner, hashes in parts:
            yield low, high, *searched.joined(owner, hashes, high - low)


def decode_pieces(words: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The texts of consecutive runs of ``counts`` piece ids."""
    table = np.frombuffer(b"".join(words.texts), np.uint8)
    offset = np.cumsum(words.lengths) - words.lengths
    raw = table[ranges(offset[ids], words.lengths[ids])].tobytes()
    stops = np.concatenate([[0], np.cumsum(words.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    return [raw[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]


def _lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``counts`` values as lists."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def encode(docs: DataFrame, model: bytes, n: int = 2) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, score, others, exact) for every document:
    its best segmentation, the piece_ids and score of the next best ones, up
    to ``n`` in all and best first, and whether decoding returns the text from
    each. Null and empty texts have no pieces; repeated rows repeat."""
    if n < 1:
        raise ValueError("n must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch, texts in sliced(batches, 1, SEARCH_BYTES):
            for low, high, found, scores in encode_texts(words, texts, n):
                there = np.isfinite(scores)
                exact = np.ones(high - low, bool)
                for (ids, counts), some in zip(found, there.T, strict=True):
                    exact &= [a == b for a, b in zip(decode_pieces(words, ids, counts), texts[low:high], strict=True)] | ~some
                # From rank by rank to text by text.
                text, rank = np.nonzero(there[:, 1:])
                lists = pa.concat_arrays([_lists(np.zeros(0, np.int32), np.zeros(0, np.int64)), *(_lists(*f) for f in found[1:])])
                others = pa.StructArray.from_arrays([lists.take(pa.array(rank * (high - low) + text)), pa.array(scores[text, rank + 1])],
                                                    ["piece_ids", "score"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(low, high - low), "piece_ids": _lists(*found[0]), "n_pieces": pa.array(found[0][1]),
                    "score": pa.array(scores[:, 0]), "others": _lists(others, there[:, 1:].sum(axis=1)), "exact": pa.array(exact)})
            release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces long, score double, "
             "others array<struct<piece_ids: array<int>, score: double>>, exact boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (piece_ids and any other columns) with the decoded text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model))

    @F.pandas_udf("string")
    def text(lists):
        import pandas as pd
        rows = [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in lists]
        flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        return pd.Series([t.decode("utf-8", "replace") for t in decode_pieces(shared.value, flat, np.array([len(r) for r in rows], np.int64))])

    return encoded.withColumn("text", text("piece_ids"))


def encoded_documents(spark: SparkSession, tables: str, model_path: str | None = None, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of all ``documents`` into pieces of the
    model at ``model_path``, by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names."""
    return encode(spark.read.parquet(f"{tables}/documents.parquet"), read_model(model_path), n)


def read_model(path: str | None = None) -> bytes:
    return (Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
