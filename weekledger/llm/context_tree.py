"""Language-model scores of documents by context-tree weighting.

Every byte is predicted from the ``DEPTH`` bytes before it. A byte is split
into eight binary decisions; each decision has a tree of contexts, from none to
``DEPTH`` bytes, with a Krichevsky-Trofimov estimate in every node. A node's
prediction mixes its own estimate with that of the longer context, weighted by
how well either described the training texts. The log-probability of a byte
after its context is therefore a number for each distinct run of
``DEPTH + 1`` bytes, and a text's score is the sum over its runs.

Runs and words are counted on all documents, combined inside each task first.
Values of the most frequent keys are broadcast, in bounded number; the rest are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.labelled import held_out
from weekledger.llm.spans import Words, blocks, mix, sliced
from weekledger.llm.storage import stored

DEPTH = 5
SPLIT = 2  # runs that share this many bytes before the last are weighed together
BROADCAST_KEYS = 1_000_000
_U = np.uint64


def _runs_of_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last DEPTH + 1 bytes at every position as one number, and the
    text of each position. A zero byte ends every text and stands for what
    lies before its start."""
    pad = b"\0" * DEPTH
    data = np.frombuffer(b"".join(pad + t + b"\0" for t in texts), np.uint8).astype(_U)
    key = np.zeros(len(data) - DEPTH, _U)
    for i in range(DEPTH + 1):
        key |= data[i:len(data) - DEPTH + i] << _U(8 * (DEPTH - i))
    sizes = np.array([len(t) + 1 for t in texts])
    inside = np.ones(len(key), bool)
    starts = np.cumsum(sizes + DEPTH)[:-1]
    for i in range(DEPTH):
        inside[starts - DEPTH + i] = False
    return key[inside], np.repeat(np.arange(len(texts)), sizes)


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all byte runs (even numbers) and words (odd) with their texts;
    each text ends with one end word. Also each text's number of words."""
    runs, owner = _runs_of_bytes(texts)
    words = Words(texts)
    counts = np.diff(words.first)
    tokens = np.concatenate([words.hashes, np.zeros(len(texts), _U)]) | _U(1)
    token_owner = np.concatenate([np.repeat(np.arange(len(texts)), counts), np.arange(len(texts))])
    return np.concatenate([runs << _U(1), tokens]), np.concatenate([owner, token_owner]), counts + 1


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.diff(np.append(new, len(keys)))


def count_keys(docs: DataFrame) -> DataFrame:
    """(key, n): how often each key of any document occurs in the training
    documents (held = false); 0 for keys of the others alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, 1, 16 << 20):
            held = np.array(batch.column(0).to_pylist(), bool)
            for training in (True, False):
                own = [t for t, h in zip(texts, held, strict=True) if h != training]
                if own:
                    keys, n = _counted(np.concatenate([_keys(own[low:high])[0] for low, high in blocks(own)]))
                    yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "n": pa.array(n * training)})

    return stored(docs.select("held", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "byte_run_counts")


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of that many zeros and ones under the
    Krichevsky-Trofimov estimator, in any order."""
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - _log_factorial(zeros + ones)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    x = np.asarray(n, float) + 1
    low = x < 10
    shift = np.where(low, np.log(np.multiply.reduce([np.where(low, x + i, 1) for i in range(10)])), 0)
    x = np.where(low, x + 10, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - shift


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(Gamma(n + 1/2) / Gamma(1/2))."""
    n = np.asarray(n, float)
    return _log_factorial(2 * n) - _log_factorial(n) - 2 * n * np.log(2)


def _weighted(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability that nodes give to what they have seen, half by their own
    estimate and half by their longer contexts, and the share of the former."""
    own = _log_estimate(zeros, ones)
    total = np.logaddexp(own, longer) - np.log(2)
    return total, np.exp(own - np.log(2) - total)


def _lower_levels(runs: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, list, tuple]:
    """One binary decision of every run's last byte, from the longest contexts
    up to those of ``SPLIT`` bytes: the bit taken, for each level every run's
    node with the nodes' figures, and the top nodes (code, zeros, ones, total)."""
    symbol = runs & _U(255)
    taken = (symbol >> _U(7 - bit)) & _U(1)
    # A node is named by its context and the bits of the byte known so far.
    known = (symbol >> _U(8 - bit)) | (_U(1) << _U(bit))
    code, node = np.unique((runs & ~_U(255)) | known, return_inverse=True)
    ones = np.bincount(node, counts * taken, len(code))
    zeros = np.bincount(node, counts, len(code)) - ones
    total = _log_estimate(zeros, ones)
    levels = [(node, zeros, ones, np.ones(len(code)))]
    for depth in range(DEPTH - 1, SPLIT - 1, -1):
        code, parent = np.unique(code & _U((256 << 8 * depth) - 1), return_inverse=True)
        zeros, ones, longer = (np.bincount(parent, x, len(code)) for x in (zeros, ones, total))
        total, leaf = _weighted(zeros, ones, longer)
        node = parent[node]
        levels.append((node, zeros, ones, leaf))
    return taken, levels, (code, zeros, ones, total)


def top_nodes(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(code, zeros, ones, total) of all contexts of ``SPLIT`` bytes."""
    code, *figures = (np.concatenate(c) for c in zip(*(_lower_levels(runs, counts, bit)[2] for bit in range(8)), strict=True))
    return code.astype(np.int64), *figures


def upper_levels(code: np.ndarray, zeros: np.ndarray, ones: np.ndarray, total: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """(zeros, ones, leaf) by code for the contexts of fewer than ``SPLIT``
    bytes, the longest first, from the nodes below them."""
    levels = []
    for depth in range(SPLIT - 1, -1, -1):
        size = 256 << 8 * depth
        code = code & (size - 1)
        zeros, ones, longer = (np.bincount(code, x, size) for x in (zeros, ones, total))
        total, leaf = _weighted(zeros, ones, longer)
        levels.append((zeros, ones, leaf))
        code = np.arange(size)
    return levels


def run_scores(runs: np.ndarray, counts: np.ndarray, upper: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """log10 probability of the last byte of each run after the bytes before
    it, given how often each run occurred in training. ``runs`` hold all runs
    for each of their contexts of ``SPLIT`` bytes."""
    result = np.zeros(len(runs))
    for bit in range(8):
        taken, levels, (code, *_) = _lower_levels(runs, counts, bit)
        top = code[levels[-1][0]].astype(np.int64)
        levels += [(top & (len(level[0]) - 1), *level) for level in upper]
        chance = 0.0
        for node, zeros, ones, leaf in levels:
            own = (np.where(taken == 1, ones[node], zeros[node]) + 0.5) / (zeros[node] + ones[node] + 1)
            chance = leaf[node] * own + (1 - leaf[node]) * chance
        result += np.log10(chance)
    return result


def weigh_runs(runs: DataFrame) -> DataFrame:
    """(key, n, value) for the byte runs (key, n): value is the tree's log10
    probability. Runs are dealt out by the ``SPLIT`` bytes before the last;
    only the sums for shorter contexts, at most 65,536, meet in one place."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray] | None:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        return tuple(np.concatenate(c) for c in zip(*parts, strict=True)) if parts else None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := gathered(batches):
            code, zeros, ones, total = top_nodes(found[0].view(_U) >> _U(1), found[1].astype(float))
            yield pa.RecordBatch.from_pydict({"code": pa.array(code), "zeros": pa.array(zeros),
                                              "ones": pa.array(ones), "total": pa.array(total)})

    dealt = runs.select("key", "n").repartition(F.shiftright("key", 9).bitwiseAND((1 << 8 * SPLIT) - 1))
    nodes = (dealt.mapInArrow(describe, "code long, zeros double, ones double, total double")
             .groupBy(F.col("code").bitwiseAND((256 << 8 * (SPLIT - 1)) - 1).alias("code"))
             .agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "total"))).toArrow())
    shared = runs.sparkSession.sparkContext.broadcast(upper_levels(*(nodes[c].to_numpy() for c in ("code", "zeros", "ones", "total"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := gathered(batches):
            keys, n = found
            score = run_scores(keys.view(_U) >> _U(1), n.astype(float), shared.value)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "n": pa.array(n), "value": pa.array(score)})

    return dealt.mapInArrow(weigh, "key long, n long, value double")


class Lookup:
    """Finds 64-bit keys in a table, for whole arrays at once: an open hash
    table in which a key takes the first free slot from its own on."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.slots = np.full(1 << int(np.ceil(np.log2(2 * len(keys) + 2))), -1, np.int32)
        rest, own, self.steps = np.arange(len(keys)), self._slot(keys), 0
        while len(rest):
            place = (own[rest] + self.steps) & (len(self.slots) - 1)
            free = self.slots[place] < 0
            self.slots[place[free]] = rest[free]
            rest = rest[self.slots[place] != rest]
            self.steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(_U)) & _U(len(self.slots) - 1)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the table, -1 where it isn't there."""
        own = self._slot(keys)
        found = self.slots[own]
        if not len(self.keys):
            return found
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        for step in range(1, self.steps):
            there = self.slots[(own[open_] + step) & (len(self.slots) - 1)]
            done = (there < 0) | (self.keys[there] == keys[open_])
            found[open_[done]] = there[done]
            open_ = open_[~done]
        found[open_] = -1
        return found


def most_frequent(values: DataFrame) -> pa.Table:
    """The rows of ``values`` with the largest n, at most ``BROADCAST_KEYS``:
    whole classes of similar n, so that no sort is needed."""
    size = F.floor(F.log2(F.col("n") + 1) * 8)
    room, least = BROADCAST_KEYS, None
    for row in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    return values.filter(size >= F.lit(least) if least is not None else F.lit(False)).toArrow()


def text_scores(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held); rows with held = true
    are scored but not learned from. Null texts count as empty.

    Returns doc_id, held, n_tokens, n_known, train_tokens, base_score (a
    smoothed word model's log10 probability), score (the context tree's) and
    bits_per_byte, its code length. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    counts = count_keys(docs)
    words = counts.filter("key % 2 != 0").agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, distinct = words[0] or 0, words[1]
    floor = np.log10(tokens + 0.5 * (distinct + 1))

    runs = weigh_runs(counts.filter("key % 2 = 0"))
    known = counts.filter("key % 2 != 0").withColumn("value", F.log10(F.col("n") + 0.5) - F.lit(float(floor)))
    values = stored(runs.unionByName(known), "key_values")
    top = most_frequent(values)
    shared = spark.sparkContext.broadcast((Lookup(top["key"].to_numpy()), np.append(top["value"].to_numpy(), 0.0), np.append(top["n"].to_numpy() > 0, 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, value, seen = shared.value
        for batch, texts in sliced(batches, 1):
            rows = np.array(batch.column(0).to_pylist(), np.int64)
            for low, high in blocks(texts):
                keys, owner, n_tokens = _keys(texts[low:high])
                at = lookup(keys.view(np.int64))
                size, words = high - low, slice(len(keys) - n_tokens.sum(), None)
                tree = np.bincount(owner[:words.start], value[at[:words.start]], size)
                base, known = (np.bincount(owner[words], x[at[words]], size) for x in (value, seen))
                yield _partial(rows[low:high], None, base, tree, known, n_tokens)
                # The others, once for each text, with their number.
                rest = np.flatnonzero(at < 0)
                rest = rest[np.lexsort((keys[rest], owner[rest]))]
                new = np.flatnonzero(np.append(True, (keys[rest[1:]] != keys[rest[:-1]]) | (owner[rest[1:]] != owner[rest[:-1]]))[:len(rest)])
                zero = np.zeros(len(new))
                yield _partial(rows[low:high][owner[rest[new]]], keys[rest[new]].view(np.int64), zero, zero, zero, np.diff(np.append(new, len(rest))))

    schema = "row long, key long, base double, tree double, known double, n_tokens long"
    found = stored(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(score, schema), "partial_scores")
    word, times = F.expr("key % 2 != 0"), F.col("times")
    tail = (found.filter("key is not null").select("row", "key", F.col("n_tokens").alias("times")).join(values, "key")
            .select("row", F.when(word, times * F.col("value")).otherwise(0.0).alias("base"), F.when(word, 0.0).otherwise(times * F.col("value")).alias("tree"),
                    F.when(word & (F.col("n") > 0), times).otherwise(0).cast("double").alias("known"), F.lit(0).cast("long").alias("n_tokens")))
    copies = F.greatest(F.sum("copies"), F.lit(1))
    sums = (found.filter("key is null").drop("key").withColumn("copies", F.lit(1)).unionByName(tail.withColumn("copies", F.lit(0)))
            .groupBy("row").agg(*((F.sum(c) / copies).alias(c) for c in ("base", "tree", "known", "n_tokens"))))
    return (docs.select("doc_id", "held", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), F.xxhash64("doc_id", "text").alias("row"))
            .join(sums, "row").select(
                "doc_id", "held", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("tree").alias("score"),
                (-F.col("tree") / np.log10(2) / (F.col("size") + 1)).alias("bits_per_byte")))


def _partial(rows: np.ndarray, keys: np.ndarray | None, base: np.ndarray, tree: np.ndarray, known: np.ndarray, n_tokens: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "row": pa.array(rows), "key": pa.nulls(len(rows), pa.int64()) if keys is None else pa.array(keys), "base": pa.array(base),
        "tree": pa.array(tree), "known": pa.array(known), "n_tokens": pa.array(n_tokens.astype(np.int64))})


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``, learned from those outside the held-out
    fold (remainder 1 of the id's checksum)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(F.col("doc_id").cast("long"), "text", held_out(1).alias("held"))
    return text_scores(docs).withColumnRenamed("held", "held_out")
