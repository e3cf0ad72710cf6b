"""Exact Jaccard self-join of documents on their word n-grams.

Two documents link when their sets of five-word shingles share at least 80 % of
their union. Equal sets are one node of the link graph. To find links between
different sets, every set is indexed by a prefix of its shingles in one global
order, rare shingles first. A shingle that many documents hold is a poor key:
such shingles are split into classes, the prefix is extended, and combinations
of two shingles of one class become keys instead. Sets that share too few
shingles for a link may still share a key, so every candidate is verified:
first by bitmaps, whose difference never exceeds that of the sets, then exactly.

Candidates of a key are not compared pair by pair. Each set is first compared
with two pivots of the key. One is the set with the fewest rare shingles: among
edited copies of a text it is the one closest to the original, and most others
link with it. Only sets that this leaves in different components are compared
with each other, and only where their shingles beside the rare ones, which they
don't share, could still suffice for a link. Components come out complete while
a group of copies costs comparisons in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.components import connected_components
from weekledger.llm.spans import CACHE_BYTES, Words, blocks, mix, sliced
from weekledger.llm.storage import IdFilter, small_batches, stored, without_ids

SHINGLE_WORDS = 5
PERCENT = 80
COUNTER_BITS = 20
SLOTS_PER_PART = 4096
UNPACKED_SETS = 1000  # whose keys a task holds at a time
SMALL_SET = 20  # sets below this size use single shingles only
_U = np.uint64


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for low, high in blocks(texts, CACHE_BYTES):
        shingles, first = Words(texts[low:high]).shingles(SHINGLE_WORDS)
        for i in range(high - low):
            own = np.sort(shingles[first[i]:first[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _node(own: np.ndarray) -> int | None:
    """The id of a set; none for the empty one."""
    return int(mix(own ^ _U(0x3C6EF372FE94F82B)).sum(dtype=_U).view(np.int64)) if len(own) else None


class Frequencies:
    """Approximate document frequencies of shingles, by hash slot.

    They define the global order, so that shared shingles come late in a
    prefix. A shingle is frequent when its slot stands out from the typical
    one by more than chance.
    """

    def __init__(self, counts: np.ndarray):
        typical = np.median(counts)
        self.counts = counts.astype(np.uint32)
        self.limit = typical + 6 * np.sqrt(typical) + 8

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Global order of ``shingles``, and which of them are frequent."""
        counts = self.counts[(shingles >> _U(64 - COUNTER_BITS)).astype(np.int64)]
        return (counts.astype(_U) << _U(32)) | (mix(shingles) >> _U(32)), counts > self.limit


def shingle_frequencies(docs: DataFrame) -> Frequencies:
    """Count all shingles of all documents in ``2 ** COUNTER_BITS`` slots, the
    same number for any number of documents. Each range of slots is added up in
    one place and reaches the driver once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, texts in sliced(batches, 0):
            slots = np.concatenate(list(_sets(texts))) >> _U(64 - COUNTER_BITS)
            total += np.bincount(slots.astype(np.int64), minlength=1 << COUNTER_BITS)
        parts = total.astype(np.uint32).reshape(-1, SLOTS_PER_PART)
        yield pa.RecordBatch.from_pydict({"part": pa.array(np.arange(len(parts))), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS_PER_PART, np.int64)
        for counts in parts.column("counts"):
            total += np.frombuffer(counts.as_py(), np.uint32)
        return pa.table({"part": parts.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "part long, counts binary"
    counts = np.zeros(1 << COUNTER_BITS, np.int64).reshape(-1, SLOTS_PER_PART)
    with small_batches(docs.sparkSession):
        totals = docs.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    for part, total in totals:
        counts[part] = np.frombuffer(total, np.int64)
    return Frequencies(counts.ravel())


def _levels(size: int) -> set[int]:
    """Class levels for all partners a set of this size can link with: a pair
    uses the level of its smaller set."""
    return {int(np.log2(n / SMALL_SET)) if n >= SMALL_SET else -1 for n in (-(-PERCENT * size // 100), size)}


def index_keys(shingles: np.ndarray, frequencies: Frequencies) -> tuple[np.ndarray, int]:
    """The keys under which a set is indexed, those of rare shingles first, and
    how many these are; linked sets share at least one key.

    A linked set misses fewer than ``need`` of the shingles. Rare shingles
    are keys by themselves, so ``need`` of them suffice. A class of frequent
    ones yields a key only for two shared shingles; its first member in the
    prefix therefore doesn't count towards ``need`` and the prefix grows by
    one for each class. Linked sets that share no key of a rare shingle share
    no rare shingle at all.
    """
    size = len(shingles)
    need = size - -(-PERCENT * size // 100) + 1
    order, common = frequencies(shingles)
    rare = shingles[~common]
    if len(rare) >= need:
        return (rare[np.argpartition(order[~common], need - 1)[:need]] if len(rare) > need else rare), need
    keys = [rare]
    ordered = mix(shingles[common][np.argsort(order[common])])
    for level in _levels(size):
        if level < 0:
            keys.append(ordered[:need - len(rare)] ^ _U(0x5555555555555555))
            continue
        group = ordered & _U((2 << level) - 1)
        counts = np.ones(len(group), np.int64)
        counts[np.unique(group, return_index=True)[1]] = 0
        cut = np.searchsorted(np.cumsum(counts), need - len(rare)) + 1
        by_group = np.argsort(group[:cut], kind="stable")
        member, group = ordered[:cut][by_group], group[:cut][by_group]
        step = 1
        while (same := group[step:] == group[:-step]).any():
            keys.append(mix(member[:-step][same] * _U(3) + member[step:][same] + _U(level)))
            step += 1
    return np.concatenate(keys), len(rare)


def bitmap(shingles: np.ndarray) -> bytes:
    """For each slot the parity of the number of shingles in it. With eight to
    sixteen slots a shingle, differences show up nearly in full."""
    bits = max(6, int(np.ceil(np.log2(len(shingles) + 1))) + 3)
    counts = np.bincount((shingles >> _U(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits(counts & 1).tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """A lower bound of the number of shingles in one set only."""
    a, b = sorted((np.unpackbits(np.frombuffer(x, np.uint8)) for x in (left, right)), key=len)
    return int(np.count_nonzero(a ^ np.bitwise_xor.reduce(b.reshape(len(a), -1), axis=1)))


def signatures(docs: DataFrame, frequencies: Frequencies) -> DataFrame:
    """(doc_id, n_shingles, node, bitmap, keys, rare) of every document: node
    identifies its set; bitmap, packed keys and the number of rare ones are
    null where the same task has given them for an equal set before."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in sliced(batches, 1):
            sizes, nodes, maps, keys, rare = [], [], [], [], []
            for own in _sets(texts):
                node = _node(own)
                new = node is not None and node not in seen
                seen.add(node)
                sizes.append(len(own))
                nodes.append(node)
                maps.append(bitmap(own) if new else None)
                found, n_rare = index_keys(own, shared.value) if new else (None, None)
                keys.append(found.tobytes() if new else None)
                rare.append(n_rare)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                                              "node": pa.array(nodes, pa.int64()), "bitmap": pa.array(maps, pa.binary()), "keys": pa.array(keys, pa.binary()),
                                              "rare": pa.array(rare, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, node long, bitmap binary, keys binary, rare long")


def key_rows(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """One row (key, node, size, rest) for each key of each set (node, size,
    packed keys, number of rare ones): rest is how many shingles the set can
    share with one it has no earlier kind of key in common with. A batch holds
    the keys of a limited number of sets."""
    for batch in (b.slice(low, UNPACKED_SETS) for b in batches for low in range(0, b.num_rows, UNPACKED_SETS)):
        lists = [np.frombuffer(k, np.int64) for k in batch.column(2).to_pylist()]
        counts = [len(k) for k in lists]
        key = np.concatenate(lists)
        node, size, rare = (np.repeat(batch.column(i).to_numpy(), counts) for i in (0, 1, 3))
        place = np.arange(len(key)) - np.repeat(np.cumsum(counts) - counts, counts)
        rest = np.where(place < rare, size, size - rare)
        use = wanted.value.keep(key) if wanted else slice(None)
        yield pa.RecordBatch.from_pydict({"key": pa.array(key[use]), "node": pa.array(node[use]), "size": pa.array(size[use]), "rest": pa.array(rest[use])})


def _unpacked(signed: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """The ``key_rows`` of all sets, or those of ``wanted`` keys."""
    return (signed.filter("keys is not null").select("node", "n_shingles", "keys", "rare")
            .mapInArrow(lambda batches: key_rows(batches, wanted), "key long, node long, size long, rest long"))


def _shingle_sets(docs: DataFrame, signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) for ``nodes``: each set, packed, from one document."""
    spark = docs.sparkSession
    sources = stored(signed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "jaccard_sources")
    wanted = spark.sparkContext.broadcast(IdFilter(sources, "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(wanted.value.keep(batch.column(0).to_numpy()))) for batch in batches)
        for part, texts in sliced(chosen, 1):
            sets = list(_sets(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "node": pa.array([_node(s) for s in sets], pa.int64()),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    packed = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(pack, "doc_id long, node long, shingles binary")
    return stored(packed.join(sources, ["doc_id", "node"]).select("node", "shingles").dropDuplicates(["node"]), "jaccard_sets")


def _linked(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose sets reach the similarity."""
    def far(left: bytes, right: bytes, sizes: int) -> bool:
        return (100 + PERCENT) * least_difference(left, right) > (100 - PERCENT) * sizes

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [not far(*row) for row in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                total = (len(left) + len(right)) // 8
                both = np.sort(np.concatenate([np.frombuffer(left, _U), np.frombuffer(right, _U)]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= PERCENT * (total - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    paired = IdFilter(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
    maps = signed.filter("bitmap is not null").filter(paired.holds("node")).select("node", "n_shingles", "bitmap").dropDuplicates(["node"])
    likely = stored(pairs.join(maps.toDF("a", "na", "ma"), "a").join(maps.toDF("b", "nb", "mb"), "b")
                    .select("a", "b", "ma", "mb", (F.col("na") + F.col("nb")).alias("sizes")).mapInArrow(screen, "a long, b long"), "jaccard_likely")
    nodes = likely.select(F.col("a").alias("node")).unionByName(likely.select(F.col("b").alias("node"))).distinct()
    sets = _shingle_sets(docs, signed, nodes)
    return stored(likely.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
                  .select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long"), "jaccard_links")


def _pair(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def link_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest doc_id reachable over links, the document
    itself included. Null and empty texts have an empty set and stand alone;
    repeated rows are returned each. Only doc_id and text of ``docs`` are used.
    """
    spark = docs.sparkSession
    signed = stored(signatures(docs, shingle_frequencies(docs)), "jaccard_signatures")
    close = ((F.least("size", "other") * 100 >= F.greatest("size", "other") * PERCENT)
             & (F.least("rest", "their_rest") * (100 + PERCENT) >= (F.col("size") + F.col("other")) * PERCENT))
    # Most keys belong to one set: find the others by counting, before anything
    # beside the key is shuffled. Equal sets of different tasks count too.
    shared = stored(_unpacked(signed).groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1").select("key"), "jaccard_shared")
    kept = _unpacked(signed, spark.sparkContext.broadcast(IdFilter(shared, "key"))).repartition("key")
    member = F.struct("node", "size", "rest")
    pivots = (kept.groupBy("key").agg(F.min_by(member, F.col("size") - F.col("rest")).alias("center"), F.min("node").alias("low"), F.max(member).alias("high"))
              .filter("low != high.node").drop("low"))
    keys = stored(kept.join(pivots, "key"), "jaccard_keys")
    starred = stored(keys.select("node", "size", "rest", F.explode(F.array("center", "high")).alias("pivot"))
                     .select("node", "size", "rest", F.col("pivot.node").alias("partner"), F.col("pivot.size").alias("other"), F.col("pivot.rest").alias("their_rest"))
                     .filter("node != partner").filter(close).select(*_pair("node", "partner")).distinct(), "jaccard_pairs")
    links = _linked(docs, signed, starred)
    labels = connected_components(links)

    # Sets that share a key but ended up apart: compare them all.
    placed = (keys.select("key", "node", "size", "rest").join(labels, "node", "left")
              .select("key", "node", "size", "rest", F.coalesce("component", "node").alias("component")))
    apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("key")
    open_keys = stored(placed.join(apart, "key", "left_semi"), "jaccard_open")
    other = open_keys.select("key", F.col("node").alias("partner"), F.col("size").alias("other"), F.col("rest").alias("their_rest"),
                             F.col("component").alias("theirs"))
    rest = (open_keys.join(other, "key").filter((F.col("component") < F.col("theirs")) & close)
            .select(*_pair("node", "partner")).distinct().join(starred, ["a", "b"], "left_anti"))
    more = _linked(docs, signed, rest)
    if more.limit(1).count():
        labels = connected_components(links.unionByName(more))

    grouped = signed.join(labels, "node", "left").select(
        "doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("component"))
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of each component."""
    return without_ids(docs, stored(link_components(docs).filter("doc_id != component_id"), "jaccard_rejected"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return link_components(spark.read.parquet(f"{tables}/documents.parquet"))
