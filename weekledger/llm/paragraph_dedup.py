"""Near-duplicate paragraphs by banded MinHash.

A paragraph is a line, or a passage: a stretch of some 25 words that begins where
a word's hash is the smallest among its neighbours. Such places depend on the
words alone, so a text that many documents share is cut alike in each of them,
however it is broken into lines, and short lines join their neighbours instead of
matching by chance. Every word lies in exactly one passage.

Equal paragraphs are one node. The nodes'
five-word shingles are sketched by MinHash, and bands of the sketch serve as
join keys: the number and width of the bands are chosen so that a pair at the
similarity threshold is almost surely found. Each colliding paragraph is
compared with two pivots of its band by exact Jaccard similarity, and verified
pairs are clustered into components. One pivot is the paragraph whose bands
hold the most others: among edited copies it is closest to the original, and
most copies link with it. Paragraphs that share a band but ended up
in different components are then compared with each other, so that a group of
copies costs comparisons in proportion to its size and no link between
colliding paragraphs is lost. One paragraph of each component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.components import connected_components
from weekledger.llm.spans import Words, mix, sliced
from weekledger.llm.storage import IdFilter, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
PASSAGE_WORDS = 12  # passages begin at least so many words apart
_U = np.uint64


def tuned_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_bands: int = 8) -> tuple[int, int]:
    """(bands, rows a band): the widest bands, hence the fewest chance
    collisions, that find a pair at ``similarity`` with probability
    ``recall`` in at most ``max_bands`` bands."""
    fitting = [(int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows))), rows) for rows in range(1, 17)]
    return max((b for b in fitting if b[0] <= max_bands), key=lambda b: b[1])


def passage_starts(words: Words) -> np.ndarray:
    """The words at which passages begin: the first of each text, and those
    whose hash is smaller than that of the ``PASSAGE_WORDS`` before and not
    larger than that of as many after."""
    count = len(words.hashes)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.ones(count, bool)
    for step in range(1, PASSAGE_WORDS + 1):
        apart = text[step:] != text[:-step]
        smaller = words.hashes[step:] < words.hashes[:-step]
        starts[step:] &= smaller | apart
        starts[:-step] &= ~smaller | apart
    starts[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(starts)


class Paragraphs:
    """The paragraphs of some texts that have words: owner text, place in it
    (line, or first word of a passage), word count, content hash and shingle
    hashes."""

    def __init__(self, texts: list[bytes], lines: bool = True):
        if lines:
            found = [(i, j, line) for i, text in enumerate(texts) for j, line in enumerate(text.split(b"\n")) if line.strip()]
            self.text = np.array([i for i, _, _ in found], np.int64)
            self.place = np.array([j for _, j, _ in found], np.int64)
            words = Words([line for _, _, line in found])
        else:
            words = Words(texts)
            starts = passage_starts(words)
            self.text = np.searchsorted(words.first, starts, "right") - 1
            self.place = starts - words.first[self.text]
            words.first = np.append(starts, len(words.hashes))
        self.size = np.diff(words.first) if len(self.text) else np.zeros(0, np.int64)
        self.shingles, self.first = words.shingles(SHINGLE_WORDS)
        # The word sequence as one value: place-dependent, summed by paragraph.
        order = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(words.hashes + order.astype(_U)), dtype=_U)])
        self.node = mix(sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64) if len(self.text) else np.zeros(0, np.int64)

    def bands(self, chosen: np.ndarray, count: int, rows: int) -> np.ndarray:
        """One key for each band of the ``chosen`` paragraphs."""
        seeds = mix(np.arange(1, count * rows + 1, dtype=_U))
        keys = np.zeros((len(chosen), count), _U)
        for i, seed in enumerate(seeds):
            # Odd multipliers permute the 64-bit values.
            least = np.minimum.reduceat(self.shingles * (seed | _U(1)), self.first[:-1])[chosen]
            keys[:, i // rows] = mix(keys[:, i // rows] + least + _U(i))
        return keys.view(np.int64)


def _pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _shingle_sets(nodes: DataFrame, docs: DataFrame, sources: DataFrame, lines: bool) -> DataFrame:
    """(node, shingles) for ``nodes``: each set, packed, from one document."""
    spark = docs.sparkSession
    owners = stored(sources.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "paragraph_owners")
    by_doc = spark.sparkContext.broadcast(IdFilter(owners, "doc_id"))
    by_node = spark.sparkContext.broadcast(IdFilter(owners, "node"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(by_doc.value.keep(b.column(0).to_numpy()))) for b in batches)
        seen = set()
        for batch, texts in sliced(chosen, 1):
            found = Paragraphs(texts, lines)
            use = [i for i in np.flatnonzero(by_node.value.keep(found.node)) if found.node[i] not in seen]
            seen.update(found.node[use])
            sets = [np.unique(found.shingles[found.first[i]:found.first[i + 1]]).tobytes() for i in use]
            yield pa.RecordBatch.from_pydict({"node": pa.array(found.node[use]), "shingles": pa.array(sets, pa.binary())})

    return stored(docs.select("doc_id", "text").mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]), "paragraph_sets")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose sets reach the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(left, _U), np.frombuffer(right, _U)]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= SIMILARITY * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
                  .select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long"), "paragraph_links")


def _shareable(sets: DataFrame) -> DataFrame:
    """(node, size, common): how many shingles a set has, and how many of them
    any other of the ``sets`` holds too."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
            if lists:
                yield pa.RecordBatch.from_pydict({"node": pa.array(np.repeat(batch.column(0).to_numpy(), [len(x) for x in lists])),
                                                  "shingle": pa.array(np.concatenate(lists))})

    own = (sets.mapInArrow(unpack, "node long, shingle long").groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("holders"))
           .filter("holders = 1").groupBy("node").agg(F.count("*").alias("own")))
    size = (F.length("shingles") / 8).cast("long")
    return sets.join(own, "node", "left").select("node", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("common"))


def passage_clusters(docs: DataFrame) -> DataFrame:
    """``paragraph_clusters`` of passages: finds shared text inside long lines
    and across line ends. Passages of fewer than ``PASSAGE_WORDS`` words, which
    only stand at the ends of a text, are left out."""
    return paragraph_clusters(docs, PASSAGE_WORDS, lines=False)


def paragraph_clusters(docs: DataFrame, min_words: int = 1, lines: bool = True) -> DataFrame:
    """Every paragraph of at least ``min_words`` words that has a near copy,
    in the same document or another. Paragraphs are ``lines`` or passages.

    Returns doc_id, paragraph (line number, or number of the passage's first
    word, from 0), n_words, cluster (an id of
    the component), kept_doc_id and removed: the first copy, by doc_id and
    line, is kept. Lines of fewer than ``SHINGLE_WORDS`` words are near copies
    if their words are equal. Null and empty texts have no paragraphs; repeated
    rows repeat their paragraphs. Rows without a doc_id are left out: nothing
    could refer to their paragraphs.
    """
    bands, rows = tuned_bands()
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in sliced(batches, 1):
            found = Paragraphs(texts, lines)
            use = np.flatnonzero(found.size >= min_words)
            new = np.array([i for i in use if found.node[i] not in seen and not seen.add(found.node[i])], np.int64)
            keys = [None] * len(found.node)
            for i, own in zip(new, found.bands(new, bands, rows) if len(new) else [], strict=True):
                keys[i] = own.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(found.text[use])), "paragraph": pa.array(found.place[use]),
                "n_words": pa.array(found.size[use].astype(np.int64)), "node": pa.array(found.node[use]),
                "keys": pa.array([keys[i] for i in use], pa.binary())})

    found = stored(docs.mapInArrow(sketch, "doc_id long, paragraph long, n_words long, node long, keys binary"), "paragraphs")
    sketched = found.filter("keys is not null").select("node", "keys")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "node": pa.array(np.repeat(batch.column(0).to_numpy(), bands))})

    keys = sketched.mapInArrow(unpack, "key long, node long")
    pivots = stored(keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("crowd"))
                    .filter("low != high").drop("low"), "paragraph_pivots")
    wanted = docs.sparkSession.sparkContext.broadcast(IdFilter(pivots, "key"))

    def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpack(batches):
            yield batch.filter(pa.array(wanted.value.keep(batch.column(0).to_numpy())))

    members = stored(sketched.mapInArrow(colliding, "key long, node long").join(pivots, "key"), "paragraph_bands")
    weights = members.groupBy("node").agg(F.sum("crowd").alias("weight"))
    centers = members.join(weights, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("center"))
    pairs = stored(members.join(centers, "key").select("node", F.explode(F.array("center", "high")).alias("pivot")).filter("node != pivot")
                   .select(*_pair("node", "pivot")).distinct(), "paragraph_pairs")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    sets = _shingle_sets(nodes, docs, found, lines)
    links = _similar(pairs, sets)
    labels = connected_components(links)

    # Paragraphs of one band in different components: compare those that hold
    # enough shingles in common with any others.
    grouped = members.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("key")
    open_bands = grouped.join(apart, "key", "left_semi").distinct()
    shareable = _shareable(sets.join(open_bands.select("node").distinct(), "node", "left_semi"))
    able = stored(open_bands.join(shareable, "node").filter(F.col("common") >= F.col("size") * SIMILARITY), "paragraph_open")
    other = able.toDF(*(f"{c}_b" if c != "key" else c for c in able.columns))
    enough = F.least("common", "common_b") * (1 + SIMILARITY) >= (F.col("size") + F.col("size_b")) * SIMILARITY - 1e-6
    rest = stored(able.join(other, "key").filter((F.col("component") < F.col("component_b")) & enough)
                  .select(*_pair("node", "node_b")).distinct().join(pairs, ["a", "b"], "left_anti"), "paragraph_rest")
    more = _similar(rest, sets)
    if more.limit(1).count():
        labels = connected_components(links.unionByName(more))
    placed = found.drop("keys").join(labels, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    first = (placed.groupBy("cluster").agg(F.count("*").alias("copies"), F.min("doc_id").alias("kept_doc_id"))
             .filter("copies > 1").drop("copies"))
    # The kept document may hold several copies; its first one stays.
    line = (placed.join(first, "cluster").filter("doc_id = kept_doc_id").groupBy("cluster")
            .agg(F.first("kept_doc_id").alias("kept_doc_id"), F.min("paragraph").alias("kept")))
    return placed.join(line, "cluster").select(
        "doc_id", "paragraph", "n_words", "cluster", "kept_doc_id",
        ((F.col("doc_id") != F.col("kept_doc_id")) | (F.col("paragraph") != F.col("kept"))).alias("removed"))


def repeated_paragraphs(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate passages across all ``documents``."""
    return passage_clusters(spark.read.parquet(f"{tables}/documents.parquet"))
