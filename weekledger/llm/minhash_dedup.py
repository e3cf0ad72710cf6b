"""Near-duplicate documents by MinHash.

The distinct word shingles of a text form a set. Under many universal hash
functions, two sets agree in a minimum as often as they share elements. Runs of
minima are hashed into bands: sets that reach the similarity share a band almost
surely (1 - RECALL_LOSS), so bands serve as join keys. One bit of every minimum
forms a signature; candidates whose signatures differ too much for the
similarity are dropped inside the join, and the others are confirmed on the full
sets. Equal sets are one node throughout.

Within a band, each set is compared with one center, the set whose bands hold
the most others: among edited copies it is closest to the original. Links form
components by alternating large-star and small-star steps. Sets that share a band
but ended up in different components are then compared with each other, so no
link between colliding sets is lost, while a large group of copies costs
comparisons in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.components import connected_components
from weekledger.llm.spans import Words, blocks, mix, sliced
from weekledger.llm.storage import IdFilter, stored

SHINGLE_WORDS = 3
PERCENT = 85
BANDS, ROWS = 32, 6
RECALL_LOSS = (1 - (PERCENT / 100) ** ROWS) ** BANDS  # below one in a million
_U = np.uint64
_HASHES = np.random.default_rng(11).integers(0, 1 << 63, (BANDS * ROWS, 2), dtype=np.uint64) * _U(2) + _U(1)


def most_differences(percent: int = PERCENT) -> int:
    """How many signature bits sets at the similarity may differ in: the mean
    and seven standard deviations."""
    share, bits = (1 - percent / 100) / 2, BANDS * ROWS
    return int(bits * share + 7 * np.sqrt(bits * share * (1 - share)))


def shingle_sets(texts: list[bytes], width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The id and the sorted distinct shingle hashes of each text; texts
    without words have no id."""
    for low, high in blocks(texts):
        shingles, first = Words(texts[low:high]).shingles(width)
        for i in range(high - low):
            own = np.sort(shingles[first[i]:first[i + 1]])
            own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
            yield int(mix(own ^ _U(0x6A09E667F3BCC909)).sum(dtype=_U).view(np.int64)) if len(own) else None, own


def sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The band keys and the signature, as 64-bit words, of each set."""
    every = np.concatenate(sets)
    first = np.cumsum([0, *(len(s) for s in sets[:-1])])
    keys = np.tile(mix(np.arange(1, BANDS + 1, dtype=_U)), (len(sets), 1))
    bits = np.zeros((len(sets), BANDS * ROWS), np.uint8)
    for i, (factor, shift) in enumerate(_HASHES):
        # Only the upper half of the product is a universal hash.
        least = np.minimum.reduceat((every * factor + shift) >> _U(32), first)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] * _U(3) + least)
        bits[:, i] = least & _U(1)
    return keys.view(np.int64), np.packbits(bits, axis=1).view(np.int64)


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, node, signature, bands) of every document: node
    identifies its set. Signature and bands are null where the same task has
    given them for an equal set before, and for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in sliced(batches, 1):
            nodes, sets = zip(*shingle_sets(texts, width), strict=True)
            new = [i for i, node in enumerate(nodes) if node is not None and node not in seen and not seen.add(node)]
            bands, signed = [None] * len(nodes), [None] * len(nodes)
            if new:
                for i, keys, words in zip(new, *sketches([sets[i] for i in new]), strict=True):
                    bands[i], signed[i] = keys, words
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(nodes, pa.int64()),
                "signature": pa.array(signed, pa.list_(pa.int64())), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, node long, signature array<long>, bands array<long>")


def _close(size: str, other_size: str, signature: str, other_signature: str, percent: int) -> Column:
    """Whether sizes and signatures of two sets allow for the similarity."""
    differing = sum((F.bit_count(F.col(signature)[i].bitwiseXOR(F.col(other_signature)[i])) for i in range(BANDS * ROWS // 64)), F.lit(0))
    return (F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent) & (differing <= most_differences(percent))


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles) for ``nodes``: each set, packed, once."""
    wanted = docs.sparkSession.sparkContext.broadcast(IdFilter(nodes, "node"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}
        for _, texts in sliced(batches, 0):
            found = [(node, own) for node, own in shingle_sets(texts, width) if node not in seen and not seen.add(node)]
            keep = wanted.value.keep(np.array([node for node, _ in found], np.int64))
            found = [pair for pair, kept in zip(found, keep, strict=True) if kept]
            yield pa.RecordBatch.from_pydict({"node": pa.array([node for node, _ in found], pa.int64()),
                                              "shingles": pa.array([own.tobytes() for _, own in found], pa.binary())})

    return stored(docs.select("text").mapInArrow(pack, "node long, shingles binary").join(nodes, "node", "left_semi").dropDuplicates(["node"]), "minhash_sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full sets reach the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(left, _U), np.frombuffer(right, _U)]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
                  .mapInArrow(compare, "a long, b long"), "minhash_links")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, size, place): the first shingles of each set in one order
    for all ``sets``, rarest first, as many as it takes for similar sets to
    share one. Shingles that no other set holds are left out."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = batch.column(1).to_pylist()
                yield pa.RecordBatch.from_pydict({"node": pa.array(np.repeat(batch.column(0).to_numpy(), [len(s) // 8 for s in packed])),
                                                  "shingle": pa.array(np.frombuffer(b"".join(packed), np.int64))})

    every = sets.mapInArrow(unpack, "node long, shingle long")
    shared = every.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    size = F.expr("length(shingles) div 8")
    ordered = (every.join(shared, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
               .join(sets.select("node", size.alias("size")), "node").withColumn("own", F.col("size") - F.size("shared")))
    # A similar set lacks at most size - least of the shingles.
    first = F.expr(f"size - (size * {percent} + 99) div 100 + 1 - own").cast("int")
    return (ordered.withColumn("first", first).filter("first > 0")
            .select("node", "size", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("first"))).alias("place", "entry"))
            .select("entry.shingle", "node", "size", (F.col("own") + F.col("place")).alias("place")))


def _pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents link if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union (``PERCENT`` or more: the bands are made
    for it). component_id is the smallest doc_id reachable over links, the
    document itself included, and kept marks the document that has it. A text
    of fewer words is one shingle. Null and empty texts have an empty set and
    stand alone; repeated rows are returned each. Only doc_id and text of
    ``docs`` are used.
    """
    if percent < PERCENT:
        raise ValueError(f"the bands find similarities of {PERCENT} percent and more")
    signed = stored(signatures(docs, width), "minhash_signatures")
    keys = signed.filter("bands is not null").select(F.explode("bands").alias("band"), "node", F.col("n_shingles").alias("size"), "signature")
    crowds = (keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("crowd"))
              .filter("low != high").select("band", "crowd"))
    members = stored(keys.join(crowds, "band"), "minhash_bands")
    weights = members.groupBy("node").agg(F.sum("crowd").alias("weight"))
    centers = (members.select("band", "node", "size", "signature").join(weights, "node").groupBy("band")
               .agg(F.max_by(F.struct("node", "size", "signature"), F.struct("weight", "node")).alias("center"))
               .select("band", F.col("center.node").alias("center"), F.col("center.size").alias("center_size"), F.col("center.signature").alias("center_signature")))
    starred = stored(members.join(centers, "band").filter((F.col("node") != F.col("center")) & _close("size", "center_size", "signature", "center_signature", percent))
                     .select(*_pair("node", "center")).distinct(), "minhash_pairs")
    sets = full_sets(docs, members.select("node").distinct(), width)
    links = confirmed(starred, sets, percent)
    labels = connected_components(links)

    # Sets that share a band but ended up apart: compare those that share one of
    # their rarest shingles and still have enough others after it.
    placed = (members.select("band", "node", "signature").join(labels, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("band")
    open_nodes = stored(placed.join(apart, "band", "left_semi").drop("band").dropDuplicates(["node"]), "minhash_open")
    rare = stored(rarest_shingles(sets.join(open_nodes, "node", "left_semi"), percent).join(open_nodes, "node"), "minhash_rare")
    other = rare.toDF(*(c if c == "shingle" else f"other_{c}" for c in rare.columns))
    enough = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    rest = stored(rare.join(other, "shingle")
                  .filter((F.col("component") < F.col("other_component")) & enough & _close("size", "other_size", "signature", "other_signature", percent))
                  .select(*_pair("node", "other_node")).distinct().join(starred, ["a", "b"], "left_anti"), "minhash_rest")
    more = confirmed(rest, sets, percent)
    if more.limit(1).count():
        labels = connected_components(links.unionByName(more))

    grouped = signed.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    found = F.coalesce("first", "doc_id")
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), (F.col("doc_id") == found).alias("kept"))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
