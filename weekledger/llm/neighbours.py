"""Approximate nearest neighbours by inner product, with robust-pruned graphs.

Equal vectors are one node. Nodes are dealt into shards of bounded size, and
each shard gets a directed graph: greedy searches on the growing graph propose
neighbours for a node, and robust pruning keeps a proposal only if no closer
neighbour already leads towards it, with a relaxed distance so that some long
edges stay. A query walks every shard's graph with a beam, and the nearest
nodes of all shards are merged. Inner products become distances by adding one
component that gives all vectors of a shard the same length.

All searches of a shard advance together, so each step is a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.llm.storage import stored

SHARD_NODES = 4_096
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
NEIGHBOURS = 20
QUERY_STEP = 20
QUERY_BLOCK = 1_024


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length whose distances order by the inner products."""
    squares = (vectors ** 2).sum(axis=1)
    top = squares.max(initial=0) or 1.0
    return np.column_stack([vectors, np.sqrt(np.maximum(0, top - squares))]).astype(np.float32) / np.float32(np.sqrt(top))


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, nearest first, and their
    inner products. ``edges`` holds each node's neighbours, -1 for none."""
    count = len(queries)
    rows = np.arange(count)
    seen = np.zeros((count, len(points) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((count, beam), len(points), np.int64)
    score = np.full((count, beam), -np.inf, np.float32)
    nodes[:, :len(starts)] = starts
    score[:, :len(starts)] = queries @ points[starts].T
    seen[:, starts] = True
    done = ~np.isfinite(score)
    active = rows
    while len(active):
        # Expand the two best open nodes of every search still going.
        ranked = np.where(done[active], -np.inf, score[active])
        best = np.argpartition(-ranked, 1, axis=1)[:, :2]
        valid = np.isfinite(np.take_along_axis(ranked, best, 1))
        chosen = np.where(valid, np.take_along_axis(nodes[active], best, 1), len(points))
        done[active[:, None], best] = True
        near = edges[chosen].reshape(len(active), -1)
        fresh = ~seen[active[:, None], near]
        order = np.sort(np.where(fresh, near, len(points)), axis=1)
        order[:, 1:][order[:, 1:] == order[:, :-1]] = len(points)
        seen[active[:, None], order] = True
        found = np.einsum("ijk,ik->ij", points[np.minimum(order, len(points) - 1)], queries[active])
        found[order == len(points)] = -np.inf
        all_score = np.concatenate([score[active], found], axis=1)
        all_nodes = np.concatenate([nodes[active], order], axis=1)
        all_done = np.concatenate([done[active], ~np.isfinite(found)], axis=1)
        keep = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score[active] = np.take_along_axis(all_score, keep, 1)
        nodes[active] = np.take_along_axis(all_nodes, keep, 1)
        done[active] = np.take_along_axis(all_done, keep, 1)
        active = active[~done[active].all(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)


def _pruned(points: np.ndarray, node: int, candidates: np.ndarray) -> np.ndarray:
    """Robust pruning: the nearest candidate stays and removes those that are
    closer to it, by the relaxation, than to ``node``; then the next."""
    candidates = np.unique(candidates[(candidates != node) & (candidates < len(points)) & (candidates >= 0)])
    distance = 1 - points[candidates] @ points[node]
    candidates = candidates[np.argsort(distance, kind="stable")]
    distance = np.sort(distance, kind="stable")
    between = 1 - points[candidates] @ points[candidates].T
    open_, kept = np.ones(len(candidates), bool), []
    for i in range(len(candidates)):
        if open_[i]:
            kept.append(candidates[i])
            if len(kept) == DEGREE:
                break
            # Squared distances, hence the squared relaxation.
            open_ &= RELAXATION ** 2 * between[i] > distance
    return np.array(kept, np.int64)


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (one more row than points, the last empty) and start nodes."""
    size = len(points)
    edges = np.full((size + 1, DEGREE), size, np.int64)
    starts = np.unique(np.concatenate([[np.argmax(points @ points.mean(axis=0))], np.linspace(0, size - 1, 8).astype(np.int64)]))
    order = np.random.default_rng(size).permutation(size)
    at = 0
    while at < size:
        # Batches grow with the graph, so that a node finds most of those before it.
        batch = order[at:at + max(32, at // 4)]
        at += len(batch)
        found, _ = beam_search(points, edges, starts, points[batch], BEAM)
        incoming: dict[int, list[int]] = {}
        near = points[batch] @ points[batch].T
        for i, node in enumerate(batch):
            peers = batch[np.argsort(-near[i], kind="stable")[:DEGREE]]
            chosen = _pruned(points, node, np.concatenate([found[i], edges[node], peers]))
            edges[node, :] = size
            edges[node, :len(chosen)] = chosen
            for other in chosen:
                incoming.setdefault(int(other), []).append(int(node))
        for node, new in incoming.items():
            own = edges[node][edges[node] < size]
            together = np.union1d(own, new)
            if len(together) > DEGREE:
                together = _pruned(points, node, together)
            edges[node, :] = size
            edges[node, :len(together)] = together
    return edges, starts


def _usable(column: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    vector = F.col(column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id,
    embedding), largest inner product first and smaller vec_id on ties, not
    counting the query's own vec_id.

    Returns query_id, rank, vec_id and score. Scores are computed in double
    precision from the original vectors. Vectors that are null, zero or hold a
    component that is null or not finite take no part; vectors of different
    lengths are only compared with their own kind.
    """
    own = vectors.filter(_usable("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    # Of equal vectors, no more than the k + 1 smallest ids can be answers.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (own.distinct().withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = stored(nodes.withColumn("width", F.size("embedding")), "ann_nodes")
    shards = max(1, -(-nodes.count() // SHARD_NODES))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    asked = stored(queries.filter(_usable("embedding")).select(F.col("vec_id").cast("long").alias("query_id"), "embedding",
                                                              F.size("embedding").alias("width")).distinct(), "ann_queries")
    # Each block of queries visits each shard once.
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long"))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        points = np.stack(left["embedding"].to_numpy()).astype(np.float64)
        asked = np.stack(right["embedding"].to_numpy()).astype(np.float64)
        lifted = _lifted(points)
        edges, starts = build_graph(lifted)
        ids, parts = left["ids"].to_numpy(), []
        names = right["query_id"].to_numpy()
        for at in range(0, len(asked), QUERY_BLOCK):
            block = asked[at:at + QUERY_BLOCK]
            flat = np.column_stack([block / np.linalg.norm(block, axis=1, keepdims=True), np.zeros(len(block))]).astype(np.float32)
            found, _ = beam_search(lifted, edges, starts, flat, max(BEAM, 2 * k))
            for i, near in enumerate(found):
                near = near[near < len(points)]
                score = points[near] @ block[i]
                order = np.argsort(-score, kind="stable")[:k + 1]
                counts = [len(ids[n]) for n in near[order]]
                parts.append(pd.DataFrame({"query_id": names[at + i], "vec_id": np.concatenate([ids[n] for n in near[order]]),
                                           "score": np.repeat(score[order], counts)}))
        return pd.concat(parts)

    found = (nodes.groupBy("shard", "width").cogroup(visits.groupBy("shard", "width"))
             .applyInPandas(search, "query_id long, vec_id long, score double").filter("query_id != vec_id"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every twentieth of ``embeddings``, searched
    among all of them."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
