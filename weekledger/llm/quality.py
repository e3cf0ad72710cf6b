"""Quality scores from a linear model over hashed word n-grams.

Every text becomes a sparse vector of hashed n-grams: its words, and runs of
up to three word shapes (length, capitals, digits, the punctuation around the
word, whether it repeats the word before). Shapes carry over to words the
training texts never had. A logistic regression over these features is
trained with follow-the-regularised-leader updates, which keep most weights at
exactly zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.labelled import held_out, training_sample
from weekledger.llm.spans import Words, blocks, encoded, mix

MAX_TRAINING_ROWS = 20_000
DIMENSION_BITS = 18
SHARD_ROWS = 2_500
UPDATES = 8_000
_UPPER = np.zeros(256, np.int64)
_UPPER[0x41:0x5B] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[0x30:0x3A] = 1
_MARK = np.zeros(256, np.int64)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 1


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-gram slots, their values, and each text's first entry.

    A slot's value grows with the logarithm of its count; each text's values
    have length one. A text without words has the bias slot alone.
    """
    words = Words(texts)
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    n = len(words.start)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    shape = np.zeros(n, np.int64)
    if n:
        size = words.end - words.start
        for kind in (_UPPER, _DIGIT, _MARK):
            total = np.concatenate([[0], np.cumsum(kind[raw])])
            count = total[words.end] - total[words.start]
            shape = shape * 4 + np.where(count == size, 3, np.minimum(count, 2))
        again = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])])
        shape = (shape * 8 + np.minimum(size // 3, 7)) * 2 + again
        last = raw[words.end - 1].astype(np.int64)
        shape = shape * 256 + np.where(_MARK[last] == 1, last, 0)
    code = mix(shape.astype(np.uint64) + np.uint64(1))
    grams, owners = [words.hashes, code], [doc, doc]
    for width in (2, 3):
        inside = doc[width - 1:] == doc[:n - width + 1] if n >= width else np.zeros(0, bool)
        gram = np.zeros(len(inside), np.uint64)
        for i in range(width):
            gram = mix(gram * np.uint64(31) + code[i:i + len(inside)] + np.uint64(width))
        grams.append(gram[inside])
        owners.append(doc[:len(inside)][inside])
    grams.append(np.zeros(len(texts), np.uint64))
    owners.append(np.arange(len(texts)))
    slots = np.concatenate(grams) >> np.uint64(64 - DIMENSION_BITS)
    keys = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(DIMENSION_BITS)) | slots)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    value = np.log1p(np.diff(np.append(new, len(keys))))
    owner = (keys[new] >> np.uint64(DIMENSION_BITS)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    norm = np.sqrt(np.add.reduceat(value ** 2, first[:-1]))
    return (keys[new] & np.uint64((1 << DIMENSION_BITS) - 1)).astype(np.int64), value / norm[owner], first


def follow_the_leader(texts: list[bytes], labels: np.ndarray, epochs: int, alpha: float = 0.5, beta: float = 1.0,
                      l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Logistic-regression weights after per-coordinate FTRL-proximal updates,
    one example at a time."""
    z, n = np.zeros(1 << DIMENSION_BITS), np.zeros(1 << DIMENSION_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for low, high in blocks(texts):
            slots, values, first = features(texts[low:high])
            for i in range(high - low):
                at, x = slots[first[i]:first[i + 1]], values[first[i]:first[i + 1]]
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[low + i]) * x
                z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha * w
                n[at] += slope ** 2
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most about ``max_rows`` labelled documents
    outside the held-out fold: trained on parts of about ``SHARD_ROWS`` side by
    side, each for about ``UPDATES`` updates, then averaged."""
    sample = training_sample(docs, labels, "quality", max_rows)
    shards = max(1, round(sample.count() / SHARD_ROWS))

    def trained(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        weights = follow_the_leader([t.encode() if t else b"" for t in part["text"]], part["label"].to_numpy(float),
                                    epochs=int(np.clip(UPDATES / len(part), 3, 40)))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"slot": used, "weight": weights[used], "rows": len(part)})

    parts = (sample.select("text", "label", F.xxhash64("doc_id", F.lit(1)).alias("order"))
             .groupBy(F.pmod("order", F.lit(shards)).alias("shard"))
             .applyInPandas(trained, "slot long, weight double, rows long")
             .groupBy("slot").agg((F.sum("weight") / shards).alias("weight")))
    weights = np.zeros(1 << DIMENSION_BITS, np.float32)
    for slot, weight in parts.collect():  # at most one row a slot
        weights[slot] = weight
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every document, null and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch.column(1))
            result = np.zeros(len(texts))
            for low, high in blocks(texts):
                slots, values, first = features(texts[low:high])
                result[low:high] = np.add.reduceat(shared.value[slots] * values, first[:-1])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(1 / (1 + np.exp(-result)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from ``labels.quality`` outside the
    held-out fold: doc_id, held_out, score, predicted (score >= 0.3)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score(docs, weights).select("doc_id", held_out().alias("held_out"), "score",
                                       (F.col("score") >= 0.3).cast("int").alias("predicted"))
