"""Bounded, reproducible samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.storage import stored


def held_out(fold: int = 0) -> Column:
    """True for the fifth of documents kept for measuring, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents (all, if fewer) outside the
    held-out fold, as (doc_id, text, label), chosen by a hash of the id.

    Only the ids and labels of the sample are broadcast, so its size bounds
    what is sent; documents are read once and not shuffled.
    """
    usable = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # A document with several labels counts with the highest.
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled_sample")
