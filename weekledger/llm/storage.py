"""Intermediate tables in the cluster's shared folder, and id filters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.session import job_dir

PART_BITS = 15  # Spark's bitmaps hold 4,096 bytes
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand their rows to Python 4 MB at a time: batches of
    a fixed number of long texts would fill the memory on both sides."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it
    back: later steps start from the files, so a lost executor costs only the
    tasks it was running."""
    path = job_dir(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_bits(count: int, max_bits: int = 27) -> int:
    """How many bits number the slots of a bitmap for ``count`` ids."""
    return int(np.clip(np.ceil(np.log2(count * 16 + 1)), 16, max_bits))


class IdFilter:
    """A fixed-size bitmap of 64-bit ids, to drop rows before a shuffle.

    It never drops a wanted id; some unwanted ones pass, and the join that
    follows removes them. The bitmap takes two bytes an id but at most
    ``2 ** max_bits / 8`` bytes, whatever the number of ids.
    """

    def __init__(self, ids: DataFrame, column: str, max_bits: int = 27):
        count = ids.count()
        self.bits = slot_bits(count, max_bits)
        self.packed = np.zeros((1 << self.bits) // 8, np.uint8)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = self.slot(batch.column(0).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pydict({"part": pa.array(slot >> PART_BITS), "bit": pa.array(slot & ((1 << PART_BITS) - 1))})

        # Each part of the bitmap is made in one place, from the ids that fall
        # into it, and reaches the driver once.
        slots = ids.select(F.col(column).cast("long")).mapInArrow(place, "part long, bit long").repartition("part")
        for part, bits in slots.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect() if count else []:
            self.packed[part * len(bits):(part + 1) * len(bits)] = np.frombuffer(bits, np.uint8)

    def slot(self, ids: np.ndarray) -> np.ndarray:
        return ((ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def holds(self, column: str) -> Column:
        """The filter as a condition on a long column of any DataFrame."""
        shared = self

        @F.pandas_udf("boolean")
        def held(ids: pd.Series) -> pd.Series:
            return pd.Series(shared.keep(ids.fillna(0).to_numpy(np.int64)))

        return held(F.col(column).cast("long"))

    def keep(self, ids: np.ndarray) -> np.ndarray:
        slot = self.slot(ids)
        return (self.packed[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without
    a doc_id stay. Only rows whose id shares a slot with a rejected one are
    shuffled. The bitmap of these slots is a small table that is joined, so that
    no text has to wait in memory for an answer from Python."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << slot_bits(rejected.count())))
    part, bit = F.shiftright(slot, PART_BITS), slot.bitwiseAND((1 << PART_BITS) - 1)
    slots = rejected.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    marked = docs.withColumn("_part", part).join(F.broadcast(slots), "_part", "left").withColumn("_held", held).drop("_part", "_bits")
    checked = marked.filter("_held").join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")
    return marked.filter("not _held").unionByName(checked).select(*docs.columns)
