"""From raw documents to training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame; ``run`` writes
every stage's result to the shared folder and hands the next stage the table
read back, so a stage that fails can start again from its input. All stages but
the last return the columns of ``documents``.

Null and empty texts are clean and have no copies: they pass every stage and end
without pieces. Rows without a doc_id can't be rejected by it and stay, repeated
rows stay or go together, further columns are carried along, and empty tables
give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm import decontamination, jaccard_join, pieces, suffix_dedup, toxicity
from weekledger.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that score as toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut strings out of the texts that also occur elsewhere."""
    return suffix_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the remaining texts as vocabulary pieces."""
    return pieces.encode(docs, pieces.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated substrings", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
