"""Load raw invoice lines into the clean fact.

Steps: read under the declared schema (a drifted column fails the load);
collapse double loads to one row per (invoice_no, line_no); send lines of
unknown centers to a quarantine table with a reason; write the clean fact
partitioned by payment month. Both outputs are overwritten, so a rerun on the
same input gives the same tables.

Layout for scale: lines are shuffled once, by ranges of (payment_month,
invoice_no, line_no), into a few partitions for each input split. Copies of a
line are equal in every column and meet in one partition, where a hash
aggregation over all columns drops them; it holds a part of a split, whatever
the size of the input. Each task has a contiguous key range, i.e. mostly a
single month, so the write emits about one file per task instead of one per
task and month, and a large month or invoice is spread over many tasks. The
quarantine path filters first (anti-join on the small center keys), so only
unknown-center lines reach its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.session import job_dir
from weekledger.sources.tables import REVENUE_LINES, read_table

FACT_COLUMNS = [f.name for f in REVENUE_LINES.fields]
UNKNOWN_CENTER = "unknown center_id"


def payment_month(d) -> F.Column:
    return F.date_format(d, "yyyy-MM")


def clean_lines(raw: DataFrame, center_ids: DataFrame, partitions: int) -> DataFrame:
    return (raw.join(center_ids, "center_id", "left_semi")
            .select(*FACT_COLUMNS)
            .withColumn("payment_month", payment_month(F.col("payment_date")))
            .repartitionByRange(partitions, "payment_month", "invoice_no", "line_no")
            .distinct())


def quarantined_lines(raw: DataFrame, center_ids: DataFrame) -> DataFrame:
    return (raw.join(center_ids, "center_id", "left_anti")
            .select(*FACT_COLUMNS).distinct()
            .withColumn("reason", F.lit(UNKNOWN_CENTER)))


def load_fact(spark: SparkSession, source_folder: str, fact_path: str, quarantine_path: str,
              partitions: int | None = None) -> None:
    """Build the clean fact at ``fact_path`` and the quarantine at
    ``quarantine_path`` from ``<source_folder>/revenue_lines.parquet``.

    ``partitions`` (output tasks, about the number of files) defaults to
    eight for each input split."""
    raw = read_table(spark, source_folder, "revenue_lines", verify=True)
    center_ids = read_table(spark, source_folder, "centers").select("center_id")
    n = partitions or 8 * max(1, raw.rdd.getNumPartitions())
    (clean_lines(raw, center_ids, n)
     .write.mode("overwrite").partitionBy("payment_month").parquet(fact_path))
    quarantined_lines(raw, center_ids).write.mode("overwrite").parquet(quarantine_path)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The clean fact with its nineteen columns (month partitions prune on
    ``payment_month`` filters)."""
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def fact_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the load into a fresh folder under the shared folder and return
    the clean fact."""
    out = job_dir(spark, "fact_load")
    load_fact(spark, source, f"{out}/fact", f"{out}/quarantine")
    return read_fact(spark, f"{out}/fact")


# ---- Reference SQL ---------------------------------------------------------
# The clean fact: one row per distinct line of a known center.
FACT_LOAD_SQL = """
SELECT DISTINCT * FROM revenue_lines WHERE center_id IN (SELECT center_id FROM centers)
"""
