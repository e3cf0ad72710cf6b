"""Invoice lines as a stream, and the upsert pattern the streaming jobs share.

Lines land as Parquet files in a landing folder in load order. The stream
reads them under the declared schema and keeps no state of its own: double
loads are dropped where results are recomputed (below), so a file that
arrives late or out of order is never discarded as "late data", and nothing
grows with the number of lines seen.

Each micro-batch is handled in ``foreachBatch``: its lines are appended to a
lines table partitioned by payment week, and the result rows of the weeks
the batch touched are recomputed from that table (partition pruning reads
only those weeks) and replace those partitions of the result table. Late
lines reach back up to ~13 weeks, so a batch rereads about that much, and
week folders keep the partition count low. The stream's checkpoint
guarantees every batch is handled at least once; because results are
recomputed from the lines table, with double loads (equal rows) dropped
again there, a replayed batch changes nothing. A late line simply reopens
its week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekledger.functions.calendar import week_start_col
from weekledger.sources.tables import REVENUE_LINES


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming lines from ``landing_dir`` (oldest files first)."""
    return (spark.readStream.schema(REVENUE_LINES).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def payment_week(d) -> F.Column:
    return week_start_col(d).cast("string")


def upsert_by_week(lines_table: str, result_table: str, columns: list[str], keys: list[str],
                   compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler: append the batch's ``columns`` to the lines
    table and rewrite the result partitions of the payment weeks it touched
    with ``compute(lines of those weeks)`` (which must keep payment_date).
    The batch is read once: its weeks are noted while its lines are written.
    Lines are shuffled once, by ``keys``; double loads are dropped there, and
    ``compute`` can group by the same keys without another shuffle."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns).withColumn("week", payment_week(F.col("payment_date")))
        written = Observation()
        rows.observe(written, F.collect_set("week").alias("weeks")).write.mode("append").partitionBy("week").parquet(lines_table)
        weeks = written.get["weeks"]
        if not weeks:
            return
        affected = spark.read.parquet(lines_table).filter(F.col("week").isin(weeks))
        (compute(affected.repartition(*keys).distinct())
         .withColumn("week", payment_week(F.col("payment_date")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week").parquet(result_table))
    return handle


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
