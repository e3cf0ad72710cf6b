"""Running week-to-date sales and transactions per region for the report
week, updated as invoice lines stream in.

Only lines paid inside the report week are kept; each micro-batch joins them
to the (static, small) centers in the scorecard and recomputes the region
figures of the week from the week's lines table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import center_scope, in_window, is_sale
from weekledger.params import ReportParams
from weekledger.sources.tables import Tables, load_tables
from weekledger.streaming.lines import line_stream, run_to_end

COLUMNS = ["payment_date", "center_id", "invoice_no", "line_no", "revenue"]


def region_week_figures(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Per region value (as stored; NULL its own row): revenue and distinct
    invoices of de-duplicated lines."""
    per_invoice = (lines.join(centers, "center_id")
                   .groupBy("region", "invoice_no").agg(F.sum("revenue").alias("revenue")))
    return per_invoice.groupBy("region").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("transactions"))


def run_week_to_date_stream(spark: SparkSession, landing_dir: str, source: str | Tables, work_dir: str,
                            params: ReportParams | None = None, files_per_trigger: int = 1) -> str:
    """Consume landed lines into ``<work_dir>/week_to_date``; rerunning with
    the same ``work_dir`` resumes from its checkpoint. Returns the result path."""
    t = load_tables(spark, source)
    p = params or ReportParams.for_run_date()
    centers = center_scope(t.centers, p).select("center_id", "region")
    stream = line_stream(spark, landing_dir, files_per_trigger).filter(
        in_window(F.col("payment_date"), p.week) & is_sale())
    lines_table, result = f"{work_dir}/lines", f"{work_dir}/week_to_date"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The week's lines are bounded by one week of sales: recompute the
        # whole (region-sized) result from them each batch.
        batch.select(*COLUMNS).write.mode("append").parquet(lines_table)
        week = batch.sparkSession.read.parquet(lines_table).distinct()
        region_week_figures(week, centers).write.mode("overwrite").parquet(result)
    run_to_end(stream, handle, f"{work_dir}/checkpoint")
    return result


def read_week_to_date(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("region", "revenue", "transactions")
