"""Daily sales per center, kept up to date as invoice lines arrive.

Result table (partitioned by payment week): one row per (payment_date,
center_id) with sales revenue (loyalty-point payments excluded), distinct
transactions and distinct lines, however late a line arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import is_sale
from weekledger.streaming.lines import line_stream, run_to_end, upsert_by_week

COLUMNS = ["payment_date", "center_id", "invoice_no", "line_no", "revenue", "is_loyalty_payment"]
INVOICE = ["payment_date", "center_id", "invoice_no"]


def daily_center_sales(lines: DataFrame) -> DataFrame:
    """Per (payment_date, center_id) from de-duplicated lines."""
    per_invoice = lines.groupBy(*INVOICE).agg(
        F.sum(F.when(is_sale(), F.col("revenue"))).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    return per_invoice.groupBy("payment_date", "center_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.sum("lines").cast("long").alias("lines"))


def run_daily_sales_stream(spark: SparkSession, landing_dir: str, work_dir: str,
                           files_per_trigger: int = 1) -> str:
    """Consume all landed files into ``<work_dir>/daily_sales``; rerunning with
    the same ``work_dir`` resumes from its checkpoint. Returns the result path."""
    result = f"{work_dir}/daily_sales"
    handler = upsert_by_week(f"{work_dir}/lines", result, COLUMNS, INVOICE, daily_center_sales)
    run_to_end(line_stream(spark, landing_dir, files_per_trigger), handler, f"{work_dir}/checkpoint")
    return result


def read_daily_sales(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("payment_date", "center_id", "revenue", "transactions", "lines")
