"""Whole-history tables: weekly figures per center, approximate distinct
counts from mergeable sketches, and how much late lines restate each week.

These read every line of the fact, so they are built for it: filters and
columns reach the scan, distinct counts are two-level (exact) or HLL
sketches (approximate, mergeable across days and centers), and calendars are
generated inside Spark instead of looping over weeks on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.calendar import shift_years, week_start_col
from weekledger.functions.filters import in_half_open, is_sale
from weekledger.functions.measures import is_true
from weekledger.operators.distinct import cell_measures
from weekledger.params import ReportParams
from weekledger.plans.loyalty import TOTAL
from weekledger.plans.scope import SQL_LINES, SQL_SCOPE, scoped_lines, setup
from weekledger.sources.tables import Tables

# HLL sketch size: 2^14 buckets gives ~0.8 % relative standard error; small
# sets stay in the sketch's exact list / set modes.
HLL_LG_K = 14


def weekly_center_history(spark: SparkSession, source: str | Tables,
                          params: ReportParams | None = None) -> DataFrame:
    """Per (week_start, center_id) over the whole history: sales, exact
    transactions and unique guests, service and retail sales. Centers are not
    filtered, unknown ones included."""
    t, _ = setup(spark, source, params)
    cols = ["invoice_no", "line_no", "center_id", "guest_code", "revenue", "is_service", "is_retail"]
    raw = t.lines.filter(is_sale()).select("payment_date", *cols)

    def prepare(df: DataFrame) -> DataFrame:
        return df.withColumn("week_start", week_start_col(F.col("payment_date")))
    lines = prepare(t.dedupe(raw))
    rev, every = F.col("revenue"), F.lit(True)
    m = cell_measures(lines, ["week_start", "center_id"],
                      sums={"revenue": rev, "service_revenue": F.when(is_true(F.col("is_service")), rev),
                            "retail_revenue": F.when(is_true(F.col("is_retail")), rev)},
                      invoice_counts={"transactions": every}, guest_counts={"unique_guests": every},
                      distinct_source=prepare(raw))
    return m.select("week_start", "center_id", "revenue", "transactions", "unique_guests",
                    "service_revenue", "retail_revenue")


def approx_guests_by_center_week(spark: SparkSession, source: str | Tables,
                                 params: ReportParams | None = None) -> DataFrame:
    """Approximate distinct guests per (week_start, center_id) from HLL
    sketches: map-side partial sketches, no exact distinct shuffle; repeated
    lines cannot change a sketch."""
    t, _ = setup(spark, source, params)
    lines = t.lines.filter(is_sale()).select(
        week_start_col(F.col("payment_date")).alias("week_start"), "center_id", "guest_code")
    return (lines.groupBy("week_start", "center_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("guest_code", HLL_LG_K)).alias("approx_guests")))


def daily_tier_sketches(t: Tables, p: ReportParams, since: date | None = None) -> DataFrame:
    """One row per (payment_date, tier_name): HLL sketches of guests and of
    invoices. Sketches merge, so any window's distinct counts come from the
    daily rows without touching the lines again; a table like this is built
    once and reused for many end dates."""
    lines = t.lines.filter(is_sale())
    if since is not None:
        lines = lines.filter(F.col("payment_date") > F.lit(since))
    lines = lines.select("payment_date", "tier_id", "guest_code", "invoice_no").join(t.tiers, "tier_id", "left")
    return lines.groupBy("payment_date", "tier_name").agg(
        F.hll_sketch_agg("guest_code", HLL_LG_K).alias("guest_sketch"),
        F.hll_sketch_agg("invoice_no", HLL_LG_K).alias("invoice_sketch"))


def rolling_frequency_from_sketches(daily: DataFrame, end: date) -> DataFrame:
    """Merge daily sketches over ``(end - 12 months, end]`` per tier and in total."""
    lo = shift_years(end, -1)
    window = daily.filter(in_half_open(F.col("payment_date"), lo, end))

    def estimates(df: DataFrame) -> DataFrame:
        return df.agg(F.hll_sketch_estimate(F.hll_union_agg("guest_sketch")).alias("approx_guests"),
                      F.hll_sketch_estimate(F.hll_union_agg("invoice_sketch")).alias("approx_transactions"))
    per_tier = estimates(window.filter(F.col("tier_name").isNotNull()).groupBy("tier_name"))
    total = estimates(window).select(F.lit(TOTAL).alias("tier_name"), "*")
    both = per_tier.unionByName(total)
    return both.select("tier_name", "approx_guests", "approx_transactions",
                       F.try_divide(F.col("approx_transactions").cast("double"),
                                    F.col("approx_guests").cast("double")).alias("approx_frequency"))


def approx_rolling_frequency_by_tier(spark: SparkSession, source: str | Tables,
                                     params: ReportParams | None = None, end: date | None = None) -> DataFrame:
    """Approximate rolling twelve-month visit frequency per tier and in total
    (all centers), from daily sketches merged over ``(end - 12 months, end]``."""
    t, p = setup(spark, source, params)
    end = end or p.end
    return rolling_frequency_from_sketches(daily_tier_sketches(t, p, since=shift_years(end, -1)), end)


def sunday_spine(lines: DataFrame) -> DataFrame:
    """Every Sunday from the first to the last week of the lines' payment dates,
    generated by Spark from the table's own date range."""
    bounds = lines.agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi"))
    first = F.date_add(week_start_col(F.col("lo")), 6)
    last = F.date_add(week_start_col(F.col("hi")), 6)
    return bounds.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_end"))


def report_run_time(week_end: Column) -> Column:
    """The weekly report runs the day after the week ends, at 23:59:59.999999 UTC."""
    return F.timestamp_add("MICROSECOND", F.lit(2 * 86_400_000_000 - 1),
                           F.to_timestamp(week_end.cast("string")))


def weekly_restatement(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Per report week: revenue as reported (lines loaded by the run time),
    final revenue, the restatement caused by late lines, and the late lines."""
    t, p = setup(spark, source, params)
    lines = t.dedupe(scoped_lines(t, p, [], line_cols=["invoice_no", "line_no", "revenue", "loaded_at"]))
    lines = lines.withColumn("week_end", F.date_add(week_start_col(F.col("payment_date")), 6))
    on_time = F.col("loaded_at") <= report_run_time(F.col("week_end"))
    per_week = lines.groupBy("week_end").agg(
        F.sum(F.when(on_time, F.col("revenue"))).alias("reported_revenue"),
        F.sum("revenue").alias("final_revenue"),
        F.sum(F.when(~on_time, 1).otherwise(0)).alias("late_lines"))
    spine = sunday_spine(t.lines.select("payment_date"))
    money = "decimal(38,4)"
    out = spine.join(per_week, "week_end", "left").select(
        "week_end",
        F.coalesce(F.col("reported_revenue"), F.lit(0)).cast(money).alias("reported_revenue"),
        F.coalesce(F.col("final_revenue"), F.lit(0)).cast(money).alias("final_revenue"),
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"))
    return out.select("week_end", "reported_revenue", "final_revenue",
                      (F.col("final_revenue") - F.col("reported_revenue")).cast(money).alias("restatement"),
                      "late_lines")


# ---- Reference SQL ---------------------------------------------------------
WEEKLY_CENTER_HISTORY_SQL = f"""
WITH {SQL_LINES}
SELECT CAST(date_trunc('week', payment_date) AS DATE) AS week_start, center_id,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, count(DISTINCT invoice_no) AS transactions,
  count(DISTINCT guest_code) AS unique_guests,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_service), 0) AS DECIMAL(38,4)) AS service_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_retail), 0) AS DECIMAL(38,4)) AS retail_revenue
FROM rl WHERE is_loyalty_payment = false GROUP BY ALL
"""

WEEKLY_RESTATEMENT_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES},
f AS (SELECT rl.*, CAST(date_trunc('week', payment_date) AS DATE) + 6 AS week_end FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false),
s AS (SELECT CAST(d AS DATE) AS week_end FROM generate_series(DATE '2021-09-05', DATE '2024-10-27', INTERVAL 7 DAY) t(d)),
w AS (SELECT week_end,
        sum(revenue) FILTER (WHERE loaded_at <= CAST(week_end AS TIMESTAMPTZ) + to_microseconds(172799999999)) AS rep,
        sum(revenue) AS fin,
        count(*) FILTER (WHERE loaded_at > CAST(week_end AS TIMESTAMPTZ) + to_microseconds(172799999999)) AS late
      FROM f GROUP BY week_end)
SELECT s.week_end, CAST(coalesce(rep, 0) AS DECIMAL(38,4)) AS reported_revenue,
  CAST(coalesce(fin, 0) AS DECIMAL(38,4)) AS final_revenue,
  CAST(coalesce(fin, 0) - coalesce(rep, 0) AS DECIMAL(38,4)) AS restatement, coalesce(late, 0) AS late_lines
FROM s LEFT JOIN w USING (week_end)
"""
