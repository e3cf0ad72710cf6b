"""Recompute the total-business Actual, Budget and Last Year figures for every
report week, resuming unfinished weeks after a stop.

Instead of running the weekly report once per week (each a scan of the fact),
the lines are reduced once to daily totals, which are checkpointed to the
shared folder. A calendar of report weeks is generated in Spark (each week's
period and fiscal-year starts from the 4-5-4 rules) and exploded into the
days of its windows, this year and the same dates last year; an equi-join on
the date then gives every week's figures. Budgets are reduced to daily totals
per "eligible from" date (a name counts once its center has opened), so the
opening rule is applied per week after the join.

Weeks are written in batches into a table partitioned by ``week_end``; a
restarted run skips the weeks already present.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weekledger.functions import calendar as cal
from weekledger.functions.calendar import fiscal_year_start_col, period_start_col, shift_years_col
from weekledger.functions.filters import center_scope
from weekledger.params import ReportParams
from weekledger.plans.scope import scoped_lines, setup
from weekledger.session import job_dir
from weekledger.sources.tables import Tables

ROWS = (("Actual", "ty"), ("Budget", "budget"), ("Last Year", "ly"))


def report_weeks(spark: SparkSession, first: date, last: date) -> DataFrame:
    """One row per Sunday ``week_end`` in [first, last] with its window starts."""
    we = F.col("week_end")
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
            .select("week_end", F.date_sub(we, 6).alias("week_start"), period_start_col(we).alias("period_start"),
                    fiscal_year_start_col(we).alias("year_start")))


def window_days(weeks: DataFrame) -> DataFrame:
    """Each week exploded into the days of its year-to-date window, this year
    ('ty') and twelve months earlier ('ly'), flagged for week and period."""
    def days(kind: str, years: int) -> DataFrame:
        def sh(c):
            return shift_years_col(F.col(c), years) if years else F.col(c)
        return (weeks.select("week_end", sh("week_start").alias("ws"), sh("period_start").alias("ps"),
                             F.explode(F.sequence(sh("year_start"), sh("week_end"))).alias("day"))
                .select("week_end", "day", F.lit(kind).alias("kind"),
                        (F.col("day") >= F.col("ws")).alias("in_wtd"), (F.col("day") >= F.col("ps")).alias("in_mtd")))
    return days("ty", 0).unionByName(days("ly", -1))


def daily_sales(t: Tables, p: ReportParams) -> DataFrame:
    lines = t.dedupe(scoped_lines(t, p, [], line_cols=["invoice_no", "line_no", "revenue"]))
    return lines.groupBy(F.col("payment_date").alias("day")).agg(F.sum("revenue").alias("amount"))


def daily_budget(t: Tables, p: ReportParams) -> DataFrame:
    """Budget per day and the first week end from which its name counts."""
    names = (center_scope(t.centers, p).filter(F.col("center_code").isNotNull())
             .groupBy(F.col("reporting_center_name").alias("center_name"))
             .agg(F.min(F.coalesce(F.col("opening_date"), F.lit(p.budget_opening_default))).alias("eligible_from")))
    b = t.budgets.distinct().join(names, "center_name")
    amount = F.coalesce(F.col("daily_service_budget"), F.lit(0)) + F.coalesce(F.col("daily_retail_budget"), F.lit(0))
    return b.groupBy(F.col("budget_date").alias("day"), "eligible_from").agg(F.sum(amount).alias("amount"))


def weekly_figures(days: DataFrame, sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Per week_end: Actual, Budget and Last Year for wtd, mtd, ytd (whole units)."""
    fact = days.join(sales, "day").select("week_end", "kind", "in_wtd", "in_mtd", "amount")
    bud = (days.filter(F.col("kind") == "ty").join(budget, "day")
           .filter(F.col("eligible_from") <= F.col("week_end"))
           .select("week_end", F.lit("budget").alias("kind"), "in_wtd", "in_mtd", "amount"))
    both = fact.unionByName(bud)
    per_week = both.groupBy("week_end", "kind").agg(
        F.sum(F.when(F.col("in_wtd"), F.col("amount"))).alias("wtd"),
        F.sum(F.when(F.col("in_mtd"), F.col("amount"))).alias("mtd"),
        F.sum("amount").alias("ytd"))
    labels = F.create_map(*[x for label, kind in ROWS for x in (F.lit(kind), F.lit(label))])
    grid = (days.select("week_end").distinct()
            .withColumn("kind", F.explode(F.array(*[F.lit(k) for _, k in ROWS]))))
    return grid.join(per_week, ["week_end", "kind"], "left").select(
        "week_end", labels[F.col("kind")].alias("act_bud"),
        *[F.round(F.coalesce(F.col(w), F.lit(0)), 0).cast("long").alias(w) for w in ("wtd", "mtd", "ytd")])


def written_weeks(spark: SparkSession, out_path: str) -> set:
    try:
        return {r["week_end"] for r in spark.read.parquet(out_path).select("week_end").distinct().collect()}
    except AnalysisException:
        return set()


def first_comparable_week_end(t: Tables) -> date:
    """The first report week with last year's figures inside the data: the
    first week of the first fiscal year that starts (within a week) twelve
    months or more after the first payment date."""
    first_day = t.lines.agg(F.min("payment_date")).first()[0]
    target = cal.shift_years(first_day, 1) - timedelta(days=6)
    start = cal.fiscal_year_start(target)
    if start < target:
        start = cal.fiscal_year_start(start + timedelta(days=371))
    return start + timedelta(days=6)


def backfill(spark: SparkSession, source: str | Tables, out_path: str, params: ReportParams | None = None,
             first_week_end: date | None = None, weeks_per_batch: int = 13,
             stop_after: int | None = None) -> None:
    """Write every week from ``first_week_end`` (default: the first week with
    last-year figures in the data) to the report week into ``out_path``
    (partitioned by week_end), batch by batch; weeks already written are
    skipped. ``stop_after`` stops after that many batches."""
    t, p = setup(spark, source, params)
    first_week_end = first_week_end or first_comparable_week_end(t)
    done = written_weeks(spark, out_path)
    all_weeks = [r["week_end"] for r in report_weeks(spark, first_week_end, p.end).select("week_end").collect()]
    todo = [w for w in all_weeks if w not in done]
    if not todo:
        return
    # Daily totals are reused by every batch: cut their lineage once.
    sales = daily_sales(t, p).checkpoint()
    budget = daily_budget(t, p).checkpoint()
    batches = [todo[i:i + weeks_per_batch] for i in range(0, len(todo), weeks_per_batch)]
    for n, batch in enumerate(batches):
        if stop_after is not None and n >= stop_after:
            break
        weeks = report_weeks(spark, batch[0], batch[-1]).filter(F.col("week_end").isin(batch))
        (weekly_figures(window_days(weeks), sales, budget)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_end").parquet(out_path))


def scorecard_backfill(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Backfill every report week into a fresh folder under the shared folder
    and return the table (week_end, act_bud, wtd, mtd, ytd)."""
    out = job_dir(spark, "scorecard_backfill")
    backfill(spark, source, out, params)
    return spark.read.parquet(out).select("week_end", "act_bud", "wtd", "mtd", "ytd")
