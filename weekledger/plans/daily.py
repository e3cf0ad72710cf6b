"""Daily sales of the report week against the same date last year and budget.

A date spine (one row per day of the week, generated by Spark) guarantees a
row for days without sales. Last year's lines are keyed by their date moved
forward twelve months, so they meet this year's spine date directly; budget
rows key on their own date. All three feed one aggregation by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.calendar import shift_years_col
from weekledger.functions.filters import center_scope, in_window
from weekledger.functions.measures import ratio_or_zero, sum_if
from weekledger.operators.reshape import labelled_rows
from weekledger.params import ReportParams, Window
from weekledger.plans.scope import (
    MONEY, SQL_BRANCH, SQL_LINES, SQL_OPEN, SQL_WEEK, budget_lines, scoped_lines, setup,
)
from weekledger.sources.tables import Tables

SCOPE = {"brand": False}
DAY_NAME = "EEEE"
WEEKEND = ("Friday", "Saturday", "Sunday")


def date_spine(spark: SparkSession, window: Window) -> DataFrame:
    """One row per date of ``window`` (inclusive)."""
    days = (window.end - window.start).days + 1
    return spark.range(days).select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("date"))


def daily_figures(spark: SparkSession, t: Tables, p: ReportParams) -> DataFrame:
    """Per spine date: sales this year, last year and budget (decimals)."""
    w = p.week
    lines = t.dedupe(scoped_lines(t, p, [w, w.shifted(-1)],
                                      line_cols=["invoice_no", "line_no", "revenue"], **SCOPE))
    d = F.col("payment_date")
    is_cy = in_window(d, w)
    # 29 February has no counterpart this year; shifting would add it to the 28th.
    leap_day = (F.month(d) == 2) & (F.dayofmonth(d) == 29)
    fact = lines.filter(is_cy | ~leap_day).select(
        F.when(is_cy, d).otherwise(shift_years_col(d, 1)).alias("date"),
        F.when(is_cy, "ty").otherwise("ly").alias("kind"),
        F.col("revenue").cast(MONEY).alias("amount"))
    names = (center_scope(t.centers, p, **SCOPE)
             .select(F.col("reporting_center_name").alias("center_name")).distinct())
    budget = budget_lines(t, p, w, names).select(
        F.col("budget_date").alias("date"), F.lit("budget").alias("kind"),
        F.col("budget").cast(MONEY).alias("amount"))
    per_day = fact.unionByName(budget).groupBy("date").agg(
        *[sum_if(F.col("amount"), F.col("kind") == k).alias(k) for k in ("ty", "ly", "budget")])
    money = "decimal(38,4)"
    return (date_spine(spark, w).join(per_day, "date", "left")
            .select("date",
                    *[F.coalesce(F.col(k), F.lit(0)).cast(money).alias(f"sales_{k}")
                      for k in ("ty", "ly", "budget")]))


def _pcts(df: DataFrame) -> list:
    ty, ly, bud = F.col("sales_ty"), F.col("sales_ly"), F.col("sales_budget")
    return [ratio_or_zero(ty - ly, ly).alias("growth_pct"),
            ratio_or_zero(ty - bud, bud).alias("budget_pct")]


def daily_sales(spark: SparkSession, source: str | Tables,
                params: ReportParams | None = None) -> DataFrame:
    """Each day of the report week: sales, same date last year, budget, and
    growth and budget attainment as fractions (0 when the divisor is 0)."""
    t, p = setup(spark, source, params)
    return daily_rows(daily_figures(spark, t, p))


def daily_rows(days: DataFrame) -> DataFrame:
    """The daily table from ``daily_figures``."""
    return days.select("date", F.date_format("date", DAY_NAME).alias("label"),
                       "sales_ty", "sales_ly", "sales_budget", *_pcts(days))


def daily_sales_summary(spark: SparkSession, source: str | Tables,
                        params: ReportParams | None = None) -> DataFrame:
    """Summary rows under the daily table: 'Total', 'Weekend' (Fri-Sun) and
    'AVG' (the total over the number of days, days without sales included)."""
    t, p = setup(spark, source, params)
    return summary_rows(daily_figures(spark, t, p), (p.week.end - p.week.start).days + 1)


def summary_rows(days: DataFrame, n_days: int) -> DataFrame:
    """The summary rows from ``daily_figures`` over ``n_days`` days."""
    weekend = F.date_format("date", DAY_NAME).isin(*WEEKEND)
    money = "decimal(38,4)"
    sums = days.agg(*[F.sum(F.col(f"sales_{k}")).alias(f"t_{k}") for k in ("ty", "ly", "budget")],
                    *[sum_if(F.col(f"sales_{k}"), weekend).alias(f"w_{k}") for k in ("ty", "ly", "budget")])
    rows = []
    for label, prefix, div in (("Total", "t", None), ("Weekend", "w", None), ("AVG", "t", n_days)):
        row = {"label": F.lit(label)}
        for k in ("ty", "ly", "budget"):
            v = F.col(f"{prefix}_{k}")
            row[f"sales_{k}"] = (v if div is None else v / F.lit(div)).cast(money)
        rows.append(row)
    laid = labelled_rows(sums, rows)
    return laid.select("label", "sales_ty", "sales_ly", "sales_budget", *_pcts(laid))


# ---- Reference SQL ---------------------------------------------------------
_DAILY_BASE_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
{SQL_LINES},
f AS (SELECT rl.payment_date, rl.revenue FROM rl JOIN c USING (center_id) WHERE rl.is_loyalty_payment = false),
b AS (SELECT DISTINCT * FROM center_budgets
      WHERE center_name IN (SELECT reporting_center_name FROM c) AND budget_date BETWEEN {SQL_WEEK}),
s AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-10-14', DATE '2024-10-20', INTERVAL 1 DAY) t(d)),
days AS (
  SELECT s.date,
    CAST(coalesce((SELECT sum(revenue) FROM f WHERE f.payment_date = s.date), 0) AS DECIMAL(38,4)) AS sales_ty,
    CAST(coalesce((SELECT sum(revenue) FROM f
                   WHERE CAST(f.payment_date + INTERVAL 1 YEAR AS DATE) = s.date
                     AND f.payment_date BETWEEN DATE '2023-10-14' AND DATE '2023-10-20'), 0) AS DECIMAL(38,4)) AS sales_ly,
    CAST(coalesce((SELECT sum(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0))
                   FROM b WHERE b.budget_date = s.date), 0) AS DECIMAL(38,4)) AS sales_budget
  FROM s)
"""

DAILY_SALES_SQL = _DAILY_BASE_SQL + """
SELECT date, dayname(date) AS label, sales_ty, sales_ly, sales_budget,
  coalesce((sales_ty - sales_ly) / nullif(CAST(sales_ly AS DOUBLE), 0), 0) AS growth_pct,
  coalesce((sales_ty - sales_budget) / nullif(CAST(sales_budget AS DOUBLE), 0), 0) AS budget_pct
FROM days"""

DAILY_SALES_SUMMARY_SQL = _DAILY_BASE_SQL + """,
rows AS (
  SELECT 'Total' AS label, sum(sales_ty) AS ty, sum(sales_ly) AS ly, sum(sales_budget) AS bu FROM days
  UNION ALL
  SELECT 'Weekend', sum(sales_ty), sum(sales_ly), sum(sales_budget) FROM days
   WHERE dayname(date) IN ('Friday', 'Saturday', 'Sunday')
  UNION ALL
  SELECT 'AVG', sum(sales_ty) / 7, sum(sales_ly) / 7, sum(sales_budget) / 7 FROM days)
SELECT label, CAST(ty AS DECIMAL(38,4)) AS sales_ty, CAST(ly AS DECIMAL(38,4)) AS sales_ly,
  CAST(bu AS DECIMAL(38,4)) AS sales_budget,
  coalesce((CAST(ty AS DECIMAL(38,4)) - CAST(ly AS DECIMAL(38,4))) / nullif(CAST(CAST(ly AS DECIMAL(38,4)) AS DOUBLE), 0), 0) AS growth_pct,
  coalesce((CAST(ty AS DECIMAL(38,4)) - CAST(bu AS DECIMAL(38,4))) / nullif(CAST(CAST(bu AS DECIMAL(38,4)) AS DOUBLE), 0), 0) AS budget_pct
FROM rows"""
