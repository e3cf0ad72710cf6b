"""The fiscal calendar dimension over the dates the fact covers.

One row per day from the first to the last payment date: its Monday-Sunday
week, 4-5-4 period and fiscal year, week and period numbers, and the same
date twelve months earlier. Reports join or filter on it instead of
recomputing calendar rules; the rules are the Spark column versions of
``functions.calendar``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.calendar import fiscal_year_start_col, period_start_col, shift_years_col, week_start_col
from weekledger.params import ReportParams
from weekledger.plans.scope import setup
from weekledger.sources.tables import Tables


def calendar_days(dates: DataFrame) -> DataFrame:
    """Calendar rows for every day between the min and max of ``dates.day``."""
    bounds = dates.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    fy, ps = fiscal_year_start_col(d), period_start_col(d)
    return days.select(
        "date",
        week_start_col(d).alias("week_start"),
        F.date_add(week_start_col(d), 6).alias("week_end"),
        ps.alias("period_start"),
        fy.alias("fiscal_year_start"),
        (F.year(fy) + 1).alias("fiscal_year"),
        (F.floor(F.datediff(d, fy) / 7) + 1).cast("int").alias("fiscal_week"),
        (F.floor(F.datediff(ps, fy) / 7)).cast("int").alias("_pw"),
        shift_years_col(d, -1).alias("same_date_last_year"),
    ).select("*", (F.floor(F.col("_pw") / 13) * 3
                   + F.when(F.col("_pw") % 13 >= 9, 3).when(F.col("_pw") % 13 >= 4, 2).otherwise(1))
             .cast("int").alias("fiscal_period")).drop("_pw")


def fiscal_calendar(spark: SparkSession, source: str | Tables,
                    params: ReportParams | None = None) -> DataFrame:
    """Fiscal calendar rows for the fact's whole payment-date range. The
    fiscal year is named after the calendar year in which it ends."""
    t, _ = setup(spark, source, params)
    return calendar_days(t.lines.select(F.col("payment_date").alias("day")))
