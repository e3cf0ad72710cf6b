"""Shared building blocks of the reports: run setup, scoped lines, budgets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import budget_center_names, center_scope, in_any, in_window, is_sale
from weekledger.params import ReportParams, Window
from weekledger.sources.tables import Tables, load_tables

MONEY = "decimal(20,4)"


def setup(spark: SparkSession, source: str | Tables,
          params: ReportParams | None) -> tuple[Tables, ReportParams]:
    return load_tables(spark, source), params or ReportParams.for_run_date()


def scoped_lines(t: Tables, p: ReportParams, windows: Iterable[Window], *,
                 line_cols: Sequence[str], center_cols: Sequence[str] = (),
                 sales_only: bool = True, extra: Column | None = None,
                 **scope) -> DataFrame:
    """Invoice lines paid inside any of ``windows`` at the centers in scope.

    The date filter and the column list reach the Parquet scan; the centers
    side is a small dimension that the planner broadcasts when its measured
    size allows (and sort-merge joins otherwise).
    """
    windows = list(windows)
    cond = in_any(F.col("payment_date"), windows) if windows else F.lit(True)
    if windows and t.month_partitioned:
        # Redundant with the date bounds, but on the partition column: whole
        # months outside the windows are pruned before any file is listed.
        months = None
        for w in windows:
            m = ((F.col("payment_month") >= F.lit(w.start.strftime("%Y-%m")))
                 & (F.col("payment_month") <= F.lit(w.end.strftime("%Y-%m"))))
            months = m if months is None else (months | m)
        cond = cond & months
    if sales_only:
        cond = cond & is_sale()
    if extra is not None:
        cond = cond & extra
    cols = list(dict.fromkeys(["center_id", "payment_date", *line_cols]))
    lines = t.lines.filter(cond).select(*cols)
    centers = center_scope(t.centers, p, **scope).select("center_id", *center_cols)
    return lines.join(centers, "center_id")


def budget_lines(t: Tables, p: ReportParams, window: Window, names: DataFrame) -> DataFrame:
    """Budget rows inside ``window`` for the given center names.

    Identical rows (double loads) count once; a NULL amount adds nothing.
    ``names`` must hold distinct ``center_name`` values (plus any attributes
    to carry, e.g. region); the join to it is by exact name.
    """
    b = (t.budgets.filter(in_window(F.col("budget_date"), window))
         .distinct()
         .withColumn("service_budget", F.coalesce(F.col("daily_service_budget"), F.lit(0)))
         .withColumn("retail_budget", F.coalesce(F.col("daily_retail_budget"), F.lit(0)))
         .withColumn("budget", F.col("service_budget") + F.col("retail_budget")))
    return b.join(names, "center_name")


def report_budget_names(t: Tables, p: ReportParams, extra_cols: Sequence[str] = (), **scope) -> DataFrame:
    """Distinct budget names (with ``extra_cols``) of coded, opened centers in scope."""
    centers = center_scope(t.centers, p, **scope)
    if not extra_cols:
        return budget_center_names(centers, p)
    opened = F.coalesce(F.col("opening_date"), F.lit(p.budget_opening_default)) <= F.lit(p.end)
    return (centers.filter(F.col("center_code").isNotNull() & opened)
            .select(F.col("reporting_center_name").alias("center_name"), *extra_cols)
            .distinct())


def domain(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """A one-column table of a fixed report domain (e.g. the seven regions)."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


# ---- Reference SQL (DuckDB) for the standard report week -------------------
# The queries' own tests run these over the same Parquet tables, registered
# as views under their table names, and compare results. Dates are those of
# the standard run: week 2024-10-14..20, period from 2024-09-23, year from
# 2024-08-26, and the same dates twelve months earlier.
SQL_WEEK = "DATE '2024-10-14' AND DATE '2024-10-20'"
SQL_PERIOD = "DATE '2024-09-23' AND DATE '2024-10-20'"
SQL_YEAR = "DATE '2024-08-26' AND DATE '2024-10-20'"
SQL_WEEK_LY = "DATE '2023-10-14' AND DATE '2023-10-20'"
SQL_PERIOD_LY = "DATE '2023-09-23' AND DATE '2023-10-20'"
SQL_YEAR_LY = "DATE '2023-08-26' AND DATE '2023-10-20'"
SQL_REGIONS = "('North', 'South', 'East', 'West', 'Central', 'Coastal', 'Lakes')"

# Centers in the scorecard, and de-duplicated lines.
SQL_BRANCH = "is_reporting_branch"
SQL_OPEN = "(closing_date IS NULL OR closing_date < DATE '2022-03-01')"
SQL_BRAND = "(reporting_brand_name IS NOT NULL AND reporting_brand_name <> 'No Zone')"
SQL_SCOPE = f"{SQL_BRANCH} AND {SQL_OPEN} AND {SQL_BRAND}"
SQL_LINES = "rl AS (SELECT DISTINCT * FROM revenue_lines)"
SQL_BUDGET_NAMES = ("SELECT DISTINCT reporting_center_name AS center_name FROM c "
                    "WHERE center_code IS NOT NULL AND coalesce(opening_date, DATE '2015-01-01') <= DATE '2024-10-20'")
