"""Store tables: per-center sales with budgets and flags, and their pivots.

``store_base`` is the per-center table everything else here derives from:
last week and the same week last year, service / retail / total revenue,
store counts (1 when the center sold anything that year) and the week's
budget by exact center name. Pivots by brand, region and category, the top
and "intensive care" lists, and the closed and new store lists are small
aggregations or top-n cuts over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import center_scope, in_window
from weekledger.functions.measures import index_pct, is_true, sum_if
from weekledger.operators.reshape import top_n
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_LINES, SQL_SCOPE, SQL_WEEK, SQL_WEEK_LY, scoped_lines, setup
from weekledger.sources.tables import Tables

def week_budget_by_name(t: Tables, p: ReportParams) -> DataFrame:
    """The week's service, retail and total budget per exact center name."""
    b = t.budgets.filter(in_window(F.col("budget_date"), p.week)).distinct()
    svc = F.coalesce(F.col("daily_service_budget"), F.lit(0))
    rtl = F.coalesce(F.col("daily_retail_budget"), F.lit(0))
    return b.groupBy("center_name").agg(
        F.sum(svc).cast("decimal(38,2)").alias("service_budget"),
        F.sum(rtl).cast("decimal(38,2)").alias("retail_budget"),
        F.sum(svc + rtl).cast("decimal(38,2)").alias("total_budget"))


def store_base_by_id(t: Tables, p: ReportParams, **scope) -> DataFrame:
    """``store_base`` keyed by center_id (kept for joins and tie-breaks)."""
    lines = t.dedupe(scoped_lines(
        t, p, [p.week, p.week.shifted(-1)],
        line_cols=["invoice_no", "line_no", "revenue", "is_service", "is_retail"], **scope))
    cy = in_window(F.col("payment_date"), p.week)
    ly = ~cy
    svc, rtl = is_true(F.col("is_service")), is_true(F.col("is_retail"))
    rev = F.col("revenue")
    money = "decimal(38,4)"
    per_center = lines.groupBy("center_id").agg(
        sum_if(rev, cy & svc).cast(money).alias("current_service_revenue"),
        sum_if(rev, cy & rtl).cast(money).alias("current_retail_revenue"),
        sum_if(rev, cy).cast(money).alias("current_total_revenue"),
        sum_if(rev, ly & svc).cast(money).alias("previous_service_revenue"),
        sum_if(rev, ly & rtl).cast(money).alias("previous_retail_revenue"),
        sum_if(rev, ly).cast(money).alias("previous_total_revenue"),
    )
    centers = center_scope(t.centers, p, **scope).select(
        "center_id", F.col("reporting_center_name").alias("center"),
        F.col("reporting_brand_name").alias("brand"), "region", "sub_region", "category", "is_icu",
        F.coalesce(F.col("closing_date").between(F.lit(p.fiscal_anchor), F.lit(p.end)), F.lit(False)).alias("is_closed"),
        F.coalesce(F.col("opening_date") >= F.lit(p.fiscal_anchor), F.lit(False)).alias("is_new"))
    budget = week_budget_by_name(t, p).withColumnRenamed("center_name", "center")
    return (per_center.join(centers, "center_id")
            .join(budget, "center", "left")
            .select("center_id", "center", "brand", "region", "sub_region", "category", "is_icu",
                    "is_closed", "is_new",
                    F.when(F.col("current_total_revenue") > 0, 1).otherwise(0).alias("current_store_count"),
                    F.when(F.col("previous_total_revenue") > 0, 1).otherwise(0).alias("previous_store_count"),
                    "current_service_revenue", "current_retail_revenue", "current_total_revenue",
                    "previous_service_revenue", "previous_retail_revenue", "previous_total_revenue",
                    "service_budget", "retail_budget", "total_budget"))


def store_base(spark: SparkSession, source: str | Tables,
               params: ReportParams | None = None) -> DataFrame:
    """Per-center sales for last week and the same week last year, with
    budgets, store counts and new, closed and watch flags."""
    t, p = setup(spark, source, params)
    return store_base_by_id(t, p).drop("center_id")


def store_pivot(spark: SparkSession, source: str | Tables, by: str,
                params: ReportParams | None = None) -> DataFrame:
    """Last week's store figures summed by ``by`` ('brand', 'region',
    'sub_region' or 'category'; NULL is its own group) with contribution, index on last year
    and on budget, and a 'Total' row."""
    t, p = setup(spark, source, params)
    return pivot_from_base(store_base_by_id(t, p), by)


def pivot_from_base(base: DataFrame, by: str) -> DataFrame:
    """The pivot of ``store_pivot`` from a per-center base table."""
    pairs = F.array(F.struct(F.col(by).alias("g"), F.lit(False).alias("t")),
                    F.struct(F.lit("Total").alias("g"), F.lit(True).alias("t")))
    grouped = (base.withColumn("_gt", F.explode(pairs))
               .groupBy(F.col("_gt.g").alias("group_value"), F.col("_gt.t").alias("is_total"))
               .agg(F.sum("current_store_count").cast("long").alias("current_store_count"),
                    F.sum("previous_store_count").cast("long").alias("previous_store_count"),
                    F.sum("current_total_revenue").cast("decimal(38,4)").alias("current_total_revenue"),
                    F.sum("previous_total_revenue").cast("decimal(38,4)").alias("previous_total_revenue"),
                    F.sum(F.coalesce(F.col("total_budget"), F.lit(0))).cast("decimal(38,2)").alias("total_budget")))
    # The pivot has one row per group value: a single-partition window is fine.
    total = F.max(F.when(F.col("is_total"), F.col("current_total_revenue"))).over(Window.partitionBy())
    return grouped.select(
        "group_value", "current_store_count", "previous_store_count", "current_total_revenue",
        "previous_total_revenue", "total_budget",
        index_pct(F.col("current_total_revenue"), total).alias("contribution"),
        index_pct(F.col("current_total_revenue"), F.col("previous_total_revenue")).alias("index_ly"),
        index_pct(F.col("current_total_revenue"), F.col("total_budget")).alias("index_budget"))


def store_pivot_brand(spark: SparkSession, source: str | Tables,
                      params: ReportParams | None = None) -> DataFrame:
    """Store figures summed by brand, with a total row."""
    return store_pivot(spark, source, "brand", params)


def store_pivot_region(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Store figures summed by region, with a total row."""
    return store_pivot(spark, source, "region", params)


def store_pivot_category(spark: SparkSession, source: str | Tables,
                         params: ReportParams | None = None) -> DataFrame:
    """Store figures summed by size category, with a total row."""
    return store_pivot(spark, source, "category", params)


def store_pivot_sub_region(spark: SparkSession, source: str | Tables,
                           params: ReportParams | None = None) -> DataFrame:
    """Store figures summed by sub-region, with a total row."""
    return store_pivot(spark, source, "sub_region", params)


def store_table_total(spark: SparkSession, source: str | Tables,
                      params: ReportParams | None = None) -> DataFrame:
    """The store table's 'Total' row: totals rebuilt from service + retail."""
    t, p = setup(spark, source, params)
    base = store_base_by_id(t, p)
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))
    s = base.agg(
        F.sum("current_store_count").cast("long").alias("current_store_count"),
        F.sum("previous_store_count").cast("long").alias("previous_store_count"),
        F.coalesce(F.sum("current_service_revenue"), F.lit(0)).cast("decimal(38,4)").alias("current_service_revenue"),
        F.coalesce(F.sum("current_retail_revenue"), F.lit(0)).cast("decimal(38,4)").alias("current_retail_revenue"),
        F.coalesce(F.sum("previous_service_revenue"), F.lit(0)).cast("decimal(38,4)").alias("previous_service_revenue"),
        F.coalesce(F.sum("previous_retail_revenue"), F.lit(0)).cast("decimal(38,4)").alias("previous_retail_revenue"),
        F.coalesce(F.sum(z("service_budget")), F.lit(0)).cast("decimal(38,2)").alias("service_budget"),
        F.coalesce(F.sum(z("retail_budget")), F.lit(0)).cast("decimal(38,2)").alias("retail_budget"))
    return s.select(
        F.lit("Total").alias("label"), "current_store_count", "previous_store_count",
        "current_service_revenue", "current_retail_revenue",
        (F.col("current_service_revenue") + F.col("current_retail_revenue")).cast("decimal(38,4)").alias("current_total_revenue"),
        "previous_service_revenue", "previous_retail_revenue",
        (F.col("previous_service_revenue") + F.col("previous_retail_revenue")).cast("decimal(38,4)").alias("previous_total_revenue"),
        "service_budget", "retail_budget",
        (F.col("service_budget") + F.col("retail_budget")).cast("decimal(38,2)").alias("total_budget"))


def _store_list(base: DataFrame) -> DataFrame:
    return base.select(
        "center", "brand", "region", "current_total_revenue", "previous_total_revenue", "total_budget",
        index_pct(F.col("current_total_revenue"), F.col("previous_total_revenue")).alias("index_ly"),
        index_pct(F.col("current_total_revenue"), F.col("total_budget")).alias("index_budget"))


def top_stores(spark: SparkSession, source: str | Tables,
               params: ReportParams | None = None) -> DataFrame:
    """The centers with the highest sales last week (ties: name), with indices."""
    t, p = setup(spark, source, params)
    return top_from_base(store_base_by_id(t, p), p.top_n_stores)


def top_from_base(base: DataFrame, n: int) -> DataFrame:
    best = top_n(base, n, [F.col("current_total_revenue").desc(), F.col("center").asc(), F.col("center_id").asc()])
    return _store_list(best)


def icu_from_base(base: DataFrame, n: int) -> DataFrame:
    worst = top_n(base.filter(F.col("current_total_revenue") > 0), n,
                  [F.col("current_total_revenue").asc(), F.col("center").asc(), F.col("center_id").asc()])
    return _store_list(worst)


def icu_stores(spark: SparkSession, source: str | Tables,
               params: ReportParams | None = None) -> DataFrame:
    """The centers with the lowest positive sales last week, for follow-up."""
    t, p = setup(spark, source, params)
    return icu_from_base(store_base_by_id(t, p), p.top_n_stores)


def closed_stores(spark: SparkSession, source: str | Tables,
                  params: ReportParams | None = None) -> DataFrame:
    """Centers closed since the fiscal-year anchor that sold in either week.

    Unlike the other store tables this one keeps centers closed after the
    closing cutoff, otherwise it could never list anything."""
    t, p = setup(spark, source, params)
    return _store_list(store_base_by_id(t, p, closing=False).filter(F.col("is_closed")))


def new_stores(spark: SparkSession, source: str | Tables,
               params: ReportParams | None = None) -> DataFrame:
    """Centers opened since the fiscal-year anchor that sold in either week."""
    t, p = setup(spark, source, params)
    return _store_list(store_base_by_id(t, p).filter(F.col("is_new")))


# ---- Reference SQL ---------------------------------------------------------
def _base_sql(scope: str) -> str:
    return f"""
WITH c AS (SELECT * FROM centers WHERE {scope}),
{SQL_LINES},
f AS (SELECT rl.*, rl.payment_date BETWEEN {SQL_WEEK} AS cy FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false
        AND (rl.payment_date BETWEEN {SQL_WEEK} OR rl.payment_date BETWEEN {SQL_WEEK_LY})),
pc AS (SELECT center_id,
         CAST(coalesce(sum(revenue) FILTER (WHERE cy AND is_service), 0) AS DECIMAL(38,4)) AS current_service_revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE cy AND is_retail), 0) AS DECIMAL(38,4)) AS current_retail_revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE cy), 0) AS DECIMAL(38,4)) AS current_total_revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE NOT cy AND is_service), 0) AS DECIMAL(38,4)) AS previous_service_revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE NOT cy AND is_retail), 0) AS DECIMAL(38,4)) AS previous_retail_revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE NOT cy), 0) AS DECIMAL(38,4)) AS previous_total_revenue
       FROM f GROUP BY center_id),
b AS (SELECT center_name,
        CAST(sum(coalesce(daily_service_budget, 0)) AS DECIMAL(38,2)) AS service_budget,
        CAST(sum(coalesce(daily_retail_budget, 0)) AS DECIMAL(38,2)) AS retail_budget,
        CAST(sum(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)) AS DECIMAL(38,2)) AS total_budget
      FROM (SELECT DISTINCT * FROM center_budgets WHERE budget_date BETWEEN {SQL_WEEK}) GROUP BY center_name),
base AS (
  SELECT c.reporting_center_name AS center, c.reporting_brand_name AS brand, c.region, c.sub_region,
         c.category, c.is_icu,
         coalesce(c.closing_date BETWEEN DATE '2024-09-01' AND DATE '2024-10-20', false) AS is_closed,
         coalesce(c.opening_date >= DATE '2024-09-01', false) AS is_new,
         CAST(CASE WHEN current_total_revenue > 0 THEN 1 ELSE 0 END AS INTEGER) AS current_store_count,
         CAST(CASE WHEN previous_total_revenue > 0 THEN 1 ELSE 0 END AS INTEGER) AS previous_store_count,
         pc.current_service_revenue, pc.current_retail_revenue, pc.current_total_revenue,
         pc.previous_service_revenue, pc.previous_retail_revenue, pc.previous_total_revenue,
         b.service_budget, b.retail_budget, b.total_budget
  FROM pc JOIN c USING (center_id) LEFT JOIN b ON b.center_name = c.reporting_center_name)
"""


_STORE_COLS = ("center, brand, region, current_total_revenue, previous_total_revenue, total_budget, "
               "100.0 * current_total_revenue / nullif(previous_total_revenue, 0) AS index_ly, "
               "100.0 * current_total_revenue / nullif(total_budget, 0) AS index_budget")

STORE_BASE_SQL = _base_sql(SQL_SCOPE) + "SELECT * FROM base"


def _pivot_sql(col: str) -> str:
    return _base_sql(SQL_SCOPE) + f""",
g AS (SELECT {col} AS group_value, sum(current_store_count) AS current_store_count,
        sum(previous_store_count) AS previous_store_count,
        CAST(sum(current_total_revenue) AS DECIMAL(38,4)) AS current_total_revenue,
        CAST(sum(previous_total_revenue) AS DECIMAL(38,4)) AS previous_total_revenue,
        CAST(sum(coalesce(total_budget, 0)) AS DECIMAL(38,2)) AS total_budget
      FROM base GROUP BY {col}
      UNION ALL
      SELECT 'Total', sum(current_store_count), sum(previous_store_count),
        CAST(sum(current_total_revenue) AS DECIMAL(38,4)), CAST(sum(previous_total_revenue) AS DECIMAL(38,4)),
        CAST(sum(coalesce(total_budget, 0)) AS DECIMAL(38,2)) FROM base)
SELECT group_value, CAST(current_store_count AS BIGINT) AS current_store_count,
       CAST(previous_store_count AS BIGINT) AS previous_store_count,
       current_total_revenue, previous_total_revenue, total_budget,
       100.0 * current_total_revenue / nullif((SELECT sum(current_total_revenue) FROM base), 0) AS contribution,
       100.0 * current_total_revenue / nullif(previous_total_revenue, 0) AS index_ly,
       100.0 * current_total_revenue / nullif(total_budget, 0) AS index_budget
FROM g"""


STORE_PIVOT_BRAND_SQL = _pivot_sql("brand")
STORE_PIVOT_REGION_SQL = _pivot_sql("region")
STORE_PIVOT_CATEGORY_SQL = _pivot_sql("category")
STORE_PIVOT_SUB_REGION_SQL = _pivot_sql("sub_region")
TOP_STORES_SQL = _base_sql(SQL_SCOPE) + f"SELECT {_STORE_COLS} FROM base ORDER BY current_total_revenue DESC, center LIMIT 10"
ICU_STORES_SQL = (_base_sql(SQL_SCOPE) + f"SELECT {_STORE_COLS} FROM base WHERE current_total_revenue > 0 "
                  "ORDER BY current_total_revenue ASC, center LIMIT 10")
CLOSED_STORES_SQL = (_base_sql("is_reporting_branch AND reporting_brand_name IS NOT NULL AND reporting_brand_name <> 'No Zone'")
                     + f"SELECT {_STORE_COLS} FROM base WHERE is_closed")
NEW_STORES_SQL = _base_sql(SQL_SCOPE) + f"SELECT {_STORE_COLS} FROM base WHERE is_new"
STORE_TABLE_TOTAL_SQL = _base_sql(SQL_SCOPE) + """
SELECT 'Total' AS label, CAST(sum(current_store_count) AS BIGINT) AS current_store_count,
  CAST(sum(previous_store_count) AS BIGINT) AS previous_store_count,
  CAST(sum(current_service_revenue) AS DECIMAL(38,4)) AS current_service_revenue,
  CAST(sum(current_retail_revenue) AS DECIMAL(38,4)) AS current_retail_revenue,
  CAST(sum(current_service_revenue) + sum(current_retail_revenue) AS DECIMAL(38,4)) AS current_total_revenue,
  CAST(sum(previous_service_revenue) AS DECIMAL(38,4)) AS previous_service_revenue,
  CAST(sum(previous_retail_revenue) AS DECIMAL(38,4)) AS previous_retail_revenue,
  CAST(sum(previous_service_revenue) + sum(previous_retail_revenue) AS DECIMAL(38,4)) AS previous_total_revenue,
  CAST(coalesce(sum(coalesce(service_budget, 0)), 0) AS DECIMAL(38,2)) AS service_budget,
  CAST(coalesce(sum(coalesce(retail_budget, 0)), 0) AS DECIMAL(38,2)) AS retail_budget,
  CAST(coalesce(sum(coalesce(service_budget, 0)), 0) + coalesce(sum(coalesce(retail_budget, 0)), 0) AS DECIMAL(38,2)) AS total_budget
FROM base"""
