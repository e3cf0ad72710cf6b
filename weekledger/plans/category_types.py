"""Best and worst retail groups of the week by top item category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import in_window
from weekledger.functions.measures import growth, is_false, ratio
from weekledger.params import DAY_PACKAGE_TYPES, ReportParams
from weekledger.plans.scope import SQL_BRANCH, SQL_LINES, SQL_OPEN, SQL_WEEK, SQL_WEEK_LY, scoped_lines, setup
from weekledger.sources.tables import Tables

BEST, WORST = 20, 10


def item_pivot_by_category_type(spark: SparkSession, source: str | Tables, params: ReportParams | None = None) -> DataFrame:
    """The top categories with most and least retail revenue, against the same
    dates last year, each side with a total row (category null) that counts a
    store once however many of the categories it sells."""
    t, p = setup(spark, source, params)
    years = {"current": p.week, "py": p.week.shifted(-1)}
    lines = t.dedupe(scoped_lines(
        t, p, years.values(), line_cols=["invoice_no", "line_no", "item_id", "item_type_value", "revenue", "quantity"],
        center_cols=["reporting_center_name"], brand=False, sales_only=False, extra=is_false(F.col("is_service"))))
    packages = t.item_types.filter(F.col("item_type_name").isin(*DAY_PACKAGE_TYPES))
    categories = t.items.select("item_id", F.trim("item_category_type").alias("category")).filter("category is not null")
    stores = (lines.join(packages, "item_type_value", "left_anti").join(categories, "item_id")
              .groupBy("category", "reporting_center_name").agg(*(
                  f(F.when(in_window(F.col("payment_date"), w), F.col(c))).alias(f"{name}_{year}") for year, w in years.items()
                  for name, f, c in (("revenue", F.sum, "revenue"), ("units", F.sum, "quantity"), ("lines", F.count, "revenue")))))
    ranked = stores.groupBy("category").agg(F.sum("revenue_current").alias("revenue"), F.sum("units_current").alias("units")).filter("units > 0")
    sides = (ranked.orderBy(F.desc("revenue"), "category").limit(BEST).select(F.lit("top").alias("side"), "category")
             .unionByName(ranked.orderBy("revenue", "category").limit(WORST).select(F.lit("bottom").alias("side"), "category")))
    sums = [f"{name}_{year}" for name in ("revenue", "units", "lines") for year in years]
    rows = (stores.join(sides, "category").withColumn("category", F.explode(F.array("category", F.lit(None))))
            .groupBy("side", "category", "reporting_center_name").agg(*(F.sum(c).alias(c) for c in sums))
            .groupBy("side", "category").agg(
                *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)" if c.startswith("revenue") else "decimal(38,2)").alias(c) for c in sums[:4]),
                *(F.count_if(F.col(f"lines_{year}") > 0).alias(f"stores_{year}") for year in years)))
    total = F.max(F.when(F.col("category").isNull(), F.col("revenue_current"))).over(Window.partitionBy("side"))
    return rows.select("*", (100 * ratio(F.col("revenue_current"), total)).alias("contribution"),
                       *((100 * growth(F.col(f"{m}_current"), F.col(f"{m}_py"))).alias(f"{m}_growth") for m in ("revenue", "units")))


# ---- Reference SQL ---------------------------------------------------------
ITEM_PIVOT_BY_CATEGORY_TYPE_SQL = f"""
WITH {SQL_LINES},
l AS (SELECT trim(item_category_type, ' ') AS category, reporting_center_name AS store, revenue, quantity, payment_date BETWEEN {SQL_WEEK} AS now
      FROM rl JOIN centers USING (center_id) JOIN item_catalog USING (item_id)
      WHERE (payment_date BETWEEN {SQL_WEEK} OR payment_date BETWEEN {SQL_WEEK_LY}) AND NOT is_service AND {SQL_BRANCH} AND {SQL_OPEN}
        AND item_category_type IS NOT NULL AND coalesce(item_type_value NOT IN (
            SELECT item_type_value FROM item_types WHERE item_type_name IN ('Day Package', 'Day Package Refund')), true)),
r AS (SELECT category, sum(revenue) FILTER (now) AS revenue FROM l GROUP BY ALL HAVING sum(quantity) FILTER (now) > 0),
sides AS ((SELECT 'top' AS side, category FROM r ORDER BY revenue DESC, category LIMIT 20)
          UNION ALL (SELECT 'bottom', category FROM r ORDER BY revenue, category LIMIT 10)),
g AS (SELECT side, category, coalesce(sum(revenue) FILTER (now), 0) AS revenue_current, coalesce(sum(revenue) FILTER (NOT now), 0) AS revenue_py,
             coalesce(sum(quantity) FILTER (now), 0) AS units_current, coalesce(sum(quantity) FILTER (NOT now), 0) AS units_py,
             count(DISTINCT store) FILTER (now) AS stores_current, count(DISTINCT store) FILTER (NOT now) AS stores_py
      FROM l JOIN sides USING (category) GROUP BY GROUPING SETS ((side, category), (side)))
SELECT g.*, 100 * g.revenue_current::DOUBLE / nullif(t.revenue_current, 0) AS contribution,
       100 * (g.revenue_current::DOUBLE / nullif(g.revenue_py, 0) - 1) AS revenue_growth,
       100 * (g.units_current::DOUBLE / nullif(g.units_py, 0) - 1) AS units_growth
FROM g JOIN g t ON g.side = t.side AND t.category IS NULL
"""
