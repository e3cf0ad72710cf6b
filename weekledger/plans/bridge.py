"""Why sales to date differ from last year, region by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import in_window
from weekledger.functions.measures import growth, ratio
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_BRAND, SQL_BRANCH, SQL_LINES, SQL_YEAR, SQL_YEAR_LY, scoped_lines, setup
from weekledger.sources.tables import Tables


def sales_change_bridge(spark: SparkSession, source: str | Tables, params: ReportParams | None = None) -> DataFrame:
    """Sales of the fiscal year to date against the same dates last year, split
    into centers gained and lost, and traffic and basket size at centers that
    sold in both. Closed centers are included: their lost sales are a cause."""
    t, p = setup(spark, source, params)
    before = p.year.shifted(-1)
    lines = t.dedupe(scoped_lines(t, p, [p.year, before], line_cols=["invoice_no", "line_no", "revenue"],
                                  center_cols=["region"], closing=False))
    # Windows longer than a year overlap, so each line is tested for both.
    invoices = lines.groupBy("region", "center_id", "invoice_no").agg(*(
        f(F.when(in_window(F.col("payment_date"), w), F.col("revenue"))).alias(f"{name}_{year}")
        for year, w in (("new", p.year), ("old", before)) for name, f in (("sales", F.sum), ("lines", F.count))))
    centers = invoices.groupBy("region", "center_id").agg(*(
        c for year in ("new", "old")
        for c in (F.coalesce(F.sum(f"sales_{year}"), F.lit(0)).alias(f"sales_{year}"),
                  F.count_if(F.col(f"lines_{year}") > 0).alias(f"visits_{year}"))))
    new, old, visits_new, visits_old = (F.col(c) for c in ("sales_new", "sales_old", "visits_new", "visits_old"))
    both = (visits_new > 0) & (visits_old > 0)

    def total(value, where=None):
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))

    return centers.groupBy("region").agg(
        total(old).cast("decimal(38,4)").alias("sales_last_year"),
        total(new, visits_old == 0).cast("decimal(38,4)").alias("gained_sales"),
        total(-old, visits_new == 0).cast("decimal(38,4)").alias("lost_sales"),
        F.round(total((visits_new - visits_old) * ratio(old, visits_old), both), 2).alias("traffic_effect"),
        F.round(total(new.cast("double") - ratio(old, visits_old) * visits_new, both), 2).alias("basket_effect"),
        total(new).cast("decimal(38,4)").alias("sales_this_year"),
        growth(total(new, both), total(old, both)).alias("comparable_growth"))


# ---- Reference SQL ---------------------------------------------------------
SALES_CHANGE_BRIDGE_SQL = f"""
WITH {SQL_LINES},
s AS (SELECT region, center_id, payment_date BETWEEN {SQL_YEAR} AS now, sum(revenue) AS s, count(DISTINCT invoice_no) AS t
      FROM rl JOIN centers USING (center_id)
      WHERE (payment_date BETWEEN {SQL_YEAR} OR payment_date BETWEEN {SQL_YEAR_LY})
        AND NOT is_loyalty_payment AND {SQL_BRANCH} AND {SQL_BRAND} GROUP BY ALL),
c AS (SELECT region, center_id, max(s) FILTER (now) AS sn, max(t) FILTER (now) AS tn,
             max(s) FILTER (NOT now) AS so, max(t) FILTER (NOT now) AS t0 FROM s GROUP BY ALL)
SELECT region, coalesce(sum(so), 0) AS sales_last_year, coalesce(sum(sn) FILTER (so IS NULL), 0) AS gained_sales,
       coalesce(-sum(so) FILTER (sn IS NULL), 0) AS lost_sales,
       round(coalesce(sum((tn - t0) * so::DOUBLE / t0), 0), 2) AS traffic_effect,
       round(coalesce(sum((sn::DOUBLE / tn - so::DOUBLE / t0) * tn), 0), 2) AS basket_effect,
       coalesce(sum(sn), 0) AS sales_this_year,
       (sum(sn) FILTER (so IS NOT NULL))::DOUBLE / nullif(sum(so) FILTER (sn IS NOT NULL), 0) - 1 AS comparable_growth
FROM c GROUP BY region
"""
