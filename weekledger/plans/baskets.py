"""Baskets: item categories bought together on one invoice, and basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.calendar import week_start_col
from weekledger.functions.filters import is_sale
from weekledger.functions.measures import ratio
from weekledger.operators.dedupe import spread
from weekledger.plans.scope import setup
from weekledger.sources.tables import Tables


def category_affinity(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Support and lift of every pair of categories that share an invoice.

    Equal baskets are counted first, so pairs are formed once for each
    different set of categories and not for each invoice.
    """
    t, _ = setup(spark, source, None)
    categories = t.items.select("item_id", F.trim("item_category").alias("category")).filter("category != ''")
    baskets = (t.lines.filter("quantity > 0").select("invoice_no", "item_id").join(categories, "item_id")
               .groupBy("invoice_no").agg(F.sort_array(F.collect_set("category")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("baskets")))
    single = baskets.select(F.explode("basket").alias("category"), "baskets").groupBy("category").agg(F.sum("baskets").alias("baskets"))
    both = (baskets.select("basket", "baskets", F.explode("basket").alias("category_a"))
            .select("baskets", "category_a", F.explode(F.filter("basket", lambda c: c > F.col("category_a"))).alias("category_b"))
            .groupBy("category_a", "category_b").agg(F.sum("baskets").alias("baskets_both")))
    total = baskets.agg(F.sum("baskets")).scalar()
    return (both.join(single.toDF("category_a", "baskets_a"), "category_a").join(single.toDF("category_b", "baskets_b"), "category_b")
            .withColumn("total", total)
            .select("category_a", "category_b", "baskets_a", "baskets_b", "baskets_both",
                    ratio(F.col("baskets_both"), F.col("total")).alias("support"),
                    ratio(F.col("baskets_both").cast("double") * F.col("total"),
                          F.col("baskets_a").cast("double") * F.col("baskets_b")).alias("lift")))


def basket_size_quantiles(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Number of baskets per center and week, and the basket value that 10, 50
    and 90 percent of them stay below.

    A basket is what one invoice brings a center in a week, refunds subtracted.
    Quantiles come from mergeable summaries of each task's baskets, off by less
    than a thousandth of the baskets, so the largest center needs no more
    memory than others.
    """
    t, _ = setup(spark, source, None)
    lines = t.lines.filter(is_sale()).select("invoice_no", "line_no", "center_id", "payment_date", "revenue")
    lines = t.dedupe(spread(lines, t.lines, "invoice_no"))
    baskets = lines.groupBy(week_start_col(F.col("payment_date")).alias("week_start"), "center_id", "invoice_no").agg(F.sum("revenue").cast("double").alias("value"))
    found = baskets.groupBy("week_start", "center_id").agg(F.count("*").alias("baskets"), F.percentile_approx("value", [0.1, 0.5, 0.9], 2000).alias("q"))
    return found.select("week_start", "center_id", "baskets", *[F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


# ---- Reference SQL ---------------------------------------------------------
CATEGORY_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, trim(item_category, ' ') AS category FROM revenue_lines JOIN item_catalog USING (item_id)
           WHERE quantity > 0 AND trim(item_category, ' ') <> ''),
n AS (SELECT category, count(*) AS n FROM b GROUP BY ALL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM b),
pairs AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS baskets_both
          FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.category < y.category GROUP BY ALL)
SELECT category_a, category_b, p.n AS baskets_a, q.n AS baskets_b, baskets_both, baskets_both / total.n AS support,
       baskets_both::DOUBLE * total.n / (p.n::DOUBLE * q.n) AS lift
FROM pairs JOIN n p ON p.category = category_a JOIN n q ON q.category = category_b, total
"""
