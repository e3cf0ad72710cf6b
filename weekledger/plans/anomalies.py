"""Days on which a center sold far more or less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import is_sale
from weekledger.plans.scope import SQL_LINES, setup
from weekledger.sources.tables import Tables

WEEKS = 13


def unusual_sales_days(spark: SparkSession, source: str | Tables, threshold: float = 5.0) -> DataFrame:
    """Center days whose sales lie more than ``threshold`` robust standard
    deviations from the median of the same weekday in the 13 weeks before.

    Medians are used throughout, so one earlier outlier doesn't hide the next.
    Days without lines are judged too: a missing load shows as a day of zero
    sales. Days from a center's closing on are left out.
    """
    t, _ = setup(spark, source, None)
    lines = t.dedupe(t.lines.filter(is_sale()).select("invoice_no", "line_no", "center_id", "payment_date", "revenue"))
    daily = lines.groupBy("center_id", F.col("payment_date").alias("date")).agg(F.sum("revenue").cast("decimal(38,4)").alias("sales"))
    last = t.lines.agg(F.max("payment_date")).scalar()
    spans = (daily.groupBy("center_id").agg(F.min("date").alias("first")).join(t.centers.select("center_id", "closing_date"), "center_id", "left")
             .withColumn("last", F.least(last, "closing_date")).filter("first <= last"))
    days = (spans.select("center_id", F.explode(F.sequence("first", "last")).alias("date")).join(daily, ["center_id", "date"], "left")
            .fillna({"sales": 0}))
    before = Window.partitionBy("center_id", F.dayofweek("date")).orderBy("date").rowsBetween(-WEEKS, -1)
    judged = days.withColumn("before", F.collect_list("sales").over(before)).filter(F.size("before") == WEEKS)
    # The middle one of 13.
    judged = judged.withColumn("expected", F.array_sort("before")[WEEKS // 2])
    spread = F.array_sort(F.transform("before", lambda x: F.abs(x - F.col("expected"))))[WEEKS // 2]
    score = F.try_divide((F.col("sales") - F.col("expected")).cast("double"), 1.4826 * spread.cast("double"))
    return judged.select("center_id", "date", "sales", "expected", score.alias("score")).filter(F.abs("score") > threshold)


# ---- Reference SQL ---------------------------------------------------------
UNUSUAL_SALES_DAYS_SQL = f"""
WITH {SQL_LINES},
d AS (SELECT center_id, payment_date AS date, sum(revenue) AS sales FROM rl WHERE is_loyalty_payment = false GROUP BY ALL),
s AS (SELECT center_id, min(date) AS first, least((SELECT max(payment_date) FROM revenue_lines), any_value(closing_date)) AS last
      FROM d LEFT JOIN centers USING (center_id) GROUP BY center_id),
days AS (SELECT center_id, CAST(unnest(range(first, last + 1, INTERVAL 1 DAY)) AS DATE) AS date FROM s WHERE first <= last),
a AS (SELECT center_id, date, coalesce(sales, 0) AS sales FROM days LEFT JOIN d USING (center_id, date)),
b AS (SELECT a.center_id, a.date, a.sales, CAST(median(p.sales) AS DECIMAL(38,4)) AS expected, list(p.sales) AS earlier
      FROM a JOIN a p ON p.center_id = a.center_id AND p.date < a.date AND p.date >= a.date - 91 AND dayofweek(p.date) = dayofweek(a.date)
      GROUP BY ALL HAVING count(*) = 13),
m AS (SELECT center_id, date, sales, expected, list_median(list_transform(earlier, lambda x: CAST(abs(x - expected) AS DOUBLE))) AS m FROM b)
SELECT center_id, date, sales, expected, CAST(sales - expected AS DOUBLE) / (1.4826 * m) AS score FROM m
WHERE m > 0 AND abs(CAST(sales - expected AS DOUBLE) / (1.4826 * m)) > 5
"""
