"""Guests over time: who comes back, and how their loyalty tier changes.

Both reports leave out walk-ins and guest 0, the shared cash-sale placeholder,
so a guest has at most one row per day once lines are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import is_sale
from weekledger.functions.measures import ratio
from weekledger.plans.scope import setup
from weekledger.sources.tables import Tables


def guest_retention_cohorts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Monthly cohorts by first visit: guests who are active again, and what
    they spend, in every later month. Months without activity have a row too."""
    t, _ = setup(spark, source, None)
    lines = t.dedupe(t.lines.filter(is_sale() & (F.col("guest_code") != 0))
                     .select("invoice_no", "line_no", "guest_code", "payment_date", "revenue"))
    months = (lines.groupBy("guest_code", F.trunc("payment_date", "month").alias("month"))
              .agg(F.sum("revenue").alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("guest_code"))))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = (months.groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count("*").alias("active_guests"), F.sum("revenue").alias("revenue")))
    last = cells.agg(F.max(F.add_months("cohort_month", F.col("months_since")))).scalar()
    # All guests of a cohort are active in its first month.
    grid = cells.filter("months_since = 0").select(
        "cohort_month", F.col("active_guests").alias("cohort_guests"),
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("months_since"))
    active = F.coalesce("active_guests", F.lit(0).cast("long"))
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_guests", active.alias("active_guests"),
        ratio(active, F.col("cohort_guests")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"))


def guest_tier_history(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row per spell of a guest in one tier, with valid-from and valid-to
    dates. The day's last line decides; lines of unknown tiers say nothing."""
    t, _ = setup(spark, source, None)
    days = (t.lines.filter(F.col("guest_code") != 0).select("guest_code", "payment_date", "invoice_no", "line_no", "tier_id")
            .join(t.tiers, "tier_id").groupBy("guest_code", "payment_date")
            .agg(F.max_by("tier_name", F.struct("invoice_no", "line_no")).alias("tier_name")))
    by_day = Window.partitionBy("guest_code").orderBy("payment_date")
    changed = F.when(F.col("tier_name") == F.lag("tier_name").over(by_day), 0).otherwise(1)
    spells = (days.withColumn("changed", changed).withColumn("spell", F.sum("changed").over(by_day))
              .groupBy("guest_code", "spell", "tier_name")
              .agg(F.min("payment_date").alias("valid_from"), F.count("*").alias("visit_days")))
    in_order = Window.partitionBy("guest_code").orderBy("spell")
    return spells.select(
        "guest_code", "valid_from", F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"), "tier_name",
        F.lag("tier_name").over(in_order).alias("previous_tier"), "visit_days")


def sales_by_held_tier(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Monthly sales by the tier each guest held on the day, and how much of
    them comes from lines without a usable tier of their own.

    The tier of a day is that of the guest's last line with a known tier; on
    days without one the tier shown before still holds. Lines are summed by
    guest and day first, so the search back in time passes days, not lines, and
    lines without a guest can't pile up.
    """
    t, _ = setup(spark, source, None)
    lines = t.dedupe(t.lines.select("invoice_no", "line_no", "guest_code", "payment_date", "tier_id", "revenue", "is_loyalty_payment"))
    lines = lines.join(t.tiers, "tier_id", "left").withColumn("guest_code", F.when(F.col("guest_code") != 0, F.col("guest_code")))
    known = F.col("tier_name").isNotNull()
    days = lines.groupBy("guest_code", "payment_date").agg(
        F.max_by(F.when(F.col("guest_code").isNotNull(), F.col("tier_name")), F.when(known, F.struct("invoice_no", "line_no"))).alias("shown"),
        F.sum(F.when(is_sale(), F.col("revenue"))).alias("sales"), F.sum(F.when(is_sale() & ~known, F.col("revenue"))).alias("recovered"))
    held = F.last("shown", ignorenulls=True).over(Window.partitionBy("guest_code").orderBy("payment_date"))
    months = (days.withColumn("tier_name", held).filter("sales is not null")
              .groupBy("guest_code", F.trunc("payment_date", "month").alias("month"), "tier_name")
              .agg(F.sum("sales").alias("sales"), F.sum("recovered").alias("recovered")))
    recovered = F.when(F.col("tier_name").isNotNull(), F.sum("recovered"))
    return months.groupBy("month", "tier_name").agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales"), F.coalesce(recovered, F.lit(0)).cast("decimal(38,4)").alias("recovered_sales"),
        F.count("guest_code").alias("guests"))


def center_guest_overlap(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Pairs of centers that share guests, with each center's guests and the
    share of them that also goes to the other.

    Guests who go to the same centers are counted together first, so pairs are
    formed once for each different set of centers and not for each guest.
    """
    t, _ = setup(spark, source, None)
    sets = (t.lines.filter(is_sale() & (F.col("guest_code") != 0)).groupBy("guest_code").agg(F.array_sort(F.collect_set("center_id")).alias("centers"))
            .groupBy("centers").agg(F.count("*").alias("guests")))
    sizes = sets.select(F.explode("centers").alias("center"), "guests").groupBy("center").agg(F.sum("guests").alias("guests"))
    pairs = (sets.filter(F.size("centers") > 1).select("guests", "centers", F.posexplode("centers").alias("at", "center_a"))
             .select("guests", "center_a", F.explode(F.slice("centers", F.col("at") + 2, F.size("centers"))).alias("center_b"))
             .groupBy("center_a", "center_b").agg(F.sum("guests").alias("shared_guests")))
    return (pairs.join(sizes.toDF("center_a", "guests_a"), "center_a").join(sizes.toDF("center_b", "guests_b"), "center_b")
            .select("center_a", "center_b", "guests_a", "guests_b", "shared_guests",
                    ratio(F.col("shared_guests"), F.col("guests_a")).alias("share_a"), ratio(F.col("shared_guests"), F.col("guests_b")).alias("share_b")))


# ---- Reference SQL ---------------------------------------------------------
GUEST_RETENTION_COHORTS_SQL = """
WITH rl AS (SELECT DISTINCT invoice_no, line_no, guest_code, payment_date, revenue FROM revenue_lines
            WHERE NOT is_loyalty_payment AND guest_code <> 0),
first AS (SELECT guest_code, date_trunc('month', min(payment_date)) AS cohort_month FROM rl GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_guests FROM first GROUP BY ALL),
spent AS (SELECT cohort_month, date_diff('month', cohort_month, payment_date) AS months_since,
                 count(DISTINCT guest_code) AS active, sum(revenue) AS revenue FROM rl JOIN first USING (guest_code) GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_guests,
                unnest(range(date_diff('month', cohort_month, (SELECT max(payment_date) FROM rl)) + 1)) AS months_since FROM sizes)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_guests,
       coalesce(active, 0) AS active_guests, coalesce(active, 0) / cohort_guests AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN spent USING (cohort_month, months_since)
"""

GUEST_TIER_HISTORY_SQL = """
WITH days AS (SELECT guest_code, payment_date, tier_name FROM revenue_lines JOIN tiers USING (tier_id) WHERE guest_code <> 0
              QUALIFY row_number() OVER (PARTITION BY guest_code, payment_date ORDER BY invoice_no DESC, line_no DESC) = 1),
starts AS (SELECT guest_code, payment_date AS valid_from, tier_name, before AS previous_tier
           FROM (SELECT *, lag(tier_name) OVER (PARTITION BY guest_code ORDER BY payment_date) AS before FROM days)
           WHERE before IS DISTINCT FROM tier_name),
spells AS (SELECT *, lead(valid_from) OVER (PARTITION BY guest_code ORDER BY valid_from) AS next FROM starts)
SELECT guest_code, valid_from, CAST(next - INTERVAL 1 DAY AS DATE) AS valid_to, s.tier_name, previous_tier, count(*) AS visit_days
FROM spells s JOIN days d USING (guest_code) WHERE payment_date >= valid_from AND (next IS NULL OR payment_date < next)
GROUP BY ALL
"""

SALES_BY_HELD_TIER_SQL = """
WITH rl AS (SELECT DISTINCT * FROM revenue_lines),
shown AS (SELECT guest_code, payment_date AS since, tier_name FROM rl JOIN tiers USING (tier_id) WHERE guest_code <> 0
          QUALIFY row_number() OVER (PARTITION BY guest_code, payment_date ORDER BY invoice_no DESC, line_no DESC) = 1),
s AS (SELECT nullif(guest_code, 0) AS guest_code, payment_date, revenue, tier_id IN (SELECT tier_id FROM tiers) AS known FROM rl WHERE is_loyalty_payment = false),
f AS (SELECT s.*, tier_name FROM s ASOF LEFT JOIN shown ON s.guest_code = shown.guest_code AND s.payment_date >= shown.since)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, tier_name, sum(revenue) AS sales,
       coalesce(sum(revenue) FILTER (WHERE tier_name IS NOT NULL AND known IS DISTINCT FROM true), 0) AS recovered_sales,
       count(DISTINCT guest_code) AS guests
FROM f GROUP BY ALL
"""

CENTER_GUEST_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT guest_code, center_id FROM revenue_lines WHERE is_loyalty_payment = false AND guest_code <> 0),
n AS (SELECT center_id, count(*) AS guests FROM v GROUP BY ALL),
s AS (SELECT a.center_id AS center_a, b.center_id AS center_b, count(*) AS shared_guests FROM v a JOIN v b USING (guest_code) WHERE a.center_id < b.center_id GROUP BY ALL)
SELECT center_a, center_b, a.guests AS guests_a, b.guests AS guests_b, shared_guests, shared_guests / a.guests AS share_a, shared_guests / b.guests AS share_b
FROM s JOIN n a ON a.center_id = center_a JOIN n b ON b.center_id = center_b
"""
