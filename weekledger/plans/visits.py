"""Visits over time: rolling visit frequency for every week, and how long guests
stay away."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import is_sale
from weekledger.functions.measures import ratio
from weekledger.operators.dedupe import spread
from weekledger.operators.reshape import explode_groups
from weekledger.plans.loyalty import tier_groups, with_tiers
from weekledger.plans.scope import SQL_BRANCH, SQL_OPEN, scoped_lines, setup
from weekledger.sources.tables import Tables

FIRST_WEEK_END, LAST_WEEK_END = date(2022, 9, 4), date(2024, 10, 27)


def _first_week_end(day: Column) -> Column:
    """The Sunday on or after ``day``."""
    return F.date_add(F.date_trunc("week", day).cast("date"), 6)


def _last_week_end(day: Column) -> Column:
    """The last Sunday whose twelve months still hold ``day``."""
    year_on = F.add_months(day, 12)
    # 29 February is still held by the window of 28 February next year.
    end = F.when(F.add_months(year_on, -12) < day, year_on).otherwise(F.date_sub(year_on, 1))
    return F.date_sub(F.date_trunc("week", F.date_add(end, 1)).cast("date"), 1)


def visit_frequency_history(spark: SparkSession, source: str | Tables, first: date = FIRST_WEEK_END, last: date = LAST_WEEK_END) -> DataFrame:
    """Guests, transactions and visits per guest over the twelve months up to
    every Sunday from ``first`` to ``last``, by loyalty tier, for the loyalty
    tiers together and for all lines.

    Counts are exact without counting any week anew. A visit keeps its guest in
    the count from the next Sunday until the twelve months have passed or the
    guest's next visit takes over; each such stretch adds one where it starts
    and takes one away after its end. Summing these changes week by week gives
    the guests of every window from one pass over the lines. Invoices paid over
    several days are counted the same way.
    """
    t, p = setup(spark, source, None)
    lines = with_tiers(t, scoped_lines(t, p, [], line_cols=["invoice_no", "guest_code", "tier_id"], brand=False))
    who = F.array(F.struct(F.lit("guests").alias("what"), F.col("guest_code").alias("id")), F.struct(F.lit("transactions").alias("what"), F.col("invoice_no").alias("id")))
    days = (lines.withColumn("who", F.explode(who)).select("who.*", "tier_name", "payment_date").filter("id is not null"))
    # By day too, as the lines without a guest share one guest code.
    days = spread(days, t.lines, "what", "id", "payment_date").distinct()
    # The days of one guest or invoice meet before they are copied into their
    # tier groups, so the copies never cross the shuffle. Of several rows of one
    # day only the last has a stretch: the others end before they begin.
    days = explode_groups(spread(days, t.lines, "what", "id"), "tier_name", tier_groups(p))
    begins = _first_week_end(F.col("payment_date"))
    following = F.lead("payment_date").over(Window.partitionBy("what", "id", "tier_name").orderBy("payment_date"))
    stretches = (days.withColumn("next", following)
                 .select("what", "tier_name", begins.alias("begins"),
                         F.least(_last_week_end(F.col("payment_date")), F.date_sub(_first_week_end(F.col("next")), 7)).alias("ends"))
                 .filter("ends >= begins"))
    # What starts before the first week end counts there.
    change = F.explode(F.array(F.struct(F.greatest("begins", _first_week_end(F.lit(first))).alias("week_end"), F.lit(1).alias("change")),
                               F.struct(F.date_add("ends", 7).alias("week_end"), F.lit(-1).alias("change"))))
    changes = (stretches.filter(F.col("ends") >= F.lit(first)).select("what", "tier_name", change.alias("c")).select("what", "tier_name", "c.*")
               .groupBy("tier_name", "week_end").agg(*[F.sum(F.when(F.col("what") == c, F.col("change"))).alias(c) for c in ("guests", "transactions")]))
    # Counts hold until the week before the next change.
    so_far = Window.partitionBy("tier_name").orderBy("week_end")
    until = F.least(F.date_sub(F.lead("week_end").over(so_far), 7), F.lit(last))
    counts = changes.select("tier_name", "week_end", until.alias("until"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("guests", "transactions")])
    counts = counts.filter((F.col("transactions") > 0) & (F.col("week_end") <= F.lit(last))).select(
        F.explode(F.sequence("week_end", "until", F.expr("INTERVAL 7 DAYS"))).alias("week_end"), "tier_name", "guests", "transactions")
    return counts.select("*", F.round(ratio(F.col("transactions"), F.col("guests")), 4).alias("frequency"))


def guest_return_curve(spark: SparkSession, source: str | Tables) -> DataFrame:
    """How many guests have come back so many days after a first and after a
    later visit.

    Waits that are still open count for as long as they have lasted, so recent
    visits don't make guests look less loyal: the share that returned is one
    minus the product of each day's share that stayed away.
    """
    t, _ = setup(spark, source, None)
    days = t.lines.filter(is_sale() & (F.col("guest_code") != 0)).select("guest_code", "payment_date").distinct()
    own = Window.partitionBy("guest_code").orderBy("payment_date")
    end = days.agg(F.max("payment_date")).scalar()
    following = F.lead("payment_date").over(own)
    waits = days.select(F.when(F.row_number().over(own) == 1, "first").otherwise("later").alias("visit"),
                        F.datediff(F.coalesce(following, end), "payment_date").alias("day"), following.isNotNull().alias("back"))
    ended = waits.groupBy("visit", "day").agg(F.count_if("back").alias("returned"), F.count_if(~F.col("back")).alias("open_ended"))
    grid = ended.groupBy("visit").agg(F.max("day").alias("longest")).filter("longest > 0").select("visit", F.explode(F.expr("sequence(1, longest)")).alias("day"))
    # At most a row for each day of the history.
    from_here = Window.partitionBy("visit").orderBy(F.desc("day"))
    curve = grid.join(ended, ["visit", "day"], "left").fillna(0, ["returned", "open_ended"])
    curve = curve.withColumn("waiting", F.sum(F.col("returned") + F.col("open_ended")).over(from_here))
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.partitionBy("visit").orderBy("day"))
    return curve.select("visit", "day", "waiting", "returned", "open_ended", (1 - stayed).alias("returned_share"))


# ---- Reference SQL ---------------------------------------------------------
VISIT_FREQUENCY_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
w AS (SELECT CAST(unnest(range(DATE '2022-09-04', DATE '2024-10-28', INTERVAL 7 DAY)) AS DATE) AS week_end),
f AS (SELECT DISTINCT payment_date, guest_code, invoice_no, tier_name FROM revenue_lines JOIN c USING (center_id) LEFT JOIN tiers USING (tier_id)
      WHERE is_loyalty_payment = false),
g AS (SELECT * FROM f WHERE tier_name IS NOT NULL
      UNION ALL SELECT * REPLACE ('Total Loyalty' AS tier_name) FROM f WHERE tier_name IN ('Green', 'Blue', 'Silver', 'Gold')
      UNION ALL SELECT * REPLACE ('Total' AS tier_name) FROM f)
SELECT week_end, tier_name, count(DISTINCT guest_code) AS guests, count(DISTINCT invoice_no) AS transactions,
       round(count(DISTINCT invoice_no) / nullif(count(DISTINCT guest_code), 0), 4) AS frequency
FROM w JOIN g ON payment_date > week_end - INTERVAL 12 MONTH AND payment_date <= week_end GROUP BY ALL
"""

GUEST_RETURN_CURVE_SQL = """
WITH v AS (SELECT DISTINCT guest_code, payment_date AS d FROM revenue_lines WHERE is_loyalty_payment = false AND guest_code <> 0),
n AS (SELECT guest_code, d, lead(d) OVER o AS next, row_number() OVER o AS k FROM v WINDOW o AS (PARTITION BY guest_code ORDER BY d)),
waits AS (SELECT if(k = 1, 'first', 'later') AS visit, coalesce(next, (SELECT max(d) FROM v)) - d AS length, next IS NOT NULL AS back FROM n),
days AS (SELECT visit, unnest(range(1, CAST(max(length) AS BIGINT) + 1)) AS day FROM waits GROUP BY visit),
ended AS (SELECT visit, length, count(*) AS waits, count(*) FILTER (WHERE back) AS returned FROM waits GROUP BY ALL),
a AS (SELECT visit, CAST(day AS INTEGER) AS day, CAST((SELECT sum(waits) FROM ended e WHERE e.visit = days.visit AND e.length >= day) AS BIGINT) AS waiting,
             coalesce(returned, 0) AS returned, coalesce(waits - returned, 0) AS open_ended
      FROM days LEFT JOIN ended USING (visit) WHERE ended.length = day OR ended.length IS NULL
      UNION ALL SELECT visit, CAST(day AS INTEGER), CAST((SELECT sum(waits) FROM ended e WHERE e.visit = days.visit AND e.length >= day) AS BIGINT), 0, 0
      FROM days WHERE NOT EXISTS (SELECT 1 FROM ended e WHERE e.visit = days.visit AND e.length = day))
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY visit ORDER BY day) AS returned_share FROM a
"""
