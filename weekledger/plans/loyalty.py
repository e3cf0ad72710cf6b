"""Loyalty-tier KPIs: per tier, for all loyalty tiers together and for the
whole business.

The groups overlap ('Total Loyalty' is four tiers, 'Total' is every line,
unknown tiers included), so each line is exploded into all of its groups
before aggregating; distinct invoices and guests are then exact per group and
never summed from the tiers. Rows multiply by at most three, inside the map
tasks, and are pre-aggregated per (group, period, invoice or guest) before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.figures import Measure, figure_rows, prefixed
from weekledger.functions.filters import in_window, is_sale
from weekledger.functions.measures import index_pct, is_true, ratio, round_units
from weekledger.operators.distinct import cell_measures
from weekledger.operators.reshape import explode_groups
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_BRANCH, SQL_LINES, SQL_OPEN, SQL_SCOPE, SQL_WEEK, SQL_WEEK_LY, scoped_lines, setup
from weekledger.sources.tables import Tables

TOTAL_LOYALTY = "Total Loyalty"
TOTAL = "Total"


def tier_groups(p: ReportParams) -> list[Column]:
    tier = F.col("tier_name")
    return [tier, F.when(tier.isin(*p.loyalty_tiers), F.lit(TOTAL_LOYALTY)), F.lit(TOTAL)]


def with_tiers(t: Tables, lines: DataFrame) -> DataFrame:
    """Attach tier_name (NULL for unknown or missing tiers)."""
    return lines.join(t.tiers, "tier_id", "left")


def _weekly_by_tier(t: Tables, p: ReportParams, sales_only: bool) -> DataFrame:
    cols = ["invoice_no", "line_no", "guest_code", "tier_id", "revenue", "discount", "is_service",
            "is_retail", "is_loyalty_payment", "is_birthday_discount"]
    lines = scoped_lines(t, p, [p.week, p.week.shifted(-1)], line_cols=cols, sales_only=sales_only)

    def prepare(df: DataFrame) -> DataFrame:
        df = with_tiers(t, df).withColumn(
            "period", F.when(in_window(F.col("payment_date"), p.week), "CURRENT").otherwise("PREVIOUS"))
        return explode_groups(df, "tier_name", tier_groups(p))
    grouped = prepare(t.dedupe(lines))
    sale = is_sale()
    svc, rtl = is_true(F.col("is_service")), is_true(F.col("is_retail"))
    rev = F.col("revenue")
    return cell_measures(
        grouped, ["tier_name", "period"],
        sums={"sales": F.when(sale, rev),
              "redemption_value": F.when(is_true(F.col("is_loyalty_payment")), rev),
              "birthday_discount": F.when(is_true(F.col("is_birthday_discount")), F.col("discount")),
              "service_sales": F.when(sale & svc, rev),
              "retail_sales": F.when(sale & rtl, rev)},
        invoice_counts={"transactions": sale, "service_transactions": sale & svc,
                        "retail_transactions": sale & rtl},
        guest_counts={"unique_guests": sale}, distinct_source=prepare(lines))


def loyalty_kpi_by_tier(spark: SparkSession, source: str | Tables,
                        params: ReportParams | None = None) -> DataFrame:
    """Per tier, 'Total Loyalty' and 'Total', for last week ('CURRENT') and the
    same week last year ('PREVIOUS'): sales, transactions, guests, points
    redeemed, birthday discounts, service and retail splits, basket size."""
    t, p = setup(spark, source, params)
    m = _weekly_by_tier(t, p, sales_only=False)
    return m.select("tier_name", "period", "sales", "transactions", "unique_guests", "redemption_value",
                    "birthday_discount", "service_sales", "service_transactions", "retail_sales",
                    "retail_transactions",
                    round_units(ratio(F.col("sales"), F.col("transactions"))).alias("basket_size"))


def rolling_frequency_by_tier(t: Tables, p: ReportParams, *, scope: dict | None = None) -> DataFrame:
    """Rolling twelve months, now ('current') and a year before ('prior')."""
    current, prior = p.rolling_window(0), p.rolling_window(1)
    lines = scoped_lines(t, p, [prior, current], line_cols=["invoice_no", "guest_code", "tier_id", "is_service", "is_retail"],
                         **(scope or {"brand": False}))
    lines = with_tiers(t, lines).withColumn(
        "rolling_window", F.when(in_window(F.col("payment_date"), current), "current").otherwise("prior"))
    grouped = explode_groups(lines, "tier_name", tier_groups(p))
    svc, rtl = is_true(F.col("is_service")), is_true(F.col("is_retail"))
    every = F.lit(True)
    m = cell_measures(grouped, ["tier_name", "rolling_window"],
                      invoice_counts={"transactions": every, "service_transactions": svc,
                                      "retail_transactions": rtl},
                      guest_counts={"guests": every, "service_guests": svc, "retail_guests": rtl})

    def freq(tx: str, g: str) -> Column:
        return F.round(ratio(F.col(tx), F.col(g)), 4)
    return m.select("tier_name", "rolling_window",
                    "guests", "transactions", freq("transactions", "guests").alias("frequency"),
                    "service_guests", "service_transactions",
                    freq("service_transactions", "service_guests").alias("service_frequency"),
                    "retail_guests", "retail_transactions",
                    freq("retail_transactions", "retail_guests").alias("retail_frequency"))


def loyalty_rolling_frequency(spark: SparkSession, source: str | Tables,
                              params: ReportParams | None = None) -> DataFrame:
    """Rolling twelve-month visit frequency (transactions per guest) by tier,
    for loyalty tiers together and overall, now and a year before."""
    t, p = setup(spark, source, params)
    return rolling_frequency_by_tier(t, p)


def loyalty_contribution(spark: SparkSession, source: str | Tables,
                         params: ReportParams | None = None) -> DataFrame:
    """Each tier's share (percent) of the whole business in last week's
    sales, transactions and unique guests; 'Total' is 100."""
    t, p = setup(spark, source, params)
    cols = ["invoice_no", "line_no", "guest_code", "tier_id", "revenue"]
    lines = scoped_lines(t, p, [p.week], line_cols=cols)

    def prepare(df: DataFrame) -> DataFrame:
        return explode_groups(with_tiers(t, df), "tier_name", tier_groups(p))
    every = F.lit(True)
    m = cell_measures(prepare(t.dedupe(lines)), ["tier_name"], sums={"sales": F.col("revenue")},
                      invoice_counts={"transactions": every}, guest_counts={"guests": every},
                      distinct_source=prepare(lines))
    return _contributions(m, {"sales": "sales_contribution", "transactions": "transactions_contribution",
                              "guests": "guests_contribution"})


def _contributions(m: DataFrame, names: dict[str, str]) -> DataFrame:
    # One row per group (a handful): an unpartitioned window is cheap.
    every = Window.partitionBy()
    return m.select("tier_name", *[
        index_pct(F.col(c), F.max(F.when(F.col("tier_name") == TOTAL, F.col(c))).over(every)).alias(n)
        for c, n in names.items()])


# ---- KPI matrix: metrics as rows, tiers as columns -------------------------
MATRIX_TIERS = ("Green", "Blue", "Silver", "Gold", TOTAL_LOYALTY, "Non-loyalty", TOTAL)
# Paid only to members: other guests have no value, and the total is theirs.
MEMBER_BENEFITS = ("redemption_value", "birthday_discount")


def _matrix_measures() -> list[Measure]:
    """Business measures, the benefits with their cost per unit of sales, and
    the rolling visit frequencies."""
    found = [Measure("sales", "currency"), Measure("transactions", "count"), Measure("unique_guests", "count"),
             Measure("basket_size", "currency", over=("sales", "transactions"))]
    for benefit in MEMBER_BENEFITS:
        found += [Measure(benefit, "currency"), Measure(f"{benefit}_cost", "fraction", over=(benefit, "sales"))]
    return found + [Measure(f"{kind}frequency", "ratio", yearly=False) for kind in ("", "service_", "retail_")]


def loyalty_kpi_matrix(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """The loyalty KPI table: one row per metric and figure with a column per
    tier group; figures are the value, last year's, growth (current/previous -
    1, NULL when previous is 0) and the contribution to the total. Costs are
    fractions of sales."""
    t, p = setup(spark, source, params)
    weekly = _weekly_by_tier(t, p, sales_only=False)
    measures = _matrix_measures()
    sums = [m.name for m in measures if m.additive]
    per_tier = weekly.groupBy("tier_name").agg(
        *[F.max(F.when(F.col("period") == period, F.col(c))).alias(f"{side}{c}")
          for side, period in (("cur_", "CURRENT"), ("prev_", "PREVIOUS")) for c in sums])
    rolling = rolling_frequency_by_tier(t, p).filter(F.col("rolling_window") == "current").select(
        "tier_name", *[F.col(m.name).alias(f"cur_{m.name}") for m in measures if not m.yearly])
    # One row per tier group (a handful): unpartitioned windows are cheap.
    every = Window.partitionBy()
    wide = per_tier.join(rolling, "tier_name", "left").select(
        "*", *[F.max(F.when(F.col("tier_name") == TOTAL, F.col(f"cur_{c}"))).over(every).alias(f"total_{c}") for c in sums])
    rows = figure_rows(measures, prefixed("cur_"), prefixed("prev_"), total=prefixed("total_"))
    matrix = (wide.select("tier_name", F.explode(rows).alias("e")).select("tier_name", "e.*")
              .groupBy("metric_order", "metric", "figure", "unit")
              .pivot("tier_name", list(MATRIX_TIERS)).agg(F.first("value", ignorenulls=True)))
    members_only = F.col("metric").isin([m.name for m in measures if (m.over or (m.name,))[0] in MEMBER_BENEFITS])
    names = {tier: tier.lower().replace(" ", "_").replace("-", "_") for tier in MATRIX_TIERS}
    return matrix.select(
        "metric", "figure", "unit", "metric_order", *[F.col(f"`{tier}`").alias(names[tier]) for tier in MATRIX_TIERS[:5]],
        F.when(~members_only, F.col("`Non-loyalty`")).alias("non_loyalty"),
        F.when(members_only, F.col(f"`{TOTAL_LOYALTY}`")).otherwise(F.col(f"`{TOTAL}`")).alias("total")).orderBy("metric_order")


# ---- Reference SQL ---------------------------------------------------------
_TIER_LINES_SQL = f"""
t AS (SELECT f.*, tr.tier_name AS tn FROM f LEFT JOIN tiers tr USING (tier_id)),
g AS (SELECT t.*, grp.tier_name FROM t,
      (SELECT unnest(list_filter([t.tn, CASE WHEN t.tn IN ('Green', 'Blue', 'Silver', 'Gold') THEN 'Total Loyalty' END,
                                  'Total'], lambda x: x IS NOT NULL)) AS tier_name) grp)
"""

LOYALTY_KPI_BY_TIER_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES},
f AS (SELECT rl.*, CASE WHEN rl.payment_date BETWEEN {SQL_WEEK} THEN 'CURRENT' ELSE 'PREVIOUS' END AS period,
             rl.is_loyalty_payment = false AS sale
      FROM rl JOIN c USING (center_id)
      WHERE rl.payment_date BETWEEN {SQL_WEEK} OR rl.payment_date BETWEEN {SQL_WEEK_LY}),
{_TIER_LINES_SQL}
SELECT tier_name, period,
  CAST(coalesce(sum(revenue) FILTER (WHERE sale), 0) AS DECIMAL(38,4)) AS sales,
  count(DISTINCT invoice_no) FILTER (WHERE sale) AS transactions,
  count(DISTINCT guest_code) FILTER (WHERE sale) AS unique_guests,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_loyalty_payment), 0) AS DECIMAL(38,4)) AS redemption_value,
  CAST(coalesce(sum(discount) FILTER (WHERE is_birthday_discount), 0) AS DECIMAL(38,4)) AS birthday_discount,
  CAST(coalesce(sum(revenue) FILTER (WHERE sale AND is_service), 0) AS DECIMAL(38,4)) AS service_sales,
  count(DISTINCT invoice_no) FILTER (WHERE sale AND is_service) AS service_transactions,
  CAST(coalesce(sum(revenue) FILTER (WHERE sale AND is_retail), 0) AS DECIMAL(38,4)) AS retail_sales,
  count(DISTINCT invoice_no) FILTER (WHERE sale AND is_retail) AS retail_transactions,
  round(coalesce(sum(revenue) FILTER (WHERE sale), 0) / nullif(count(DISTINCT invoice_no) FILTER (WHERE sale), 0)) AS basket_size
FROM g GROUP BY tier_name, period
"""

LOYALTY_ROLLING_FREQUENCY_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
f AS (SELECT r.*, CASE WHEN r.payment_date > DATE '2023-10-20' THEN 'current' ELSE 'prior' END AS rolling_window
      FROM revenue_lines r JOIN c USING (center_id)
      WHERE r.is_loyalty_payment = false AND r.payment_date > DATE '2022-10-20' AND r.payment_date <= DATE '2024-10-20'),
{_TIER_LINES_SQL}
SELECT tier_name, rolling_window,
  count(DISTINCT guest_code) AS guests, count(DISTINCT invoice_no) AS transactions,
  round(count(DISTINCT invoice_no) / nullif(count(DISTINCT guest_code), 0), 4) AS frequency,
  count(DISTINCT guest_code) FILTER (WHERE is_service) AS service_guests,
  count(DISTINCT invoice_no) FILTER (WHERE is_service) AS service_transactions,
  round(count(DISTINCT invoice_no) FILTER (WHERE is_service) / nullif(count(DISTINCT guest_code) FILTER (WHERE is_service), 0), 4) AS service_frequency,
  count(DISTINCT guest_code) FILTER (WHERE is_retail) AS retail_guests,
  count(DISTINCT invoice_no) FILTER (WHERE is_retail) AS retail_transactions,
  round(count(DISTINCT invoice_no) FILTER (WHERE is_retail) / nullif(count(DISTINCT guest_code) FILTER (WHERE is_retail), 0), 4) AS retail_frequency
FROM g GROUP BY tier_name, rolling_window
"""

LOYALTY_CONTRIBUTION_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES},
f AS (SELECT rl.* FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false AND rl.payment_date BETWEEN {SQL_WEEK}),
{_TIER_LINES_SQL},
m AS (SELECT tier_name, sum(revenue) AS s, count(DISTINCT invoice_no) AS tx, count(DISTINCT guest_code) AS gu
      FROM g GROUP BY tier_name)
SELECT tier_name,
  100.0 * s / nullif((SELECT s FROM m WHERE tier_name = 'Total'), 0) AS sales_contribution,
  100.0 * tx / nullif((SELECT tx FROM m WHERE tier_name = 'Total'), 0) AS transactions_contribution,
  100.0 * gu / nullif((SELECT gu FROM m WHERE tier_name = 'Total'), 0) AS guests_contribution
FROM m
"""
