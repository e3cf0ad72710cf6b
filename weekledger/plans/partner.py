"""Partner-loyalty programme measures: business-wide, rolling frequency, and
per center.

A partner line has ``is_partner_loyalty`` true, a non-partner line false;
NULL is in neither bucket. A valid partner card is non-blank after trimming
and not a lone dash. All distinct counts are exact, via per-invoice and
per-guest grains (see ``operators.distinct``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.figures import Measure
from weekledger.functions.filters import in_window
from weekledger.functions.measures import growth, is_false, is_true, ratio
from weekledger.operators.distinct import cell_measures
from weekledger.operators.reshape import top_n
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_BRANCH, SQL_LINES, SQL_OPEN, SQL_WEEK, SQL_WEEK_LY, scoped_lines, setup
from weekledger.sources.tables import Tables

SCOPE = {"brand": False}


def valid_card(card: Column) -> Column:
    """Partner card present: not NULL and, trimmed of blanks, not '' or '-'."""
    trimmed = F.trim(card)
    return F.coalesce(~trimmed.isin("", "-"), F.lit(False))


def _partner_by_period(t: Tables, p: ReportParams) -> DataFrame:
    cols = ["invoice_no", "line_no", "guest_code", "revenue", "is_partner_loyalty", "is_first_visit"]
    raw = scoped_lines(t, p, [p.week, p.week.shifted(-1)], line_cols=cols, **SCOPE)

    def prepare(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "period", F.when(in_window(F.col("payment_date"), p.week), "CURRENT").otherwise("PREVIOUS"))
    lines = prepare(t.dedupe(raw))
    partner, non = is_true(F.col("is_partner_loyalty")), is_false(F.col("is_partner_loyalty"))
    first = is_true(F.col("is_first_visit"))
    rev, every = F.col("revenue"), F.lit(True)
    return cell_measures(
        lines, ["period"],
        sums={"sales": rev, "partner_sales": F.when(partner, rev), "non_partner_sales": F.when(non, rev)},
        invoice_counts={"transactions": every, "partner_transactions": partner,
                        "non_partner_transactions": non},
        guest_counts={"unique_guests": every, "new_guests": first, "partner_new_guests": partner & first},
        distinct_source=prepare(raw))


def partner_loyalty_measures(spark: SparkSession, source: str | Tables,
                             params: ReportParams | None = None) -> DataFrame:
    """Per period ('CURRENT' week, 'PREVIOUS' same week last year): sales,
    transactions, guests and new guests, partner vs non-partner, the partner
    shares and average baskets (unrounded)."""
    t, p = setup(spark, source, params)
    m = _partner_by_period(t, p)
    c = F.col
    return m.select(
        "period", "sales", "partner_sales", "non_partner_sales", "transactions", "partner_transactions",
        "non_partner_transactions", "unique_guests", "new_guests", "partner_new_guests",
        ratio(c("partner_sales"), c("sales")).alias("partner_sales_share"),
        ratio(c("partner_transactions"), c("transactions")).alias("partner_transaction_share"),
        ratio(c("sales"), c("transactions")).alias("basket_size"),
        ratio(c("partner_sales"), c("partner_transactions")).alias("partner_basket_size"),
        ratio(c("non_partner_sales"), c("non_partner_transactions")).alias("non_partner_basket_size"))


def _rolling_partner(t: Tables, p: ReportParams) -> DataFrame:
    current, prior = p.rolling_window(0), p.rolling_window(1)
    lines = scoped_lines(t, p, [prior, current],
                         line_cols=["invoice_no", "guest_code", "partner_card", "is_service", "is_retail"], **SCOPE)
    lines = lines.withColumn("period", F.when(in_window(F.col("payment_date"), current), "CURRENT").otherwise("PREVIOUS"))
    card = valid_card(F.col("partner_card"))
    svc, rtl = is_true(F.col("is_service")), is_true(F.col("is_retail"))
    subsets = {"": F.lit(True), "card_": card, "service_": svc, "retail_": rtl,
               "card_service_": card & svc, "card_retail_": card & rtl}
    m = cell_measures(lines, ["period"],
                      invoice_counts={f"{k}tx": v for k, v in subsets.items()},
                      guest_counts={f"{k}guests": v for k, v in subsets.items()})
    return m.select("period", *[F.round(ratio(F.col(f"{k}tx"), F.col(f"{k}guests")), 4).alias(f"{k}frequency")
                                for k in subsets])


def partner_loyalty_rolling_frequency(spark: SparkSession, source: str | Tables,
                                      params: ReportParams | None = None) -> DataFrame:
    """Rolling twelve-month visit frequency, now ('CURRENT') and a year
    before ('PREVIOUS'): overall, valid partner-card holders, service, retail,
    and card holders' service and retail."""
    t, p = setup(spark, source, params)
    return _rolling_partner(t, p)


def _measures() -> dict[str, list[Measure]]:
    """The measures of the partner-loyalty table by section: all business, with
    and without the partner scheme; guests; rolling visit frequencies."""
    found = {}
    for section, kind in (("business", ""), ("partner", "partner_"), ("non_partner", "non_partner_")):
        found[section] = [Measure(f"{kind}sales", "currency", part_of="sales" if kind else None),
                          Measure(f"{kind}transactions", "count", part_of="transactions" if kind else None),
                          Measure(f"{kind}basket_size", "currency", part_of="basket_size" if kind else None)]
    found["guests"] = [Measure("unique_guests", "count"), Measure("new_guests", "count", part_of="unique_guests"),
                       Measure("partner_new_guests", "count", part_of="new_guests")]
    found["rolling_frequency"] = [Measure(f"{holder}{kind}frequency", "ratio") for holder in ("", "card_") for kind in ("", "service_", "retail_")]
    return found


def partner_loyalty_growth(spark: SparkSession, source: str | Tables,
                           params: ReportParams | None = None) -> DataFrame:
    """The partner-loyalty table: one row per measure, and one for its share
    where it is part of another, grouped in sections, with current and previous
    values and growth (current/previous - 1; 0.0 when either side is missing or
    previous is 0)."""
    t, p = setup(spark, source, params)
    both = partner_loyalty_measures(spark, t, p).join(_rolling_partner(t, p), "period", "left")
    rows = [(section, m.name, figure, unit, value) for section, measures in _measures().items() for m in measures
            for figure, (unit, value) in m.figures(F.col, F.col).items() if figure in ("value", "share")]
    structs = [F.struct(F.lit(i).alias("metric_order"), F.lit(section).alias("section"), F.lit(name).alias("metric"),
                        F.lit(figure).alias("figure"), F.lit(unit).alias("unit"), value.alias("value"))
               for i, (section, name, figure, unit, value) in enumerate(rows, start=1)]
    long = both.select("period", F.explode(F.array(*structs)).alias("e")).select("period", "e.*")
    wide = long.groupBy("metric_order", "section", "metric", "figure", "unit").agg(
        F.max(F.when(F.col("period") == "CURRENT", F.col("value"))).alias("current"),
        F.max(F.when(F.col("period") == "PREVIOUS", F.col("value"))).alias("previous"))
    return wide.select("section", "metric", "figure", "unit", "metric_order", "current", "previous",
                       F.coalesce(growth(F.col("current"), F.col("previous")), F.lit(0.0)).alias("growth")
                       ).orderBy("metric_order")


# ---- Per-center partner share ------------------------------------------------

def partner_by_center(t: Tables, p: ReportParams) -> DataFrame:
    cols = ["invoice_no", "line_no", "guest_code", "revenue", "is_partner_loyalty"]
    raw = scoped_lines(t, p, [p.week], line_cols=cols, center_cols=["reporting_center_name"], **SCOPE)
    lines = t.dedupe(raw).withColumnRenamed("reporting_center_name", "center")
    partner, every = is_true(F.col("is_partner_loyalty")), F.lit(True)
    m = cell_measures(lines, ["center"],
                      sums={"sales": F.col("revenue"), "partner_sales": F.when(partner, F.col("revenue"))},
                      invoice_counts={"transactions": every, "partner_transactions": partner},
                      guest_counts={"unique_guests": every, "partner_guests": partner},
                      distinct_source=raw.withColumnRenamed("reporting_center_name", "center"))
    return m.select("center", "sales", "partner_sales", "transactions", "partner_transactions",
                    "unique_guests", "partner_guests",
                    ratio(F.col("partner_sales"), F.col("sales")).alias("partner_sales_share"))


def partner_centers(spark: SparkSession, source: str | Tables, bottom: bool = False,
                    params: ReportParams | None = None) -> DataFrame:
    t, p = setup(spark, source, params)
    per_center = partner_by_center(t, p)
    share = F.col("partner_sales_share")
    if bottom:
        return top_n(per_center.filter(share.isNotNull()), p.top_n_partner_centers,
                     [share.asc(), F.col("center").asc()])
    return top_n(per_center, p.top_n_partner_centers, [share.desc_nulls_last(), F.col("center").asc()])


def partner_centers_top(spark: SparkSession, source: str | Tables,
                        params: ReportParams | None = None) -> DataFrame:
    """The centers with the highest partner-loyalty share of last week's sales."""
    return partner_centers(spark, source, False, params)


def partner_centers_bottom(spark: SparkSession, source: str | Tables,
                           params: ReportParams | None = None) -> DataFrame:
    """The centers with the lowest (non-null) partner-loyalty share."""
    return partner_centers(spark, source, True, params)


def partner_centers_total_row(spark: SparkSession, source: str | Tables,
                              params: ReportParams | None = None) -> DataFrame:
    """'Total' under the top partner-share centers: plain sums of the selected
    centers' figures, as the center table shows them (a guest or invoice at
    two centers counts twice); share recomputed from the sums."""
    top = partner_centers(spark, source, False, params)
    sums = top.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("sales", "partner_sales")],
                   *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                     for c in ("transactions", "partner_transactions", "unique_guests", "partner_guests")])
    return sums.select(F.lit("Total").alias("label"), "*",
                       ratio(F.col("partner_sales"), F.col("sales")).alias("partner_sales_share"))


# ---- Reference SQL ---------------------------------------------------------
PARTNER_LOYALTY_MEASURES_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
{SQL_LINES},
f AS (SELECT rl.*, CASE WHEN rl.payment_date BETWEEN {SQL_WEEK} THEN 'CURRENT' ELSE 'PREVIOUS' END AS period
      FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false AND (rl.payment_date BETWEEN {SQL_WEEK} OR rl.payment_date BETWEEN {SQL_WEEK_LY})),
m AS (SELECT period,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS sales,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_partner_loyalty), 0) AS DECIMAL(38,4)) AS partner_sales,
  CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_partner_loyalty), 0) AS DECIMAL(38,4)) AS non_partner_sales,
  count(DISTINCT invoice_no) AS transactions,
  count(DISTINCT invoice_no) FILTER (WHERE is_partner_loyalty) AS partner_transactions,
  count(DISTINCT invoice_no) FILTER (WHERE NOT is_partner_loyalty) AS non_partner_transactions,
  count(DISTINCT guest_code) AS unique_guests,
  count(DISTINCT guest_code) FILTER (WHERE is_first_visit) AS new_guests,
  count(DISTINCT guest_code) FILTER (WHERE is_first_visit AND is_partner_loyalty) AS partner_new_guests
  FROM f GROUP BY period)
SELECT *, partner_sales / nullif(CAST(sales AS DOUBLE), 0) AS partner_sales_share,
  partner_transactions / nullif(CAST(transactions AS DOUBLE), 0) AS partner_transaction_share,
  sales / nullif(CAST(transactions AS DOUBLE), 0) AS basket_size,
  partner_sales / nullif(CAST(partner_transactions AS DOUBLE), 0) AS partner_basket_size,
  non_partner_sales / nullif(CAST(non_partner_transactions AS DOUBLE), 0) AS non_partner_basket_size
FROM m
"""


def _freq(cond: str) -> str:
    return (f"round(count(DISTINCT invoice_no) FILTER (WHERE {cond}) / "
            f"nullif(count(DISTINCT guest_code) FILTER (WHERE {cond}), 0), 4)")


_CARD = "coalesce(trim(partner_card) NOT IN ('', '-'), false)"
PARTNER_LOYALTY_ROLLING_FREQUENCY_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
f AS (SELECT r.*, CASE WHEN r.payment_date > DATE '2023-10-20' THEN 'CURRENT' ELSE 'PREVIOUS' END AS period
      FROM revenue_lines r JOIN c USING (center_id)
      WHERE r.is_loyalty_payment = false AND r.payment_date > DATE '2022-10-20' AND r.payment_date <= DATE '2024-10-20')
SELECT period, {_freq('true')} AS frequency, {_freq(_CARD)} AS card_frequency,
  {_freq('is_service')} AS service_frequency, {_freq('is_retail')} AS retail_frequency,
  {_freq(_CARD + ' AND is_service')} AS card_service_frequency,
  {_freq(_CARD + ' AND is_retail')} AS card_retail_frequency
FROM f GROUP BY period
"""

_CENTERS_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH} AND {SQL_OPEN}),
{SQL_LINES},
m AS (SELECT c.reporting_center_name AS center, CAST(sum(rl.revenue) AS DECIMAL(38,4)) AS sales,
        CAST(coalesce(sum(rl.revenue) FILTER (WHERE rl.is_partner_loyalty), 0) AS DECIMAL(38,4)) AS partner_sales,
        count(DISTINCT rl.invoice_no) AS transactions,
        count(DISTINCT rl.invoice_no) FILTER (WHERE rl.is_partner_loyalty) AS partner_transactions,
        count(DISTINCT rl.guest_code) AS unique_guests,
        count(DISTINCT rl.guest_code) FILTER (WHERE rl.is_partner_loyalty) AS partner_guests
      FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false AND rl.payment_date BETWEEN {SQL_WEEK}
      GROUP BY c.reporting_center_name),
s AS (SELECT *, partner_sales / nullif(CAST(sales AS DOUBLE), 0) AS partner_sales_share FROM m)
"""
PARTNER_CENTERS_TOP_SQL = _CENTERS_SQL + "SELECT * FROM s ORDER BY partner_sales_share DESC NULLS LAST, center LIMIT 20"
PARTNER_CENTERS_BOTTOM_SQL = (_CENTERS_SQL + "SELECT * FROM s WHERE partner_sales_share IS NOT NULL "
                              "ORDER BY partner_sales_share ASC, center LIMIT 20")
PARTNER_CENTERS_TOTAL_ROW_SQL = _CENTERS_SQL + """,
top AS (SELECT * FROM s ORDER BY partner_sales_share DESC NULLS LAST, center LIMIT 20)
SELECT 'Total' AS label, CAST(sum(sales) AS DECIMAL(38,4)) AS sales, CAST(sum(partner_sales) AS DECIMAL(38,4)) AS partner_sales,
  sum(transactions) AS transactions, sum(partner_transactions) AS partner_transactions,
  sum(unique_guests) AS unique_guests, sum(partner_guests) AS partner_guests,
  sum(partner_sales) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS partner_sales_share
FROM top"""
