"""Total-business and regional sales against last year and budget.

One scan of the fact covers all windows of both years: each line is labelled
'Actual' (this year) or 'Last Year' and flagged per window (week, period and
year to date; the last-year flags test the same dates twelve months earlier).
Budget rows are labelled 'Budget' and unioned in, so a single aggregation
yields every figure; the report rows are then laid out from that one row per
cell. Figures are rounded to whole units before growth and variance are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import center_scope, in_window
from weekledger.functions.measures import growth_pct, round_units, sum_if
from weekledger.operators.distinct import cell_measures
from weekledger.operators.reshape import labelled_rows
from weekledger.params import REGIONS, ReportParams, Window
from weekledger.plans.scope import (
    MONEY, SQL_BUDGET_NAMES, SQL_LINES, SQL_PERIOD, SQL_PERIOD_LY, SQL_REGIONS, SQL_SCOPE, SQL_WEEK,
    SQL_WEEK_LY, SQL_YEAR, SQL_YEAR_LY, budget_lines, domain, report_budget_names, scoped_lines, setup,
)
from weekledger.sources.tables import Tables

KINDS = {"Actual": "a", "Budget": "b", "Last Year": "l"}


def actual_budget_last_year(t: Tables, p: ReportParams, windows: dict[str, Window],
                            cells: list[str], **scope) -> DataFrame:
    """Per cell: rounded Actual, Budget and Last Year per named window.

    ``windows`` are this year's windows; the widest must contain the others.
    Columns ``a_<w>``, ``b_<w>``, ``l_<w>`` (decimal, whole units).
    """
    widest = min(windows.values(), key=lambda w: w.start)
    this_year, last_year = widest, widest.shifted(-1)
    lines = scoped_lines(t, p, [this_year, last_year], line_cols=["invoice_no", "line_no", "revenue"],
                         center_cols=cells, **scope)
    lines = t.dedupe(lines)
    d = F.col("payment_date")
    # In a 53-week year the two years' windows overlap, so a line is tested
    # against each of them.
    never = F.lit(False)
    fact = lines.select(
        *cells,
        *[F.coalesce(test, never).alias(f"in_{k}_{name}") for name, w in windows.items()
          for k, test in (("a", in_window(d, w)), ("b", never), ("l", in_window(d, w.shifted(-1))))],
        F.col("revenue").cast(MONEY).alias("amount"),
    )
    names = report_budget_names(t, p, extra_cols=cells, **scope)
    budget = budget_lines(t, p, this_year, names).select(
        *cells,
        *[F.coalesce(test, never).alias(f"in_{k}_{name}") for name, w in windows.items()
          for k, test in (("a", never), ("b", in_window(F.col("budget_date"), w)), ("l", never))],
        F.col("budget").cast(MONEY).alias("amount"),
    )
    both = fact.unionByName(budget)
    aggs = [round_units(sum_if(F.col("amount"), F.col(f"in_{k}_{name}"))).alias(f"{k}_{name}")
            for k in KINDS.values() for name in windows]
    return both.groupBy(*cells).agg(*aggs) if cells else both.agg(*aggs)


def _report_rows(name: str, scale: int) -> list[dict]:
    a, b, l = F.col(f"a_{name}"), F.col(f"b_{name}"), F.col(f"l_{name}")
    return [
        ("Actual", 1, a), ("Budget", 2, b), ("Last Year", 3, l),
        ("Last Year %", 4, growth_pct(a, l, scale)),
        ("Budget Variance", 5, a - b),
        ("Budget Variance %", 6, growth_pct(a, b, scale)),
    ]


def business_summary(spark: SparkSession, source: str | Tables,
                     params: ReportParams | None = None, *, corporate: bool = False) -> DataFrame:
    """Actual, Budget, Last Year, growth and budget variance for the week,
    period and year to date (columns wtd, mtd, ytd)."""
    t, p = setup(spark, source, params)
    wins = p.windows()
    one = actual_budget_last_year(t, p, wins, [], corporate=corporate)
    per_window = {w: _report_rows(w, 1) for w in wins}
    rows = []
    for i, (label, order, _) in enumerate(per_window["wtd"]):
        row = {"act_bud": F.lit(label), "act_bud_order": F.lit(order)}
        for w in wins:
            row[w] = per_window[w][i][2].cast("double")
        rows.append(row)
    return labelled_rows(one, rows)


def total_business(spark: SparkSession, source: str | Tables,
                   params: ReportParams | None = None) -> DataFrame:
    """Total business sales for week, period and year to date against last
    year and budget, with growth and variance."""
    return business_summary(spark, source, params)


def corporate_business(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Total business figures of company-owned centers only."""
    return business_summary(spark, source, params, corporate=True)


def region_sales(spark: SparkSession, source: str | Tables, window: str = "wtd",
                 params: ReportParams | None = None) -> DataFrame:
    """Actual, Budget, Last Year, growth and variance per region of the fixed
    region list, for one window ('wtd', 'mtd' or 'ytd'); regions outside the
    list (or NULL) are left out, regions without sales show zeros."""
    t, p = setup(spark, source, params)
    return region_rows(region_figures(spark, t, p, {window: p.windows()[window]}), window)


def region_figures(spark: SparkSession, t: Tables, p: ReportParams, windows: dict[str, Window]) -> DataFrame:
    """Per region of the fixed list (zeros where nothing sold): rounded
    Actual, Budget and Last Year for each of ``windows``, from one pass."""
    in_domain = F.col("region").isin(*p.regions)
    per_region = actual_budget_last_year(t, p, windows, ["region"], where=in_domain)
    full = domain(spark, "region", p.regions).join(per_region, "region", "left")
    return full.select("region", *[F.coalesce(F.col(f"{k}_{w}"), F.lit(0)).alias(f"{k}_{w}")
                                   for w in windows for k in ("a", "b", "l")])


def region_rows(figures: DataFrame, window: str) -> DataFrame:
    """The region table of one window from ``region_figures``."""
    rows = [{"act_bud": F.lit(label), "value": expr.cast("double")}
            for label, _, expr in _report_rows(window, 2)]
    return labelled_rows(figures, rows, keep=["region"]).select("act_bud", "region", "value")


def region_sales_week(spark: SparkSession, source: str | Tables,
                      params: ReportParams | None = None) -> DataFrame:
    """Region sales for the report week against last year and budget."""
    return region_sales(spark, source, "wtd", params)


def region_sales_mtd(spark: SparkSession, source: str | Tables,
                     params: ReportParams | None = None) -> DataFrame:
    """Region sales for the period to date against last year and budget."""
    return region_sales(spark, source, "mtd", params)


def region_sales_ytd(spark: SparkSession, source: str | Tables,
                     params: ReportParams | None = None) -> DataFrame:
    """Region sales for the year to date against last year and budget."""
    return region_sales(spark, source, "ytd", params)


def region_audit(spark: SparkSession, source: str | Tables,
                 params: ReportParams | None = None,
                 regions: list[str | None] | None = None) -> DataFrame:
    """Period-to-date lines, revenue and transactions by raw region value
    (both years together), so regions the fixed list drops become visible.

    ``regions`` keeps only the given raw values (None keeps NULL); default all.
    """
    t, p = setup(spark, source, params)
    lines = scoped_lines(t, p, [p.period, p.period.shifted(-1)],
                         line_cols=["invoice_no", "line_no", "revenue"], center_cols=["region"])
    if regions is not None:
        keep = [r for r in regions if r is not None]
        cond = F.col("region").isin(*keep) if keep else F.lit(False)
        if any(r is None for r in regions):
            cond = cond | F.col("region").isNull()
        lines = lines.filter(cond)
    # An invoice at two regions counts in both.
    m = cell_measures(t.dedupe(lines), ["region"],
                      sums={"line_count": F.lit(1), "revenue": F.col("revenue")},
                      invoice_counts={"transactions": F.lit(True)}, distinct_source=lines)
    return m.select("region", F.col("line_count").cast("long"), "revenue", "transactions")


def reporting_regions(spark: SparkSession, source: str | Tables,
                      params: ReportParams | None = None) -> DataFrame:
    """Distinct region values (as stored) of the centers in the scorecard."""
    t, p = setup(spark, source, params)
    return center_scope(t.centers, p).select("region").distinct()


# ---- Reference SQL ---------------------------------------------------------
def _business_sql(center_where: str) -> str:
    def s(col, rng):
        return f"round(coalesce(sum({col}) FILTER (WHERE d BETWEEN {rng}), 0))"
    bud = "coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)"
    wins = [("wtd", SQL_WEEK, SQL_WEEK_LY), ("mtd", SQL_PERIOD, SQL_PERIOD_LY), ("ytd", SQL_YEAR, SQL_YEAR_LY)]
    a = ", ".join(f"{s('revenue', cy)} AS a_{n}, {s('revenue', ly)} AS l_{n}" for n, cy, ly in wins)
    b = ", ".join(f"{s(bud, cy)} AS b_{n}" for n, cy, _ in wins)

    def row(label, order, expr):
        cols = ", ".join(f"CAST({expr.format(n=n)} AS DOUBLE) AS {n}" for n, _, _ in wins)
        return f"SELECT '{label}' AS act_bud, {order} AS act_bud_order, {cols} FROM v, bv"
    rows = [row("Actual", 1, "a_{n}"), row("Budget", 2, "b_{n}"), row("Last Year", 3, "l_{n}"),
            row("Last Year %", 4, "round((a_{n} / nullif(l_{n}, 0) - 1) * 100, 1)"),
            row("Budget Variance", 5, "a_{n} - b_{n}"),
            row("Budget Variance %", 6, "round((a_{n} / nullif(b_{n}, 0) - 1) * 100, 1)")]
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE} {center_where}),
{SQL_LINES},
f AS (SELECT rl.payment_date AS d, rl.revenue FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false),
b AS (SELECT DISTINCT cb.*, cb.budget_date AS d FROM center_budgets cb
      WHERE cb.center_name IN ({SQL_BUDGET_NAMES})),
v AS (SELECT {a} FROM f),
bv AS (SELECT {b} FROM b)
""" + "\nUNION ALL\n".join(rows)


def _region_sales_sql(cy: str, ly: str) -> str:
    bud = "coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)"
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE} AND region IN {SQL_REGIONS}),
{SQL_LINES},
f AS (SELECT c.region, rl.payment_date AS d, rl.revenue FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false),
bn AS (SELECT DISTINCT reporting_center_name AS center_name, region FROM c
       WHERE center_code IS NOT NULL AND coalesce(opening_date, DATE '2015-01-01') <= DATE '2024-10-20'),
b AS (SELECT bn.region, x.* FROM (SELECT DISTINCT * FROM center_budgets) x JOIN bn USING (center_name)),
r AS (SELECT * FROM (VALUES {", ".join(f"('{r}')" for r in REGIONS)}) t(region)),
v AS (SELECT r.region,
        round(coalesce((SELECT sum(revenue) FROM f WHERE f.region = r.region AND d BETWEEN {cy}), 0)) AS a,
        round(coalesce((SELECT sum({bud}) FROM b WHERE b.region = r.region AND budget_date BETWEEN {cy}), 0)) AS bu,
        round(coalesce((SELECT sum(revenue) FROM f WHERE f.region = r.region AND d BETWEEN {ly}), 0)) AS l
      FROM r)
SELECT 'Actual' AS act_bud, region, CAST(a AS DOUBLE) AS value FROM v
UNION ALL SELECT 'Budget', region, CAST(bu AS DOUBLE) FROM v
UNION ALL SELECT 'Last Year', region, CAST(l AS DOUBLE) FROM v
UNION ALL SELECT 'Last Year %', region, CAST(round((a / nullif(l, 0) - 1) * 100, 2) AS DOUBLE) FROM v
UNION ALL SELECT 'Budget Variance', region, CAST(a - bu AS DOUBLE) FROM v
UNION ALL SELECT 'Budget Variance %', region, CAST(round((a / nullif(bu, 0) - 1) * 100, 2) AS DOUBLE) FROM v
"""


TOTAL_BUSINESS_SQL = _business_sql("")
CORPORATE_BUSINESS_SQL = _business_sql("AND is_corporate = 1")
REGION_SALES_WEEK_SQL = _region_sales_sql(SQL_WEEK, SQL_WEEK_LY)
REGION_SALES_MTD_SQL = _region_sales_sql(SQL_PERIOD, SQL_PERIOD_LY)
REGION_SALES_YTD_SQL = _region_sales_sql(SQL_YEAR, SQL_YEAR_LY)

REGION_AUDIT_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES}
SELECT c.region, count(*) AS line_count, CAST(sum(rl.revenue) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT rl.invoice_no) AS transactions
FROM rl JOIN c USING (center_id)
WHERE rl.is_loyalty_payment = false
  AND (rl.payment_date BETWEEN {SQL_PERIOD} OR rl.payment_date BETWEEN {SQL_PERIOD_LY})
GROUP BY c.region
"""

REPORTING_REGIONS_SQL = f"SELECT DISTINCT region FROM centers WHERE {SQL_SCOPE}"
