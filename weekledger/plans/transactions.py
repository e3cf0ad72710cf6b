"""Transaction counts and average basket, total and by region.

A transaction is an invoice. Counts are exact distinct invoices per reported
cell (an invoice paid on two dates counts once per window; an invoice at
centers of two regions counts in both regions). Lines are reduced to one row
per (cell, invoice) carrying a 0/1 flag per (variant, year, window)
combination, and summing the flags gives every count; sales are conditional
sums of de-duplicated lines. No Expand, no self-joins, and every shuffle is
fed by a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import in_window
from weekledger.functions.measures import growth_pct, is_true, ratio, round_units
from weekledger.operators.distinct import cell_measures
from weekledger.operators.reshape import labelled_rows
from weekledger.params import REGIONS, ReportParams, Window
from weekledger.plans.scope import (
    SQL_LINES, SQL_PERIOD, SQL_PERIOD_LY, SQL_REGIONS, SQL_SCOPE, SQL_WEEK, SQL_WEEK_LY, SQL_YEAR,
    SQL_YEAR_LY, domain, scoped_lines, setup,
)
from weekledger.sources.tables import Tables

VARIANTS = {"": None, "Service ": "is_service", "Retail ": "is_retail"}
YEARS = ("cy", "ly")


def _variant_cond(flag_col: str | None) -> Column:
    return F.lit(True) if flag_col is None else is_true(F.col(flag_col))


def _name(kind: str, variant: str, year: str, window: str) -> str:
    v = variant.strip().lower() or "all"
    return f"{kind}_{v}_{year}_{window}"


def invoice_measures(t: Tables, p: ReportParams, windows: dict[str, Window], cells: list[str],
                     with_sales: bool, **scope) -> DataFrame:
    """Per cell: ``tx_<variant>_<year>_<window>`` distinct invoices and, with
    ``with_sales``, ``sales_...`` revenue sums of de-duplicated lines."""
    widest = min(windows.values(), key=lambda w: w.start)
    line_cols = ["invoice_no", "line_no", "revenue", "is_service", "is_retail"]
    lines = scoped_lines(t, p, [widest, widest.shifted(-1)], line_cols=line_cols,
                         center_cols=cells, **scope)
    d = F.col("payment_date")
    conds, sums = {}, {}
    for variant, flag_col in VARIANTS.items():
        for year in YEARS:
            for wname, w in windows.items():
                win = w if year == "cy" else w.shifted(-1)
                cond = _variant_cond(flag_col) & in_window(d, win)
                conds[_name("tx", variant, year, wname)] = cond
                if with_sales:
                    sums[_name("sales", variant, year, wname)] = F.when(cond, F.col("revenue"))
    return cell_measures(t.dedupe(lines) if with_sales else lines, cells, sums=sums,
                         invoice_counts=conds, distinct_source=lines)


def _count_rows(window: str, scale: int = 2) -> list[tuple[str, int, Column]]:
    rows = []
    for i, variant in enumerate(VARIANTS):
        a = F.col(_name("tx", variant, "cy", window))
        ly = F.col(_name("tx", variant, "ly", window))
        base = 4 * i
        rows += [(f"{variant}Actual", base + 1, a), (f"{variant}Last Year", base + 3, ly),
                 (f"{variant}Last Year %", base + 4, growth_pct(a, ly, scale))]
    return rows


def _basket(variant: str, year: str, window: str) -> Column:
    return round_units(ratio(F.col(_name("sales", variant, year, window)),
                             F.col(_name("tx", variant, year, window))))


def _basket_rows(window: str) -> list[tuple[str, Column]]:
    rows = []
    for variant in VARIANTS:
        a, ly = _basket(variant, "cy", window), _basket(variant, "ly", window)
        rows += [(f"{variant}Actual", a), (f"{variant}Last Year", ly),
                 (f"{variant}Last Year %", growth_pct(a, ly, 2))]
    return rows


def transaction_counts(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Distinct invoices, total, service and retail, for week, period and
    year to date against last year (columns wtd, mtd, ytd)."""
    t, p = setup(spark, source, params)
    return counts_from(invoice_measures(t, p, p.windows(), [], with_sales=False), list(p.windows()))


def counts_from(one: DataFrame, wins: list[str]) -> DataFrame:
    """The transaction-count table from ``invoice_measures`` over ``wins``."""
    per = {w: _count_rows(w) for w in wins}
    rows = []
    for i, (label, order, _) in enumerate(per["wtd"]):
        row = {"act_bud": F.lit(label), "act_bud_order": F.lit(order)}
        row.update({w: per[w][i][2].cast("double") for w in wins})
        rows.append(row)
    return labelled_rows(one, rows)


def basket_size(spark: SparkSession, source: str | Tables,
                params: ReportParams | None = None) -> DataFrame:
    """Average basket (sales per transaction, whole units), total, service and
    retail, for week, period and year to date against last year."""
    t, p = setup(spark, source, params)
    return baskets_from(invoice_measures(t, p, p.windows(), [], with_sales=True), list(p.windows()))


def baskets_from(one: DataFrame, wins: list[str]) -> DataFrame:
    """The basket table from ``invoice_measures`` (with sales) over ``wins``."""
    per = {w: _basket_rows(w) for w in wins}
    rows = []
    for i, (label, _) in enumerate(per["wtd"]):
        row = {"act_bud": F.lit(label)}
        row.update({w: per[w][i][1].cast("double") for w in wins})
        rows.append(row)
    return labelled_rows(one, rows)


def per_region(spark: SparkSession, t: Tables, p: ReportParams, with_sales: bool) -> DataFrame:
    measures = invoice_measures(t, p, {"week": p.week}, ["region"], with_sales,
                                where=F.col("region").isin(*p.regions))
    full = domain(spark, "region", p.regions).join(measures, "region", "left")
    return full.select("region", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                   for c in measures.columns if c != "region"])


def transaction_counts_region(spark: SparkSession, source: str | Tables,
                              params: ReportParams | None = None) -> DataFrame:
    """Last week's distinct invoices per region of the fixed list against the
    same week last year."""
    t, p = setup(spark, source, params)
    return region_counts_from(per_region(spark, t, p, with_sales=False))


def region_counts_from(full: DataFrame) -> DataFrame:
    rows = [{"act_bud": F.lit(label), "value": expr.cast("double")}
            for label, _, expr in _count_rows("week")[:3]]
    return labelled_rows(full, rows, keep=["region"]).select("act_bud", "region", "value")


def region_baskets_from(full: DataFrame) -> DataFrame:
    rows = [{"act_bud": F.lit(label), "value": expr.cast("double")}
            for label, expr in _basket_rows("week")]
    return labelled_rows(full, rows, keep=["region"]).select("act_bud", "region", "value")


def basket_size_region(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None) -> DataFrame:
    """Last week's average basket per region of the fixed list, total, service
    and retail, against the same week last year."""
    t, p = setup(spark, source, params)
    return region_baskets_from(per_region(spark, t, p, with_sales=True))


# ---- Reference SQL ---------------------------------------------------------
_WINS = [("wtd", SQL_WEEK, SQL_WEEK_LY), ("mtd", SQL_PERIOD, SQL_PERIOD_LY), ("ytd", SQL_YEAR, SQL_YEAR_LY)]
_VARS = [("", "true"), ("Service ", "is_service"), ("Retail ", "is_retail")]


def _tx_sql() -> str:
    cols = []
    for v, cond in _VARS:
        for n, cy, ly in _WINS:
            cols.append(f"count(DISTINCT invoice_no) FILTER (WHERE {cond} AND d BETWEEN {cy}) AS a_{v.strip() or 'all'}_{n}")
            cols.append(f"count(DISTINCT invoice_no) FILTER (WHERE {cond} AND d BETWEEN {ly}) AS l_{v.strip() or 'all'}_{n}")
    rows = []
    for i, (v, _) in enumerate(_VARS):
        k = v.strip() or "all"
        for label, order, expr in [("Actual", 1, "a_{k}_{n}"), ("Last Year", 3, "l_{k}_{n}"),
                                   ("Last Year %", 4, "round((a_{k}_{n} / nullif(l_{k}_{n}, 0) - 1) * 100, 2)")]:
            vals = ", ".join(f"CAST({expr.format(k=k, n=n)} AS DOUBLE) AS {n}" for n, _, _ in _WINS)
            rows.append(f"SELECT '{v}{label}' AS act_bud, {4 * i + order} AS act_bud_order, {vals} FROM v")
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
f AS (SELECT r.invoice_no, r.payment_date AS d, coalesce(r.is_service, false) AS is_service,
             coalesce(r.is_retail, false) AS is_retail
      FROM revenue_lines r JOIN c USING (center_id) WHERE r.is_loyalty_payment = false),
v AS (SELECT {", ".join(cols)} FROM f)
""" + "\nUNION ALL\n".join(rows)


def _basket_sql() -> str:
    cols = []
    for v, cond in _VARS:
        k = v.strip() or "all"
        for n, cy, ly in _WINS:
            for y, rng in (("a", cy), ("l", ly)):
                cols.append(f"round(sum(revenue) FILTER (WHERE {cond} AND d BETWEEN {rng}) / "
                            f"nullif(count(DISTINCT invoice_no) FILTER (WHERE {cond} AND d BETWEEN {rng}), 0)) "
                            f"AS {y}_{k}_{n}")
    rows = []
    for v, _ in _VARS:
        k = v.strip() or "all"
        for label, expr in [("Actual", "a_{k}_{n}"), ("Last Year", "l_{k}_{n}"),
                            ("Last Year %", "round((a_{k}_{n} / nullif(l_{k}_{n}, 0) - 1) * 100, 2)")]:
            vals = ", ".join(f"CAST({expr.format(k=k, n=n)} AS DOUBLE) AS {n}" for n, _, _ in _WINS)
            rows.append(f"SELECT '{v}{label}' AS act_bud, {vals} FROM v")
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES},
f AS (SELECT rl.invoice_no, rl.revenue, rl.payment_date AS d, coalesce(rl.is_service, false) AS is_service,
             coalesce(rl.is_retail, false) AS is_retail
      FROM rl JOIN c USING (center_id) WHERE rl.is_loyalty_payment = false),
v AS (SELECT {", ".join(cols)} FROM f)
""" + "\nUNION ALL\n".join(rows)


def _region_sql(basket: bool) -> str:
    regions = ", ".join(f"('{r}')" for r in REGIONS)
    rows, cols = [], []
    for v, cond in _VARS:
        k = v.strip() or "all"
        for y, rng in (("a", SQL_WEEK), ("l", SQL_WEEK_LY)):
            tx = (f"count(DISTINCT f.invoice_no) FILTER (WHERE {cond} AND d BETWEEN {rng})")
            if basket:
                cols.append(f"round(sum(f.revenue) FILTER (WHERE {cond} AND d BETWEEN {rng}) / nullif({tx}, 0)) AS {y}_{k}")
            else:
                cols.append(f"{tx} AS {y}_{k}")
        for label, expr in [("Actual", f"a_{k}"), ("Last Year", f"l_{k}"),
                            ("Last Year %", f"round((a_{k} / nullif(l_{k}, 0) - 1) * 100, 2)")]:
            rows.append(f"SELECT '{v}{label}' AS act_bud, region, CAST({expr} AS DOUBLE) AS value FROM v")
        if not basket:
            break
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE} AND region IN {SQL_REGIONS}),
{SQL_LINES},
f AS (SELECT c.region, rl.invoice_no, rl.revenue, rl.payment_date AS d,
             coalesce(rl.is_service, false) AS is_service, coalesce(rl.is_retail, false) AS is_retail
      FROM rl JOIN c USING (center_id) WHERE rl.is_loyalty_payment = false),
r AS (SELECT * FROM (VALUES {regions}) t(region)),
v AS (SELECT r.region, {", ".join(cols)} FROM r LEFT JOIN f ON f.region = r.region GROUP BY r.region)
""" + "\nUNION ALL\n".join(rows)


TRANSACTION_COUNTS_SQL = _tx_sql()
BASKET_SIZE_SQL = _basket_sql()
TRANSACTION_COUNTS_REGION_SQL = _region_sql(basket=False)
BASKET_SIZE_REGION_SQL = _region_sql(basket=True)
