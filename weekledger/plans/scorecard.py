"""The weekly scorecard job: every section built once, written as one long table.

Report dates come from the run date (the previous full Monday-Sunday week,
its 4-5-4 period and fiscal year). Each section is an ordinary report
DataFrame; all are turned into the same long shape

    section, section_order, row_order, row_label, column, data_type, unit, value, status

and each is written as its own partition of the table (``section_order=n``)
by a separate Spark job. The jobs are submitted from a small thread pool so
the cluster runs sections side by side instead of one after another: each
section is latency-bound (a few small stages), not throughput-bound. A rerun
overwrites every section.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekledger.params import ReportParams
from weekledger.plans import business, daily, items, loyalty, partner, stores, transactions
from weekledger.session import job_dir
from weekledger.sources.tables import Tables, load_tables

class Shared:
    """Small intermediates that several sections read — per center, per item
    group, per region, per day — computed once per run and cached, so the
    fact's windows are scanned once for all of them."""

    def __init__(self, spark: SparkSession, t: Tables, p: ReportParams):
        self.frames = {
            "stores": stores.store_base_by_id(t, p),
            "service_groups": items.item_pairs(t, p, "service", items.TOP_GROUPS["service"]),
            "service_pairs": items.item_pairs(t, p, "service"),
            "retail_pairs": items.item_pairs(t, p, "retail"),
            "regions": business.region_figures(spark, t, p, p.windows()),
            "region_invoices": transactions.per_region(spark, t, p, with_sales=True),
            "invoices": transactions.invoice_measures(t, p, p.windows(), [], with_sales=True),
            "days": daily.daily_figures(spark, t, p),
        }

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.__dict__["frames"][name]
        except KeyError as err:
            raise AttributeError(name) from err

    def materialize(self, pool: ThreadPoolExecutor) -> None:
        for frame in self.frames.values():
            frame.cache()
        list(pool.map(lambda f: f.count(), self.frames.values()))

    def release(self) -> None:
        for frame in self.frames.values():
            frame.unpersist()


Builder = Callable[[SparkSession, Tables, ReportParams, Shared], DataFrame]

# (section title, builder, columns giving the row order)
SECTIONS: list[tuple[str, Builder, list[str]]] = [
    ("Total business", lambda s, t, p, sh: business.total_business(s, t, p), ["act_bud_order"]),
    ("Corporate stores", lambda s, t, p, sh: business.corporate_business(s, t, p), ["act_bud_order"]),
    ("Regions, week", lambda s, t, p, sh: business.region_rows(sh.regions, "wtd"), ["region", "act_bud"]),
    ("Regions, period to date", lambda s, t, p, sh: business.region_rows(sh.regions, "mtd"), ["region", "act_bud"]),
    ("Regions, year to date", lambda s, t, p, sh: business.region_rows(sh.regions, "ytd"), ["region", "act_bud"]),
    ("Transactions", lambda s, t, p, sh: transactions.counts_from(sh.invoices, list(p.windows())),
     ["act_bud_order"]),
    ("Transactions by region", lambda s, t, p, sh: transactions.region_counts_from(sh.region_invoices),
     ["region", "act_bud"]),
    ("Basket size", lambda s, t, p, sh: transactions.baskets_from(sh.invoices, list(p.windows())), ["act_bud"]),
    ("Basket size by region", lambda s, t, p, sh: transactions.region_baskets_from(sh.region_invoices),
     ["region", "act_bud"]),
    ("Top service items", lambda s, t, p, sh: items.top_items_from_pairs(sh.service_groups, p.top_n_items),
     ["cat_order", "sub_cat_order"]),
    ("Top retail items", lambda s, t, p, sh: items.top_items_from_pairs(sh.retail_pairs, p.top_n_items),
     ["cat_order", "sub_cat_order"]),
    ("Service items vs total",
     lambda s, t, p, sh: items.items_vs_total_from_pairs(sh.service_pairs, "service", p.top_n_items), ["label"]),
    ("Retail items vs total",
     lambda s, t, p, sh: items.items_vs_total_from_pairs(sh.retail_pairs, "retail", p.top_n_items), ["label"]),
    ("Daily sales", lambda s, t, p, sh: daily.daily_rows(sh.days), ["date"]),
    ("Daily sales summary", lambda s, t, p, sh: daily.summary_rows(sh.days, (p.week_end - p.week_start).days + 1),
     ["label"]),
    ("Loyalty KPIs", lambda s, t, p, sh: loyalty.loyalty_kpi_matrix(s, t, p), ["metric_order"]),
    ("Partner loyalty", lambda s, t, p, sh: partner.partner_loyalty_growth(s, t, p), ["metric_order"]),
    ("Stores by brand", lambda s, t, p, sh: stores.pivot_from_base(sh.stores, "brand"), ["group_value"]),
    ("Stores by region", lambda s, t, p, sh: stores.pivot_from_base(sh.stores, "region"), ["group_value"]),
    ("Stores by category", lambda s, t, p, sh: stores.pivot_from_base(sh.stores, "category"), ["group_value"]),
    ("Top stores", lambda s, t, p, sh: stores.top_from_base(sh.stores, p.top_n_stores), ["-current_total_revenue"]),
    ("Stores in intensive care", lambda s, t, p, sh: stores.icu_from_base(sh.stores, p.top_n_stores),
     ["current_total_revenue"]),
]

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.FloatType, T.ShortType)
ORDER_COLUMNS = {"act_bud_order", "metric_order", "cat_order", "sub_cat_order"}


# Rows with these labels keep this order; a total closes its table.
FIXED_ORDER = ["Actual", "Budget", "Last Year", "Last Year %", "Budget Variance", "Budget Variance %",
               "Service Actual", "Service Last Year", "Service Last Year %", "Retail Actual", "Retail Last Year", "Retail Last Year %",
               "A +", "A", "B", "C"]


@dataclass(frozen=True)
class Unit:
    """How a figure is stored: its unit, what to divide the report's figure by
    (100 where it holds percentage points), and from which value on it is good
    (None: it isn't judged)."""

    name: str
    divisor: float = 1.0
    good_from: float | None = None


CURRENCY, COUNT = Unit("currency"), Unit("count")
SHARE_PCT = Unit("fraction", 100.0)
GROWTH, GROWTH_PCT, INDEX_PCT = Unit("fraction", 1.0, 0.0), Unit("fraction", 100.0, 0.0), Unit("fraction", 100.0, 1.0)
# The unit of every measure column. Shares, growths and indices are fractions
# throughout the table, whatever the report they come from shows.
COLUMN_UNITS = {
    "revenue_current": CURRENCY, "revenue_py": CURRENCY, "units_current": COUNT, "units_py": COUNT,
    "rand_growth": GROWTH_PCT, "unit_growth": GROWTH_PCT,
    "top20_revenue_share": SHARE_PCT, "top20_revenue_share_py": SHARE_PCT, "top20_units_share": SHARE_PCT, "top20_units_share_py": SHARE_PCT,
    "sales_ty": CURRENCY, "sales_ly": CURRENCY, "sales_budget": CURRENCY, "growth_pct": GROWTH, "budget_pct": GROWTH,
    "current_total_revenue": CURRENCY, "previous_total_revenue": CURRENCY, "total_budget": CURRENCY,
    "current_store_count": COUNT, "previous_store_count": COUNT, "contribution": SHARE_PCT, "index_ly": INDEX_PCT, "index_budget": INDEX_PCT,
    "growth": GROWTH,
}
# Sections whose rows are amounts by label ('Actual', 'Last Year %', ...).
COUNTED_SECTIONS = {"Transactions", "Transactions by region"}


def row_sort(name: str) -> list[Column]:
    """Sort keys for one order column; a leading minus sorts the largest first."""
    if name.startswith("-"):
        return [F.col(name[1:]).desc_nulls_last()]
    value = F.col(name).cast("string")
    place = F.array_position(F.array(*map(F.lit, FIXED_ORDER)), value)
    return [F.coalesce(value == "Total", F.lit(False)), F.when(place > 0, place).otherwise(len(FIXED_ORDER) + 1),
            F.col(name).asc_nulls_last()]


def measure_cell(section: str, df: DataFrame, column: str) -> list[Column]:
    """Unit, value and status of one measure column.

    Most columns hold one measure. In tables with a measure per row the row
    says what it is: by its label, or by the unit stated beside it.
    """
    value = F.col(column).cast("double")

    def cell(unit: Unit) -> Column:
        stored = value / unit.divisor
        status = F.lit(None).cast("string") if unit.good_from is None else F.when(stored >= unit.good_from, "good").when(stored < unit.good_from, "bad")
        return F.struct(F.lit(unit.name).alias("unit"), stored.alias("value"), status.alias("status"))

    if column in COLUMN_UNITS:
        found = cell(COLUMN_UNITS[column])
    elif "act_bud" in df.columns:
        amount = COUNT if section in COUNTED_SECTIONS else CURRENCY
        label = F.col("act_bud")
        found = (F.when(label.endswith("%"), cell(GROWTH_PCT)).when(label.endswith("Variance"), cell(Unit(amount.name, 1.0, 0.0)))
                 .otherwise(cell(amount)))
    elif "unit" in df.columns:
        judged = F.col("figure") == "growth"
        status = F.when(judged & (value >= 0), "good").when(judged & (value < 0), "bad")
        found = F.struct(F.col("unit"), value.alias("value"), status.alias("status"))
    else:
        raise ValueError(f"{section}: no unit is declared for {column!r}")
    return [found[name].alias(name) for name in ("unit", "value", "status")]


def to_long(section: str, order: int, df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """One row per (report row, numeric column) of a section."""
    fields = df.schema.fields
    values = [f for f in fields if isinstance(f.dataType, NUMERIC) and f.name not in ORDER_COLUMNS]
    labels = [f.name for f in fields if not isinstance(f.dataType, NUMERIC) and f.name != "unit"]
    # Sections have at most a few hundred rows: a single-partition window is fine.
    # Numbered in a step of its own: beside the explode it would count cells.
    df = df.withColumn("_row", F.row_number().over(Window.orderBy(*[key for c in sort_cols for key in row_sort(c)])))
    label = (F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in labels])
             if labels else F.lit(""))
    cells = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"), *measure_cell(section, df, f.name))
                      for f in values])
    return (df.select(F.col("_row").alias("row_order"), label.alias("row_label"), F.explode(cells).alias("c"))
            .select(F.lit(section).alias("section"), F.lit(order).alias("section_order"), "row_order", "row_label",
                    "c.column", "c.data_type", "c.unit", "c.value", "c.status"))


def section_frame(spark: SparkSession, t: Tables, params: ReportParams, shared: Shared, n: int) -> DataFrame:
    """Section ``n`` (1-based) of the scorecard in the long shape."""
    title, build, sort_cols = SECTIONS[n - 1]
    return to_long(title, n, build(spark, t, params, shared), sort_cols)


def write_scorecard(spark: SparkSession, source: str | Tables, params: ReportParams, out_path: str,
                    parallel: int = 8) -> None:
    """Build and write each section to ``<out_path>/section_order=<n>``,
    several at a time (plan building on the driver overlaps execution).
    Shared intermediates are cached first and released at the end."""
    t = load_tables(spark, source)
    shared = Shared(spark, t, params)

    def write(n: int) -> None:
        frame = section_frame(spark, t, params, shared, n)
        frame.drop("section_order").write.mode("overwrite").parquet(f"{out_path}/section_order={n}")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        shared.materialize(pool)
        try:
            list(pool.map(write, range(1, len(SECTIONS) + 1)))
        finally:
            shared.release()


def read_scorecard(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("section", "section_order", "row_order", "row_label", "column",
                                               "data_type", "unit", "value", "status")


def run_weekly_scorecard(spark: SparkSession, source: str | Tables, out_path: str,
                         run_date: date | None = None, parallel: int = 8) -> ReportParams:
    """Compute the report dates from ``run_date`` and write the scorecard."""
    p = ReportParams.for_run_date(run_date) if run_date else ReportParams.for_run_date()
    write_scorecard(spark, source, p, out_path, parallel)
    return p


def weekly_scorecard(spark: SparkSession, source: str | Tables, run_date: date | None = None) -> DataFrame:
    """Run the weekly job into a fresh folder under the shared folder and
    return the long table."""
    out = job_dir(spark, "weekly_scorecard")
    run_weekly_scorecard(spark, source, out, run_date)
    return read_scorecard(spark, out)


def report_catalog(spark: SparkSession, source: str | Tables, params: ReportParams | None = None) -> DataFrame:
    """Catalogue of the scorecard: one row per (section, column) with its
    type, display unit ('by row' where rows differ, e.g. an amount row and a
    growth row share a column), how many rows carry it, and the value range.
    The scorecard is built (into the shared folder) and catalogued from it."""
    p = params or ReportParams.for_run_date()
    out = job_dir(spark, "report_catalog")
    write_scorecard(spark, source, p, out)
    long = read_scorecard(spark, out)
    return (long.groupBy("section", "section_order", "column", "data_type")
            .agg(F.when(F.count_distinct("unit") == 1, F.first("unit")).otherwise(F.lit("by row")).alias("unit"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count("value").alias("filled"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.min("row_order").alias("first_row")))
