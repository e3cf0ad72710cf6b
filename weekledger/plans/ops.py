"""Operating KPIs per brand, region or size category, with a total.

The group and the total come from one aggregation: every line is given its
group row and a total row (the total keeps ``group_value`` NULL and
``is_total`` true, so a NULL group value stays its own group). Store counts,
transactions, guests and new guests are exact distinct counts per cell.
The report derives its rows from those base measures, the rolling twelve-month
frequency and the average store size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.figures import Measure, figure_rows, prefixed
from weekledger.functions.filters import center_scope, in_window
from weekledger.functions.measures import is_true, ratio
from weekledger.operators.distinct import cell_measures
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_BRANCH, SQL_LINES, SQL_WEEK, SQL_WEEK_LY, scoped_lines, setup
from weekledger.sources.tables import Tables

GROUPINGS = ("reporting_brand_name", "region", "category")
SCOPE = {"closing": False, "brand": False}
TOTAL_LABEL = "TOTAL"


def _check(group: str) -> str:
    if group not in GROUPINGS:
        raise ValueError(f"group must be one of {GROUPINGS}, got {group!r}")
    return group


def grouping_rows(df: DataFrame, groupings: list[str]) -> DataFrame:
    """Give each row one copy per grouping (``grouping``, ``group_value``) and
    one total copy (``group_value`` NULL, ``is_total`` true), so every
    grouping and the total come out of a single aggregation."""
    copies = [F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value"),
                       F.lit(False).alias("is_total")) for g in groupings]
    copies.append(F.struct(F.lit(None).cast("string").alias("grouping"), F.lit(None).cast("string").alias("group_value"),
                           F.lit(True).alias("is_total")))
    return (df.withColumn("_g", F.explode(F.array(*copies)))
              .select("*", "_g.grouping", "_g.group_value", "_g.is_total").drop("_g", *groupings))


def ops_measures_by(t: Tables, p: ReportParams, groupings: list[str]) -> DataFrame:
    """Base measures per (period, grouping, group value) for several groupings
    at once, plus the total (``grouping`` NULL) per period."""
    groupings = [_check(g) for g in groupings]
    cols = ["invoice_no", "line_no", "guest_code", "revenue", "quantity", "is_service", "is_retail",
            "is_first_visit"]
    raw = scoped_lines(t, p, [p.week, p.week.shifted(-1)], line_cols=cols,
                       center_cols=list(dict.fromkeys([*groupings, "reporting_center_name"])), **SCOPE)

    def prepare(df: DataFrame) -> DataFrame:
        df = df.withColumn("period", F.when(in_window(F.col("payment_date"), p.week), "CURRENT")
                           .otherwise("PREVIOUS"))
        return grouping_rows(df, groupings)
    rows = prepare(t.dedupe(raw))
    svc, rtl = is_true(F.col("is_service")), is_true(F.col("is_retail"))
    rev, qty, every = F.col("revenue"), F.col("quantity"), F.lit(True)
    m = cell_measures(
        rows, ["period", "grouping", "group_value", "is_total"],
        sums={"revenue": rev, "service_revenue": F.when(svc, rev), "retail_revenue": F.when(rtl, rev),
              "units_sold": qty, "service_units_sold": F.when(svc, qty), "retail_units_sold": F.when(rtl, qty)},
        invoice_counts={"transactions": every, "service_transactions": svc, "retail_transactions": rtl},
        guest_counts={"unique_guests": every, "new_guests": is_true(F.col("is_first_visit"))},
        other_counts={"reporting_center_name": {"store_count": every}}, distinct_source=prepare(raw))
    units = [F.col(c).cast("decimal(38,2)").alias(c) for c in ("units_sold", "service_units_sold", "retail_units_sold")]
    return m.select("period", "grouping", "group_value", "is_total", "store_count", "revenue", "service_revenue",
                    "retail_revenue", *units, "transactions", "service_transactions", "retail_transactions",
                    "unique_guests", "new_guests")


def ops_measures(t: Tables, p: ReportParams, group: str) -> DataFrame:
    return ops_measures_by(t, p, [group]).drop("grouping")


def ops_kpi_measures(spark: SparkSession, source: str | Tables, params: ReportParams | None = None,
                     group: str = "reporting_brand_name") -> DataFrame:
    """Base operating measures per group value and in total, for the week
    ('CURRENT') and the same week last year ('PREVIOUS')."""
    t, p = setup(spark, source, params)
    return ops_measures(t, p, group)


def rolling_frequency_by(t: Tables, p: ReportParams, groupings: list[str]) -> DataFrame:
    groupings = [_check(g) for g in groupings]
    lines = scoped_lines(t, p, [p.rolling_window(0)], line_cols=["invoice_no", "guest_code"],
                         center_cols=groupings, **SCOPE)
    rows = grouping_rows(lines, groupings)
    every = F.lit(True)
    m = cell_measures(rows, ["grouping", "group_value", "is_total"], invoice_counts={"transactions": every},
                      guest_counts={"guests": every})
    return m.select("grouping", "group_value", "is_total", "guests", "transactions",
                    F.round(ratio(F.col("transactions"), F.col("guests")), 4).alias("frequency"))


def rolling_frequency_by_group(t: Tables, p: ReportParams, group: str) -> DataFrame:
    return rolling_frequency_by(t, p, [group]).drop("grouping")


def ops_rolling_frequency(spark: SparkSession, source: str | Tables, params: ReportParams | None = None,
                          group: str = "reporting_brand_name") -> DataFrame:
    """Rolling twelve-month guest visit frequency per group value and in total."""
    t, p = setup(spark, source, params)
    return rolling_frequency_by_group(t, p, group)


def store_sizes_by(t: Tables, p: ReportParams, groupings: list[str]) -> DataFrame:
    """Average store size per (grouping, group value) and over all centers of
    each grouping (group value 'TOTAL')."""
    opened = F.coalesce(F.col("opening_date"), F.lit(p.store_opening_default)) <= F.lit(p.end)
    centers = center_scope(t.centers, p, **SCOPE).filter(opened)
    parts = []
    for g in [_check(g) for g in groupings]:
        rows = (centers.filter(F.col(g).isNotNull())
                .select(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value"), "center_code",
                        "reporting_center_name", "store_size").distinct())
        parts.append(rows.groupBy("grouping", "group_value").agg(F.avg("store_size").alias("avg_store_size")))
        parts.append(rows.groupBy("grouping").agg(F.lit(TOTAL_LABEL).alias("group_value"),
                                                  F.avg("store_size").alias("avg_store_size")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_sizes(t: Tables, p: ReportParams, group: str) -> DataFrame:
    return store_sizes_by(t, p, [group]).drop("grouping")


def avg_store_size_by_group(spark: SparkSession, source: str | Tables, params: ReportParams | None = None,
                            group: str = "reporting_brand_name") -> DataFrame:
    """Average store size (m2) per group value and over all centers ('TOTAL'),
    the denominator of trading density."""
    t, p = setup(spark, source, params)
    return store_sizes(t, p, group)


def _measures() -> list[Measure]:
    """Sales, units, transactions and basket of the business and of its two
    kinds of item, then guests and floor space."""
    found = []
    for kind in ("", "service_", "retail_"):
        found += [Measure(f"{kind}{name}", unit, part_of=name if kind else None)
                  for name, unit in (("revenue", "currency"), ("units_sold", "count"), ("transactions", "count"))]
        found.append(Measure(f"{kind}basket", "currency", over=(f"{kind}revenue", f"{kind}transactions")))
    return [*found, Measure("unique_guests", "count"), Measure("new_guests", "count", part_of="unique_guests"),
            Measure("visits_per_guest", "ratio", over=("transactions", "unique_guests")),
            Measure("revenue_per_m2", "currency", over=("revenue", "floor_space")),
            Measure("rolling_guests", "count", yearly=False), Measure("rolling_frequency", "ratio", yearly=False)]


def ops_kpi_long(t: Tables, p: ReportParams, groupings: list[str]) -> DataFrame:
    """One row per (grouping, group value or total, metric), all groupings
    from one pass over the lines."""
    m = ops_measures_by(t, p, groupings)
    # The total rows are shared by every grouping: give each grouping its copy.
    names = F.array(*[F.lit(g) for g in groupings])
    m = m.withColumn("grouping", F.when(F.col("is_total"), names).otherwise(F.array(F.col("grouping")))) \
         .withColumn("grouping", F.explode("grouping"))
    keys = ["grouping", "group_value", "is_total"]
    base_cols = [c for c in m.columns if c not in ("period", *keys)]
    cur = m.filter(F.col("period") == "CURRENT").select(*keys, *[F.col(c).alias(f"c_{c}") for c in base_cols])
    prev = m.filter(F.col("period") == "PREVIOUS").select(
        *[F.col(k).alias(f"pk_{k}") for k in keys], *[F.col(c).alias(f"p_{c}") for c in base_cols])
    roll = rolling_frequency_by(t, p, groupings)
    roll = roll.withColumn("grouping", F.when(F.col("is_total"), names).otherwise(F.array(F.col("grouping")))) \
               .withColumn("grouping", F.explode("grouping")) \
               .select(*[F.col(k).alias(f"rk_{k}") for k in keys], F.col("guests").alias("c_rolling_guests"),
                       F.col("frequency").alias("c_rolling_frequency"))
    sizes = store_sizes_by(t, p, groupings).select(F.col("grouping").alias("sg"), F.col("group_value").alias("sk"),
                                                   "avg_store_size")

    def same(k: str, other: str) -> Column:
        return F.col(k).eqNullSafe(F.col(other))
    size_key = F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("group_value"))
    wide = (cur.join(prev, same("grouping", "pk_grouping") & same("group_value", "pk_group_value")
                     & same("is_total", "pk_is_total"), "left")
            .join(roll, same("grouping", "rk_grouping") & same("group_value", "rk_group_value")
                  & same("is_total", "rk_is_total"), "left")
            .join(sizes, same("grouping", "sg") & size_key.eqNullSafe(F.col("sk")), "left"))
    for side in ("c_", "p_"):
        wide = wide.withColumn(f"{side}floor_space", F.col("avg_store_size") * F.col(f"{side}store_count"))
    rows = figure_rows(_measures(), prefixed("c_"), prefixed("p_"), stores=F.col("c_store_count"))
    column = F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(F.coalesce("group_value", F.lit("null")))
    return (wide.select("grouping", column.alias("column"), "is_total", F.explode(rows).alias("e"))
            .select("grouping", "e.metric_order", "e.metric", "e.figure", "e.unit", "column", "is_total", "e.value"))


def group_columns(t: Tables, p: ReportParams, group: str) -> list[str]:
    """The columns of a KPI table: the groups of the centers, then the total."""
    values = center_scope(t.centers, p, **SCOPE).select(F.coalesce(F.col(group).cast("string"), F.lit("null"))).distinct()
    return [*sorted(r[0] for r in values.collect()), TOTAL_LABEL]


def _pivoted(long: DataFrame, columns: list[str]) -> DataFrame:
    return (long.groupBy("metric_order", "metric", "figure", "unit").pivot("column", columns)
            .agg(F.first("value", ignorenulls=True)).orderBy("metric_order"))


def ops_kpi_report(spark: SparkSession, source: str | Tables, params: ReportParams | None = None,
                   group: str = "reporting_brand_name") -> DataFrame:
    """The operating KPI table: one row per metric and figure (value, last
    year, growth, share, per store), one column per group value and a 'TOTAL'
    column. Growth and shares are fractions."""
    t, p = setup(spark, source, params)
    return _pivoted(ops_kpi_long(t, p, [_check(group)]), group_columns(t, p, group))


def ops_kpi_wide(spark: SparkSession, source: str | Tables, params: ReportParams | None = None) -> DataFrame:
    """The operating KPI tables by brand, region and category side by side,
    joined on the metric; columns are named '<grouping>: <value>'."""
    t, p = setup(spark, source, params)
    long = ops_kpi_long(t, p, list(GROUPINGS)).withColumn("column", F.concat_ws(": ", "grouping", "column"))
    return _pivoted(long, [f"{g}: {c}" for g in GROUPINGS for c in group_columns(t, p, g)])


# ---- Reference SQL ---------------------------------------------------------
def _ops_measures_sql(group: str) -> str:
    agg = """count(DISTINCT reporting_center_name) AS store_count,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_service), 0) AS DECIMAL(38,4)) AS service_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_retail), 0) AS DECIMAL(38,4)) AS retail_revenue,
  CAST(sum(quantity) AS DECIMAL(38,2)) AS units_sold,
  CAST(coalesce(sum(quantity) FILTER (WHERE is_service), 0) AS DECIMAL(38,2)) AS service_units_sold,
  CAST(coalesce(sum(quantity) FILTER (WHERE is_retail), 0) AS DECIMAL(38,2)) AS retail_units_sold,
  count(DISTINCT invoice_no) AS transactions,
  count(DISTINCT invoice_no) FILTER (WHERE is_service) AS service_transactions,
  count(DISTINCT invoice_no) FILTER (WHERE is_retail) AS retail_transactions,
  count(DISTINCT guest_code) AS unique_guests,
  count(DISTINCT guest_code) FILTER (WHERE is_first_visit) AS new_guests"""
    return f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH}),
{SQL_LINES},
f AS (SELECT rl.*, c.{group} AS group_value, c.reporting_center_name,
             CASE WHEN rl.payment_date BETWEEN {SQL_WEEK} THEN 'CURRENT' ELSE 'PREVIOUS' END AS period
      FROM rl JOIN c USING (center_id)
      WHERE rl.is_loyalty_payment = false AND (rl.payment_date BETWEEN {SQL_WEEK} OR rl.payment_date BETWEEN {SQL_WEEK_LY}))
SELECT period, group_value, false AS is_total, {agg} FROM f GROUP BY period, group_value
UNION ALL
SELECT period, NULL, true, {agg} FROM f GROUP BY period
"""


OPS_KPI_MEASURES_SQL = _ops_measures_sql("reporting_brand_name")
OPS_ROLLING_FREQUENCY_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_BRANCH}),
f AS (SELECT r.*, c.reporting_brand_name AS group_value FROM revenue_lines r JOIN c USING (center_id)
      WHERE r.is_loyalty_payment = false AND r.payment_date > DATE '2023-10-20' AND r.payment_date <= DATE '2024-10-20'),
g AS (SELECT group_value, false AS is_total, count(DISTINCT guest_code) AS guests, count(DISTINCT invoice_no) AS transactions
      FROM f GROUP BY group_value
      UNION ALL
      SELECT NULL, true, count(DISTINCT guest_code), count(DISTINCT invoice_no) FROM f)
SELECT *, round(transactions / nullif(guests, 0), 4) AS frequency FROM g
"""
AVG_STORE_SIZE_BY_GROUP_SQL = f"""
WITH s AS (SELECT DISTINCT reporting_brand_name AS group_value, center_code, reporting_center_name, store_size
           FROM centers WHERE {SQL_BRANCH} AND coalesce(opening_date, DATE '1900-01-01') <= DATE '2024-10-20'
             AND reporting_brand_name IS NOT NULL)
SELECT group_value, avg(store_size) AS avg_store_size FROM s GROUP BY group_value
UNION ALL
SELECT 'TOTAL', avg(store_size) FROM s
"""
