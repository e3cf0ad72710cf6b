"""Data-quality audits that guard the scorecard's joins and loads.

Budgets join centers by name, so a name matching no center silently drops a
budget and a name matching two centers doubles it; centers without a code,
brand, opening date or a listed region drop out of some reports. These
audits make each such case visible, and ``validated_budgets`` refuses to hand
ambiguous budgets to the reports at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.filters import center_scope, in_window
from weekledger.functions.measures import is_true
from weekledger.params import ReportParams
from weekledger.plans.scope import SQL_LINES, SQL_SCOPE, SQL_YEAR, scoped_lines, setup
from weekledger.sources.tables import Tables


class AmbiguousBudgetNames(ValueError):
    pass


def budget_name_report(t: Tables) -> DataFrame:
    """One row per distinct budget name: its rows, the centers carrying that
    exact name, and 'matched' / 'unmatched' / 'ambiguous'."""
    names = t.budgets.groupBy("center_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("budget_date").alias("first_date"),
        F.max("budget_date").alias("last_date"))
    per_name = (t.centers.groupBy(F.col("reporting_center_name").alias("center_name"))
                .agg(F.count(F.lit(1)).alias("n_centers")))
    joined = names.join(per_name, "center_name", "left").withColumn(
        "n_centers", F.coalesce(F.col("n_centers"), F.lit(0)).cast("long"))
    status = (F.when(F.col("n_centers") == 1, "matched").when(F.col("n_centers") == 0, "unmatched")
              .otherwise("ambiguous"))
    return joined.select("center_name", F.col("n_rows").cast("long"), "n_centers", status.alias("status"),
                         "first_date", "last_date")


def budget_name_validation(spark: SparkSession, source: str | Tables,
                           params: ReportParams | None = None) -> DataFrame:
    """Check every budget name against the center names (exact match)."""
    t, _ = setup(spark, source, params)
    return budget_name_report(t)


def validated_budgets(spark: SparkSession, source: str | Tables, quarantine_path: str) -> DataFrame:
    """Budgets safe to join by name.

    Raises ``AmbiguousBudgetNames`` when any budget name matches more than one
    center. Rows whose name matches no center are written to
    ``quarantine_path`` (overwritten on rerun) with a reason; the matched rows
    are returned.
    """
    t = setup(spark, source, None)[0]
    report = budget_name_report(t)
    ambiguous = [r["center_name"] for r in report.filter(F.col("status") == "ambiguous")
                 .select("center_name").limit(20).collect()]
    if ambiguous:
        raise AmbiguousBudgetNames(f"budget names matching several centers: {ambiguous}")
    status = report.select("center_name", "status")
    unmatched = (t.budgets.join(status.filter(F.col("status") == "unmatched"), "center_name", "left_semi")
                 .withColumn("reason", F.lit("no center with this exact name")))
    unmatched.write.mode("overwrite").parquet(quarantine_path)
    return t.budgets.join(status.filter(F.col("status") == "matched"), "center_name", "left_semi")


def center_quality_audit(spark: SparkSession, source: str | Tables,
                         params: ReportParams | None = None) -> DataFrame:
    """One row per (center, issue) for centers whose dimension row would drop
    or double their figures: shared_name, no_code, region_outside_domain,
    no_brand, no_opening_date, not_reporting."""
    t, p = setup(spark, source, params)
    # Names used more than once, counted with a (map-side combined) aggregation
    # and joined back, so a very common name never lands in one task.
    shared_names = (t.centers.groupBy("reporting_center_name").count().filter(F.col("count") > 1)
                    .select("reporting_center_name", F.lit(True).alias("shared")))
    centers = t.centers.join(shared_names, "reporting_center_name", "left")
    issues = F.array(
        F.when(F.coalesce(F.col("shared"), F.lit(False)), F.lit("shared_name")),
        F.when(F.col("center_code").isNull(), F.lit("no_code")),
        F.when(~F.coalesce(F.col("region").isin(*p.regions), F.lit(False)), F.lit("region_outside_domain")),
        F.when(F.col("reporting_brand_name").isNull() | (F.col("reporting_brand_name") == p.holding_brand),
               F.lit("no_brand")),
        F.when(F.col("opening_date").isNull(), F.lit("no_opening_date")),
        F.when(~is_true(F.col("is_reporting_branch")), F.lit("not_reporting")))
    return (centers.select("center_id", "reporting_center_name",
                           F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
            .select("center_id", F.explode("issues").alias("issue"), "reporting_center_name"))


def budget_coverage_audit(spark: SparkSession, source: str | Tables,
                          params: ReportParams | None = None) -> DataFrame:
    """Centers in the scorecard with year-to-date sales but no (or zero)
    matching budget, which the scorecard would count at zero budget."""
    t, p = setup(spark, source, params)
    lines = t.dedupe(scoped_lines(t, p, [p.year], line_cols=["invoice_no", "line_no", "revenue"]))
    sales = lines.groupBy("center_id").agg(F.sum("revenue").cast("decimal(38,4)").alias("sales"))
    budget = (t.budgets.filter(in_window(F.col("budget_date"), p.year))
              .groupBy("center_name")
              .agg(F.count(F.lit(1)).alias("budget_rows"),
                   F.sum(F.coalesce(F.col("daily_service_budget"), F.lit(0))
                         + F.coalesce(F.col("daily_retail_budget"), F.lit(0))).alias("total_budget")))
    centers = center_scope(t.centers, p).select("center_id", "reporting_center_name")
    out = (sales.join(centers, "center_id")
           .join(budget, F.col("reporting_center_name") == F.col("center_name"), "left")
           .select("center_id", "reporting_center_name", "sales",
                   F.coalesce(F.col("budget_rows"), F.lit(0)).cast("long").alias("budget_rows"),
                   F.coalesce(F.col("total_budget"), F.lit(0)).cast("decimal(38,2)").alias("total_budget")))
    return out.filter((F.col("budget_rows") == 0) | (F.col("total_budget") == 0))


def budget_revision_audit(spark: SparkSession, source: str | Tables,
                          params: ReportParams | None = None) -> DataFrame:
    """Budget days revised in place: per (center_name, budget_date) with more
    than one distinct set of amounts, the versions found and the spread of
    their daily totals. The reports add every version up (identical copies
    count once), so each row here is budget counted more than once."""
    t, _ = setup(spark, source, params)
    total = F.coalesce(F.col("daily_service_budget"), F.lit(0)) + F.coalesce(F.col("daily_retail_budget"), F.lit(0))
    versions = t.budgets.distinct().withColumn("total", total)
    return (versions.groupBy("center_name", "budget_date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("total").cast("decimal(38,2)").alias("min_total"),
                 F.max("total").cast("decimal(38,2)").alias("max_total"),
                 F.sum("total").cast("decimal(38,2)").alias("counted_total"))
            .filter(F.col("versions") > 1))


def load_quality_audit(spark: SparkSession, source: str | Tables,
                       params: ReportParams | None = None, late_after_days: int = 3) -> DataFrame:
    """Per load date (UTC date of loaded_at): lines received, distinct lines,
    double loads, and distinct lines paid more than ``late_after_days``
    before they were loaded."""
    t, _ = setup(spark, source, params)
    lines = t.lines.select("invoice_no", "line_no", "payment_date",
                           F.to_date("loaded_at").alias("load_date"))
    late = F.datediff(F.col("load_date"), F.col("payment_date")) > late_after_days
    per_line = lines.groupBy("load_date", "invoice_no", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.when(late, 1).otherwise(0)).alias("late"))
    return (per_line.groupBy("load_date")
            .agg(F.sum("copies").cast("long").alias("lines"),
                 F.count(F.lit(1)).cast("long").alias("distinct_lines"),
                 F.sum("late").cast("long").alias("late_lines"))
            .select("load_date", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"), "late_lines"))


def _comparable(name: str) -> Column:
    """A name without capitals, outer blanks and repeated inner blanks."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def budget_name_repair(spark: SparkSession, source: str | Tables, min_similarity: float = 0.7) -> DataFrame:
    """For every budget name that equals no center's name, the center with the
    most similar one, if there is just one and it is similar enough.

    Similarity is one minus the share of characters to change. Only unmatched
    names are compared, each different spelling once, with each different
    center name; both are short lists beside the budgets.
    """
    t, _ = setup(spark, source, None)
    known = t.centers.select(F.col("reporting_center_name").alias("center_name")).distinct()
    unmatched = t.budgets.select("center_name").distinct().join(known, "center_name", "left_anti").withColumn("spelling", _comparable("center_name"))
    names = (t.centers.withColumn("name", _comparable("reporting_center_name")).groupBy("name")
             .agg(F.count("*").alias("centers"), F.min("center_id").alias("center_id")))
    longest = F.greatest(F.length("spelling"), F.length("name"))
    alike = F.when((F.length("spelling") > 0) & (F.length("name") > 0), 1 - F.levenshtein("spelling", "name") / longest).otherwise(0.0)
    best = (unmatched.select("spelling").distinct().crossJoin(names).groupBy("spelling", alike.alias("similarity"))
            .agg(F.sum("centers").alias("candidates"), F.min("center_id").alias("center_id"))
            .groupBy("spelling").agg(F.max(F.struct("similarity", "candidates", "center_id")).alias("best")))
    proposed = (F.col("best.candidates") == 1) & (F.col("best.similarity") >= min_similarity)
    return unmatched.join(best, "spelling", "left").select(
        "center_name", F.when(proposed, F.col("best.center_id")).alias("proposed_center_id"), F.col("best.similarity").alias("similarity"),
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"))


# ---- Reference SQL ---------------------------------------------------------
BUDGET_NAME_VALIDATION_SQL = """
WITH n AS (SELECT center_name, count(*) AS n_rows, min(budget_date) AS first_date, max(budget_date) AS last_date
           FROM center_budgets GROUP BY center_name),
c AS (SELECT reporting_center_name, count(*) AS k FROM centers GROUP BY reporting_center_name)
SELECT n.center_name, n.n_rows, coalesce(c.k, 0) AS n_centers,
  CASE WHEN coalesce(c.k, 0) = 1 THEN 'matched' WHEN coalesce(c.k, 0) = 0 THEN 'unmatched' ELSE 'ambiguous' END AS status,
  n.first_date, n.last_date
FROM n LEFT JOIN c ON c.reporting_center_name = n.center_name
"""

CENTER_QUALITY_AUDIT_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY reporting_center_name) AS k FROM centers)
SELECT center_id, 'shared_name' AS issue, reporting_center_name FROM c WHERE k > 1
UNION ALL SELECT center_id, 'no_code', reporting_center_name FROM c WHERE center_code IS NULL
UNION ALL SELECT center_id, 'region_outside_domain', reporting_center_name FROM c
  WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West', 'Central', 'Coastal', 'Lakes')
UNION ALL SELECT center_id, 'no_brand', reporting_center_name FROM c
  WHERE reporting_brand_name IS NULL OR reporting_brand_name = 'No Zone'
UNION ALL SELECT center_id, 'no_opening_date', reporting_center_name FROM c WHERE opening_date IS NULL
UNION ALL SELECT center_id, 'not_reporting', reporting_center_name FROM c WHERE is_reporting_branch IS NOT TRUE
"""

BUDGET_COVERAGE_AUDIT_SQL = f"""
WITH c AS (SELECT * FROM centers WHERE {SQL_SCOPE}),
{SQL_LINES},
s AS (SELECT center_id, CAST(sum(revenue) AS DECIMAL(38,4)) AS sales FROM rl
      WHERE is_loyalty_payment = false AND payment_date BETWEEN {SQL_YEAR} GROUP BY center_id),
b AS (SELECT center_name, count(*) AS budget_rows,
        sum(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)) AS total_budget
      FROM center_budgets WHERE budget_date BETWEEN {SQL_YEAR} GROUP BY center_name),
o AS (SELECT c.center_id, c.reporting_center_name, s.sales, coalesce(b.budget_rows, 0) AS budget_rows,
        CAST(coalesce(b.total_budget, 0) AS DECIMAL(38,2)) AS total_budget
      FROM s JOIN c USING (center_id) LEFT JOIN b ON b.center_name = c.reporting_center_name)
SELECT * FROM o WHERE budget_rows = 0 OR total_budget = 0
"""

BUDGET_REVISION_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT * FROM center_budgets)
SELECT center_name, budget_date, count(*) AS versions,
  CAST(min(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)) AS DECIMAL(38,2)) AS min_total,
  CAST(max(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)) AS DECIMAL(38,2)) AS max_total,
  CAST(sum(coalesce(daily_service_budget, 0) + coalesce(daily_retail_budget, 0)) AS DECIMAL(38,2)) AS counted_total
FROM v GROUP BY center_name, budget_date HAVING count(*) > 1
"""

LOAD_QUALITY_AUDIT_SQL = """
WITH l AS (SELECT invoice_no, line_no, payment_date, CAST(loaded_at AS DATE) AS load_date FROM revenue_lines)
SELECT load_date, count(*) AS lines, count(DISTINCT (invoice_no, line_no)) AS distinct_lines,
  count(*) - count(DISTINCT (invoice_no, line_no)) AS repeated_lines,
  count(DISTINCT (invoice_no, line_no)) FILTER (WHERE load_date - payment_date > 3) AS late_lines
FROM l GROUP BY load_date
"""

BUDGET_NAME_REPAIR_SQL = r"""
WITH n AS (SELECT center_id, trim(regexp_replace(lower(reporting_center_name), '\s+', ' ', 'g')) AS name FROM centers),
u AS (SELECT DISTINCT center_name, trim(regexp_replace(lower(center_name), '\s+', ' ', 'g')) AS spelling FROM center_budgets
      WHERE center_name NOT IN (SELECT reporting_center_name FROM centers)),
s AS (SELECT center_name, center_id, if(spelling = '' OR name = '', 0, 1 - levenshtein(spelling, name) / greatest(length(spelling), length(name))) AS similarity FROM u, n),
b AS (SELECT center_name, max(similarity) AS similarity FROM s GROUP BY ALL)
SELECT center_name, if(count(*) = 1 AND any_value(similarity) >= 0.7, any_value(center_id), NULL) AS proposed_center_id, similarity, count(*) AS candidates
FROM s JOIN b USING (center_name, similarity) GROUP BY ALL
"""
