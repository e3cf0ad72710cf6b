"""Load the daily budgets into one clean row per center and day.

Budgets carry center names, not ids. A name that matches no center would drop
out of the reports unseen, and one that matches several would count more than
once; such rows are set aside with a reason, or stop the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.plans.audits import AmbiguousBudgetNames
from weekledger.session import job_dir
from weekledger.sources.tables import Tables, load_tables


def load_budgets(spark: SparkSession, source: str | Tables, budget_path: str, quarantine_path: str,
                 on_ambiguous: str = "stop") -> None:
    """Write the clean budget table and the rows set aside; a rerun replaces both.

    With ``on_ambiguous="stop"`` a name that matches several centers raises
    ``AmbiguousBudgetNames`` before anything is written; with "quarantine" its
    rows are set aside. Revised rows (same name and day, other amounts) add up,
    as in the reports.
    """
    if on_ambiguous not in ("stop", "quarantine"):
        raise ValueError(f"on_ambiguous is 'stop' or 'quarantine', not {on_ambiguous!r}")
    t = load_tables(spark, source)
    names = (t.centers.groupBy(F.col("reporting_center_name").alias("center_name"))
             .agg(F.min("center_id").alias("center_id"), F.count("*").alias("matches")))
    rows = t.budgets.distinct().join(names, "center_name", "left")
    if on_ambiguous == "stop":
        found = [r[0] for r in rows.filter("matches > 1").select("center_name").distinct().limit(20).collect()]
        if found:
            raise AmbiguousBudgetNames(f"budget names matching several centers: {found}")
    clean = rows.filter("matches = 1").groupBy("center_id", "budget_date").agg(
        *(F.coalesce(F.sum(f"daily_{kind}_budget"), F.lit(0)).cast("decimal(38,2)").alias(f"{kind}_budget") for kind in ("service", "retail")),
        F.count("*").alias("versions"))
    aside = rows.filter("matches is null or matches > 1").select(
        *t.budgets.columns, F.when(F.col("matches") > 1, "ambiguous").otherwise("unmatched").alias("reason"))
    aside.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(budget_path)


def budget_load(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Run the load into a fresh folder, ambiguous names set aside, and return
    the clean budget table."""
    out = job_dir(spark, "budget_load")
    load_budgets(spark, source, f"{out}/budgets", f"{out}/quarantine", on_ambiguous="quarantine")
    return spark.read.parquet(f"{out}/budgets")


# ---- Reference SQL ---------------------------------------------------------
BUDGET_LOAD_SQL = """
WITH b AS (SELECT DISTINCT * FROM center_budgets),
n AS (SELECT reporting_center_name AS center_name, min(center_id) AS center_id FROM centers GROUP BY ALL HAVING count(*) = 1)
SELECT center_id, budget_date, coalesce(sum(daily_service_budget), 0) AS service_budget,
       coalesce(sum(daily_retail_budget), 0) AS retail_budget, count(*) AS versions
FROM b JOIN n USING (center_name) GROUP BY ALL
"""
