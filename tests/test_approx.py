"""Sketch-based counts against exact brute force on the full tables."""

import os

import pytest
from pyspark.sql import functions as F

from weekledger.functions.calendar import week_start_col
from weekledger.plans import history
from weekledger.sources.tables import read_table


def test_approx_guests_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    approx = history.approx_guests_by_center_week(spark, folder)
    lines = read_table(spark, folder, "revenue_lines").filter(~F.col("is_loyalty_payment"))
    exact = (lines.groupBy(week_start_col(F.col("payment_date")).alias("week_start"), "center_id")
             .agg(F.count_distinct("guest_code").alias("exact")))
    both = exact.join(approx, ["week_start", "center_id"], "full").collect()
    assert all(r.exact is not None and r.approx_guests is not None for r in both)
    small = [r for r in both if r.exact < 50]
    assert all(r.approx_guests == r.exact for r in small)
    within = [r for r in both if abs(r.approx_guests - r.exact) <= 0.06 * r.exact]
    assert len(within) >= 0.99 * len(both)


def test_approx_rolling_frequency_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    approx = {r.tier_name: r for r in history.approx_rolling_frequency_by_tier(spark, folder).collect()}
    lines = (read_table(spark, folder, "revenue_lines")
             .filter(~F.col("is_loyalty_payment") & (F.col("payment_date") > F.lit("2023-10-20"))
                     & (F.col("payment_date") <= F.lit("2024-10-20")))
             .join(read_table(spark, folder, "tiers"), "tier_id", "left"))
    exact = {r.tier_name: r for r in lines.groupBy("tier_name").agg(
        F.count_distinct("guest_code").alias("g"), F.count_distinct("invoice_no").alias("t")).collect()
        if r.tier_name is not None}
    total = lines.agg(F.count_distinct("guest_code").alias("g"), F.count_distinct("invoice_no").alias("t")).first()
    exact["Total"] = total
    assert set(approx) == set(exact)
    for name, e in exact.items():
        a = approx[name]
        assert a.approx_guests == pytest.approx(e.g, rel=0.05)
        assert a.approx_transactions == pytest.approx(e.t, rel=0.05)
        assert a.approx_frequency == pytest.approx(e.t / e.g, rel=0.10)
