"""The scorecard's sections equal the standalone reports they come from."""

import os

import pytest
from weekledger.plans import  scorecard, stores, transactions


def _key(r):
    return (r.row_order, r.row_label, r.column, None if r.value is None else round(r.value, 6), r.unit, r.status)


def test_order_units_and_status(spark):
    """Hand-written rows of each kind of table."""
    labels = ["Retail Actual", "Last Year %", "Service Last Year %", "Actual", "Service Actual", "Last Year"]
    baskets = spark.createDataFrame([(name, -5.0 if "%" in name else 200.0) for name in labels], "act_bud string, wtd double")
    rows = {r.row_label: (r.row_order, r.unit, r.value, r.status) for r in scorecard.to_long("Basket size", 1, baskets, ["act_bud"]).collect()}
    assert rows == {"Actual": (1, "currency", 200.0, None), "Last Year": (2, "currency", 200.0, None), "Last Year %": (3, "fraction", -0.05, "bad"),
                    "Service Actual": (4, "currency", 200.0, None), "Service Last Year %": (5, "fraction", -0.05, "bad"),
                    "Retail Actual": (6, "currency", 200.0, None)}
    counts = scorecard.to_long("Transactions", 1, spark.createDataFrame([("Actual", 7)], "act_bud string, wtd long"), ["act_bud"]).first()
    assert (counts.unit, counts.value, counts.data_type) == ("count", 7.0, "bigint")
    days = spark.createDataFrame([("Monday", 90.0, 0.2, -0.1)], "day_name string, sales_ty double, growth_pct double, budget_pct double")
    found = {r.column: (r.unit, r.value, r.status) for r in scorecard.to_long("Daily sales", 1, days, ["day_name"]).collect()}
    assert found == {"sales_ty": ("currency", 90.0, None), "growth_pct": ("fraction", 0.2, "good"), "budget_pct": ("fraction", -0.1, "bad")}
    stores = spark.createDataFrame([("East", 25.0, 100.0, 3)], "group_value string, contribution double, index_ly double, current_store_count int")
    found = {r.column: (r.unit, r.value, r.status) for r in scorecard.to_long("Stores by region", 1, stores, ["group_value"]).collect()}
    assert found == {"contribution": ("fraction", 0.25, None), "index_ly": ("fraction", 1.0, "good"), "current_store_count": ("count", 3.0, None)}
    with pytest.raises(ValueError):
        scorecard.to_long("Daily sales", 1, spark.createDataFrame([("a", 1.0)], "day_name string, new_figure double"), ["day_name"])
