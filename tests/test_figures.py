"""Figures of a measure, on numbers worked out by hand."""

import pytest

from weekledger.functions.figures import Measure, figure_rows, prefixed


def test_figures_of_each_kind_of_measure(spark):
    row = spark.createDataFrame([(120.0, 100.0, 30.0, 12, 10, 480.0, 4)],
                                "now_sales double, last_sales double, now_retail double, now_visits int, last_visits int, all_sales double, stores int")
    row = row.selectExpr("*", "cast(null as double) as last_retail", "120D as all_retail")
    measures = [Measure("sales", "currency"), Measure("retail", "currency", part_of="sales"),
                Measure("basket", "currency", over=("sales", "visits")), Measure("visits", "count", yearly=False)]
    rows = figure_rows(measures, prefixed("now_"), prefixed("last_"), stores=row["stores"], total=prefixed("all_"))
    found = {(r.metric, r.figure): (r.unit, r.value) for r in row.select(rows.alias("r")).selectExpr("inline(r)").collect()}
    assert found == {
        ("sales", "value"): ("currency", 120.0), ("sales", "last_year"): ("currency", 100.0), ("sales", "growth"): ("fraction", pytest.approx(0.2)),
        ("sales", "per_store"): ("currency", 30.0), ("sales", "contribution"): ("fraction", 0.25),
        ("retail", "value"): ("currency", 30.0), ("retail", "last_year"): ("currency", None), ("retail", "growth"): ("fraction", None),
        ("retail", "share"): ("fraction", 0.25), ("retail", "per_store"): ("currency", 7.5), ("retail", "contribution"): ("fraction", 0.25),
        ("basket", "value"): ("currency", 10.0), ("basket", "last_year"): ("currency", 10.0), ("basket", "growth"): ("fraction", 0.0),
        ("visits", "value"): ("count", 12.0)}
