"""The budget load stops on ambiguous names and loses no row."""

import os

import pytest

from weekledger.plans.audits import AmbiguousBudgetNames
from weekledger.sources.budget_load import load_budgets
from weekledger.sources.tables import Tables


def test_ambiguous_name_stops_the_load(spark, data_root, tmp_path):
    with pytest.raises(AmbiguousBudgetNames):
        load_budgets(spark, os.path.join(data_root, "sf0.001"), f"{tmp_path}/budgets", f"{tmp_path}/aside")
    assert not list(tmp_path.iterdir())


def test_every_row_is_loaded_or_set_aside(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    for _ in range(2):  # a rerun replaces the output
        load_budgets(spark, folder, f"{tmp_path}/budgets", f"{tmp_path}/aside", on_ambiguous="quarantine")
    loaded = spark.read.parquet(f"{tmp_path}/budgets").agg({"versions": "sum"}).first()[0]
    aside = spark.read.parquet(f"{tmp_path}/aside")
    assert {r[0] for r in aside.select("reason").distinct().collect()} == {"ambiguous", "unmatched"}
    assert loaded + aside.count() == Tables(spark, folder).budgets.distinct().count()
