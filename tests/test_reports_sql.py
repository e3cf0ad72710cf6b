"""Every report with a reference SQL statement equals DuckDB's answer over
the same Parquet tables (full tables, whole windows)."""

import os

import pytest

from tests.compare import assert_same
from weekledger.plans import (
     baskets, guests,
    stores, transactions, visits,
)
from weekledger.sources import budget_load, fact_load, merge
DATASETS = ["sf0.01", "odd"]


def test_late_line_merge_final_state(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = fact_load.read_table(spark, folder, "revenue_lines")
    target = merge.merge_in_batches(spark, lines, str(tmp_path / "target"))
    assert_same(target.read(), merge.LATE_LINE_MERGE_SQL, folder, ["invoice_no", "line_no"])
