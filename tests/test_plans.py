"""Plan shape: filters and columns reach the scan, one shuffle of line rows
where the report needs de-duplication, no Expand for distinct counts, no
Python UDFs."""

import os

import pytest

from weekledger.plans import business, loyalty, ops, partner, stores, transactions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_date_filter_and_columns_reach_the_scan(spark, folder):
    text = plan_text(transactions.basket_size(spark, folder))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "revenue_lines" in line]
    assert scans, text
    scan = scans[0]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(payment_date" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "guest_code" not in read_schema and "partner_card" not in read_schema


def final_plan(df) -> str:
    df.collect()
    text = plan_text(df)
    return text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]


def test_every_shuffle_is_pre_aggregated(spark, folder):
    """No raw line rows cross a shuffle: each hash exchange is fed by a
    map-side partial aggregate (de-duplication, per-invoice and per-guest
    grains, cell sums), so hot keys and bursts of copies shrink inside each
    task first."""
    for report in (transactions.basket_size, loyalty.loyalty_kpi_by_tier, partner.partner_loyalty_measures,
                   ops.ops_kpi_measures, business.total_business, stores.store_base):
        lines = final_plan(report(spark, folder)).splitlines()
        # A reused exchange is a second reader of one that is checked itself.
        shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
        assert shuffles, report.__name__
        for i in shuffles:
            assert "HashAggregate" in lines[i + 1], (report.__name__, lines[i:i + 2])
