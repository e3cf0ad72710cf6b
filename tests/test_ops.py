"""The operating KPI tables agree with their base measures and each other."""

import os

import pytest

from weekledger.plans import ops


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _by_figure(table):
    return {(r.metric, r.figure): r.asDict() for r in table.collect()}


def test_wide_table_blocks_equal_each_report(spark, folder):
    wide = _by_figure(ops.ops_kpi_wide(spark, folder))
    for grouping in ops.GROUPINGS:
        report = _by_figure(ops.ops_kpi_report(spark, folder, group=grouping))
        assert set(report) == set(wide)
        for key, row in report.items():
            for column in set(row) - {"metric_order", "metric", "figure", "unit"}:
                value, other = row[column], wide[key][f"{grouping}: {column}"]
                assert (value is None and other is None) or value == pytest.approx(other), (grouping, key, column)


def test_report_follows_from_measures(spark, folder):
    base = {(r.period, r.group_value, r.is_total): r for r in ops.ops_kpi_measures(spark, folder).collect()}
    sizes = {r.group_value: r.avg_store_size for r in ops.avg_store_size_by_group(spark, folder).collect()}
    report = _by_figure(ops.ops_kpi_report(spark, folder))
    for (period, group, is_total), r in base.items():
        if period != "CURRENT":
            continue
        column = "TOTAL" if is_total else ("null" if group is None else group)
        prev = base.get(("PREVIOUS", group, is_total))
        assert report[("revenue", "per_store")][column] == pytest.approx(float(r.revenue) / r.store_count)
        assert report[("transactions", "value")][column] == r.transactions
        assert report[("new_guests", "share")][column] == pytest.approx(r.new_guests / r.unique_guests)
        if sizes.get(column):
            assert report[("revenue_per_m2", "value")][column] == pytest.approx(float(r.revenue) / sizes[column] / r.store_count)
        if prev is not None and prev.revenue:
            assert report[("revenue", "growth")][column] == pytest.approx(float(r.revenue) / float(prev.revenue) - 1)
            assert report[("retail_revenue", "last_year")][column] == pytest.approx(float(prev.retail_revenue))
