"""Forecasts keep their error limits and ignore what happens after the cutoff;
basket quantiles lie close to the exact ranks."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from weekledger.plans import baskets, forecasts
from weekledger.sources.tables import Tables, read_table

DATASETS = ["sf0.001", "sf0.01"]


def _without(spark, folder: str, after) -> Tables:
    """The tables as they were on day ``after``, with every line loaded twice."""
    tables = Tables(spark, folder)
    lines = read_table(spark, folder, "revenue_lines").filter(F.col("payment_date") <= F.lit(after))
    tables.__dict__["lines"] = lines.unionByName(lines)
    return tables


@pytest.mark.parametrize("dataset", DATASETS)
def test_center_sales_forecast(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    found = forecasts.center_sales_forecast(spark, folder).cache()
    rows = found.collect()
    assert rows and len({(r.center_id, r.week_start) for r in rows}) == len(rows)
    assert all(r.forecast is not None and r.actual is not None and r.last_year is not None for r in rows)
    lines = read_table(spark, folder, "revenue_lines").filter("not is_loyalty_payment").select("invoice_no", "line_no", "center_id", "payment_date", "revenue")
    sold = defaultdict(int)
    for r in lines.distinct().collect():
        sold[r.center_id, r.payment_date - timedelta(days=r.payment_date.weekday())] += r.revenue
    assert all(r.actual == sold[r.center_id, r.week_start] and r.last_year == sold[r.center_id, r.week_start - timedelta(days=364)] for r in rows)
    error = forecasts.sales_forecast_error(found).first()
    assert error.forecast_error < 0.95 * error.last_year_error
    before = forecasts.center_sales_forecast(spark, _without(spark, folder, forecasts.SALES_CUTOFF)).collect()
    expected = {(r.center_id, r.week_start): r.forecast for r in rows}
    assert len(before) == len(rows) and all(r.actual is None for r in before)
    assert all(math.isclose(r.forecast, expected[r.center_id, r.week_start], abs_tol=1e-9) for r in before)


@pytest.mark.parametrize("dataset", DATASETS)
def test_guest_return_forecast(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    found = forecasts.guest_return_forecast(spark, folder).cache()
    rows = {r.guest_code: r for r in found.collect()}
    days = defaultdict(set)
    for r in read_table(spark, folder, "revenue_lines").filter("not is_loyalty_payment and guest_code <> 0").collect():
        days[r.guest_code].add(r.payment_date)
    cutoff = forecasts.GUEST_CUTOFF
    expected = {g: (len(past), max(past), any(timedelta() < d - cutoff <= timedelta(days=56) for d in own))
                for g, own in days.items() if (past := {d for d in own if d <= cutoff})}
    assert {g: (r.visits, r.last_visit, r.returned) for g, r in rows.items()} == expected
    assert all(0 <= r.return_probability <= 1 for r in rows.values())
    error = forecasts.return_forecast_error(found).first()
    assert error.forecast_error <= 0.98 * error.plain_share_error
    before = forecasts.guest_return_forecast(spark, _without(spark, folder, cutoff)).collect()
    assert len(before) == len(rows) and all(r.returned is None for r in before)
    assert all(math.isclose(r.return_probability, rows[r.guest_code].return_probability, abs_tol=1e-12) for r in before)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_basket_quantiles_lie_near_their_ranks(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    value = defaultdict(int)
    lines = read_table(spark, folder, "revenue_lines").filter("not is_loyalty_payment").select("invoice_no", "line_no", "center_id", "payment_date", "revenue")
    for r in lines.distinct().collect():
        value[r.payment_date - timedelta(days=r.payment_date.weekday()), r.center_id, r.invoice_no] += r.revenue
    groups = defaultdict(list)
    for (week, center, _), v in value.items():
        groups[week, center].append(float(v))
    rows = baskets.basket_size_quantiles(spark, folder).collect()
    assert {(r.week_start, r.center_id): r.baskets for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        own = sorted(groups[r.week_start, r.center_id])
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            low, high = math.floor((p - 0.01) * len(own)), math.ceil((p + 0.01) * len(own)) + 1
            assert own[max(low, 1) - 1] <= q <= own[min(high, len(own)) - 1]
