"""Tables without a fixed reference statement, checked against the reports
they are derived from or a brute-force recomputation."""

import os

import pytest
from weekledger.params import ReportParams
from weekledger.plans import loyalty, partner, scorecard


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


COLUMNS = {"Green": "green", "Blue": "blue", "Silver": "silver", "Gold": "gold",
           "Total Loyalty": "total_loyalty", "Non-loyalty": "non_loyalty", "Total": "total"}


def test_loyalty_matrix_against_tier_figures(spark, folder):
    matrix = {(r.metric, r.figure): r.asDict() for r in loyalty.loyalty_kpi_matrix(spark, folder).collect()}
    tiers = {(r.tier_name, r.period): r for r in loyalty.loyalty_kpi_by_tier(spark, folder).collect()}
    rolling = {r.tier_name: r for r in loyalty.loyalty_rolling_frequency(spark, folder).collect()
               if r.rolling_window == "current"}
    total_sales = float(tiers[("Total", "CURRENT")].sales)
    for tier, col in COLUMNS.items():
        cur, prev = tiers.get((tier, "CURRENT")), tiers.get((tier, "PREVIOUS"))
        if cur is None:
            continue
        assert matrix[("sales", "value")][col] == pytest.approx(float(cur.sales))
        assert matrix[("sales", "contribution")][col] == pytest.approx(float(cur.sales) / total_sales)
        if prev is not None and prev.transactions:
            assert matrix[("transactions", "growth")][col] == pytest.approx(
                cur.transactions / prev.transactions - 1)
        assert matrix[("service_frequency", "value")][col] == pytest.approx(
            rolling[tier].service_frequency)
        if tier not in ("Non-loyalty", "Total"):
            assert matrix[("redemption_value", "value")][col] == pytest.approx(float(cur.redemption_value))
            assert matrix[("birthday_discount_cost", "value")][col] == pytest.approx(float(cur.birthday_discount) / float(cur.sales))
    benefits = [row for (metric, _), row in matrix.items() if metric.startswith(loyalty.MEMBER_BENEFITS)]
    assert len(benefits) == 14
    for row in benefits:
        assert row["non_loyalty"] is None
        assert row["total"] == row["total_loyalty"]


def test_partner_growth_table_against_measures(spark, folder):
    rows = {(r.metric, r.figure): r for r in partner.partner_loyalty_growth(spark, folder).collect()}
    m = {r.period: r for r in partner.partner_loyalty_measures(spark, folder).collect()}
    f = {r.period: r for r in partner.partner_loyalty_rolling_frequency(spark, folder).collect()}
    values = {metric: r for (metric, figure), r in rows.items() if figure == "value"}
    assert len(values) == 18
    for metric, row in values.items():
        source = f if metric.endswith("frequency") else m
        cur, prev = source["CURRENT"][metric], source["PREVIOUS"][metric]
        assert row.current == pytest.approx(float(cur))
        assert row.previous == pytest.approx(float(prev))
        assert row.growth == pytest.approx(float(cur) / float(prev) - 1 if prev else 0.0)
    assert rows[("partner_sales", "share")].current == pytest.approx(m["CURRENT"].partner_sales_share)


def test_catalog_describes_every_scorecard_column(spark, folder, tmp_path):
    p = ReportParams.for_run_date()
    out = str(tmp_path / "sc")
    scorecard.write_scorecard(spark, folder, p, out)
    long = scorecard.read_scorecard(spark, out).collect()
    catalog = {(r.section, r.column): r for r in scorecard.report_catalog(spark, folder, p).collect()}
    pairs = {(r.section, r.column) for r in long}
    assert set(catalog) == pairs
    for key, entry in catalog.items():
        values = [r.value for r in long if (r.section, r.column) == key]
        assert entry.rows == len(values)
        assert entry.filled == sum(v is not None for v in values)
