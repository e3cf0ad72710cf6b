"""Hand-computed answers on tiny tables built here, including odd rows:
double loads, NULL flags, invoices over two dates, overlapping tier groups,
leap days, empty windows, shared center names and blank partner cards."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.fixtures import write_tables
from weekledger.params import ReportParams
from weekledger.plans import audits, business, daily, loyalty, partner, stores, transactions, visits

P = ReportParams.for_run_date(date(2024, 10, 21))
D = Decimal


def rows(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_double_load_counts_once_and_invoice_over_two_dates(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=1, line_no=1, revenue=D("100")),
        dict(invoice_no=1, line_no=1, revenue=D("100")),            # exact double load
        dict(invoice_no=1, line_no=2, revenue=D("50"), payment_date=date(2024, 10, 16)),  # same invoice, next day
        dict(invoice_no=2, line_no=1, revenue=D("30"), payment_date=date(2023, 10, 15)),  # last year
    ])
    tb = rows(business.total_business(spark, folder, P), "act_bud")
    assert tb["Actual"].wtd == 150.0 and tb["Last Year"].wtd == 30.0
    assert tb["Last Year %"].wtd == 400.0
    tc = rows(transactions.transaction_counts(spark, folder, P), "act_bud")
    assert tc["Actual"].wtd == 1.0 and tc["Last Year"].wtd == 1.0
    bs = rows(transactions.basket_size(spark, folder, P), "act_bud")
    assert bs["Actual"].wtd == 150.0 and bs["Last Year"].wtd == 30.0


def test_null_flags_fall_in_neither_bucket(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=1, revenue=D("10"), is_partner_loyalty=True, is_first_visit=True, guest_code=1),
        dict(invoice_no=2, revenue=D("20"), is_partner_loyalty=False, guest_code=2),
        dict(invoice_no=3, revenue=D("40"), is_partner_loyalty=None, is_first_visit=None, guest_code=3,
             is_service=None, is_retail=None),
    ])
    m = rows(partner.partner_loyalty_measures(spark, folder, P), "period")["CURRENT"]
    assert (m.sales, m.partner_sales, m.non_partner_sales) == (D("70"), D("10"), D("20"))
    assert (m.transactions, m.partner_transactions, m.non_partner_transactions) == (3, 1, 1)
    assert (m.new_guests, m.partner_new_guests) == (1, 1)
    tc = rows(transactions.transaction_counts(spark, folder, P), "act_bud")
    assert tc["Service Actual"].wtd == 2.0 and tc["Retail Actual"].wtd == 0.0


def test_overlapping_tier_groups_are_exact_distincts(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=1, line_no=1, guest_code=7, tier_id="T-GRN", revenue=D("10")),
        dict(invoice_no=1, line_no=2, guest_code=7, tier_id="T-GLD", revenue=D("20")),  # guest changed tier
        dict(invoice_no=2, guest_code=8, tier_id="T-NON", revenue=D("40")),
        dict(invoice_no=3, guest_code=9, tier_id=None, revenue=D("80")),
        dict(invoice_no=4, guest_code=9, tier_id="T-OLD", revenue=D("1"), is_loyalty_payment=True),  # retired tier
    ])
    k = {r.tier_name: r for r in loyalty.loyalty_kpi_by_tier(spark, folder, P).collect() if r.period == "CURRENT"}
    assert set(k) == {"Green", "Gold", "Non-loyalty", "Total Loyalty", "Total"}
    assert (k["Total Loyalty"].transactions, k["Total Loyalty"].unique_guests) == (1, 1)
    assert (k["Total"].transactions, k["Total"].unique_guests, k["Total"].sales) == (3, 3, D("150"))
    assert k["Total"].redemption_value == D("1")
    c = rows(loyalty.loyalty_contribution(spark, folder, P), "tier_name")
    assert c["Total"].sales_contribution == 100.0
    assert c["Green"].sales_contribution == pytest.approx(100 * 10 / 150)
    assert c["Total Loyalty"].transactions_contribution == pytest.approx(100 / 3)


def test_leap_day_has_no_last_year_match(spark, tmp_path):
    p = ReportParams.for_week_ending(date(2024, 3, 3))
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=1, payment_date=date(2023, 2, 28), revenue=D("5")),
        dict(invoice_no=2, payment_date=date(2024, 2, 29), revenue=D("7")),
    ])
    d = rows(daily.daily_sales(spark, folder, p), "date")
    assert len(d) == 7
    assert d[date(2024, 2, 28)].sales_ly == D("5")
    assert d[date(2024, 2, 29)].sales_ly == 0 and d[date(2024, 2, 29)].sales_ty == D("7")
    assert d[date(2024, 2, 29)].label == "Thursday"
    s = rows(daily.daily_sales_summary(spark, folder, p), "label")
    assert s["AVG"].sales_ty == D("1.0000")
    assert s["Weekend"].sales_ty == 0


def test_empty_window_gives_zeros_and_null_ratios(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[dict(payment_date=date(2022, 1, 3))])
    tb = rows(business.total_business(spark, folder, P), "act_bud")
    assert len(tb) == 6
    assert tb["Actual"].wtd == 0.0 and tb["Last Year %"].wtd is None and tb["Budget Variance %"].ytd is None
    rs = business.region_sales_week(spark, folder, P).collect()
    assert len(rs) == 42
    assert transactions.basket_size(spark, folder, P).filter("act_bud = 'Actual'").first().wtd is None


def test_growth_null_on_zero_last_year_and_budget(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[dict(revenue=D("100"))],
                          budgets=[dict(daily_service_budget=D("0"), daily_retail_budget=None)])
    tb = rows(business.total_business(spark, folder, P), "act_bud")
    assert tb["Budget"].wtd == 0.0 and tb["Budget Variance"].wtd == 100.0
    assert tb["Last Year %"].wtd is None and tb["Budget Variance %"].wtd is None


def test_shared_center_name_budget_counts_once_and_fails_validation(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        lines=[dict(center_id=1, revenue=D("10")), dict(center_id=2, invoice_no=2, revenue=D("20"))],
        centers=[dict(center_id=1, reporting_center_name="Twin"), dict(center_id=2, reporting_center_name="Twin",
                                                                      center_code="C2", is_corporate=0)],
        budgets=[dict(center_name="Twin"), dict(center_name="Twin"),              # identical rows once
                 dict(center_name="Ghost", daily_service_budget=D("9"))])        # matches no center
    tb = rows(business.total_business(spark, folder, P), "act_bud")
    assert tb["Budget"].wtd == 100.0 and tb["Actual"].wtd == 30.0
    v = rows(audits.budget_name_validation(spark, folder), "center_name")
    assert (v["Twin"].status, v["Twin"].n_centers, v["Twin"].n_rows) == ("ambiguous", 2, 2)
    assert v["Ghost"].status == "unmatched"
    with pytest.raises(audits.AmbiguousBudgetNames):
        audits.validated_budgets(spark, folder, str(tmp_path / "quarantine"))
    issues = {(r.center_id, r.issue) for r in audits.center_quality_audit(spark, folder).collect()}
    assert (1, "shared_name") in issues and (2, "shared_name") in issues


def test_partner_card_predicate(spark, tmp_path):
    cards = [" ", "-", " - ", None, " 123 ", "", "card 9"]
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=i + 1, guest_code=i + 1, partner_card=c, payment_date=date(2024, 6, 1))
        for i, c in enumerate(cards)])
    f = rows(partner.partner_loyalty_rolling_frequency(spark, folder, P), "period")["CURRENT"]
    assert f.frequency == 1.0 and f.card_frequency == 1.0
    from pyspark.sql import functions as F
    from weekledger.plans.partner import valid_card
    got = [r.v for r in spark.createDataFrame([(c,) for c in cards], "c string")
           .select(valid_card(F.col("c")).alias("v")).collect()]
    assert got == [False, False, False, False, True, False, True]


def test_store_flags_and_top_lists(spark, tmp_path):
    centers = [dict(center_id=i, reporting_center_name=f"S{i:02d}", center_code=f"C{i}") for i in range(1, 13)]
    centers[0]["opening_date"] = date(2024, 9, 9)          # new this fiscal year
    centers[1]["closing_date"] = date(2024, 9, 20)         # closed this fiscal year
    lines = [dict(invoice_no=i, center_id=i, revenue=D(str(10 * (i % 6)))) for i in range(1, 13)]
    folder = write_tables(spark, str(tmp_path), lines=lines, centers=centers)
    top = [r.center for r in stores.top_stores(spark, folder, P).collect()]
    assert len(top) == 10 and top[:2] == ["S05", "S11"]       # ties break on the name
    icu = [r.center for r in stores.icu_stores(spark, folder, P).collect()]
    assert "S06" not in icu and "S12" not in icu               # zero sales are not in intensive care
    assert [r.center for r in stores.new_stores(spark, folder, P).collect()] == ["S01"]
    assert [r.center for r in stores.closed_stores(spark, folder, P).collect()] == ["S02"]
    base = rows(stores.store_base(spark, folder, P), "center")
    assert "S02" not in base                                   # closed after the cutoff: out of the store table
    assert base["S06"].current_store_count == 0 and base["S05"].current_store_count == 1


def test_regions_outside_the_list_are_left_out_but_audited(spark, tmp_path):
    centers = [dict(center_id=1, region="North"), dict(center_id=2, reporting_center_name="B", region=" north "),
               dict(center_id=3, reporting_center_name="C", region=None)]
    lines = [dict(invoice_no=i, center_id=i, revenue=D("10"), payment_date=date(2024, 10, 1)) for i in (1, 2, 3)]
    folder = write_tables(spark, str(tmp_path), lines=lines, centers=centers)
    rs = {(r.act_bud, r.region): r.value for r in business.region_sales_mtd(spark, folder, P).collect()}
    assert rs[("Actual", "North")] == 10.0 and rs[("Actual", "South")] == 0.0
    audit = rows(business.region_audit(spark, folder, P), "region")
    assert set(audit) == {"North", " north ", None}
    assert sum(r.revenue for r in audit.values()) == D("30")
    only_null = business.region_audit(spark, folder, P, regions=[None]).collect()
    assert [r.region for r in only_null] == [None]


def test_scorecard_status_against_thresholds(spark):
    from weekledger.plans.scorecard import to_long

    def statuses(section, rows, schema, column):
        df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"metric_order int, {schema}")
        found = to_long(section, 1, df, ["metric_order"]).filter(f"column = '{column}'").orderBy("row_order").collect()
        return [r.status for r in found]
    assert statuses("Stores by brand", [(99.0,), (100.0,)], "index_ly double", "index_ly") == ["bad", "good"]
    assert statuses("Total business", [("Last Year %", -0.1), ("Budget Variance", 5.0), ("Actual", -5.0)],
                    "act_bud string, wtd double", "wtd") == ["bad", "good", None]
    assert statuses("Partner loyalty", [(None,)], "growth double", "growth") == [None]
    assert statuses("Loyalty KPIs", [("growth", "fraction", 0.1), ("growth", "fraction", -0.1), ("value", "currency", -5.0)],
                    "figure string, unit string, gold double", "gold") == ["good", "bad", None]


def test_validated_budgets_quarantines_unmatched_names(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), lines=[dict()],
                          budgets=[dict(center_name="Alpha"), dict(center_name="Alpha "),   # trailing blank
                                   dict(center_name="Old name", daily_service_budget=D("7"))])
    quarantine = str(tmp_path / "quarantine")
    good = audits.validated_budgets(spark, folder, quarantine).collect()
    assert [r.center_name for r in good] == ["Alpha"]
    bad = spark.read.parquet(quarantine).collect()
    assert sorted(r.center_name for r in bad) == ["Alpha ", "Old name"]
    assert {r.reason for r in bad} == {"no center with this exact name"}
    # A rerun replaces the quarantine instead of adding to it.
    audits.validated_budgets(spark, folder, quarantine)
    assert spark.read.parquet(quarantine).count() == 2


def test_visit_frequency_holds_between_visits_and_skips_weeks_without_any(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[
        dict(invoice_no=1, guest_code=7, tier_id="T-GRN", payment_date=date(2022, 1, 10)),
        dict(invoice_no=1, guest_code=7, tier_id="T-GRN", payment_date=date(2022, 1, 10)),   # exact double load
        dict(invoice_no=2, guest_code=7, tier_id="T-GRN", payment_date=date(2022, 9, 14)),
        dict(invoice_no=3, guest_code=None, tier_id=None, payment_date=date(2022, 9, 14)),
        dict(invoice_no=4, guest_code=None, tier_id=None, payment_date=date(2024, 10, 21)),  # over a year without visits
    ])
    got = {(r.week_end, r.tier_name): (r.guests, r.transactions, r.frequency) for r in visits.visit_frequency_history(spark, folder).collect()}
    sundays = [date(2022, 9, 4) + timedelta(weeks=k) for k in range(113)]
    want = {}
    for day in sundays:
        paid = [d for d in (date(2022, 1, 10), date(2022, 9, 14)) if d <= day < d.replace(year=d.year + 1)]
        if paid:
            without_guest = date(2022, 9, 14) in paid
            want |= {(day, name): (1, len(paid), float(len(paid))) for name in ("Green", "Total Loyalty")}
            want[day, "Total"] = (1, len(paid) + without_guest, float(len(paid) + without_guest))
    want[date(2024, 10, 27), "Total"] = (0, 1, None)
    assert got == want
