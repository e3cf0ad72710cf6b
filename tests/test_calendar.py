from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekledger.functions import calendar as cal
from weekledger.params import ReportParams


def test_standard_report_dates():
    p = ReportParams.for_run_date(date(2024, 10, 21))
    assert (p.week_start, p.week_end) == (date(2024, 10, 14), date(2024, 10, 20))
    assert p.period_start == date(2024, 9, 23)
    assert p.year_start == date(2024, 8, 26)
    assert p.fiscal_anchor == date(2024, 9, 1)
    assert p.rolling_year(0) == (date(2023, 10, 20), date(2024, 10, 20))
    assert p.rolling_year(1) == (date(2022, 10, 20), date(2023, 10, 20))


def test_run_date_midweek_reports_previous_full_week():
    assert ReportParams.for_run_date(date(2024, 10, 24)).week_end == date(2024, 10, 20)
    assert ReportParams.for_run_date(date(2024, 10, 27)).week_end == date(2024, 10, 20)


def test_year_boundaries_around_first_of_september():
    # 1 Sep 2019 is a Sunday: still the year that began on Monday 26 Aug 2019.
    assert cal.fiscal_year_start(date(2019, 9, 1)) == date(2019, 8, 26)
    # 31 Aug 2020 is a Monday: the first day of the new year.
    assert cal.fiscal_year_start(date(2020, 8, 31)) == date(2020, 8, 31)
    assert cal.fiscal_year_start(date(2020, 8, 30)) == date(2019, 8, 26)
    # 31 Aug 2025 (Sunday) is the 53rd week of the year from 26 Aug 2024: last period.
    assert cal.fiscal_year_start(date(2025, 8, 31)) == date(2024, 8, 26)
    assert cal.period_start(date(2025, 8, 31)) == date(2024, 8, 26) + timedelta(weeks=48)
    assert cal.fiscal_period_number(date(2025, 8, 31)) == 12
    assert cal.fiscal_year_start(date(2025, 9, 1)) == date(2025, 9, 1)


def test_four_five_four_periods():
    fy = date(2024, 8, 26)
    starts = sorted({cal.period_start(fy + timedelta(days=i)) for i in range(364)})
    weeks = [(b - a).days // 7 for a, b in zip(starts, starts[1:] + [fy + timedelta(weeks=52)])]
    assert weeks == [4, 5, 4] * 4


def test_leap_day_shift_clamps():
    assert cal.shift_years(date(2024, 2, 29), -1) == date(2023, 2, 28)
    assert cal.shift_years(date(2023, 2, 28), 1) == date(2024, 2, 28)


@settings(max_examples=300, deadline=None)
@given(st.dates(min_value=date(2015, 1, 1), max_value=date(2031, 12, 31)))
def test_calendar_properties(d):
    fy = cal.fiscal_year_start(d)
    ps = cal.period_start(d)
    assert fy.weekday() == 0 and ps.weekday() == 0
    assert fy <= ps <= d
    assert (d - fy).days < 371
    assert (d - ps).days < 42
    assert cal.fiscal_week(d) >= 1


def test_spark_calendar_matches_python(spark):
    first, last = date(2015, 1, 1), date(2031, 12, 31)
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))
    got = days.select("d", cal.fiscal_year_start_col(F.col("d")).alias("fy"),
                      cal.period_start_col(F.col("d")).alias("ps"),
                      cal.week_start_col(F.col("d")).alias("ws"),
                      cal.shift_years_col(F.col("d"), -1).alias("ly")).collect()
    assert len(got) == (last - first).days + 1
    for r in got:
        assert r.fy == cal.fiscal_year_start(r.d), r
        assert r.ps == cal.period_start(r.d), r
        assert r.ws == cal.monday_on_or_before(r.d), r
        assert r.ly == cal.shift_years(r.d, -1), r


def test_fiscal_calendar_rows(spark, data_root):
    import os
    from weekledger.plans.fiscal import fiscal_calendar
    from weekledger.sources.tables import read_table
    folder = os.path.join(data_root, "sf0.001")
    rows = {r.date: r for r in fiscal_calendar(spark, folder).collect()}
    bounds = read_table(spark, folder, "revenue_lines").agg(F.min("payment_date"), F.max("payment_date")).first()
    assert (min(rows), max(rows)) == (bounds[0], bounds[1])
    assert len(rows) == (max(rows) - min(rows)).days + 1
    r = rows[date(2024, 10, 20)]
    assert (r.week_start, r.week_end, r.period_start, r.fiscal_year_start) == (
        date(2024, 10, 14), date(2024, 10, 20), date(2024, 9, 23), date(2024, 8, 26))
    assert (r.fiscal_year, r.fiscal_week, r.fiscal_period) == (2025, 8, 2)
    for d, row in rows.items():
        assert row.same_date_last_year == cal.shift_years(d, -1)
        assert row.fiscal_period == cal.fiscal_period_number(d)
        assert row.fiscal_week == cal.fiscal_week(d)
