"""Retail 4-5-4 fiscal calendar.

The fiscal year starts on the Monday on or before 1 September. Each quarter
is three periods of 4, 5 and 4 weeks; the last period of the year runs on to
the next year's start, so it absorbs the 53rd week of long years. Weeks run
Monday to Sunday.

Every rule exists twice: as plain Python on ``datetime.date`` (to derive the
parameters of one report run) and as Spark column expressions (to label every
row of a table, e.g. when backfilling all weeks). Tests keep the two equal.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week offsets inside a 13-week quarter at which the 4-5-4 periods start.
PERIOD_OFFSETS_IN_QUARTER = (0, 4, 9)
WEEKS_PER_QUARTER = 13
FISCAL_MONTH, FISCAL_DAY = 9, 1


def monday_on_or_before(d: date) -> date:
    return d - timedelta(days=d.weekday())


def fiscal_year_start(d: date) -> date:
    start = monday_on_or_before(date(d.year, FISCAL_MONTH, FISCAL_DAY))
    if d >= start:
        return start
    return monday_on_or_before(date(d.year - 1, FISCAL_MONTH, FISCAL_DAY))


def _period_start_week(weeks_into_year: int) -> int:
    w = min(weeks_into_year, 4 * WEEKS_PER_QUARTER - 1)
    quarter, rest = divmod(w, WEEKS_PER_QUARTER)
    offset = max(o for o in PERIOD_OFFSETS_IN_QUARTER if o <= rest)
    return quarter * WEEKS_PER_QUARTER + offset


def period_start(d: date) -> date:
    fy = fiscal_year_start(d)
    weeks = (d - fy).days // 7
    return fy + timedelta(weeks=_period_start_week(weeks))


def fiscal_period_number(d: date) -> int:
    fy = fiscal_year_start(d)
    start_week = _period_start_week((d - fy).days // 7)
    quarter, rest = divmod(start_week, WEEKS_PER_QUARTER)
    return quarter * 3 + PERIOD_OFFSETS_IN_QUARTER.index(rest) + 1


def fiscal_week(d: date) -> int:
    return (d - fiscal_year_start(d)).days // 7 + 1


def shift_years(d: date, years: int) -> date:
    """Same calendar date ``years`` later (negative: earlier); 29 Feb -> 28 Feb."""
    y = d.year + years
    try:
        return d.replace(year=y)
    except ValueError:
        return d.replace(year=y, day=28)


# ---- Spark column versions -------------------------------------------------

def week_start_col(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def fiscal_year_start_col(d: Column) -> Column:
    this_year = week_start_col(F.make_date(F.year(d), F.lit(FISCAL_MONTH), F.lit(FISCAL_DAY)))
    last_year = week_start_col(F.make_date(F.year(d) - 1, F.lit(FISCAL_MONTH), F.lit(FISCAL_DAY)))
    return F.when(d >= this_year, this_year).otherwise(last_year)


def period_start_col(d: Column) -> Column:
    fy = fiscal_year_start_col(d)
    weeks = F.least(F.floor(F.datediff(d, fy) / 7), F.lit(4 * WEEKS_PER_QUARTER - 1))
    quarter = F.floor(weeks / WEEKS_PER_QUARTER)
    rest = weeks - quarter * WEEKS_PER_QUARTER
    offset = (F.when(rest >= PERIOD_OFFSETS_IN_QUARTER[2], PERIOD_OFFSETS_IN_QUARTER[2])
              .when(rest >= PERIOD_OFFSETS_IN_QUARTER[1], PERIOD_OFFSETS_IN_QUARTER[1])
              .otherwise(PERIOD_OFFSETS_IN_QUARTER[0]))
    start_week = quarter * WEEKS_PER_QUARTER + offset
    return F.date_add(fy, (start_week * 7).cast("int"))


def shift_years_col(d: Column, years: int) -> Column:
    """Spark's ``add_months`` clamps 29 Feb to 28 Feb like ``shift_years``."""
    return F.add_months(d, 12 * years)
