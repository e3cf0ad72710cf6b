"""Typed parameters of one scorecard run.

All report windows derive from one as-of week. "Last year" means the same
calendar dates twelve months earlier (29 Feb maps to 28 Feb), so weekdays do
not line up across years; this mirrors how the business compares periods.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from weekledger.functions import calendar as cal

# Run date of the standard weekly report over the bundled history: the Monday
# after the report week 2024-10-14..2024-10-20. Callers pass their own.
STANDARD_RUN_DATE = date(2024, 10, 21)

# The fixed seven-region list the regional pivots report on.
REGIONS = ("North", "South", "East", "West", "Central", "Coastal", "Lakes")
# Tiers that make up "Total Loyalty".
LOYALTY_TIERS = ("Green", "Blue", "Silver", "Gold")
# Item type names that are day packages (excluded from item rankings).
DAY_PACKAGE_TYPES = ("Day Package", "Day Package Refund")
# Brand value marking a holding account rather than a trading brand.
HOLDING_BRAND = "No Zone"


@dataclass(frozen=True)
class Window:
    """Inclusive date window."""

    start: date
    end: date

    def shifted(self, years: int) -> Window:
        return Window(cal.shift_years(self.start, years), cal.shift_years(self.end, years))


@dataclass(frozen=True)
class ReportParams:
    week_start: date
    week_end: date
    period_start: date
    year_start: date
    # Centers closed on or after this date are out of the scorecard.
    closing_cutoff: date = date(2022, 3, 1)
    # Opening date assumed when unknown, for budget eligibility.
    budget_opening_default: date = date(2015, 1, 1)
    # Opening date assumed when unknown, for store-size averages.
    store_opening_default: date = date(1900, 1, 1)
    regions: tuple[str, ...] = REGIONS
    loyalty_tiers: tuple[str, ...] = LOYALTY_TIERS
    day_package_types: tuple[str, ...] = DAY_PACKAGE_TYPES
    holding_brand: str = HOLDING_BRAND
    top_n_items: int = 20
    bottom_n_items: int = 10
    top_n_stores: int = 10
    top_n_partner_centers: int = 20

    # ---- construction ------------------------------------------------------
    @classmethod
    def for_week_ending(cls, week_end: date, **overrides) -> ReportParams:
        if week_end.weekday() != 6:
            raise ValueError(f"report weeks end on a Sunday, got {week_end}")
        base = cls(
            week_start=week_end - timedelta(days=6),
            week_end=week_end,
            period_start=cal.period_start(week_end),
            year_start=cal.fiscal_year_start(week_end),
        )
        return replace(base, **overrides) if overrides else base

    @classmethod
    def for_run_date(cls, run_date: date = STANDARD_RUN_DATE, **overrides) -> ReportParams:
        """The previous full Monday-Sunday week before ``run_date``."""
        week_end = cal.monday_on_or_before(run_date) - timedelta(days=1)
        return cls.for_week_ending(week_end, **overrides)

    # ---- windows -------------------------------------------------------------
    @property
    def end(self) -> date:
        return self.week_end

    @property
    def week(self) -> Window:
        return Window(self.week_start, self.week_end)

    @property
    def period(self) -> Window:
        return Window(self.period_start, self.week_end)

    @property
    def year(self) -> Window:
        return Window(self.year_start, self.week_end)

    def windows(self) -> dict[str, Window]:
        """The three to-date windows, keyed as the report columns."""
        return {"wtd": self.week, "mtd": self.period, "ytd": self.year}

    @property
    def fiscal_anchor(self) -> date:
        """Nominal fiscal-year start (1 September); stores opened or closed
        since then are "new" or "closed"."""
        return date(self.year_start.year, cal.FISCAL_MONTH, cal.FISCAL_DAY)

    def rolling_year(self, years_back: int = 0) -> tuple[date, date]:
        """Half-open rolling twelve months ``(end - 12m, end]``, ``years_back``
        years earlier."""
        hi = cal.shift_years(self.week_end, -years_back)
        return cal.shift_years(hi, -1), hi

    def rolling_window(self, years_back: int = 0) -> Window:
        """The rolling twelve months as an inclusive date window."""
        lo, hi = self.rolling_year(years_back)
        return Window(lo + timedelta(days=1), hi)
