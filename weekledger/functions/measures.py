"""Measure expressions shared by the reports.

Money stays DECIMAL until a ratio is taken, so sums are exact and do not
depend on partitioning. Ratios use ``try_divide`` so a zero divisor gives
NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(c: Column) -> Column:
    """Null-safe ``c = true``: NULL flags count as neither true nor false."""
    return F.coalesce(c, F.lit(False))


def is_false(c: Column) -> Column:
    return F.coalesce(~c, F.lit(False))


def sum_if(x: Column, cond: Column) -> Column:
    """Sum of ``x`` over rows meeting ``cond``; 0 (not NULL) when none do."""
    return F.coalesce(F.sum(F.when(cond, x)), F.lit(0))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ratio(a: Column, b: Column) -> Column:
    """a / b as double, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def ratio_or_zero(a: Column, b: Column) -> Column:
    return F.coalesce(ratio(a, b), F.lit(0.0))


def growth_pct(current: Column, previous: Column, scale: int) -> Column:
    """round((current / previous - 1) * 100, scale); NULL for divisor 0."""
    return F.round((ratio(current, previous) - F.lit(1.0)) * F.lit(100.0), scale)


def growth(current: Column, previous: Column) -> Column:
    """current / previous - 1 as a fraction; NULL for divisor 0."""
    return ratio(current, previous) - F.lit(1.0)


def index_pct(current: Column, previous: Column) -> Column:
    """100 * current / previous (an index, 100 = flat); NULL for divisor 0."""
    return F.lit(100.0) * ratio(current, previous)


def round_units(x: Column) -> Column:
    """Round to whole units, half away from zero."""
    return F.round(x, 0)
