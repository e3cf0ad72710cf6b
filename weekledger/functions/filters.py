"""Row predicates: date windows and which centers a report covers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.measures import is_false, is_true
from weekledger.params import ReportParams, Window


def in_window(d: Column, w: Window) -> Column:
    """Inclusive date range; on a DATE column this reaches the Parquet scan."""
    return (d >= F.lit(w.start)) & (d <= F.lit(w.end))


def in_any(d: Column, windows: Iterable[Window]) -> Column:
    cond = None
    for w in windows:
        c = in_window(d, w)
        cond = c if cond is None else (cond | c)
    return cond


def in_half_open(d: Column, lo, hi) -> Column:
    """``lo < d <= hi`` (rolling twelve months)."""
    return (d > F.lit(lo)) & (d <= F.lit(hi))


def is_sale(lines_col: Column | None = None) -> Column:
    """Sales exclude loyalty-point redemptions (NULL flag counts as neither)."""
    return is_false(F.col("is_loyalty_payment") if lines_col is None else lines_col)


def center_scope(centers: DataFrame, p: ReportParams, *, branch: bool = True,
                 closing: bool = True, brand: bool = True,
                 corporate: bool = False, where: Column | None = None) -> DataFrame:
    """Centers a report covers.

    branch: reporting branches only (not returns desks and similar units);
    closing: never closed, or closed before the closing cutoff;
    brand: a named trading brand (not NULL, not the holding account);
    corporate: company-owned centers only;
    where: any further predicate on center columns (e.g. a region list).
    """
    cond = F.lit(True)
    if branch:
        cond = cond & is_true(F.col("is_reporting_branch"))
    if closing:
        cond = cond & (F.col("closing_date").isNull() | (F.col("closing_date") < F.lit(p.closing_cutoff)))
    if brand:
        cond = cond & F.col("reporting_brand_name").isNotNull() & (F.col("reporting_brand_name") != F.lit(p.holding_brand))
    if corporate:
        cond = cond & (F.col("is_corporate") == 1)
    if where is not None:
        cond = cond & where
    return centers.filter(cond)


def budget_center_names(centers_in_scope: DataFrame, p: ReportParams) -> DataFrame:
    """Distinct names whose budgets count: coded centers opened by the end date.

    Budgets join by name, so the names are made distinct here; a name shared
    by two centers then contributes its budget once.
    """
    opened = F.coalesce(F.col("opening_date"), F.lit(p.budget_opening_default)) <= F.lit(p.end)
    return (centers_in_scope
            .filter(F.col("center_code").isNotNull() & opened)
            .select(F.col("reporting_center_name").alias("center_name"))
            .distinct())
