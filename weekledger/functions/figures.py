"""Rows of the KPI tables, generated from measure definitions.

A table names each measure once: its unit, what it divides if it is a ratio,
and the measure it is a part of. Which figures a measure has follows from that:
every measure has a value; one known for both years has last year's value and
growth; a part has a share; sums and counts can be spread over stores or
compared with the total of all groups, ratios can't.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekledger.functions.measures import growth, ratio

Side = Callable[[str], Column]


@dataclass(frozen=True)
class Measure:
    """``name`` is a column of the base table, unless ``over`` gives the
    columns to divide. ``yearly`` is false where last year isn't computed."""

    name: str
    unit: str
    over: tuple[str, str] | None = None
    part_of: str | None = None
    yearly: bool = True

    @property
    def additive(self) -> bool:
        return self.over is None and self.unit in ("currency", "count")

    def value(self, side: Side) -> Column:
        return ratio(side(self.over[0]), side(self.over[1])) if self.over else side(self.name).cast("double")

    def share(self, side: Side) -> Column:
        return ratio(self.value(side), side(self.part_of))

    def figures(self, now: Side, before: Side, stores: Column | None = None, total: Side | None = None) -> dict[str, tuple[str, Column]]:
        """Unit and value of each figure of this measure."""
        found = {"value": (self.unit, self.value(now))}
        if self.yearly:
            found["last_year"] = (self.unit, self.value(before))
            found["growth"] = ("fraction", growth(self.value(now), self.value(before)))
        if self.part_of:
            found["share"] = ("fraction", self.share(now))
        if self.additive and self.yearly and stores is not None:
            found["per_store"] = (self.unit, ratio(self.value(now), stores))
        if self.additive and self.yearly and total is not None:
            found["contribution"] = ("fraction", ratio(self.value(now), total(self.name)))
        return found


def figure_rows(measures: list[Measure], now: Side, before: Side, stores: Column | None = None, total: Side | None = None) -> Column:
    """All figures as an array of (metric_order, metric, figure, unit, value)."""
    rows = [(m.name, figure, unit, value) for m in measures for figure, (unit, value) in m.figures(now, before, stores, total).items()]
    return F.array(*[F.struct(F.lit(i).alias("metric_order"), F.lit(name).alias("metric"), F.lit(figure).alias("figure"),
                              F.lit(unit).alias("unit"), value.alias("value"))
                     for i, (name, figure, unit, value) in enumerate(rows, start=1)])


def prefixed(prefix: str) -> Side:
    """The columns whose names start with ``prefix``."""
    return lambda name: F.col(prefix + name)
