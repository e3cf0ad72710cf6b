"""Small reshaping operators: labelled rows, overlapping groups, top-N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_rows(df: DataFrame, rows: Sequence[dict[str, Column]],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows.

    Every entry of ``rows`` maps output column -> expression over the input
    row; all entries must name the same columns. ``keep`` columns are copied
    to every output row. Used to lay out report rows ('Actual', 'Budget', ...)
    from one aggregated row per cell, without a join or a union.
    """
    names = list(rows[0])
    structs = [F.struct(*[r[n].alias(n) for n in names]) for r in rows]
    return (df.select(*keep, F.explode(F.array(*structs)).alias("_r"))
              .select(*keep, *[F.col(f"_r.{n}").alias(n) for n in names]))


def explode_groups(df: DataFrame, name: str, groups: Sequence[Column]) -> DataFrame:
    """Give each row every group label in ``groups`` that is not NULL.

    Overlapping subtotals (each tier, 'Total Loyalty' over some tiers, 'Total'
    over all) come from one aggregation over the exploded rows, so distinct
    counts stay exact per group instead of being summed from members.
    """
    labels = F.filter(F.array(*groups), lambda g: g.isNotNull())
    return df.withColumn(name, F.explode(labels))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (include tie-breaks for a stable set).

    Planned as a per-partition top-n plus a final merge, never a global sort
    of the input.
    """
    return df.orderBy(*order).limit(n)
