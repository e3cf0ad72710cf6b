"""Exact conditional distinct counts without Spark's Expand.

``count(distinct when(cond, key))`` for several conditions makes Spark expand
every input row once per distinct expression. Here each row is first reduced
to its (cells, key) grain with one 0/1 flag per condition, then the flags are
summed per cell. Both steps are ordinary hash aggregations with map-side
partial aggregation, so a hot key (a shared cash-sale guest code, a flagship
center) is merged inside each task before it is shuffled. Counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.measures import flag


def key_grain(df: DataFrame, cells: list[str], key: str, conds: dict[str, Column],
              sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per (cells, key) with a 0/1 flag per condition and optional sums.

    A NULL ``key`` has no flags: a distinct count never counts NULL. Its rows
    are kept rather than filtered, since a filter would move below the
    de-duplication, and grains of several keys could no longer share it. For
    the same reason flags come from counts: before a maximum, the optimizer
    would drop the de-duplication and read the lines anew.
    """
    sums, known = sums or {}, F.col(key).isNotNull()
    aggs = [flag(F.count(F.when(c & known, 1)) > 0).alias(n) for n, c in conds.items()]
    aggs += [F.sum(F.when(known, x)).alias(n) for n, x in sums.items()]
    return df.groupBy(*cells, key).agg(*aggs)


def roll_up_grain(grain: DataFrame, cells: list[str], counts: list[str],
                  sums: list[str] | None = None) -> DataFrame:
    """Sum per-key flags (and carried sums) to the report cells."""
    aggs = [F.sum(n).cast("long").alias(n) for n in counts]
    aggs += [F.sum(n).alias(n) for n in (sums or [])]
    if cells:
        return grain.groupBy(*cells).agg(*aggs)
    return grain.agg(*aggs)


def cell_measures(lines: DataFrame, cells: list[str], *,
                  sums: dict[str, Column] | None = None,
                  invoice_counts: dict[str, Column] | None = None,
                  guest_counts: dict[str, Column] | None = None,
                  other_counts: dict[str, dict[str, Column]] | None = None,
                  distinct_source: DataFrame | None = None,
                  invoice_key: str = "invoice_no", guest_key: str = "guest_code") -> DataFrame:
    """Per cell: conditional sums plus exact conditional distinct counts of
    invoices, guests and any ``other_counts`` keys (key column -> counts).

    ``lines`` must be de-duplicated when sums are asked for; sums aggregate
    them straight to the cells, and the distinct counts start from the same
    shuffle of de-duplicated lines, so the fact is read once. Without sums
    distinct counts read ``distinct_source`` (the same rows before
    de-duplication, when given): exact copies cannot change a distinct count.
    Every grain shuffles only map-side partial aggregates. The roll-ups are stacked and
    merged by cell, which keeps NULL cell values as ordinary groups. Missing
    sums and counts come out as 0.
    """
    sums = sums or {}
    source = lines if sums or distinct_source is None else distinct_source
    parts = []
    if sums:
        aggs = [F.sum(x).alias(n) for n, x in sums.items()]
        parts.append(lines.groupBy(*cells).agg(*aggs) if cells else lines.agg(*aggs))
    keyed = {invoice_key: invoice_counts or {}, guest_key: guest_counts or {}, **(other_counts or {})}
    count_names: list[str] = []
    for key, conds in keyed.items():
        if conds:
            parts.append(roll_up_grain(key_grain(source, cells, key, conds), cells, list(conds)))
            count_names += list(conds)
    names = [*sums, *count_names]
    merged = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            merged = merged.unionByName(part, allowMissingColumns=True)
        merged = (merged.groupBy(*cells).agg(*[F.max(n).alias(n) for n in names]) if cells
                  else merged.agg(*[F.max(n).alias(n) for n in names]))
    zero_sums = [F.coalesce(F.col(n), F.lit(0)).cast("decimal(38,4)").alias(n) for n in sums]
    zero_counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in count_names]
    return merged.select(*cells, *zero_sums, *zero_counts)
