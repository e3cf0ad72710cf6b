"""Collapse invoice lines that were loaded twice.

Repeated (invoice_no, line_no) rows are exact copies (equal in every
column), so ``distinct()`` over the projected columns keeps exactly one row
per line. It runs as a hash aggregation with all columns as keys: each task
first drops the copies it holds (map-side partial aggregation), then the
survivors are shuffled. A burst of copies of one line is reduced inside each
task, and the lines of one huge invoice spread over many partitions. (Keeping
the key only, ``dropDuplicates`` would carry the other columns through
``first()``, which for strings falls back to a sort-based aggregation.)

Sums come from de-duplicated lines; distinct counts do not need them at all
(copies cannot change a distinct count) and read the raw lines through the
two-level grains in ``operators.distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINE_KEY = ["invoice_no", "line_no"]
PARTS_PER_SPLIT = 16


def spread(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into sixteen parts for each input split of
    ``source``, the table they come from.

    Aggregations by these keys that follow need no further shuffle, and each
    task holds a small part of a split in its hash tables, whatever the size of
    the input. Aggregating first would hold a whole split in each task.
    """
    return rows.repartition(PARTS_PER_SPLIT * max(1, source.rdd.getNumPartitions()), *keys)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_no, line_no) of ``lines``, which must include both
    key columns.

    Apply after the window filter and column projection so only the needed
    rows and columns cross the shuffle.
    """
    missing = [c for c in LINE_KEY if c not in lines.columns]
    if missing:
        raise ValueError(f"de-duplication needs the line key; missing {missing}")
    return lines.distinct()
