"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["revenue_lines", "centers", "center_budgets", "item_catalog", "item_types", "tiers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same(df, sql: str, folder: str, key: list[str], tol: float = 1e-9) -> int:
    """Assert equal column sets and equal rows (matched on ``key``)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(duck(folder), sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    d_idx = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in d_idx) for r in d_rows]
    k = [s_cols.index(c) for c in key]
    s_rows.sort(key=lambda r: _sort_key(r, k))
    d_rows.sort(key=lambda r: _sort_key(r, k))
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows), s_rows[:5], d_rows[:5])
    for sr, dr in zip(s_rows, d_rows):
        for c, a, b in zip(s_cols, sr, dr):
            assert _same(a, b, tol), f"{c}: spark={a!r} duckdb={b!r}\nspark row={sr}\nduck row={dr}"
    return len(s_rows)
