"""Comparing a Spark result with a plain-SQL statement run on DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "wagers", "wager_replica", "leg_replica", "tax_legs", "accounts", "bet_type_codes", "status_codes",
    "rating_history", "affiliate_spans", "bonus_bets", "recommendations", "abuse_flags",
    "account_profiles", "sports", "bet_methods", "subscriptions",
)


def run_sql(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v.asDict(recursive=True).values())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, base_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same bag of rows and columns."""
    columns = df.columns
    sql_columns, sql_rows = run_sql(base_dir, sql)
    assert sql_columns == columns, (sql_columns, columns)
    got = [tuple(_canon(v) for v in r) for r in df.collect()]
    want = [tuple(_canon(v) for v in r) for r in sql_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, tol), (c, a, b, g, w)
