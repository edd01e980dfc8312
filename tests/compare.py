"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "spend_txns",
    "txn_changes",
    "export_lines",
    "accounts",
    "category_budgets",
    "spend_plans",
    "category_vendors",
    "method_weights",
    "seasonal_rules",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(_norm(v)).__name__), _norm(v) if v is not None else 0) for v in row)


def assert_same_rows(spark_df, root: str, sql: str, key: list[str] | None = None, rel: float = 1e-9) -> int:
    """Assert that the Spark DataFrame and the DuckDB SQL return the same rows."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    order = [got_cols.index(k) for k in key] if key else list(range(len(got_cols)))

    def kf(r):
        return _sort_key([r[i] for i in order])

    got.sort(key=kf)
    expected.sort(key=kf)
    for g, e in zip(got, expected):
        for name, a, b in zip(got_cols, g, e):
            assert _close(a, b, rel=rel), f"column {name}: {a!r} != {b!r} in {g} vs {e}"
    return len(got)
