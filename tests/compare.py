"""Result comparison helpers: multisets of rows with a tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "cur_line_items",
    "tenant_registry",
    "registry_items",
    "stored_daily_coverage",
    "stored_monthly_summary",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 3):.3f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((2, v.isoformat()))
        else:
            key.append((3, str(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multisets equal, floats within tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), f"{label}: row widths differ: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"{label}: row {a} != expected {e}"
