"""Helpers for the tests: data folders, a DuckDB connection over the stored tables and
an order-insensitive row comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ad_spend", "funnel_events", "reported_revenue", "finance_invoices", "signup_events", "budget_plan")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with each stored table as a view of its own name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def compare(spark_rows, duck_result, tol: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between Spark rows and a DuckDB (columns, rows) result; empty when equal."""
    cols, drows = duck_result
    srows = [tuple(_norm(v) for v in r) for r in spark_rows]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    problems = []
    if len(srows) != len(drows):
        problems.append(f"row count {len(srows)} != {len(drows)}")
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, tol):
                problems.append(f"row {i} column {c}: spark={x!r} sql={y!r}")
                break
        if len(problems) > 10:
            break
    return problems
