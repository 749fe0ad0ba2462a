"""The streamed daily tables equal the batch answers, also when files arrive later and
the stream restarts from its checkpoint."""

from __future__ import annotations

import os

import duckdb

import support
from ledgerlens.operators.sql import reference_sql
from ledgerlens.streaming import daily_variance, funnel_daily


def _split(src: str, dst: str, table: str, order_col: str, cut: float) -> None:
    """Copy a stored table into ``dst`` as two files: an early part now, the rest later."""
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{src}/{table}.parquet'").fetchall()[0][0]
    k = int(n * cut)
    con.execute(f"""COPY (SELECT * EXCLUDE (file_row_number)
                          FROM read_parquet('{src}/{table}.parquet', file_row_number = true)
                          ORDER BY {order_col} NULLS FIRST, file_row_number LIMIT {k})
                    TO '{dst}/{table}.parquet' (FORMAT parquet)""")
    return con, n, k


def _add_rest(con, src, dst, table, order_col, k):
    con.execute(f"""COPY (SELECT * EXCLUDE (file_row_number)
                          FROM read_parquet('{src}/{table}.parquet', file_row_number = true)
                          ORDER BY {order_col} NULLS FIRST, file_row_number OFFSET {k})
                    TO '{dst}/{table}-2.parquet' (FORMAT parquet)""")


def test_variance_stream_updates_late_days(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    c1, _, k1 = _split(src, land, "reported_revenue", "report_date DESC", 0.5)
    c2, _, k2 = _split(src, land, "finance_invoices", "invoice_date", 0.5)
    root = os.path.join(scratch, "state")
    daily_variance(spark, land, root).collect()
    _add_rest(c1, src, land, "reported_revenue", "report_date DESC", k1)
    _add_rest(c2, src, land, "finance_invoices", "invoice_date", k2)
    got = daily_variance(spark, land, root).collect()
    expected = support.duck_rows(support.duck(src), reference_sql("stream_daily_variance"))
    assert not support.compare(got, expected)
