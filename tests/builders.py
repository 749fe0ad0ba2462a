"""Small hand-made ledgers for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.model import LEDGER_SCHEMAS

D = dt.date


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def _schema(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in LEDGER_SCHEMAS[table])


def spend(spark, rows):
    """rows: (date, channel, spend[, campaign_id])."""
    data = [(r[0], r[1], r[3] if len(r) > 3 else f"{r[1][:3].upper()}-1", money(r[2]), "USD") for r in rows]
    return spark.createDataFrame(data, _schema("ad_spend"))


def reported(spark, rows):
    """rows: (report_date, channel, user_id, revenue[, txn_id])."""
    data = [(r[0], r[1], None, r[2], r[4] if len(r) > 4 else None, money(r[3])) for r in rows]
    return spark.createDataFrame(data, _schema("reported_revenue"))


def finance(spark, rows):
    """rows: (invoice_date, user_id, revenue[, status, product_id, txn_id])."""
    data = []
    for i, r in enumerate(rows):
        status = r[3] if len(r) > 3 else "paid"
        product = r[4] if len(r) > 4 else "P-001"
        txn = r[5] if len(r) > 5 else None
        data.append((f"INV-{i:06d}", r[1], txn, product, money(r[2]), r[0], status))
    return spark.createDataFrame(data, _schema("finance_invoices"))


def events(spark, rows):
    """rows: (event_id, event_time text, user_id, event_type[, channel, ingested_at])."""
    data = []
    for r in rows:
        channel = r[4] if len(r) > 4 else "Search"
        ingested = r[5] if len(r) > 5 else dt.datetime(2024, 7, 1)
        data.append((r[0], r[1], r[2], r[3], channel, "SRC-1", f"https://shop.example/p/{r[0]}", ingested))
    return spark.createDataFrame(data, _schema("funnel_events"))
