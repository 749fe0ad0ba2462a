"""Structured Streaming versions of the daily funnel and the daily reconciliation."""

from ledgerlens.streaming.daily import daily_variance, funnel_daily, read_ledger_stream

__all__ = ["daily_variance", "funnel_daily", "read_ledger_stream"]
