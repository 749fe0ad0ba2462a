"""Splitting a ledger into rows with a usable date and rejected rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import event_time


class Split(NamedTuple):
    """``good`` rows with their parsed ``row_time`` and ``row_date``; ``rejected`` rows whole, as the
    struct ``row``, with the ``raw_value`` of their date exactly as stored and a ``reason``."""

    good: DataFrame
    rejected: DataFrame


def parse_temporal(df: DataFrame, column: str) -> Split:
    """Split ``df`` by its date ``column``. Every row lands on exactly one side.

    A stored date or timestamp is usable. Text is usable if it is exactly a real
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); it is neither trimmed nor repaired.
    """
    raw = F.col(column)
    time = event_time(raw) if dict(df.dtypes)[column] == "string" else raw.cast("timestamp_ntz")
    missing = raw.isNull() | (raw.cast("string") == "")
    return Split(
        good=df.where(time.isNotNull()).select("*", time.alias("row_time"), F.to_date(time).alias("row_date")),
        rejected=df.where(time.isNull()).select(
            F.struct("*").alias("row"), raw.cast("string").alias("raw_value"), F.when(missing, "missing").otherwise("unparseable").alias("reason")),
    )
