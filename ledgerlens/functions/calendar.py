"""Calendar parts of a DATE column, in the conventions the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def day_of_week(x) -> Column:
    """Sunday 0 to Saturday 6 (Spark's dayofweek counts Sunday as 1)."""
    return (F.dayofweek(_col(x)) - 1).cast("int")


def day_name(x) -> Column:
    """English full day name, e.g. 'Monday', unpadded."""
    return F.date_format(_col(x), "EEEE")


def month_name(x) -> Column:
    """English three-letter month name, e.g. 'Jan'."""
    return F.date_format(_col(x), "MMM")


def iso_week(x) -> Column:
    """ISO 8601 week number."""
    return F.weekofyear(_col(x)).cast("int")
