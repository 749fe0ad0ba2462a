"""Strict parsing of event times sent as text.

An event time is valid when it is a real date-time written 'yyyy-MM-dd HH:mm:ss' or a
real date written 'yyyy-MM-dd' (taken as midnight). Anything else, including empty
text, other separators, impossible dates such as 2024-02-30 and NULL, is invalid.

The shape is checked with a regular expression and the calendar with ``try_cast`` to
TIMESTAMP_NTZ, which is independent of the session time zone. Both run in the JVM
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def event_time(x) -> Column:
    """TIMESTAMP_NTZ of a valid event time, NULL for anything invalid."""
    c = _col(x)
    return F.when(c.rlike(_SHAPE), c.try_cast("timestamp_ntz"))
