"""Text expressions: sorted name lists, money and count formats, normalised tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed around tags and event types.
_BLANKS = " \t\n\r\f\u000b"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def name_list(x) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined by ', '.

    NULL for a group without values. Sorting a set of distinct names keeps the
    partial aggregate small: at most one entry per distinct value.
    """
    values = F.array_sort(F.collect_set(_col(x)))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def strip_blanks(x) -> Column:
    """Remove white space around a string."""
    return F.btrim(_col(x), F.lit(_BLANKS))


def normalise_type(x) -> Column:
    """Event type as a stage code: trimmed of white space and lower-cased."""
    return F.lower(strip_blanks(x))


def money_text(x, places: int = 2) -> Column:
    """'$1,234.50' style, rounded half away from zero, with the minus sign after '$'."""
    v = F.round(_col(x).cast("decimal(38,2)"), places)
    body = F.format_number(F.abs(v), places)
    return F.when(v < 0, F.concat(F.lit("$-"), body)).otherwise(F.concat(F.lit("$"), body))


def fixed_text(x, places: int) -> Column:
    """A number rounded half away from zero to ``places`` and written without separators."""
    v = F.round(_col(x), places)
    return F.regexp_replace(F.format_number(v, places), ",", "")


def count_text(x, separators: bool = False) -> Column:
    """An integer count as digits, optionally with comma thousands separators."""
    if separators:
        return F.format_number(_col(x).cast("bigint"), 0)
    return _col(x).cast("bigint").cast("string")
