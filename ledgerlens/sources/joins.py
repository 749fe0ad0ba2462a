"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are fewer frequent keys than this.
FREQUENT_SHARE = 1 << 12


def frequent_keys(rows: DataFrame, key: str) -> list:
    """The keys that hold more than one in ``FREQUENT_SHARE`` of the rows, found in one pass."""
    counted = rows.groupBy(key).agg(F.count("*").alias("n"))
    least = F.broadcast(counted.agg((F.sum("n") / FREQUENT_SHARE).alias("least")))
    return [r[0] for r in counted.join(least, F.col("n") > F.col("least")).select(key).collect()]


def join_by_share(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of the one row of ``values`` that has the same ``key``.

    Rows with a frequent key meet their values by broadcast, where they lie; only the others
    are shuffled. Rows with a null key are left out, and so are those without values unless
    ``how`` is "left". ``rows`` is read up to three times, so it should be stored.
    """
    rows = rows.where(F.col(key).isNotNull())
    is_frequent = F.col(key).isin(frequent_keys(rows, key))
    met = rows.where(is_frequent).join(F.broadcast(values.where(is_frequent)), key, how)
    return met.unionByName(rows.where(~is_frequent).join(values, key, how))
