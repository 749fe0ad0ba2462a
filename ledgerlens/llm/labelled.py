"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int
) -> DataFrame:
    """Documents with their 0/1 ``label`` as column ``y``: at most ``per_class`` of each class.

    Only label rows for which ``training`` (an expression over ``doc_id``) holds are drawn.
    The rows with the smallest hashed ids are taken, so a rerun draws the same ones. Only
    ids travel while sampling; their number bounds the broadcast. A column ``y`` of the
    documents is replaced.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & training)
    drawn = [
        known.where(F.col(label) == y)
        .select(F.col("doc_id").alias("drawn_id"), F.lit(float(y)).alias("y"))
        .orderBy(F.xxhash64("drawn_id"), "drawn_id")
        .limit(per_class)
        for y in (0, 1)
    ]
    ids = reduce(DataFrame.unionAll, drawn)
    return documents.drop("y", "drawn_id").join(F.broadcast(ids), F.col("doc_id") == F.col("drawn_id")).drop("drawn_id")
