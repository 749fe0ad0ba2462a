"""From raw documents to training tokens.

``STAGES`` lists the steps in order. Each takes the session, what the step before kept, and
the folder of the corpus tables; all but the last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import contamination, jaccard, language, personal, pieces
from ledgerlens.llm.queries import table
from ledgerlens.llm.storage import shared_folder


def packed(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole ``document`` as one column, so that no added column can clash with its own."""
    return docs.select("text", F.struct("*").alias("document"))


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with those in ``changed`` replaced."""
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter (also null and empty ones), and fill in the language where none is stated."""
    judged = language.identify(packed(docs), language.learn_prototypes(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return unpacked(judged, docs, lang=F.coalesce("document.lang", "lang_pred"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles, keep the smallest id."""
    copies = jaccard.similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(contamination.small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contamination.contained_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(contamination.small(leaks), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    found = personal.find_personal_data(packed(docs)).withColumn("text", personal.redacted(F.col("text"), F.col("spans")))
    return unpacked(found, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of each text."""
    return pieces.encode(docs, pieces.piece_table(spark, pieces.default_model()))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("leaked benchmarks", drop_leaked_benchmarks),
    ("personal data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to a new shared folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
