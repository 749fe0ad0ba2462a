"""Token counts from a cache that outlives the run.

Every text has a digest of its normalised content, and a tokenizer one of its model and
library version. Counts are stored under both. Texts are joined to the stored counts by
digest; what the cache lacks is encoded once per different text and appended to it.
"""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.joins import join_by_share
from ledgerlens.llm.storage import stored

CACHE = "tokenizer string, digest binary, n_tokens bigint"
#: If no more texts than this are missing, their digests are broadcast so that no other text is shuffled.
FEW_MISSING = 1 << 14


class Tokenizer:
    """A SentencePiece model, carried to the executors by value."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = Path(model_file).read_bytes()
        self.version = hashlib.sha256(sentencepiece.__version__.encode() + b"\n" + self.model).hexdigest()
        read = self.reader().normalize
        #: Whether the model reads the mark that stands for a space in its pieces as a space.
        self.marks_are_spaces = all(read(text) == read(text.replace("▁", " ")) for text in ("a▁b", "▁a▁▁b▁"))

    def reader(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    def normalised(self, text: Column) -> Column:
        """Texts that become equal here have equal counts. A null text is empty."""
        text = F.coalesce(text, F.lit(""))
        return F.translate(text, "▁", " ") if self.marks_are_spaces else text

    def count(self, texts: DataFrame) -> DataFrame:
        """``digest`` and ``n_tokens`` of each row of ``digest`` and ``text``."""

        def counted(batches):
            encode = self.reader().encode
            for batch in batches:
                yield batch[["digest"]].assign(n_tokens=[len(encode(text)) for text in batch["text"]])

        return texts.select("digest", "text").mapInPandas(counted, "digest binary, n_tokens bigint")


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest`` and ``n_tokens`` stored for a tokenizer; none if there is no cache yet."""
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    return found.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def count_tokens(documents: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text of every row.

    Counts are the library's own, without special tokens. A null text counts as empty. Rows
    need no distinct ids, and other columns are ignored. ``cache`` is a folder that all
    executors reach. Each run adds a folder of its own to it, so runs may overlap: at worst,
    both store the same counts.
    """
    spark = documents.sparkSession
    digest = F.unhex(F.sha2(tokenizer.normalised(F.col("text")), 256)).alias("digest")
    rows = stored(documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest))

    missing = stored(rows.select("digest").distinct().join(cached_counts(spark, cache, tokenizer.version), "digest", "left_anti"))
    texts = documents.select(digest, tokenizer.normalised(F.col("text")).alias("text"))
    n_missing = missing.count()
    if n_missing <= FEW_MISSING:
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    if n_missing:
        # Copies meet within their task first, so a text held by many rows is moved once a task.
        once = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
        tokenizer.count(once).write.parquet(f"{cache}/tokenizer={tokenizer.version}/batch={uuid.uuid4().hex}")

    counts = cached_counts(spark, cache, tokenizer.version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return join_by_share(rows, counts, "digest").select("doc_id", "n_bytes", "n_tokens")
