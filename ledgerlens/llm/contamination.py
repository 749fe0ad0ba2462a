"""Benchmark items that leaked into documents, by size-partitioned MinHash containment.

An item is contained when enough of its word shingles occur in a document; the
document's length plays no part. Items are partitioned by size into powers of two. Of
each item the smallest shingle hashes are kept, as many as its partition needs so that
an item contained well enough must share one of them with the document. Documents are
searched for these few hashes only, and every hit is verified with the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.llm.storage import checkpointed

WIDTH = 5
LEAST_PERCENT = 80
BROADCAST_ROWS = 1 << 20


def word_list(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, make) -> Column:
    """``make(five words)`` for each run of ``WIDTH`` words; none for a shorter text."""
    return let(words, lambda w: F.when(
        F.size(w) >= WIDTH,
        F.transform(F.sequence(F.lit(1), F.size(w) - WIDTH + 1), lambda i: make(*(F.get(w, i + k - 1) for k in range(WIDTH)))),
    ))


def hashed_shingles(text: Column) -> Column:
    return shingles(F.transform(word_list(text), lambda w: F.xxhash64(w)), F.xxhash64)


def exact_shingles(text: Column) -> Column:
    return F.array_distinct(shingles(word_list(text), lambda *words: F.concat_ws(" ", *words)))


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few; else as it is, to be shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(documents: DataFrame, items: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` of the item and its ``containment`` (0 to 1).

    One row for each document and item with a containment of ``least_percent`` or more. An
    item of fewer than ``WIDTH`` words identifies no leak and matches nothing, nor does a
    null text. If several rows share an item id, the best containment counts.
    """
    sized = items.select("item_id", F.array_sort(F.array_distinct(hashed_shingles(F.col("text")))).alias("hashes"))
    partition = F.ceil(F.log2(F.size("hashes")))
    misses = F.floor(F.pow(2.0, partition) * (100 - least_percent) / 100)
    minima = checkpointed(
        sized.where(F.size("hashes") > 0)
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), (misses + 1).cast("int"))).alias("hash")).distinct()
    )
    found = documents.select("doc_id", F.explode(hashed_shingles(F.col("text"))).alias("hash"))
    hits = checkpointed(found.join(small(minima), "hash").select("doc_id", "item_id").distinct())

    texts = documents.select("doc_id", "text").join(small(hits), "doc_id")
    wanted = checkpointed(items.select("item_id", exact_shingles(F.col("text")).alias("wanted")))
    shared = F.size(F.array_intersect("wanted", exact_shingles(F.col("text"))))
    return (
        texts.join(small(wanted), "item_id")
        .select("doc_id", "item_id", F.size("wanted").alias("n_shingles"), shared.alias("shared"))
        .where(F.col("shared") * 100 >= F.col("n_shingles") * least_percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("shared") / F.col("n_shingles"), "n_shingles")).alias("best"))
        .select("doc_id", "item_id", F.col("best.n_shingles").alias("n_shingles"), F.col("best.col1").alias("containment"))
    )
