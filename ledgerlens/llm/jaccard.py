"""Documents linked by the Jaccard similarity of their word shingles.

The join is a grouped prefix join. All shingles have one global order, rare ones first.
Two sets that are similar enough share a shingle among the first few of each, the
prefix. Documents with the same prefix and size form a group and only groups are joined
on prefix shingles; size and position bounds discard group pairs. Surviving pairs are
expanded to their members and verified with the full sets.

A family of many near copies would give all its pairs. Only classes are asked for, so
the join runs in two steps. First, each shingle's groups are compared with one of them,
and likewise a group's members. Then candidate pairs are compared only if the links
found so far leave them in different components. Every candidate pair is thus verified
or already connected: no link between components is lost, and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import shingle_sets
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import checkpointed

RANK_BITS = 22
COUNT_BLOCK = 1 << 21
COMMON_COUNT = 3
COMMON_SHINGLES = 1 << 19
BROADCAST_PAIRS = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words; two documents link when ``parts * shared >= least * united``."""

    width: int = 5
    least: int = 80
    parts: int = 100

    def overlap(self, sizes: Column) -> Column:
        """Fewest shared shingles of two linked sets whose sizes add up to ``sizes``."""
        return F.ceil(sizes * self.least / (self.parts + self.least) - 1e-6)

    def prefix(self, n: int) -> int:
        return n - -(-self.least * n // self.parts) + 1


def each(texts: pa.Array) -> Iterator[str | None]:
    """The texts one at a time, so that a batch isn't held twice."""
    return (text.as_py() for text in texts)


def common_shingles(documents: DataFrame, rule: Similarity) -> np.ndarray:
    """A coarse frequency rank (0 to 255) for each value of a shingle hash's top bits.

    Tasks report the shingles they see repeatedly within a block of ``COUNT_BLOCK``, whose
    counts Spark adds up. The ``COMMON_SHINGLES`` most frequent bound what is collected.
    The ranks only order the shingles; any order gives the same links.
    """

    def frequent(sets):
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        kept = counts >= COMMON_COUNT
        return pa.record_batch({"shingle": values[kept].view(np.int64), "n": counts[kept].astype(np.int64)})

    def count(batches):
        sets, size = [], 0
        for batch in batches:
            for s in shingle_sets(each(batch["text"]), rule.width):
                sets.append(s)
                size += len(s)
                if size >= COUNT_BLOCK:
                    yield frequent(sets)
                    sets, size = [], 0
        if sets:
            yield frequent(sets)

    top = (
        documents.select("text").mapInArrow(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    )
    ranks = np.zeros(1 << RANK_BITS, np.uint8)
    cells = top["shingle"].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - RANK_BITS)
    np.maximum.at(ranks, cells.astype(np.int64), np.minimum(8 * np.log2(top["n"].to_numpy(float) + 1), 255).astype(np.uint8))
    return ranks


def signatures(documents: DataFrame, rule: Similarity, ranks: np.ndarray) -> DataFrame:
    """Per document: set size ``n``, a digest of the set, and the prefix in global order."""

    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def sign(batches):
        for batch in batches:
            sizes, digests, heads = [], [], []
            for s in shingle_sets(each(batch["text"]), rule.width):
                rank = shared.value[(s >> np.uint64(64 - RANK_BITS)).astype(np.int64)]
                order = np.argsort((rank.astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8)), kind="stable")
                sizes.append(len(s))
                digests.append(blake2b(s.tobytes(), digest_size=16).digest())
                heads.append(s[order[: rule.prefix(len(s))]].view(np.int64) if len(s) else [])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(heads, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "digest", "prefix"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, n long, digest binary, prefix array<long>")


def with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the ``column`` of both documents as ``<column>_a`` and ``<column>_b``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    # few ids: read the rows past them; else let both sides be shuffled
    if pairs.count() <= BROADCAST_PAIRS:
        ids = F.broadcast(ids)
    rows = rows.select("doc_id", column).join(ids, F.col("doc_id") == F.col("wanted"), "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def verified(pairs: DataFrame, documents: DataFrame, signed: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose whole texts meet the rule.

    What two prefixes share, plus all that follows one of them, bounds the overlap. Pairs
    that can't reach the rule are dropped before any text is moved.
    """
    pairs = checkpointed(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    heads = signed.select("doc_id", F.struct("n", "prefix").alias("head"))
    rest = lambda head: head["n"] - F.size(head["prefix"])
    x, y = F.col("head_a"), F.col("head_b")
    bound = F.size(F.array_intersect(x["prefix"], y["prefix"])) + F.greatest(rest(x), rest(y))
    pairs = checkpointed(with_both(pairs, heads, "head").where(bound >= rule.overlap(x["n"] + y["n"])).select("a", "b"))

    def compare(batches):
        for batch in batches:
            linked = []
            sets = zip(shingle_sets(each(batch["text_a"]), rule.width), shingle_sets(each(batch["text_b"]), rule.width), strict=True)
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(rule.parts * shared >= rule.least * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_both(pairs, documents, "text").mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    A text of fewer words than a shingle is one shingle; a null text or one without words
    has none and links with nothing. Ids must be distinct whole numbers; repeated rows of
    an id fall into one component. Other columns are ignored.
    """
    signed = checkpointed(signatures(documents, rule, common_shingles(documents, rule)))
    texts = (  # one row for each different set, named by its smallest document
        signed.where("n > 0").groupBy("n", "digest", F.xxhash64("prefix").alias("head")).agg(F.min("doc_id").alias("text"))
    )
    texts = checkpointed(texts)
    groups = texts.groupBy("n", "head").agg(F.min("text").alias("hub"))
    members = checkpointed(texts.join(groups, ["n", "head"]).select("text", "hub"))

    # a set of n links with another of n + 1 or more only if parts * n >= least * (n + 1); equal sets are one row by now
    least = -(-rule.least // (rule.parts - rule.least)) if rule.parts > rule.least else 1 << 62
    hubs = members.where("text = hub").select("hub")
    entries = (
        signed.where(F.col("n") >= least).join(hubs, F.col("doc_id") == F.col("hub"), "left_semi")
        .select(F.col("doc_id").alias("hub"), "n", F.posexplode("prefix").alias("at", "shingle"))
        .repartition("shingle")  # one shuffle for both the grouping and the join
    )
    first = entries.groupBy("shingle").agg(F.min(F.struct("at", "hub", "n")).alias("first"), F.count("*").alias("groups"))
    shared = checkpointed(
        entries.join(first.where("groups > 1"), "shingle")
        .select("shingle", "hub", "n", "at", F.col("first.hub").alias("other"), F.col("first.n").alias("other_n"), F.col("first.at").alias("other_at"))
    )

    def possible(df: DataFrame) -> DataFrame:
        """Pairs of groups whose sizes and positions still allow a link."""
        rest = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
        sizes = F.least("n", "other_n") * rule.parts >= F.greatest("n", "other_n") * rule.least
        return df.where(sizes & (rest >= rule.overlap(F.col("n") + F.col("other_n"))))

    within = members.where("text <> hub").select(F.col("hub").alias("a"), F.col("text").alias("b"))
    stars = possible(shared).select(F.col("other").alias("a"), F.col("hub").alias("b"))
    links = checkpointed(verified(stars.union(within), documents, signed, rule))

    # candidates that the first comparisons left apart
    found = connected_components(links)
    placed = checkpointed(
        members.join(found, F.col("text") == F.col("node"), "left")
        .select("text", "hub", F.coalesce("component", "text").alias("component"))
    )
    split = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    torn = split.where("low <> high").select("hub")
    loose = placed.join(torn, "hub")
    x, y = loose.alias("x"), loose.alias("y")
    apart_within = x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.component") < F.col("y.component")))
    apart_within = apart_within.select(F.col("x.text").alias("a"), F.col("y.text").alias("b"))

    spread = shared.drop("other", "other_n", "other_at").join(placed, "hub")
    main = spread.groupBy("shingle").agg(
        F.min(F.struct("at", "hub", "component")).alias("first"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    spread = spread.join(main.where("low <> high").select("shingle", F.col("first.component").alias("main")), "shingle")
    outside = spread.where("component <> main").select(
        "shingle", F.col("text").alias("other_text"), F.col("n").alias("other_n"), F.col("at").alias("other_at"),
        F.col("component").alias("other_component"),
    )
    across = possible(spread.join(outside, "shingle").where("component <> other_component"))
    across = across.select(F.col("text").alias("a"), F.col("other_text").alias("b"))
    links = links.union(verified(across.union(apart_within), documents, signed, rule))

    components = connected_components(links)
    named = texts.join(components, F.col("text") == F.col("node"), "left").select(
        F.col("digest").alias("of"), F.col("n").alias("size"), F.coalesce("component", "text").alias("component_id")
    )
    return signed.join(named, (F.col("digest") == F.col("of")) & (F.col("n") == F.col("size")), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
