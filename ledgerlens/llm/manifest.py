"""A Merkle tree over a dataset: one root vouches for every row.

Each row is a leaf. The leaves of a source, by ``doc_id``, are cut into aligned blocks of
``BLOCK``. A block keeps each level of its tree as one string of concatenated hex digests:
fixed-width substrings of it are hashed into the next level, and the substrings on both
sides of a node are its siblings. The blocks' own roots are the leaves of the next round,
until each source has one root; these in turn form the tree of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.sources.joins import join_by_share
from ledgerlens.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
DEPTH = 5
BLOCK = FAN**DEPTH
HEX = 64


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in turn, each as its UTF-8 length, a colon and itself; ``-`` if null."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*(part(v.cast("string")) for v in values)), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in ``tree`` by ``order``, from 0, and the tree's ``total`` of nodes.

    Rows are sorted across tasks and each task numbers its own, so no task holds a whole tree.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).withColumn("task", F.spark_partition_id()))
    counts = ranged.groupBy("tree", "task").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before")
    own = F.row_number().over(Window.partitionBy("tree", "task").orderBy(*order)) - 1
    return (
        ranged.withColumn("own", own)
        .join(counts.select("tree", "task", before, F.sum("n").over(tree).alias("total")), ["tree", "task"])
        .withColumn("place", F.col("before") + F.col("own")).drop("task", "own", "before")
    )


def parents(level: Column) -> Column:
    """The next level: the digests of each ``FAN`` digests in a row, the last run may have fewer."""
    runs = F.sequence(F.lit(1), F.length(level), F.lit(FAN * HEX))
    return F.array_join(F.transform(runs, lambda at: F.sha2(F.substring(level, at, F.lit(FAN * HEX)), 256)), "").cast("binary")


def levels(leaves: Column, total: Column) -> Column:
    """All levels of a block, up to its root. The only block of a tree ends at a single node; one
    of several blocks always takes ``DEPTH`` steps, as its neighbours do."""
    climb = lambda done, _: let(F.element_at(done, -1), lambda top: F.when(
        (total > BLOCK) | (F.length(top) > HEX), F.array_append(done, parents(top))).otherwise(done))
    return F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.array(leaves), climb)


def siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a leaf's ancestor within its run, for each level below the root."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN), height)).cast("int")
        nth = node % FAN
        cut = lambda at, size: F.substring(level, at * HEX + 1, size * HEX).cast("string")
        return F.struct(cut(node - nth, nth).alias("before"), cut(node + 1, FAN - 1 - nth).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def rooted_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``tree``, ``place``, ``total``, ``digest``, ``row``) with the ``root`` of
    their tree and the siblings ``above`` them."""
    largest = nodes.agg(F.max("total")).first()[0] or 0
    blocks = stored(
        nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
        .withColumn("levels", levels(F.array_join("members.digest", "").cast("binary"), F.col("total")))
    )
    top = F.element_at("levels", -1).cast("string")
    if largest <= BLOCK:
        return blocks.withColumns({"root": top, "above": F.array().cast("array<struct<before:string,after:string>>")})
    upper = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), top.alias("digest"), F.struct("block").alias("row"))
    above = members(rooted_blocks(upper)).select("tree", "row.block", "root", F.col("path").alias("above"))
    return blocks.join(above, ["tree", "block"])


def members(blocks: DataFrame) -> DataFrame:
    """The nodes of the blocks, each with the ``path`` of siblings up to the ``root`` of its ``tree``."""
    path = lambda m: F.concat(siblings(F.col("levels"), m["place"] % BLOCK), F.col("above"))
    one = F.transform("members", lambda m: F.struct(m["digest"].alias("digest"), m["row"].alias("row"), path(m).alias("path")))
    return blocks.select("*", F.explode(one).alias("m")).select("tree", "root", "m.digest", "m.row", "m.path")


def manifest(documents: DataFrame, **carried: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` of its source, ``root`` of the dataset and ``path`` of every row.

    ``path`` lists the siblings ``before`` and ``after`` each ancestor, from the leaf to the
    root; see ``folded`` and ``proof``. Sources are ordered by their UTF-8 bytes, null first.
    Within a source null ids come first, and equal ids are ordered by their leaves, so rows in
    another order give the same tree. Only ``FIELDS`` enter the leaves. ``carried`` names further
    expressions over the documents to return with each row.
    """
    leaf = leaf_digest([F.col(name) for name in FIELDS])
    # A tree's name sorts like its source, but is never null.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    row = F.struct("doc_id", *(value.alias(name) for name, value in carried.items()))
    leaves = stored(documents.select(tree.alias("tree"), F.col("doc_id"), leaf.alias("digest"), row.alias("row")))
    blocks = rooted_blocks(numbered(leaves, ["doc_id", "digest"]))

    sources = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    top = members(rooted_blocks(numbered(sources, ["row"])))
    dataset = stored(top.select("row.tree", F.col("root").alias("whole"), F.col("path").alias("upper")))
    found = members(join_by_share(blocks, dataset, "tree").withColumn("above", F.concat("above", "upper")).withColumn("root", F.struct("root", "whole")))
    return found.select(
        "row.doc_id", F.col("digest").alias("leaf"), F.col("root.root").alias("subroot"), F.col("root.whole").alias("root"), "path",
        *(F.col("row")[name].alias(name) for name in carried),
    )


def proof(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give; equal to the dataset's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
