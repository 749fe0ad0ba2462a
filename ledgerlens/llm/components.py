"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an edge.

    ``edges`` has columns ``a`` and ``b``, in any direction; repeated edges and loops are
    allowed. Each round links every node to the smallest node of its neighbourhood, first
    among the larger neighbours, then among the smaller ones, until all edges are stars.
    That takes a logarithmic number of rounds; a node with many links is one row in many
    groups and is never collected.
    """
    links = checkpointed(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        # every larger neighbour of a node is linked to the node's smallest neighbour
        up = links.where("node > low").select(F.col("low").alias("at"), F.col("node").alias("other"))
        large = up.join(least, up["at"] == least["node"]).select(F.col("other").alias("node"), F.col("least").alias("low"))
        large = large.union(least.select("node", F.col("least").alias("low"))).distinct()
        # every smaller neighbour, and the node itself, is linked to the smallest of them
        small = large.groupBy("node").agg(F.min("low").alias("low"))
        rest = large.join(small.select(F.col("node").alias("at"), F.col("low").alias("least")), F.col("node") == F.col("at"))
        links = checkpointed(
            small.union(rest.where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))).distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("node").agg(F.min("low").alias("component"))
        state = now
