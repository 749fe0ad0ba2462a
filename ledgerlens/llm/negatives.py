"""Hard negatives for anchor vectors, found with a multiway tree of split points.

Split points are spread over a bounded sample. Every vector goes to its nearest one, and
within its subtree to the nearest of that subtree's own, which gives its leaf. For each
split point the tree stores how near and how far the vectors of each sibling subtree lie
from it; the origin counts as one more such point. A search for inner products between two
bounds is a search in an annulus around the anchor. By the triangle inequality a subtree is
skipped if its range from any stored point misses that annulus. The vectors of the other
leaves are compared exactly, so the tree changes the work but never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SAMPLE = 4096
BRANCHES = 8
#: Most rows of a leaf, and most anchors, that meet in one group.
SLICE = 1 << 15
#: Anchors compared at once within a group.
TOGETHER = 64


def usable(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``codes`` (``floor(scale * x)`` of each component) of the rows that take part.

    Left out are rows with a null id, label or vector, with a null or non-finite component,
    and vectors of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    length = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("codes")
    return whole.where(F.size("embedding") == (length["size"] if length else 0)).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), codes)


def matrix(codes) -> np.ndarray:
    return np.stack(list(codes)).astype(float)


def distances(points: np.ndarray, x: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)[:, None] + (x**2).sum(1) - 2 * points @ x.T
    return np.sqrt(np.maximum(square, 0))


def spread_points(x: np.ndarray) -> np.ndarray:
    """Up to ``BRANCHES`` different rows of ``x``, each the farthest from those before it."""
    chosen = [0]
    nearest = distances(x[:1], x)[0]
    while len(chosen) < BRANCHES and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(x[chosen[-1:]], x)[0])
    return x[chosen]


@dataclass
class Node:
    """Split points, and the least and greatest distance from each (the last is the origin) to each subtree."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, sample: np.ndarray) -> Node:
        points = spread_points(sample)
        shape = (len(points) + 1, len(points))
        return cls(points, np.full(shape, np.inf), np.full(shape, -np.inf))

    def measured(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subtree of each row, and its distances from all points and the origin."""
        away = distances(np.concatenate([self.points, np.zeros((1, x.shape[1]))]), x)
        return away[:-1].argmin(0), away

    def meeting(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor and subtree, whether it may hold inner products from ``least`` to ``most``."""
        _, away = self.measured(anchors)
        square = away[-1][:, None] ** 2
        with np.errstate(invalid="ignore"):
            inner = np.sqrt(np.maximum(square + self.low[-1] ** 2 - 2 * most[:, None], 0))
            outer = np.sqrt(np.maximum(square + self.high[-1] ** 2 - 2 * least[:, None], 0))
            slack = 1e-6 * (1 + away.max() + np.where(np.isfinite(self.high[-1]), self.high[-1], 0))
            meets = np.isfinite(self.low[-1]) & (inner <= outer + slack)
            for point, low, high in zip(away, self.low, self.high, strict=True):
                meets &= (low <= point[:, None] + outer + slack) & (high >= np.maximum(inner - point[:, None], point[:, None] - outer) - slack)
        return meets


@dataclass
class Tree:
    top: Node
    below: list[Node]

    @classmethod
    def over(cls, sample: np.ndarray) -> Tree:
        top = Node.over(sample)
        subtree, _ = top.measured(sample)
        return cls(top, [Node.over(sample[subtree == i]) for i in range(len(top.points))])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        subtree, _ = self.top.measured(x)
        leaf = subtree * BRANCHES
        for i in np.unique(subtree):
            leaf[subtree == i] += self.below[i].measured(x[subtree == i])[0]
        return leaf

    def ranges(self, x: np.ndarray):
        """(node, point, subtree, low, high) over the rows of ``x``; the top is node -1."""
        subtree, _ = self.top.measured(x)
        for name, node, rows in [(-1, self.top, x), *((i, self.below[i], x[subtree == i]) for i in np.unique(subtree))]:
            child, away = node.measured(rows)
            for c in np.unique(child):
                own = away[:, child == c]
                for point, (low, high) in enumerate(zip(own.min(1), own.max(1), strict=True)):
                    yield name, point, int(c), float(low), float(high)

    def meeting(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor and leaf, whether the leaf has to be searched."""
        meets = np.zeros((len(anchors), len(self.below) * BRANCHES), bool)
        near = self.top.meeting(anchors, least, most)
        for i, node in enumerate(self.below):
            rows = np.flatnonzero(near[:, i])
            if len(rows):
                meets[rows, i * BRANCHES : i * BRANCHES + len(node.points)] = node.meeting(anchors[rows], least[rows], most[rows])
        return meets


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` greatest finite scores of each row; ties go to the first columns."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row, "left")
    return row[place < count], column[place < count]


@dataclass
class Search:
    """The best ``count`` rows in each of an anchor's ``bands`` (least and greatest score), of its own label or of the others."""

    tree: Tree
    sample: pd.DataFrame
    same_label: bool
    count: int

    def found(self, anchors: pd.DataFrame, rows: pd.DataFrame, bands: np.ndarray):
        """The best rows within each anchor's bands, as (anchor row, band, data row, score)."""
        rows_matrix, labels, ids = matrix(rows["codes"]), rows["label"].to_numpy(), rows["vec_id"].to_numpy()
        for start in range(0, len(anchors), TOGETHER):
            block = anchors.iloc[start : start + TOGETHER]
            scores = matrix(block["codes"]) @ rows_matrix.T
            fits = (labels == block["label"].to_numpy()[:, None]) == self.same_label
            fits &= ids != block["vec_id"].to_numpy()[:, None]
            for band in range(bands.shape[1]):
                least, most = (bands[start : start + TOGETHER, band, i][:, None] for i in (0, 1))
                row, column = best(np.where(fits & (scores >= least) & (scores <= most), scores, -np.inf), self.count)
                yield row + start, band, column, scores[row, column]

    def narrowed(self, anchors: pd.DataFrame, bands: np.ndarray) -> np.ndarray:
        """Bands whose lower bound is raised to what the sample alone already offers."""
        bands = bands.copy()
        for row, band, _, score in self.found(anchors, self.sample, bands):
            which, first, n = np.unique(row, return_index=True, return_counts=True)
            full = n == self.count
            last = score[(first + n - 1)[full]]
            bands[which[full], band, 0] = np.maximum(bands[which[full], band, 0], last)
        return bands


BANDS = "array<array<double>>"
ANCHOR = f"vec_id bigint, label bigint, codes array<bigint>, bands {BANDS}"


def searched(search: Search, anchors: DataFrame, clustered: DataFrame) -> DataFrame:
    """``anchor_id``, ``band``, ``found_id`` and ``score``: the best ``search.count`` rows of each band.

    Anchors go to every leaf that their annuli meet. Large leaves and many anchors are split,
    and each part of a leaf meets each part of its anchors, so a group has a bounded size.
    """
    sizes = {r["leaf"]: r["count"] for r in clustered.groupBy("leaf").count().collect()}
    slices = F.get(F.array(*(F.lit(-(-sizes.get(i, 1) // SLICE)) for i in range(BRANCHES**2))), F.col("leaf"))
    chunks = F.lit(-(-anchors.count() // SLICE) or 1)
    share = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    parts = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))

    def routed(batches):
        for batch in batches:
            if len(batch):
                given = np.array([[list(b) for b in bands] for bands in batch["bands"]], float)
                bands = search.narrowed(batch, given)
                codes, meets = matrix(batch["codes"]), False
                for band in range(bands.shape[1]):
                    least, most = bands[:, band, 0], bands[:, band, 1]
                    meets |= search.tree.meeting(codes, least, most) & (least <= most)[:, None]
                row, leaf = np.nonzero(meets)
                out = batch.assign(bands=bands.tolist()).iloc[row]
                yield out.assign(leaf=leaf.astype("int32"))

    def compared(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"anchor_id": [], "band": [], "found_id": [], "score": []}).astype("int64")
        if not len(anchors) or not len(rows):
            return empty
        rows = rows.sort_values("vec_id", ignore_index=True)
        bands = np.array([[list(b) for b in bands] for bands in anchors["bands"]], float)
        names, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        return pd.concat([empty, *(
            pd.DataFrame({"anchor_id": names[row], "band": band, "found_id": ids[column], "score": score.astype("int64")})
            for row, band, column, score in search.found(anchors, rows, bands)
        )])

    key = ["leaf", "slice", "chunk"]
    asked = anchors.mapInPandas(routed, f"{ANCHOR}, leaf int").select("*", parts(slices).alias("slice"), share(chunks).alias("chunk"))
    held = clustered.select("*", share(slices).alias("slice"), parts(chunks).alias("chunk"))
    found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(compared, "anchor_id bigint, band int, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "found_id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= search.count)


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best rows of another label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells by ``vec_id`` which rows
    to search for. Rows score by their integer inner product with the anchor (exact below 2**53);
    ties go to the smaller id. Positives are the best other rows of the anchor's label. A
    negative scores from ``least_percent`` to ``most_percent`` of its positive. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``usable`` says which rows take part. Repeated rows can each be found; of anchor rows with
    the same id the least counts, and no row with its id is found for it.
    """
    rows = stored(usable(vectors))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas().sort_values("vec_id", ignore_index=True)
    if not len(drawn):
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    tree = Tree.over(matrix(drawn["codes"]))

    def placed(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaves(matrix(batch["codes"])).astype("int32"))

    def measured(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame(tree.ranges(matrix(batch["codes"])), columns=["node", "point", "subtree", "low", "high"])

    clustered = stored(rows.mapInPandas(placed, "vec_id bigint, label bigint, codes array<bigint>, leaf int"))
    ranges = rows.mapInPandas(measured, "node int, point int, subtree int, low double, high double")
    for r in ranges.groupBy("node", "point", "subtree").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        node = tree.top if r["node"] < 0 else tree.below[r["node"]]
        node.low[r["point"], r["subtree"]], node.high[r["point"], r["subtree"]] = r["low"], r["high"]

    asked = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("a")).select("vec_id", "a.label", "a.codes")
    asked = stored(asked)
    anything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    like = stored(searched(Search(tree, drawn, True, positives), asked.withColumn("bands", anything), clustered))

    # The band of the n-th positive is the n-th of its anchor; an anchor with fewer has empty bands.
    band = F.array(F.ceil(F.col("score") * least_percent / 100).cast("double"), F.floor(F.col("score") * most_percent / 100).cast("double"))
    by_place = like.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("nth", band.alias("band")))).alias("known"))
    empty = F.array(F.lit(1.0), F.lit(0.0))
    bands = F.array(*(F.coalesce(F.try_element_at("known", F.lit(n)), empty) for n in range(1, positives + 1)))
    unlike = searched(Search(tree, drawn, False, negatives), asked.join(by_place, "vec_id").select("vec_id", "label", "codes", bands.alias("bands")), clustered)
    ranked = unlike.select("anchor_id", (F.col("band") + 1).alias("place"), F.col("nth").alias("rank"), F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = like.select("anchor_id", F.col("nth").alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(ranked, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
