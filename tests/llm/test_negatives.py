"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, every):
    codes = {(i, n): [int(np.floor(256 * float(x))) for x in v] for n, (i, _, v) in enumerate(rows)}
    out = set()
    for n, (a, label, _) in enumerate(rows):
        if a % every:
            continue
        score = sorted(((-int(np.dot(codes[a, n], codes[b, m])), b, other) for m, (b, other, _) in enumerate(rows) if b != a))
        for s, p, _ in [x for x in score if x[2] == label][:5]:
            window = [x for x in score if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out |= {(a, p, rank, x[1], -s, -x[0]) for rank, x in enumerate(window, 1)}
    return out


def rows_around(rng, centres, n, scale):
    middle = rng.normal(size=(centres, 8))
    x = middle[rng.integers(0, centres, n)] + rng.normal(size=(n, 8)) * 0.3
    x = x / np.linalg.norm(x, axis=1)[:, None] * rng.uniform(1, scale, n)[:, None]
    return [(i, int(rng.integers(0, 3)), [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]


def mined(spark, rows, every=7):
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": F.lit("x"), "codes": F.lit(1), "bands": F.lit(1)}).repartition(4)
    return {tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % every == 0).collect()}


@pytest.mark.parametrize("scale, slice_rows", [(1, 1 << 15), (3, 20)], ids=["unit length", "any length, split leaves"])
def test_equals_brute_force(spark, monkeypatch, scale, slice_rows):
    monkeypatch.setattr(negatives, "SLICE", slice_rows)
    monkeypatch.setattr(negatives, "SAMPLE", 100)
    rows = rows_around(np.random.default_rng(5), 12, 400, scale)
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(60)]  # one vector many times
    assert mined(spark, rows) == brute_force(rows, 7)


def test_leaves_are_skipped_where_vectors_cluster():
    rng = np.random.default_rng(2)
    x = np.array([v for _, _, v in rows_around(rng, 40, 3000, 1)]) * 256
    tree = negatives.Tree.over(x[:500])
    for name, point, subtree, low, high in tree.ranges(x):
        node = tree.top if name < 0 else tree.below[name]
        node.low[point, subtree], node.high[point, subtree] = low, high
    scores = x[:50] @ x.T
    least, most = np.quantile(scores, 0.99, axis=1), scores.max(1)
    meets, leaf = tree.meeting(x[:50], least, most), tree.leaves(x)
    wanted = (scores >= least[:, None]) & (scores <= most[:, None])
    assert all(meets[a, leaf[b]] for a, b in np.argwhere(wanted))
    assert meets.sum() < 0.5 * len(meets) * len(np.unique(leaf))


def test_odd_rows_take_no_part(spark):
    rows = rows_around(np.random.default_rng(3), 4, 60, 1)
    odd = [(70, None, rows[0][2]), (77, 1, None), (84, 1, [float("nan")] * 8), (91, 1, [float("inf")] * 8), (98, 1, [None] * 8), (105, 1, [1.0]), (None, 1, rows[0][2]), (112, 1, [])]
    assert mined(spark, rows + odd) == brute_force(rows, 7)


def test_few_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, 1, [1.0, 0.0])]) == set()
    assert mined(spark, [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0])]) == {(0, 1, 1, 2, 65536, 32768)}
