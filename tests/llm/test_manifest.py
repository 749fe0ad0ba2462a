"""The manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, what stands before and after it on every level."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(owner):
            first = node - node % 3
            paths[i].append(("".join(nodes[first:node]), "".join(nodes[node + 1 : first + 3])))
            owner[i] = node // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    name = lambda source: b"" if source is None else b"=" + source.encode()
    sources = sorted({r[1] for r in rows}, key=name)
    trees, out = [], {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in own]
        trees.append((leaves, *plain_tree(leaves)))
    root, tops = plain_tree([t[1] for t in trees])
    for (leaves, subroot, paths), top in zip(trees, tops, strict=True):
        for leaf, path in zip(leaves, paths, strict=True):
            out.setdefault(leaf, []).append((subroot, root, path + top))
    return {leaf: sorted(found) for leaf, found in out.items()}


def made(sizes):
    rng = random.Random(1)
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += rng.randint(1, 3)
            rows.append((doc_id, source, rng.choice([None, "de"]), doc_id, f"text\n{doc_id} é"))
    return rows


ODD = [(None, None, None, None, None), (7, "z", None, 3, ""), (7, "z", None, 3, ""), (7, "z", "en", 3, "other"), (8, "", None, -1, None)]


@pytest.mark.parametrize("rows", [
    made({"one": 1}), made({"a": 2, "ab": 3, "é": 4, None: 10}), [*made({"big": 1000, "block": 243, "more": 244}), *ODD], made({f"s{i}": 1 + i % 2 for i in range(300)}),
], ids=["one leaf", "small", "several blocks and odd rows", "many sources"])
def test_manifest_equals_a_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit(1), "digest": F.lit(2), "root": F.lit(3), "row": F.lit(4)}).repartition(5)
    got = {}
    found = manifest.manifest(df, length=F.length("text")).withColumns({"proof": manifest.proof(F.col("path")), "folded": manifest.folded(F.col("leaf"), F.col("path"))})
    for r in found.collect():
        path = [(s["before"], s["after"]) for s in r["path"]]
        got.setdefault(r["leaf"], []).append((r["subroot"], r["root"], path))
        assert r["folded"] == r["root"]
        assert r["proof"] == digest("".join(a + b for a, b in path))
    assert {leaf: sorted(paths) for leaf, paths in got.items()} == expected(rows)


def test_a_changed_leaf_gives_another_root(spark):
    found = manifest.manifest(spark.createDataFrame(made({"a": 20}), SCHEMA))
    assert found.where(manifest.folded(F.sha2(F.lit("forged"), 256), F.col("path")) == F.col("root")).count() == 0


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
