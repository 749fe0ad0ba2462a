"""Fingerprints compared from what is stored alone, and the order of documents."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import fingerprints


def test_stored_fingerprints_of_any_length_give_the_exact_overlap():
    rng = np.random.default_rng(1)
    pairs = []
    # digests only in the left text, only in the right one, and in both
    for left, right, both in [(0, 0, 0), (1, 0, 0), (0, 5, 0), (0, 0, 3), (3, 898, 2), (898, 3, 2), (20, 20, 20), (1, 1, 2999), (40, 60, 0)] * 5:
        keys = rng.integers(-(2**63), 2**63 - 1, left + right + both)
        pairs.append((keys[: left + both], keys[left:]))
    marks = [fingerprints.fingerprinted([pair[side] for pair in pairs]) for side in (0, 1)]
    stored = [fingerprints.read([mark.written(i) for i in range(len(pairs))]) for mark in marks]
    exact = [2 * len(set(a) & set(b)) / (len(a) + len(b)) if len(a) + len(b) else 1.0 for a, b in pairs]
    assert list(fingerprints.likeness(*stored)) == pytest.approx(exact)


def test_a_fingerprint_does_not_depend_on_the_texts_beside_it():
    rng = np.random.default_rng(2)
    lists = [rng.integers(0, 2**63 - 1, n) for n in (0, 7, 300, 12)]
    together = fingerprints.fingerprinted(lists)
    assert [together.written(i) for i in range(4)] == [fingerprints.fingerprinted([keys[::-1]]).written(0) for keys in lists]


def test_next_texts_follow_sparse_repeated_and_missing_ids(spark):
    rows = [(i * 10**12, f"t{i}") for i in range(-50, 50)] + [(None, "none"), (0, "t0"), (7, None)]
    found = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    following = {(r["doc_id"], r["text"]): r["next_text"] for r in found if r["doc_id"] != 0}
    assert len(found) == len(rows)
    assert following[(5 * 10**12, "t5")] == "t4" and following[(10**12, "t1")] == "" and following[(7, "")] == "t0"
    assert following[(-50 * 10**12, "t-50")] == "none" and following[(None, "none")] == "t49"
    assert sorted(r["next_text"] for r in found if r["doc_id"] == 0) == ["t-1", "t0"]


def test_no_documents_give_no_fingerprints(spark):
    assert fingerprints.fingerprint_versions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
