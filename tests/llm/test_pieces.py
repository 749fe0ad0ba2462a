"""Piece ids compared with the best path found letter by letter, and what encoding moves."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm import pieces

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def table(spark):
    return pieces.piece_table(spark, pieces.default_model()).cache()


def best_ids(word: str, known: dict, byte_ids: dict) -> list[int]:
    """The best path by plain Python: for each end the best score, of equal ones that with the longest last piece."""
    best = [(0.0, [])]
    for end in range(1, len(word) + 1):
        paths = []
        for start in range(max(0, end - 16), end):
            part, (score, ids) = word[start:end], best[start]
            if part in known:
                paths.append((score + known[part][1], ids + [known[part][0]]))
            elif len(part) == 1:
                paths.append((score - 1e9, ids + [byte_ids[b] for b in part.encode()]))
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


@pytest.mark.parametrize("run_words", [pieces.RUN_WORDS, 5])
def test_ids_are_those_of_the_best_path(spark, table, monkeypatch, run_words):
    monkeypatch.setattr(pieces, "RUN_WORDS", run_words)
    rows = table.collect()
    known = {r["piece"]: (r["id"], r["score"]) for r in rows if r["byte"] is None}
    byte_ids = {r["byte"]: r["id"] for r in rows if r["byte"] is not None}
    assert max(map(len, known)) <= 16
    rng = random.Random(6)
    parts = ["tion", "the", "ing", " ", " ", "▁", "ç", "ß", "漢", "\U0001f600", "\n", "\0", "a", "$$$", "0", "é", "x" * 70]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, ""]
    got = {r["doc_id"]: r["ids"] for r in pieces.encode(spark.createDataFrame(list(enumerate(texts)), SCHEMA), table).collect()}
    words = lambda text: re.findall("(?s).[^▁]{0,63}", "▁" + text.replace(" ", "▁"))
    assert got == {i: None if t is None else [x for w in words(t) for x in best_ids(w, known, byte_ids)] for i, t in enumerate(texts)}


def test_encoding_moves_neither_words_nor_ids(spark, table):
    documents = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], SCHEMA)
    encoded = pieces.encode(documents, table)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert sorted(str(r["doc_id"]) for r in encoded.collect()) == ["1", "1", "None"]
