"""Token counts against the library's own, and what the cache holds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import tokens
from ledgerlens.llm.pieces import default_model

TEXTS = [
    None, "", " ", "a", "two words", "two▁words", "two  spaces \n\t and lines\r\n", "<s> special </s> <unk>", "naïve 北京 🙂 \x00 end",
    "long " * 30_000, "長" * 20_000, "two words", None, "two words",
]


def rows(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({"digest": F.lit(1), "n": F.lit(2), "n_tokens": F.lit(3), "tokenizer": F.lit("x")}).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.Tokenizer(default_model())


def test_counts_equal_the_library(spark, scratch, tokenizer):
    library = SentencePieceProcessor(model_file=default_model())
    got = {r["doc_id"]: tuple(r)[1:] for r in tokens.count_tokens(rows(spark, TEXTS), tokenizer, f"{scratch}/cache").collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_each_text_is_stored_once_and_never_encoded_again(spark, scratch, tokenizer, monkeypatch):
    cache = f"{scratch}/cache"
    monkeypatch.setattr(tokens, "FEW_MISSING", 2)  # the first run finds more texts missing, the second fewer
    tokens.count_tokens(rows(spark, TEXTS), tokenizer, cache).count()
    tokens.count_tokens(rows(spark, [*TEXTS, "one more"]), tokenizer, cache).count()
    stored = tokens.cached_counts(spark, cache, tokenizer.version)
    different = {(t or "").replace("▁", " ") for t in TEXTS} | {"one more"}
    assert stored.count() == stored.select("digest").distinct().count() == len(different)
    monkeypatch.setattr(tokens.Tokenizer, "count", lambda *_: pytest.fail("encoded a text that is in the cache"))
    assert tokens.count_tokens(rows(spark, TEXTS), tokenizer, cache).count() == len(TEXTS)
    assert len(os.listdir(f"{cache}/tokenizer={tokenizer.version}")) == 2


def test_another_tokenizer_has_counts_of_its_own(spark, scratch, tokenizer):
    tokens.count_tokens(rows(spark, ["a b"]), tokenizer, f"{scratch}/cache").count()
    assert tokens.cached_counts(spark, f"{scratch}/cache", "another").count() == 0


def test_empty_table(spark, scratch, tokenizer):
    assert tokens.count_tokens(rows(spark, ["a"]).where("false"), tokenizer, f"{scratch}/cache").collect() == []
