"""Toxicity from averaged subword embeddings under a linear softmax.

Every character n-gram inside a word (the word's borders included) has an embedding,
and counts as often as it occurs.
A passage is the mean of its n-grams' embeddings, classified by a linear softmax;
embeddings and softmax are trained together. A misspelling unseen in training still
shares most of its n-grams with known words. A document is as toxic as its most toxic
passage, so a few words in a long text are not averaged away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import IS_SPACE, runs

GRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 16
HALF_PASSAGE = 128
LEAST_GRAMS = 200  # a shorter passage counts as padded to so many, so one odd n-gram can't decide it
MAX_SAMPLE_CHARS = 20_000


def grams(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets that start at each byte of the joined texts, one row per size, and
    where each text begins. Bucket 0 stands for no n-gram: it would cross a word border."""
    data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
    space = IS_SPACE[data]
    letters = np.zeros(len(data) + max(GRAM_SIZES), np.uint64)
    letters[: len(data)] = np.where(space, 32, data)
    spaces = np.concatenate([[0], np.cumsum(space), np.full(max(GRAM_SIZES), len(data) + 1)])
    packed = np.zeros(len(data), np.uint64)
    out = np.empty((len(GRAM_SIZES), len(data)), np.uint16)
    at = np.arange(len(data))
    for k in range(max(GRAM_SIZES)):
        packed |= letters[k : k + len(data)] << np.uint64(8 * k)
        if k + 1 in GRAM_SIZES:
            bucket = (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            inside = spaces[at + k] == spaces[at + 1]
            out[GRAM_SIZES.index(k + 1)] = np.where(inside, np.maximum(bucket, 1), 0)
    return out, np.concatenate([[0], np.cumsum([len(t) + 1 for t in group])])


@dataclass(frozen=True)
class SubwordSoftmax:
    """The trained model folded into one number per n-gram: its embedding times the
    difference of the softmax's two weight vectors."""

    pull: np.ndarray
    bias: float

    def passages(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and margin of every passage, and each text's first passage."""
        blocks = -(-np.diff(begins) // HALF_PASSAGE)
        first = np.concatenate([[0], np.cumsum(blocks)])
        starts = np.repeat(begins[:-1] - first[:-1] * HALF_PASSAGE, blocks) + np.arange(first[-1]) * HALF_PASSAGE
        total = np.add.reduceat(sum(self.pull[row] for row in ids), starts)
        count = np.add.reduceat((ids > 0).sum(0), starts)
        last = np.zeros(len(starts), bool)
        last[first[1:] - 1] = True
        margins = (total + np.append(total[1:], 0)) / np.maximum(count + np.append(count[1:], 0), LEAST_GRAMS) + self.bias
        margins[last] = total[last] / np.maximum(count[last], LEAST_GRAMS) + self.bias
        own = ~last | np.repeat(blocks == 1, blocks)  # else the passage before holds the last block
        return starts[own], margins[own], np.concatenate([[0], np.cumsum(np.maximum(blocks - 1, 1))[:-1]])

    def score(self, group: list[bytes]) -> np.ndarray:
        _, margins, first = self.passages(*grams(group))
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(margins, first), -30, 30)))


def fit(texts: list[bytes], y: np.ndarray, rank: int = 8, epochs: int = 20) -> SubwordSoftmax:
    """Train embeddings and softmax jointly from document labels.

    Only some passage of a toxic document need be toxic, but every passage of a clean one is
    clean. So each epoch learns from the highest-scoring passage of every document (at first
    a random one), and from two more of each clean document. Without texts every score is
    0.5.
    """
    rng = np.random.default_rng(3)
    embed = rng.normal(0, 0.1, (BUCKETS, rank)).astype(np.float32)
    embed[0] = 0
    softmax = rng.normal(0, 0.1, (rank, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = [np.full_like(v, 1e-6) for v in (embed, softmax, bias)]
    fold = lambda: SubwordSoftmax(embed @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    if not texts:
        return SubwordSoftmax(np.zeros(BUCKETS, np.float32), 0.0)
    ids, begins = grams(texts)
    window = np.arange(2 * HALF_PASSAGE)
    for epoch in range(epochs):
        starts, margins, first = fold().passages(ids, begins)
        ends = np.append(first[1:], len(starts))
        owner = np.repeat(np.arange(len(first)), ends - first)
        ranked = np.lexsort((margins, owner))
        random = first + (rng.random(len(first)) * (ends - first)).astype(int)
        top = random if epoch < epochs // 4 else ranked[ends - 1]
        clean = np.flatnonzero(y == 0)
        chosen = np.concatenate([top, ranked[np.maximum(ends - 2, first)][clean], random[clean]])
        owner = np.concatenate([np.arange(len(first)), clean, clean])
        order = rng.permutation(len(chosen))
        for at in range(0, len(order), 128):
            picked = order[at : at + 128]
            docs = owner[picked]
            where = starts[chosen[picked]][:, None] + window
            bag = np.where(where < begins[docs + 1][:, None], ids[:, np.minimum(where, ids.shape[1] - 1)], 0)
            bag = bag.transpose(1, 0, 2).reshape(len(docs), -1)
            count = np.maximum((bag > 0).sum(1), LEAST_GRAMS)[:, None]
            mean = embed[bag].sum(1) / count
            margin = mean @ softmax + bias
            likely = np.exp(margin - margin.max(1, keepdims=True))
            error = (likely / likely.sum(1, keepdims=True) - np.eye(2)[y[docs].astype(int)]) / len(docs)
            back = error @ softmax.T / count
            slope = np.stack([np.bincount(bag.ravel(), np.repeat(back[:, k], bag.shape[1]), BUCKETS) for k in range(rank)], 1)
            slope[0] = 0
            for value, change, square in zip((embed, softmax, bias), (slope, mean.T @ error, error.sum(0)), squares, strict=True):
                square += change**2
                value -= (0.3 * change / np.sqrt(square)).astype(np.float32)
    return fold()


def train(sample: DataFrame) -> SubwordSoftmax:
    """Fit on a bounded sample with columns ``text`` and ``y``.

    Texts above ``MAX_SAMPLE_CHARS`` characters are left out of the sample (never cut), so
    the rows and characters that reach the caller are both bounded.
    """
    rows = (
        sample.where(F.length("text") <= MAX_SAMPLE_CHARS)
        .select(F.lower("text").alias("text"), "y").orderBy(F.xxhash64("text")).collect()
    )
    return fit([r["text"].encode() for r in rows], np.array([r["y"] for r in rows]))


def score_toxicity(documents: DataFrame, model: SubwordSoftmax) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) for every document's whole text.

    A null text counts as empty and gets the score of no evidence; repeated rows each get
    their row. Other columns are ignored.
    """

    def score(batches):
        for batch in batches:
            lower = (t.lower() if isinstance(t, str) else None for t in batch["text"])
            scores = [model.score(group) for group in runs(lower)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate([*scores, np.zeros(0)]).astype(float)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")
