"""Text quality from a factorisation machine.

A document is a sparse vector of hashed words, bucketed structure statistics and its
recorded length. The model adds a linear term and all pairwise interactions, whose
weights are inner products of low-rank factors. With the sum-of-squares identity the
interactions cost as much as the linear term: ``((xV)^2 - x^2 V^2) / 2``, summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import IS_SPACE, mix, runs, words

WORD_BINS = 4096
LEVELS = 12
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_DIGIT & ~((_BYTES >= 97) & (_BYTES <= 122))
STATISTICS = ("upper case", "digits", "symbols", "line breaks", "word length", "distinct words", "repeats", "length", "recorded length")
WIDTH = WORD_BINS + LEVELS * len(STATISTICS)


def features(texts, n_chars) -> Iterator[np.ndarray]:
    """Feature rows, in order, as blocks of float32 with ``WIDTH`` columns."""
    done = 0
    for group in runs(texts):
        n = len(group)
        hashes, begins = words(group)
        counts = np.diff(begins)
        owner = np.repeat(np.arange(n), counts)
        bins = (hashes >> np.uint64(52)).astype(np.int64)
        x = np.bincount(owner * WORD_BINS + bins, minlength=n * WORD_BINS).reshape(n, WORD_BINS)
        distinct = (x > 0).sum(1)
        x = np.sqrt(x / np.maximum(counts, 1)[:, None])

        data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
        size = np.array([len(t) for t in group])
        starts = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        share = lambda is_kind: np.add.reduceat(is_kind[data].astype(np.int64), starts) / np.maximum(size, 1)
        repeated = np.zeros(len(hashes) + 1, np.int64)
        np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)], out=repeated[1:])
        recorded = pd.to_numeric(pd.Series(n_chars[done : done + n]), errors="coerce").fillna(0).clip(lower=0).to_numpy(float)
        stats = np.stack([
            share(_UPPER), share(_DIGIT) * 2, share(_SYMBOL) * 2, share(_BYTES == 10) * 5,
            (1 - share(IS_SPACE)) * size / np.maximum(counts, 1) / 20,
            distinct / np.maximum(np.minimum(counts, WORD_BINS / 4), 1),
            (repeated[begins[1:]] - repeated[begins[:-1]]) / np.maximum(counts, 1),
            np.log2(size + 1) / 20, np.log2(recorded + 1) / 20,
        ], axis=1)
        level = np.clip((stats * LEVELS).astype(int), 0, LEVELS - 1)
        hot = np.zeros((n, len(STATISTICS), LEVELS))
        np.put_along_axis(hot, level[:, :, None], 0.5, axis=2)
        yield np.concatenate([x, hot.reshape(n, -1)], axis=1).astype(np.float32)
        done += n


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors * self.factors)
        return self.bias + x @ self.linear + 0.5 * pairs.sum(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 40, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by logistic loss with Adam on small batches. Without rows, every score is 0.5."""
    rng = np.random.default_rng(5)
    values = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.02 if len(x) else 0, (x.shape[1], rank))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs if len(x) else 0):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = order[at : at + 128]
            b, (bias, w, v) = x[rows], values
            square = b * b
            project = b @ v
            margin = bias[0] + b @ w + 0.5 * (project**2 - square @ (v * v)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[rows]) / len(rows)
            slopes = [
                error.sum(keepdims=True), b.T @ error + decay * w,
                b.T @ (error[:, None] * project) - (square.T @ error)[:, None] * v + decay * v,
            ]
            step += 1
            for value, slope, (mean, var) in zip(values, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                var += 0.01 * (slope**2 - var)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))


def train(sample: DataFrame) -> FactorisationMachine:
    """Fit on a bounded sample with columns ``text``, ``n_chars`` and ``y``.

    Features are made by the tasks, so the caller receives ``2 * WIDTH`` bytes a row.
    """

    def encode(batches):
        for batch in batches:
            rows = [r.tobytes() for x in features(batch["text"], batch["n_chars"]) for r in x.astype(np.float16)]
            yield pd.DataFrame({"y": batch["y"], "x": rows})

    rows = sample.select("text", "n_chars", "y").mapInPandas(encode, "y double, x binary").orderBy(F.xxhash64("x")).collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), WIDTH).astype(np.float32)
    return fit(x, np.array([r["y"] for r in rows]))


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every document's whole text.

    A null text counts as empty and is scored like any other; repeated rows each get
    their row. Other columns are ignored.
    """

    def score(batches):
        for batch in batches:
            scores = [model.score(x) for x in features(batch["text"], batch["n_chars"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate([*scores, np.zeros(0)]).astype(float)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "n_chars").mapInPandas(score, f"doc_id {kind}, score double")
