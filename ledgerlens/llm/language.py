"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram binds its letters: their
vectors, rotated by position, are multiplied. A text bundles (adds) its trigrams, and a
language's prototype bundles its texts. The language whose prototype has the largest
cosine with a text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import RUN_BYTES, RUN_TEXTS

DIMENSIONS = 512
TRIGRAMS = 4096
# Short texts are bundled together up to about so many characters, which bounds the working arrays.
GROUP_CHARACTERS = RUN_BYTES // 4
UNKNOWN = "und"
_letters: dict[int, np.ndarray] = {}
_symbol_of = np.zeros(0x110000, np.int64)


def letter_vector(code: int) -> np.ndarray:
    """The random vector of a code point, the same in every process; 32 marks a word border."""
    if code not in _letters:
        _letters[code] = (np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.float32)
    return _letters[code]


def _groups(texts, most: int) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and (size + len(text) > most or len(group) >= RUN_TEXTS):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def bundled(texts: list[str]) -> np.ndarray:
    """The sum of its trigrams' vectors for each text. Vectors exist for ``TRIGRAMS`` of them at a time."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    present = np.flatnonzero(np.bincount(codes))
    alphabet = [32, *(int(c) for c in present if chr(c).isalpha())]
    _symbol_of[present] = 0
    _symbol_of[alphabet] = np.arange(len(alphabet))
    symbols, k = _symbol_of[codes], len(alphabet)
    ends = np.cumsum([len(t) + 1 for t in texts])
    centres = np.flatnonzero(symbols[1:-1]) + 1
    trigrams = (symbols[centres - 1] * k + symbols[centres]) * k + symbols[centres + 1]
    owner = np.searchsorted(ends, centres, "left")
    pairs, counts = np.unique(owner * k**3 + trigrams, return_counts=True)
    known, which = np.unique(pairs % k**3, return_inverse=True)
    letters = np.stack([letter_vector(c) for c in alphabet])
    borders = np.searchsorted(pairs // k**3, np.arange(len(texts) + 1))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(known), TRIGRAMS):
        some = known[first : first + TRIGRAMS]
        bound = np.roll(letters[some // k**2], 2, 1) * np.roll(letters[some // k % k], 1, 1) * letters[some % k]
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
            a, b = a + np.searchsorted(which[a:b], [first, first + TRIGRAMS])
            if b > a:
                out[i] += counts[a:b].astype(np.float32) @ bound[which[a:b] - first]
    return out


def profiles(texts) -> Iterator[np.ndarray]:
    """Unit vectors of the texts, in order, as blocks; a text without letters has zeros.

    A text of more than ``RUN_BYTES`` characters is bundled in parts of that length.
    """
    lowered = (text.lower() if isinstance(text, str) else "" for text in texts)
    for group in _groups(lowered, RUN_BYTES):
        if len(group[0]) > RUN_BYTES:
            parts = (group[0][at : at + RUN_BYTES] for at in range(0, len(group[0]), RUN_BYTES))
            out = sum(bundled([part]) for part in parts)
        else:
            out = np.concatenate([bundled(part) for part in _groups(group, GROUP_CHARACTERS)])
        yield out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of every non-null ``lang`` among all rows of ``labelled``.

    Tasks add up their own rows and Spark adds the tasks' sums, so the caller receives
    ``DIMENSIONS`` numbers per language.
    """

    def bundle(batches):
        for batch in batches:
            langs, sums = batch["lang"].to_numpy(), {}
            for vectors in profiles(batch["text"]):
                own, langs = langs[: len(vectors)], langs[len(vectors) :]
                for lang in set(own):
                    sums[lang] = np.vstack([sums.get(lang, np.zeros(DIMENSIONS, np.float32)), vectors[own == lang]]).sum(0)
            yield pd.DataFrame([(lang, total.astype(float)) for lang, total in sums.items()], columns=["lang", "total"])

    totals = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
        .mapInPandas(bundle, "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("total"))
        .orderBy("lang").collect()
    )
    vectors = {r["lang"]: np.array(r["total"]) for r in totals}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if np.any(v)}


def verdict(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` of a text, as a struct; see ``identify``."""
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    matrix = np.stack([*(prototypes[n] for n in names[:-1]), np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        near = np.concatenate([*(x @ matrix.T for x in profiles(texts)), np.zeros((0, len(names)), np.float32)])
        silent = ~near[:, :-1].any(1)
        near[:, -1] = np.where(silent, 1, -2)
        score = np.where(silent, 0, np.clip(near.max(1), 0, 1)).astype(float)
        return pd.DataFrame({"lang_pred": names[near.argmax(1)], "score": score})

    # Spark copies a deterministic function into every filter on its result, and so would judge each text twice.
    return judged.asNondeterministic()(text)


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Every row of ``documents`` with ``lang_pred`` and ``score`` appended.

    ``score`` is the winning cosine, cut to 0 to 1; ties go to the first language by name.
    A text that is null or has no letter, or any text when no language was learned, gets
    ``und`` and 0. Columns of those names in ``documents`` are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    judged = kept.select("*", verdict(F.col("text"), prototypes).alias("lang_pred"))
    return judged.select(*kept.columns, F.col("lang_pred.lang_pred").alias("lang_pred"), F.col("lang_pred.score").alias("score"))
