"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table of a text's distinct paragraph digests: each
digest is added to one cell in each of three tables. Subtracting two fingerprints cancels what the
versions share. Cells that hold a single digest are then peeled off until nothing is left, which
recovers the digests that differ.

The size of a table is a power of two, the smallest from which a text's own digests can be
recovered. Tables of different sizes fold onto each other. Where peeling gets stuck, because two
texts differ in more than their tables hold, both are laid out again in larger tables. So any two
stored fingerprints can be compared, whatever the lengths of their texts.

Spark cuts and hashes the paragraphs. The tables are filled and peeled with numpy, those of many
texts at once. A paragraph is a line or, in a line of several sentences, each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import mix
from ledgerlens.llm.storage import stored

PARAGRAPH_ENDS = r"[\r\n]+|(?<=[.!?…؟۔।॥])\s+|(?<=[。！？])\s*"
TABLES = 3
SMALLEST = 4
CHECK = np.uint64((1 << 20) - 1)
ROUNDS = 100
# Texts are worked on in groups of about so many digests, to bound memory.
GROUP_DIGESTS = 1 << 17


def digests(text: Column) -> Column:
    """Distinct hashes of the paragraphs of a text; an empty text has none."""
    return F.array_distinct(F.transform(F.array_remove(F.split(text, PARAGRAPH_ENDS), ""), lambda p: F.xxhash64(p)))


def checked(keys: np.ndarray) -> np.ndarray:
    """Digests whose low bits are a check of the others, so a cell's XOR shows if it is a single one."""
    body = keys & ~CHECK
    return body | (mix(body) & CHECK)


@dataclass
class Keys:
    """Digests of several texts: each digest and the number of its text."""

    owner: np.ndarray
    key: np.ndarray

    def of(self, chosen: np.ndarray) -> Keys:
        """Those of the texts that ``chosen`` marks."""
        kept = chosen[self.owner]
        return Keys(self.owner[kept], self.key[kept])

    def distinct(self) -> Keys:
        order = np.lexsort((self.key, self.owner))
        owner, key = self.owner[order], self.key[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
        return Keys(owner[new], key[new])

    def __add__(self, other: Keys) -> Keys:
        return Keys(np.concatenate([self.owner, other.owner]), np.concatenate([self.key, other.key]))


@dataclass
class Sketches:
    """The cells of several texts in one array. Each text has ``TABLES`` tables of its own ``size``."""

    size: np.ndarray
    cells: np.ndarray

    @cached_property
    def start(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size * TABLES)])

    def toggle(self, keys: Keys) -> None:
        """Add digests to their cells, or remove them again."""
        size, start = self.size[keys.owner], self.start[keys.owner]
        for table in range(TABLES):
            place = mix(keys.key + np.uint64(table)) & (size - 1).astype(np.uint64)
            np.bitwise_xor.at(self.cells, start + table * size + place.astype(np.int64), keys.key)

    def folded(self, size: np.ndarray) -> Sketches:
        """The same digests in tables of ``size``, at most the present one."""
        small = empty(size)
        owner = np.repeat(np.arange(len(size)), self.size * TABLES)
        table, place = np.divmod(np.arange(len(self.cells)) - self.start[owner], self.size[owner])
        np.bitwise_xor.at(small.cells, small.start[owner] + table * size[owner] + place % size[owner], self.cells)
        return small

    def peeled(self) -> tuple[Keys, np.ndarray]:
        """The digests recovered, and for each text whether these are all."""
        left = Sketches(self.size, self.cells.copy())
        owner = np.repeat(np.arange(len(self.size)), self.size * TABLES)
        found = Keys(owner[:0], self.cells[:0])
        for _ in range(ROUNDS):
            held = np.flatnonzero(left.cells)
            single = held[checked(left.cells[held]) == left.cells[held]]
            if not len(single):
                break
            pure = Keys(owner[single], left.cells[single]).distinct()
            left.toggle(pure)
            found += pure
        stuck = np.bincount(owner[left.cells != 0], minlength=len(self.size)) > 0
        return found, ~stuck

    def written(self, text: int) -> str:
        """The cells of one text in hexadecimal, 16 digits each."""
        return self.cells[self.start[text] : self.start[text + 1]].astype(">u8").tobytes().hex()


def empty(size: np.ndarray) -> Sketches:
    return Sketches(size, np.zeros(int(size.sum()) * TABLES, np.uint64))


def read(marks: list[str]) -> Sketches:
    """The sketches that ``Sketches.written`` gave as text."""
    size = np.array([len(mark) // (16 * TABLES) for mark in marks], np.int64)
    return Sketches(size, np.frombuffer(bytes.fromhex("".join(marks)), ">u8").astype(np.uint64))


def laid_out(keys: Keys, size: np.ndarray) -> tuple[Sketches, np.ndarray]:
    """``keys`` in tables of at least ``size`` from which they can be recovered, and how many these are
    for each text. A digest that occurs twice cancels itself. Tables that get stuck are doubled."""
    size, count = size.copy(), np.zeros(len(size), np.int64)
    stuck = np.arange(len(size))
    left = keys
    while len(stuck):
        tried = empty(size[stuck])
        tried.toggle(left)
        found, whole = tried.peeled()
        count[stuck[whole]] = np.bincount(found.owner, minlength=len(stuck))[whole]
        left = left.of(~whole)
        left.owner = (np.cumsum(~whole) - 1)[left.owner]
        stuck = stuck[~whole]
        size[stuck] *= 2
    sketches = empty(size)
    sketches.toggle(keys)
    return sketches, count


def likeness(left: Sketches, right: Sketches) -> np.ndarray:
    """Share (0 to 1) of the digests in each pair of fingerprints that is common to both; 1 if both are empty."""
    (a, _), (b, _) = left.peeled(), right.peeled()
    total = np.bincount(a.owner, minlength=len(left.size)) + np.bincount(b.owner, minlength=len(left.size))
    size = np.minimum(left.size, right.size)
    found, whole = Sketches(size, left.folded(size).cells ^ right.folded(size).cells).peeled()
    differing = np.bincount(found.owner, minlength=len(size))
    _, more = laid_out((a + b).of(~whole), np.where(whole, SMALLEST, 2 * size))
    return np.where(total == 0, 1.0, (total - np.where(whole, differing, more)) / np.maximum(total, 1))


def fingerprinted(lists: list[np.ndarray]) -> Sketches:
    """The fingerprints of texts, given the digests of each."""
    owner = np.repeat(np.arange(len(lists)), [len(keys) for keys in lists])
    keys = checked(np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64).view(np.uint64))
    return laid_out(Keys(owner, keys), np.full(len(lists), SMALLEST))[0]


def groups(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of texts of about ``GROUP_DIGESTS`` digests; a longer text forms a run of its own."""
    run = np.cumsum(sizes) // GROUP_DIGESTS
    bounds = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
    yield from (slice(a, b) for a, b in zip(bounds[:-1], bounds[1:]))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: that of the next smaller id, or for the last that of the first.

    A missing id comes after all others, and equal ids are ordered by their texts' hashes. Rows are
    sorted across tasks, and only the first row of each task is looked up by another, so no task
    orders all documents.
    """
    order = [F.desc_nulls_last("doc_id"), F.desc("hash")]
    hashed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    ranged = stored(hashed.repartitionByRange(*order).withColumn("task", F.spark_partition_id()))
    heads = ranged.groupBy("task").agg(F.max(F.struct("doc_id", "hash", "text")).alias("head"))
    tasks = Window.orderBy("task")
    following = ranged.select("task").distinct().select(F.coalesce(F.lead("task").over(tasks), F.first("task").over(tasks)).alias("next"), "task")
    heads = following.join(heads.select(F.col("task").alias("next"), F.col("head.text").alias("head_text")), "next")
    inside = ranged.withColumn("next_text", F.lead("text").over(Window.partitionBy("task").orderBy(*order)))
    return inside.join(heads.select("task", "head_text"), "task").select("doc_id", "text", F.coalesce("next_text", "head_text").alias("next_text"))


def compared(own: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
    """Fingerprints of texts and their edited versions, and how alike each text's is to that of its
    edited version and of the text after it, given the digests of all three."""
    rows = []
    for run in groups(own.map(len).to_numpy() + edited.map(len).to_numpy() + following.map(len).to_numpy()):
        mine, new, after = (fingerprinted(list(column[run])) for column in (own, edited, following))
        marks = ([sketches.written(i) for i in range(len(mine.size))] for sketches in (mine, new))
        rows += zip(*marks, likeness(mine, new), likeness(mine, after))
    return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text has its last half replaced by the start of the next document, as given
    by ``with_next_text``. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text
    counts as empty; a single document is its own next one.
    """
    marks = F.pandas_udf(compared, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return with_next_text(documents).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        marks(digests(F.col("text")), digests(edited), digests(F.col("next_text"))).alias("marks"),
    ).select("doc_id", "n_chars", "edited_sha256", "marks.*")
