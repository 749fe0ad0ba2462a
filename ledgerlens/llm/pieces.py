"""SentencePiece encoding and decoding over word lattices.

A text is cut into words at its spaces. Every substring of a word that is in the piece table is
an edge of the word's lattice. The edges are folded, in order of their starts, into the path with
the fewest pieces and among those the best total score. (Scores of a byte-pair model are merge
ranks, not log probabilities, so their sum alone would favour many common short pieces.)

Spark cuts the texts, and each task folds the lattices of its own texts, those of many words at
once. So neither words nor ids are shuffled. Words that repeat within a run of texts are encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let

SPACE = "▁"
LONG_WORD = 64
PIECE_COST = 1e6
# A character without a piece is dear, so it never stands in for a piece.
SPELLED_COST = 1e3 * PIECE_COST
# A task remembers the ids of so many words from one run of texts to the next. Others are encoded again.
COMMON_WORDS = 1 << 17
# A run has about so many words, to bound memory.
RUN_WORDS = 1 << 19
# Above every character: ends a word.
END = 0x110000
CHARACTER_BITS = 21


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``piece``, ``id``, ``score`` and ``byte`` (the value of a byte piece, else null) of a model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((piece, i, 0.0, int(piece[3:-1], 16)))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((piece, i, model.get_score(i) - PIECE_COST, None))
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int").coalesce(1)


def words_of(text: Column) -> Column:
    """The text with spaces marked and one more in front, cut before each mark and each
    ``LONG_WORD`` characters, so that a text without spaces has bounded lattices too."""
    marked = F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))
    return F.regexp_extract_all(marked, F.lit(f"(?s).[^{SPACE}]{{0,{LONG_WORD - 1}}}"), F.lit(0))


@dataclass
class Lattice:
    """The piece table as a tree of prefixes, by which all substrings of many words are looked up at once.

    Node 0 is the empty prefix. ``edges`` holds the parent and last character of the others, in order.
    ``ids`` and ``scores`` are those of the piece that ends at a node, -1 and minus infinity if none does.
    The last node stands for characters that begin no piece.
    """

    edges: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def of(cls, pieces: DataFrame) -> Lattice:
        """The piece table is bounded by its model."""
        rows = pieces.collect()
        known = {r["piece"]: (r["id"], r["score"]) for r in rows if r["byte"] is None}
        prefixes = sorted({piece[:size] for piece in known for size in range(1, len(piece) + 1)}, key=lambda p: (len(p), p))
        number = {prefix: i for i, prefix in enumerate(["", *prefixes])}
        found = [known.get(prefix, (-1, -np.inf)) for prefix in number] + [(-1, -np.inf)]
        return cls(
            np.array([number[p[:-1]] << CHARACTER_BITS | ord(p[-1]) for p in prefixes] + [np.iinfo(np.int64).max]),
            np.array([i for i, _ in found], np.int32), np.array([score for _, score in found]),
            np.array([r["id"] for r in sorted((r for r in rows if r["byte"] is not None), key=lambda r: r["byte"])], np.int32),
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word. A character without a piece is spelled in UTF-8 byte pieces.

        ``best``, ``size`` and ``node`` describe the best path to each position and its last edge.
        Of equal paths, the one with the longest last edge counts: it comes first.
        """
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() or ""
        letters = np.frombuffer(f"{joined}\n".encode("utf-32-le"), np.uint32).astype(np.int64)
        letters[ends] = END
        best, size, node = np.full(len(letters), -np.inf), np.zeros(len(letters), np.int32), np.zeros(len(letters), np.int32)
        starts = ends - sizes
        best[starts] = 0
        first = np.searchsorted(self.edges, letters)
        first = np.where(self.edges[first] == letters, first + 1, len(self.ids) - 1)
        alone = np.where(self.ids[first] < 0, -SPELLED_COST, self.scores[first])
        longest_first = np.argsort(-sizes, kind="stable")
        for at in range(int(sizes.max(initial=0))):
            start = starts[longest_first[: np.count_nonzero(sizes > at)]] + at
            score, prefix, end, length = best[start], first[start], start + 1, 1
            total = score + alone[start]
            while len(end):
                better = np.flatnonzero(total > best[end])
                reached = end[better]
                best[reached], size[reached], node[reached] = total[better], length, prefix[better]
                wanted = prefix << CHARACTER_BITS | letters[end]
                place = np.searchsorted(self.edges, wanted)
                held = np.flatnonzero(self.edges[place] == wanted)
                score, prefix, end, length = score[held], place[held] + 1, end[held] + 1, length + 1
                total = score + self.scores[prefix]
        return self.along(letters, starts, ends, size, node)

    def along(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: np.ndarray, node: np.ndarray) -> pa.Array:
        """The ids on the paths that lead from the ends of words back to their starts."""
        taken = np.zeros(len(letters), bool)
        start, at = starts, ends
        while len(at):
            taken[at] = True
            at = at - size[at]
            inside = at > start
            start, at = start[inside], at[inside]
        passed = np.flatnonzero(taken)
        ids = self.ids[node[passed]]
        spelled = letters[passed[ids < 0] - 1]
        times = np.ones(len(ids), np.int64)
        times[ids < 0] += (spelled > 0x7F).astype(int) + (spelled > 0x7FF) + (spelled > 0xFFFF)
        ids = np.repeat(ids, times)
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelled.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        borders = np.append(0, np.cumsum(times))[np.append(0, np.searchsorted(passed, ends, "right"))]
        return pa.ListArray.from_arrays(borders.astype(np.int32), ids)


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, about ``RUN_WORDS`` words at a time; a longer text forms a run of its own."""
    run = np.cumsum(pc.list_value_length(batch.column("words")).fill_null(0).to_numpy(zero_copy_only=False)) // RUN_WORDS
    bounds = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
    yield from (batch.slice(a, b - a) for a, b in zip(bounds[:-1], bounds[1:]))


def encode(documents: DataFrame, pieces: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the piece ``ids`` of every document's whole text, in order.

    A null text has null ids and an empty one the ids of the space in front. Ids need not be
    distinct. Other columns are ignored.
    """
    lattice = Lattice.of(pieces)

    def encoded(batches):
        known, spelled = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        for run in (run for batch in batches for run in runs(batch)):
            texts = run.column("words")
            words = texts.flatten()
            different = words.unique()
            new = different.filter(pc.invert(pc.is_in(different, value_set=known)))
            known, spelled = pa.concat_arrays([known, new]), pa.concat_arrays([spelled, lattice.encode(new)])
            ids = spelled.take(pc.index_in(words, value_set=known))
            borders = np.append(0, np.cumsum(pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False)))
            borders = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))[borders]
            columns = [run.column(name) for name in ("doc_id", *keep)]
            columns.append(pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), ids.flatten(), mask=texts.is_null()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *keep, "ids"])
            known, spelled = known[:COMMON_WORDS], spelled[:COMMON_WORDS]

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select("doc_id", *keep).schema)
    return documents.select("doc_id", *keep, words_of(F.col("text")).alias("words")).mapInArrow(encoded, f"{kept}, ids array<int>")


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` with the ``text`` its ``ids`` stand for: the exact original, except that a
    space mark in it becomes a space."""
    bounded = pieces.select("id", F.when(F.col("byte").isNull(), F.hex(F.encode("piece", "utf-8"))).otherwise(F.lpad(F.hex("byte"), 2, "0")).alias("code"))
    codes = [r["code"] for r in bounded.orderBy("id").collect()]
    first = bounded.agg(F.min("id")).first()[0]
    table = F.split(F.lit(" ".join(codes)), " ")
    spelled = let(table, lambda t: F.array_join(F.transform("ids", lambda i: F.get(t, i - first)), ""))
    marked = F.decode(F.unhex(spelled), "utf-8")
    return encoded.withColumn("text", F.substring(F.translate(marked, SPACE, " "), F.lit(2), F.length(marked)))
