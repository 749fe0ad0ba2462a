"""Words and shingles of many texts at once, as numpy arrays.

A text is cut into words at ASCII white space after lower-casing A-Z. Words and word
shingles are represented by 64-bit hashes. Work is done on runs of about ``RUN_BYTES``
so that temporaries stay small whatever the batch or the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

RUN_BYTES = 1 << 20
RUN_TEXTS = 512

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word (a 64-bit finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 of the texts (null: empty), in order, in lists of bounded total size.

    A text longer than the bound forms a list of its own.
    """
    group, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if group and (size + len(data) > RUN_BYTES or len(group) >= RUN_TEXTS):
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def _places(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin.

    The second array has one entry more than there are texts, so text ``i`` has the
    words ``hashes[begins[i]:begins[i + 1]]``.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # a block ends with a word, so no word is cut
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + RUN_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        up, down = _places(max(RUN_BYTES, int(high - low)))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[e] - sums[s]) * down[s])
        first = last
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words.

    A text of fewer words has its whole sequence as the only shingle; a text without
    words has none.
    """
    for group in runs(texts):
        hashes, begins = words(group)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        total = np.zeros(len(hashes), np.uint64)
        for k in range(width):
            total += padded[k : k + len(hashes)] * _PLACES[k]
        total = mix(total)
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            if b - a >= width:
                yield np.unique(total[a : b - width + 1])
            elif b > a:
                yield mix((hashes[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
