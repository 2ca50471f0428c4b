"""Hashes of words and shingles for whole batches of texts, in numpy.

A word is a run of bytes other than ASCII white space, with A to Z in lower
case. Its 64-bit hash is a polynomial in its bytes, taken from running sums
over the whole batch, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_VALUE[65:91] = _VALUE[97:123]


def slices(texts: list[str | None], most: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about ``most`` bytes. None reads as empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1]) + 1
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts in order, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.diff(space.view(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _WINDOW, "right")))
        low, high = starts[first], ends[last - 1]
        n = int(high - low)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data[low:high]] * _power_table(_BASE, n), out=sums[1:])
        total = sums[ends[first:last] - low] - sums[starts[first:last] - low]
        hashes[first:last] = total * _power_table(pow(_BASE, -1, 1 << 64), n)[starts[first:last] - low]
        first = last
    return _mixed(hashes), counts


_TABLES: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base``; tables up to the window's size are kept."""
    if n > _WINDOW:
        return _powers(base, n)
    if base not in _TABLES:
        _TABLES[base] = _powers(base, _WINDOW)
    return _TABLES[base][:n]


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words, text by text, and each text's number of them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    found = np.maximum(counts - size + 1, np.minimum(counts, 1))
    starts = np.repeat(ends - counts, found) + _within(found)
    last = np.repeat(ends, found)
    out = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        at = starts + i
        inside = at < last
        out = out * np.uint64(_BASE) + np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else out
    return _mixed(out), found


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
