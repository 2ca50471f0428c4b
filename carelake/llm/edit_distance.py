"""Whether texts are within some edits of each other, for many pairs at once.

For each number of edits and each diagonal of the edit table, the furthest row that
can be reached is kept. Equal stretches are skipped in blocks, so texts that differ
in few places take little more than one comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that are compared at once.
BLOCK = 16
#: Characters of the pairs that are compared at once.
CHARACTERS = 1 << 21


def _characters(texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' characters in blocks from each place, with the texts' offsets and lengths. ``end`` stands behind each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.frombuffer("\0".join([*texts, "\0" * BLOCK]).encode("utf-32-le"), "<u4").copy()
    joined[offsets[1:] - 1] = end
    return np.lib.stride_tricks.sliding_window_view(joined, BLOCK), offsets[:-1], lengths


def _skip_equal(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """How many characters are equal from each pair of places on."""
    equal = np.zeros(len(at_a), np.int64)
    going = np.flatnonzero(a[at_a, 0] == b[at_b, 0])
    while len(going):
        differs = a[at_a[going] + equal[going]] != b[at_b[going] + equal[going]]
        whole = ~differs.any(axis=1)
        equal[going] += np.where(whole, BLOCK, differs.argmax(axis=1))
        going = going[whole]
    return equal


def near_pairs(left: list[str], right: list[str], edits: np.ndarray) -> np.ndarray:
    """For each pair of texts, whether at most so many characters must be inserted, deleted or replaced."""
    near = np.zeros(len(left), bool)
    if not len(left):
        return near
    # No character has these numbers, so no stretch goes beyond a text's end.
    (a, start_a, n_a), (b, start_b, n_b) = _characters(left, 1 << 30), _characters(right, 1 << 31)
    shift, most = n_b - n_a, int(edits.max())
    pairs = np.flatnonzero(np.abs(shift) <= edits)
    # Column d + most + 1 is the diagonal on which right is d characters ahead.
    rows = np.full((len(pairs), 2 * most + 3), -(1 << 40), np.int64)
    for used in range(most + 1):
        diagonals = np.arange(-used, used + 1)
        columns = diagonals + most + 1
        if used:
            reached = np.maximum(np.maximum(rows[:, columns] + 1, rows[:, columns - 1]), rows[:, columns + 1] + 1)
        else:
            reached = np.zeros((len(pairs), 1), np.int64)
        reached = np.minimum(reached, np.minimum(n_a[pairs, None], n_b[pairs, None] - diagonals))
        # Diagonals from which the last one can't be reached with the edits that are left need no look.
        open_ = (reached >= 0) & (reached + diagonals >= 0) & (np.abs(shift[pairs, None] - diagonals) <= edits[pairs, None] - used)
        pair, column = np.nonzero(open_)
        row, which = reached[pair, column], pairs[pair]
        row = row + _skip_equal(a, b, start_a[which] + row, start_b[which] + row + diagonals[column])
        rows[:, columns] = -(1 << 40)
        rows[pair, columns[column]] = row
        done = rows[np.arange(len(pairs)), np.clip(shift[pairs] + most + 1, 0, 2 * most + 2)] == n_a[pairs]
        near[pairs[done]] = True
        left_over = ~done & (edits[pairs] > used)
        pairs, rows = pairs[left_over], rows[left_over]
        if not len(pairs):
            break
    return near


def within_edits(a: Column, b: Column, edits: int | Column) -> Column:
    """Whether two texts are at most ``edits`` single-character edits apart."""

    @F.arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array, most: pa.Array) -> pa.Array:
        left, right, most = left.to_pylist(), right.to_pylist(), most.to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.cumsum([len(x) + len(y) for x, y in zip(left, right)])
        parts = np.split(np.arange(len(left)), np.flatnonzero(np.diff(sizes // CHARACTERS)) + 1) if len(left) else []
        found = [near_pairs([left[i] for i in part], [right[i] for i in part], most[part]) for part in parts]
        return pa.array(np.concatenate(found) if found else np.zeros(0, bool))

    return near(a, b, edits if isinstance(edits, Column) else F.lit(edits))
