"""Groups of words that are spelling variants of a more frequent word.

Two words are near if one inserted, deleted or replaced code point turns one
into the other. Then the lengths of their common prefix and common suffix add
up to at least the longer length minus one, so they share the first or the last
half of the shorter word. Words are dealt to groups by these halves, and each
group is compared in tiles: two blocks of words as padded matrices of code
points, whose pairs are compared at once. Only each word's best near word and
its number of near words leave a tile, never the pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import staged

#: Letters of Latin-1 texts.
LETTERS = "[A-Za-zÀ-ÿ]+"
_COUNTED_BYTES = 16 << 20
_TASK_ROWS = 50_000
#: Rows of a group from which it is compared in parts.
_GROUP_ROWS = 8_000
_TILE_ROWS = 128
_TILE_CELLS = 1 << 22


def word_counts(df: DataFrame, text: Column, pattern: str = LETTERS) -> DataFrame:
    """The distinct words of a text column as (word string, n long).

    A word is a longest match of ``pattern``, with A to Z in lower case. NULL
    and empty texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, words = Counter(), 0, re.compile(pattern)
        for batch in batches:
            for scalar in batch["text"]:
                text = (scalar.as_py() or "").encode().lower().decode()  # bytes have lower case for A to Z only
                found.update(words.findall(text))
                held += len(text)
                if held > _COUNTED_BYTES:
                    yield packed(found)
                    found, held = Counter(), 0
        yield packed(found)

    def packed(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return df.select(text.alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the word that it is a variant of.

    ``words`` has the columns (word, n), as from ``word_counts``; repeated words
    are added up. Words with fewer than ``min_length`` code points or
    ``min_count`` uses are left out, and so is a NULL word. Returns (word, form,
    root, n, n_near, form_n): ``form`` is the near word of largest n, the first
    in code-point order of equal ones, if its n is at least ``ratio`` times the
    word's. ``root`` is the end of the chain of forms, the word itself if it has
    none. ``n_near`` counts the near words, frequent or not.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("words need at least two code points, and forms twice the uses")
    words = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = staged(words.where(F.col("n") >= min_count), "words")
    near = _near(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))
    enough = -F.col("best.order") >= F.col("n") * ratio
    found = staged(
        words.join(near, "word", "left").select(
            "word",
            F.when(enough, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    # A form has ``ratio`` times the uses of its variant, which bounds the length of a chain. Every
    # turn doubles the steps taken. A word has few near words, so no join key is hot.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near(words: DataFrame) -> DataFrame:
    """For words with near words in some tile (word, n_near, order, near): their number, and the best with its n negated."""
    size = F.length("word")
    groups = []
    for least in (size, size - 1):  # length of the shorter word of a pair
        half = F.floor(least / 2).cast("int")
        groups += [
            F.struct(least.alias("least"), F.lit(False).alias("at_end"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(least.alias("least"), F.lit(True).alias("at_end"), F.substring("word", size - half + 1, half).alias("half")),
        ]
    keyed = words.select("word", "n", F.explode(F.array(*groups)).alias("key"))
    # Groups too large for one task are few, at most one for _GROUP_ROWS rows. Their rows are dealt to parts,
    # and every two parts meet in one place.
    large = keyed.groupBy("key").count().where(F.col("count") > _GROUP_ROWS)
    parts = large.select("key", F.ceil(F.col("count") / _GROUP_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = keyed.join(F.broadcast(parts), "key", "left").withColumn("part", F.coalesce(own, F.lit(0)))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    unit = F.struct("key", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    tasks = max(1, 4 * words.count() // _TASK_ROWS)
    rows = dealt.select(
        F.pmod(F.xxhash64(unit), F.lit(tasks)).alias("task"), "word", "n", "part", (F.col("part") != F.col("other")).alias("across"),
        F.col("key.least").alias("least"), F.col("key.at_end").alias("at_end"), F.xxhash64(unit).alias("unit"),
    )
    return rows.groupBy("task").applyInArrow(_compared, "word string, n_near long, order long, near string")


def code_points(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """The words as rows of code points plus one, filled up with zeros."""
    width = max(int(sizes.max(initial=0)), 1)
    cells = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width) + np.uint32(1)
    cells[np.arange(width) >= sizes[:, None]] = 0
    return cells.astype(np.uint16) if cells.max(initial=0) < 1 << 16 else cells


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    same = np.zeros((len(a), width + 1), dtype=bool)
    np.equal(a[:, :width], b[:, :width], out=same[:, :width])
    return same.argmin(axis=1)


def _blocks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows such that two blocks have a bounded number of cells to compare."""
    start, width = 0, 0
    for i, size in enumerate(sizes):
        width = max(width, size)
        if i > start and (i - start >= _TILE_ROWS or (i - start + 1) ** 2 * width > _TILE_CELLS):
            yield start, i
            start, width = i, size
    if sizes:
        yield start, len(sizes)


def _compared(table: pa.Table) -> pa.Table:
    """Compare the words of one task, block by block within their groups."""
    table = table.sort_by([("least", "ascending"), ("unit", "ascending")])
    words = table["word"].to_pylist()
    least, unit, part, n = (table[c].to_numpy() for c in ("least", "unit", "part", "n"))
    at_end, across = (table[c].to_numpy(zero_copy_only=False) for c in ("at_end", "across"))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ranked = np.lexsort((_text_order(words), -n))
    place = np.empty(len(words), dtype=np.int64)
    place[ranked] = np.arange(len(words))
    n_near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))
    blocks = [(s, e, code_points(words[s:e], sizes[s:e]), code_points([w[::-1] for w in words[s:e]], sizes[s:e])) for s, e in _blocks(sizes.tolist())]
    for at, (s, e, left, right) in enumerate(blocks):
        for s2, e2, left2, right2 in blocks[at:]:
            if unit[s2] != unit[e - 1] and s2 != s:
                break  # groups lie side by side: no later block has a group of this one
            i, j = np.nonzero(unit[s:e, None] == unit[None, s2:e2])
            a, b = i + s, j + s2
            keep = (a < b) & ((sizes[a] == least[a]) | (sizes[b] == least[b])) & (~across[a] | (part[a] != part[b]))
            i, j, a, b = i[keep], j[keep], a[keep], b[keep]
            before, after = _first_difference(left[i], left2[j]), _first_difference(right[i], right2[j])
            near = before + after >= np.maximum(sizes[a], sizes[b]) - 1
            # Words that share both halves meet in two groups and count in the first.
            half = least[a] // 2
            near &= np.where(at_end[a], (after >= half) & (before < half), before >= half)
            a, b = a[near], b[near]
            for one, other in ((a, b), (b, a)):
                np.add.at(n_near, one, 1)
                np.minimum.at(best, one, place[other])
    found = np.flatnonzero(n_near)
    nearest = ranked[best[found]]
    return pa.table({
        "word": pa.array([words[i] for i in found], pa.string()),
        "n_near": pa.array(n_near[found]),
        "order": pa.array(-n[nearest]),
        "near": pa.array([words[i] for i in nearest], pa.string()),
    })


def _text_order(words: list[str]) -> np.ndarray:
    """Each word's place in code-point order."""
    out = np.empty(len(words), dtype=np.int64)
    out[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    return out
