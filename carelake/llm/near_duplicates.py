"""Jaccard join of texts on word shingles, with Bayesian candidate pruning.

1. Equal texts are one text with a number of copies.
2. Texts that share a band of MinHash values are candidates; candidates are
   connected into components.
3. Within a component the MinHash values of each pair are compared a few at a
   time. A pair is dropped once the posterior probability that it reaches the
   similarity falls below a tolerance.
4. What remains is verified exactly on the shingles.

Pairs live only inside a task. It returns one row per text: the number of
links and the class, so a group of n near copies never yields n² rows. Large
components are split into blocks, and every pair of blocks is a task of its
own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.shared import packed, staged, unpacked
from carelake.llm.words import shingles, slices

BANDS, ROWS = 24, 5
#: Values compared before each look at the posterior.
STEP = 12
TOLERANCE = 1e-4
#: Texts in one block of a large component.
BLOCK = 256

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values (texts x values) of texts that all have shingles."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), len(_FACTORS)), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature (texts x bands)."""
    grouped = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2]).copy()
    for i in range(ROWS):
        out = (out ^ grouped[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def least_matches(n: int, similarity: float, tolerance: float) -> int:
    """The fewest equal values out of n with which a pair stays a candidate.

    With a uniform prior the posterior of the similarity is a Beta
    distribution, whose upper tail is a lower tail of the binomial one.
    """
    below = 0.0
    for m in range(n + 1):
        below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if below >= tolerance:
            return m
    return n + 1


def links(sets: list[np.ndarray], possible: np.ndarray, similarity: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """Which of the possible pairs of shingle sets reach the similarity, as a matrix."""
    counts = np.array([len(s) for s in sets])
    values = signatures(np.concatenate(sets), counts)
    a, b = np.nonzero(np.triu(possible, 1))
    equal = np.zeros(len(a), dtype=np.int64)
    for start in range(0, values.shape[1], STEP):
        part = values[:, start : start + STEP]
        equal += (part[a] == part[b]).sum(axis=1)
        stay = equal >= least_matches(start + part.shape[1], similarity, tolerance)
        a, b, equal = a[stay], b[stay], equal[stay]
    found = np.zeros(possible.shape, dtype=bool)
    if len(a):
        common = _common(sets)[a, b]
        reached = common >= similarity * (counts[a] + counts[b] - common) - 1e-9
        found[a[reached], b[reached]] = found[b[reached], a[reached]] = True
    return found


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The number of shingles that each pair of sets shares."""
    _, which, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = uses[which] > 1
    owner, which = owner[keep], shared[which[keep]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int((uses > 1).sum()), columns):
        low, high = np.searchsorted(which, [start, start + columns])
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[owner[low:high], which[low:high] - start] = 1
        out += has @ has.T
    return out


def _roots(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The least key that each text is connected to."""
    roots = keys.copy()
    while True:
        least = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (least == roots).all():
            return roots
        roots = least


def classes(docs: DataFrame, doc_id: Column, text: Column, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Every document's class of near copies, as (doc_id, text_key, class_key, class_id, n_links).

    Two documents are linked when their texts are equal or their sets of
    ``words``-word shingles have at least this Jaccard similarity. Linked
    documents share a class, whose id is its least ``doc_id``; ``n_links`` is
    the number of other documents linked to this one. ``text_key`` is a hash
    of the text, and ``class_key`` tells classes apart where ids are NULL or
    repeat.

    Words are compared without regard to ASCII case and white space. A text
    with fewer words counts as one shingle. NULL and empty texts are equal
    to each other and to nothing else. Every row has its own result, also
    when ids repeat.
    """
    text = F.coalesce(text, F.lit(""))
    named = docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch["text"].to_pylist(), 1 << 19):
                hashes, counts = shingles(part, words)
                found = np.full((len(part), BANDS), 0, dtype=np.int64)
                if counts.any():
                    found[counts > 0] = bands(signatures(hashes, counts[counts > 0]))
                ends = np.arange(len(part) + 1) * BANDS
                ends[1:] = np.cumsum(np.where(counts > 0, BANDS, 0))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[counts > 0].ravel()))
                rows = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_key"], lists], names=["doc_id", "text_key", "bands"])
                start += len(part)

    id_type = named.schema["doc_id"].dataType.simpleString()
    members = staged(named.mapInArrow(banded, f"doc_id {id_type}, text_key long, bands array<long>"), "signatures")
    texts = staged(
        members.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "texts"
    )
    in_bands = texts.select("text_key", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(F.min("text_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = staged(components(in_bands.join(buckets, "band").select(F.col("text_key").alias("a"), "b")), "candidates")
    found = staged(_verified(named, texts, candidates, similarity, words), "links")
    # Texts of a split component are known only to be connected block by block.
    split = components(found.where("split").select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    whole = found.where("not split").select(F.col("text_key").alias("node"), "root")
    counted = found.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    classed = (
        texts.select("text_key", "copies", "doc_id")
        .join(whole.union(split).withColumnRenamed("node", "text_key"), "text_key", "left")
        .join(counted, "text_key", "left")
        .select("text_key", "doc_id", F.coalesce("root", "text_key").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    ids = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classed = classed.join(ids, "root").select("text_key", F.col("root").alias("class_key"), "class_id", "n_links")
    return members.select("doc_id", "text_key").join(classed, "text_key").select("doc_id", *classed.columns)


def _verified(named: DataFrame, texts: DataFrame, candidates: DataFrame, similarity: float, words: int) -> DataFrame:
    """For each candidate text and task: its links there, and the least text connected to it."""
    sizes = candidates.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        candidates.join(sizes, "root")
        .join(texts.select(F.col("text_key").alias("node"), "copies", F.col("doc_id").alias("first")), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    # One document stands for all copies of a text; copies with one id are merged.
    chosen = named.join(placed, (F.col("text_key") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first"))).dropDuplicates(["text_key"])
    tasks = max(1, candidates.count() // BLOCK)
    paired = (
        chosen.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("root", F.lit(tasks))).otherwise(F.xxhash64("root", "low", "high")))
    )

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        keys, copies, block = (table[c].to_numpy() for c in ("text_key", "copies", "block"))
        hashes, counts = shingles([t.encode() for t in table["text"].to_pylist()], words)
        sets = [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])]
        group = np.column_stack([table[c].to_numpy() for c in ("root", "low", "high")])
        starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1)])
        roots, linked = keys.copy(), np.zeros(len(keys), dtype=np.int64)
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            own = slice(start, stop)
            across = block[own][:, None] != block[own]
            possible = across if group[start, 1] != group[start, 2] else ~across
            found = links(sets[own], possible, similarity)
            linked[own] = found @ copies[own]
            roots[own] = _roots(found, keys[own])
        split = table["blocks"].to_numpy() > 1
        return pa.table({"text_key": keys, "root": roots, "n_links": linked, "split": split})

    columns = ["task", "root", "low", "high", "block", "blocks", "text_key", "copies", "text"]
    return paired.select(columns).groupBy("task").applyInArrow(verify, "text_key long, root long, n_links long, split boolean")


def one_of_each(docs: DataFrame, doc_id: Column, text: Column, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """The documents without near copies: of each class the one with the least id stays.

    NULL ids come last. Of different texts under the least id, one stays; of
    rows with equal id and text, any.
    """
    found = classes(docs, doc_id, text, similarity, words).withColumn("id_key", F.xxhash64("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "id_key")
    first = found.groupBy("class_key").agg(F.min(order).alias("first")).select("first.id_key", "first.text_key")
    keyed = packed(docs, id_key=F.xxhash64(doc_id), text_key=F.xxhash64(F.coalesce(text, F.lit(""))))
    unique = keyed.groupBy("id_key", "text_key").agg(F.first("row").alias("row"))
    return unpacked(unique.join(first, ["id_key", "text_key"], "left_semi"), docs.columns)
