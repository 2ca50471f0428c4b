"""Compression of vectors to short codes, in whole numbers throughout.

A vector is cut into parts, and each part is replaced by the index of the
nearest entry in that part's codebook. The nearest entry is found after an
integer Walsh-Hadamard transform of the parts and entries, filled up with zeros
to a power of two: it multiplies every squared distance by the same number, and
puts most of it into the first terms of sequency order. Terms are added up one
by one, and entries leave as soon as they exceed the distance of a likely entry.
No floating point is involved, so results are the same on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import packed, staged
from carelake.llm.vectors import is_finite, matrix

_ROWS_AT_ONCE = 4096
#: Labels of which the totals are broadcast; beyond them, totals are joined by label and share.
_BROADCAST_LABELS = 100_000
_SHARES = 64


def hadamard(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows by number of sign changes."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest of ``entries``, the lowest of equal ones, and its squared distance."""
    width = parts.shape[1]
    size = 1 << max(width - 1, 0).bit_length()
    transform = hadamard(size)[:, :width].T  # the columns of the added zeros don't matter
    terms, wanted = parts @ transform, entries @ transform
    total = (terms[:, :1] - wanted[:, 0]) ** 2
    likely = wanted[total.argmin(axis=1)]
    bound = ((terms - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(total <= bound[:, None])
    total = total[row, entry]
    for i in range(1, size):
        total = total + (terms[row, i] - wanted[entry, i]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    # The likely entry of every row is among those left, which are in order of row and entry.
    least = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(parts)))) if len(parts) else total
    best = total == least[row]
    row, first = np.unique(row[best], return_index=True)
    return entry[best][first], least // size


def _largest(width: int, parts: int) -> int:
    """The greatest component for which all sums of squares fit into 64 bits."""
    size = 1 << max(-(-width // parts) - 1, 0).bit_length()
    return 1 << (61 - (parts * size * size).bit_length()) // 2


class Codebooks:
    """The entries of every part position, as whole-number arrays."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # position, entry, component

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of every vector (row, position) and its squared distances by position."""
        positions, _, width = self.entries.shape
        found = [nearest_entries(vectors[:, p * width : (p + 1) * width], self.entries[p]) for p in range(positions)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            rows = batch.slice(start, _ROWS_AT_ONCE)
            found = matrix(pa.chunked_array([rows["steps"]])).astype(np.int64)
            yield rows, np.pad(found, ((0, 0), (0, width - found.shape[1])))


def _refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    positions, entries, width = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros_like(books.entries), np.zeros((positions, entries), dtype=np.int64)
        for _, vectors in _matrices(batches, positions * width):
            codes, _ = books.encode(vectors)
            for p in range(positions):
                np.add.at(sums[p], codes[:, p], vectors[:, p * width : (p + 1) * width])
                uses[p] += np.bincount(codes[:, p], minlength=entries)
        p, e = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(uses[p, e]), pa.array(sums[p, e].tolist(), pa.list_(pa.int64()))], ["p", "e", "n", "sums"])

    partial = rows.select("steps").mapInArrow(summed, "p long, e long, n long, sums array<long>")
    # The sums of all vectors may exceed 64 bits.
    total = partial.select("p", "e", "n", F.posexplode("sums").alias("i", "x")).groupBy("p", "e", "i").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    refined = books.entries.copy()
    for row in total.collect():  # as many rows as the codebooks have numbers
        refined[row.p, row.e, row.i] = int(row.x) // row.n
    return Codebooks(refined)


def vector_codes(
    df: DataFrame, order: Column, vector: Column, label: Column, step: float = 1 / 256, parts: int = 16, entries: int = 64, rounds: int = 2
) -> DataFrame:
    """The rows of ``df`` with the codes of their vectors, as (row, code, error, label_error, codebooks_sha256).

    Components count in whole steps, rounded down. Every codebook starts with
    the parts of the first ``entries`` vectors by ``order``, and is refined in
    ``rounds`` passes over all rows. ``code`` has two hexadecimal digits a part,
    ``error`` is the squared distance in steps, and ``label_error`` its sum over
    equal labels, where NULLs are equal.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out. Repeated rows each get their code. Vectors whose length isn't that of
    the longest, or no multiple of ``parts``, are filled up with zeros.
    Components so large that sums of squares could exceed 64 bits count as the
    largest that can't, some hundred thousand for vectors of usual length.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hexadecimal digits name 256 entries at most")
    usable = packed(df, order=order, label=label, vector=vector.cast("array<double>")).where(is_finite(F.col("vector")))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    largest = float(_largest(width, parts))
    steps = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x / F.lit(step), F.lit(largest)), F.lit(-largest))))
    rows = staged(usable.select("row", "order", "label", steps.alias("steps")), "vector-steps")
    first = rows.select("order", "steps").orderBy(F.col("order").asc_nulls_last(), "steps").limit(entries).collect()
    start = np.zeros((len(first), width), dtype=np.int64)
    for i, row in enumerate(first):
        start[i, : len(row.steps)] = row.steps
    books = Codebooks(np.ascontiguousarray(start.reshape(len(first), parts, width // parts).swapaxes(0, 1)))
    for _ in range(rounds if first else 0):
        books = _refined(rows, books)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _matrices(batches, width):
            codes, errors = books.encode(vectors)
            texts = pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["label"], texts, pa.array(errors.sum(axis=1))], ["row", "label", "code", "error"])

    schema = rows.select("row", "label").schema.add("code", "string").add("error", "long")
    codes = staged(rows.select("row", "label", "steps").mapInArrow(encoded, schema), "vector-codes")
    return _with_label_error(codes).withColumn("codebooks_sha256", F.lit(books.sha256()))


def _with_label_error(codes: DataFrame) -> DataFrame:
    totals = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= _BROADCAST_LABELS:
        totals = F.broadcast(totals.withColumn("share", F.lit(0)))
        codes = codes.withColumn("share", F.lit(0))
    else:  # a label with many rows is dealt to several tasks
        totals = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
        codes = codes.withColumn("share", F.pmod(F.xxhash64("code"), F.lit(_SHARES)).cast("int"))
    same = codes["label"].eqNullSafe(totals["label"]) & (codes["share"] == totals["share"])
    return codes.join(totals, same).select("row", "code", "error", "label_error")
