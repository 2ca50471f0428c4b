"""Vector codes against plain whole-number arithmetic. The vectors are made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import vector_codes as vc
from carelake.llm.queries import embedding_codes


def by_hand(rows, parts, entries, rounds, width):
    """(id, code, error, label_error, digest) of rows (id, vector, label), one comparison at a time."""
    kept = [(i, [math.floor(256 * x) for x in v] + [0] * (width - len(v)), label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    size = width // parts
    books = [[v[p * size:(p + 1) * size] for _, v, _ in kept[:entries]] for p in range(parts)]

    def assign(vector, p):
        part = vector[p * size:(p + 1) * size]
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[assign(v, p)[1]].append(v[p * size:(p + 1) * size])
            new.append([[sum(c) // len(members[k]) for c in zip(*members[k])] if members[k] else e for k, e in enumerate(books[p])])
        books = new
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, [assign(v, p) for p in range(parts)], label) for i, v, label in kept]
    totals = defaultdict(int)
    for _, found, label in coded:
        totals[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), totals[label], digest) for i, found, label in coded)


def test_embeddings(spark, odd_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    found = embedding_codes(spark, odd_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 16, 64, 2, 64)


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_odd_vectors(spark, monkeypatch, broadcast):
    monkeypatch.setattr(vc, "_BROADCAST_LABELS", broadcast)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.3, 0.31]) for _ in range(6)], rng.choice(["a", None])) for i in range(40)]
    rows += [(40, None, "a"), (41, [1.0, None] * 3, "a"), (42, [math.nan] * 6, "b"), (43, [math.inf] * 6, "b"), (44, [1.5], "b"), (45, [], None)]
    rows += [rows[0], rows[0]]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "id int, vector array<double>, label string, code string, error string")
    found = vc.vector_codes(df, F.col("id"), F.col("vector"), F.col("label"), parts=2, entries=5, rounds=2)
    found = found.select("row.id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 2, 5, 2, 6)
    assert vc.vector_codes(df.where("false"), F.col("id"), F.col("vector"), F.col("label")).count() == 0


def test_large_components_stay_exact():
    largest = vc._largest(64, 16)
    ends = np.array([[largest] * 4, [-largest] * 4, [largest, -largest] * 2])
    entry, distance = vc.nearest_entries(ends, ends[1:])
    assert entry.tolist() == [1, 0, 1] and distance.tolist() == [2 * 4 * largest**2, 0, 0]
    assert 16 * 4 * 4 * largest**2 < 1 << 63


def test_sequency_order():
    assert [int((np.diff(row) != 0).sum()) for row in vc.hadamard(8)] == list(range(8))
