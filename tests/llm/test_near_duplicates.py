"""The near-copy join against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import near_duplicates, queries
from carelake.llm.components import components
from carelake.llm.words import shingles, word_hashes


def shingle_set(text, size=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def brute(rows):
    """Links and classes by comparing every pair."""
    sets = [shingle_set(t) for _, t in rows]
    linked = [[
        i != j and ((rows[i][1] or "") == (rows[j][1] or "") or (len(sets[i]) > 0 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])))
        for j in range(len(rows))] for i in range(len(rows))]
    roots = [i for i, _ in rows]
    for _ in rows:
        roots = [min([roots[i], *(roots[j] for j in range(len(rows)) if linked[i][j])]) for i in range(len(rows))]
    return {(rows[i][0], roots[i], sum(linked[i])) for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeéß漢", k=4)) for _ in range(500)]
    texts = []
    for group in range(30):
        base = draw.choices(vocabulary, k=draw.choice([3, 6, 40, 90]))
        for _ in range(draw.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append((" " if draw.random() < 0.8 else "\n ").join(copy))
    base = draw.choices(vocabulary, k=200)
    for i in range(60):  # one large group
        texts.append(" ".join(w if draw.random() > 0.004 else "x" for w in base))
    texts += [None, "", " ", "One two", "one  TWO", "x" * 20000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [16, 256])
def test_equals_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "id long, text string, class_id int")
    found = near_duplicates.classes(docs, F.col("id"), F.col("text"))
    assert {(r.doc_id, r.class_id, r.n_links) for r in found.collect()} == brute(rows)
    kept = near_duplicates.one_of_each(docs, F.col("id"), F.col("text"))
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == sorted({root for _, root, _ in brute(rows)})


def test_odd_rows(spark, odd_dir):
    text = "a b c d e f g"
    rows = [(None, text), (None, "other words than those"), (1, text), (1, text), (1, "something else"), (2, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    kept = near_duplicates.one_of_each(docs, F.col("id"), F.col("text")).collect()
    assert Counter((r.id, r.text) for r in kept) == Counter({rows[1]: 1, rows[2]: 1, rows[4]: 1, rows[5]: 1})
    assert near_duplicates.one_of_each(docs.where("false"), F.col("id"), F.col("text")).count() == 0
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert queries.document_near_copies(spark, odd_dir).count() == documents.count()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(1000, 1050)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (300, 200), (200, 300)], "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(1000, 1050)]} | {200: 200, 300: 200}
    assert found == expected


def test_pruning_keeps_similar_sets():
    draw = np.random.default_rng(1)
    shared = draw.integers(0, 1 << 63, 5000, dtype=np.uint64)
    sets = [np.unique(np.r_[shared[: 900 - i], draw.integers(0, 1 << 63, 100, dtype=np.uint64)]) for i in range(40)]
    found = near_duplicates.links(sets, np.ones((40, 40), dtype=bool), 0.8)
    for i in range(40):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            assert found[i, j] == (common >= 0.8 * (len(sets[i]) + len(sets[j]) - common))


def test_word_hashes_follow_the_words(monkeypatch):
    from carelake.llm import words

    texts = ["The cat", "", "  ", "the CAT\x0bthe", "É é", "long" * 50]
    hashes, counts = word_hashes([t.encode() for t in texts])
    assert counts.tolist() == [2, 0, 0, 3, 2, 1]
    named = "".join(c.lower() if c.isascii() else c for c in " ".join(texts)).split()
    assert len(set(zip(named, hashes.tolist()))) == len(set(named)) == len(set(hashes.tolist()))
    monkeypatch.setattr(words, "_WINDOW", 8)
    monkeypatch.setattr(words, "_TABLES", {})
    assert (word_hashes([t.encode() for t in texts])[0] == hashes).all()
    assert shingles([t.encode() for t in texts], 2)[1].tolist() == [1, 0, 0, 2, 1, 1]
