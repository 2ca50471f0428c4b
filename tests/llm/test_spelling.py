"""Spelling variants against a comparison of all pairs. The words are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from carelake.llm import spelling


def single_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(
        a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b))
    )


def by_all_pairs(counts, min_length, min_count, ratio):
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: sorted((v for v in counts if single_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words():
    rng = random.Random(7)
    out = {}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(3, 9)))
        for step in range(5):
            out[word] = rng.choice([1, 2, 3]) * 10 ** rng.choice([0, 1, 2, 3])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ab", word[at] + "😀"]) + word[at + 1:]
    return {w: n for w, n in out.items() if w} | {"x" * 3000: 40, "x" * 2999: 4, "x" * 2998 + "y": 4, "aaaaaa": 50, "aaaaa": 5, "a\0aaa": 2, "aaaa\0": 2}


@pytest.mark.parametrize("group_rows, tile_rows", [(8000, 128), (10, 3)])
def test_equals_all_pairs(spark, monkeypatch, group_rows, tile_rows):
    monkeypatch.setattr(spelling, "_GROUP_ROWS", group_rows)
    monkeypatch.setattr(spelling, "_TILE_ROWS", tile_rows)
    counts = made_up_words()
    rows = [(w, n) for w, n in counts.items()] + [(None, 100)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"), 4, 2, 10).collect()
    expected = by_all_pairs(counts, 4, 2, 10)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.root != r.form and r.form for r in found)  # chains of forms are followed


def test_counts_words(spark):
    texts = ["Élan élan ÉLAN x1y", None, "", "plain Plain PLAIN", "plain"]
    found = spelling.word_counts(spark.createDataFrame([(t, 0) for t in texts], "text string, n int"), F.col("text"))
    # Only A to Z have lower case here.
    assert {r.word: r.n for r in found.collect()} == {"Élan": 2, "élan": 1, "x": 1, "y": 1, "plain": 4}


def test_repeated_words_are_added_up_and_empty_tables_stay_empty(spark):
    rows = spark.createDataFrame([("spelling", 1), ("spelling", 1), ("speling", 1)], "word string, n long")
    assert [tuple(r) for r in spelling.spelling_variants(rows).collect()] == [("spelling", None, "spelling", 2, 0, None)]
    assert spelling.spelling_variants(rows.where("false")).count() == 0
