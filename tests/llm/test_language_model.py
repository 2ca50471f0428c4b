"""The language model against exact counts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import language_model as lm
from carelake.llm import queries


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


TEXTS = [None, "", "The cat sat", "the dog SAT on the mat", "É é x", "the the the the\n\nthe", "the cat sat", "the cat ran"] * 3


def test_levels():
    counts = np.array([1, 2, 3, 4, 5, 100, 10**9])
    read = lm.MIDDLES[np.searchsorted(lm.STEPS, counts, "right")]
    assert read[:5].tolist() == [1, 2, 3, 4, 5] and (abs(read / counts - 1) < 0.11).all()


@pytest.mark.parametrize("size", [200_000, 20_000])
def test_filter_holds_the_most_frequent(size):
    draw = np.random.default_rng(0)
    keys, counts = draw.integers(0, 1 << 63, 50_000, dtype=np.uint64), draw.geometric(0.4, 50_000)
    bits = np.frombuffer(lm.filled(keys, counts, size), np.uint8)[None]
    read = lm.read_counts(bits, keys)
    held = lm.MIDDLES[np.searchsorted(lm.STEPS, counts, "right")]
    forgotten = counts[read < held]
    least = forgotten.max(initial=0) + 1
    assert (least == 1) == (size == 200_000)  # only a filter that is too small forgets, and then the rarest
    frequent = counts >= least
    assert (read[frequent] >= held[frequent]).all() and (read == held)[frequent].mean() > 0.93
    assert (lm.read_counts(bits, draw.integers(0, 1 << 63, 10_000, dtype=np.uint64)) > 0).mean() < 0.06


@pytest.mark.parametrize("common, filter_bytes", [(2, 1 << 16), (1000, 1 << 16), (2, 64), (1000, 64), (2, 1)])
def test_scores_follow_exact_counts(spark, common, filter_bytes):
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    model = lm.LanguageModel(docs.where("doc_id % 4 <> 2"), F.col("text"), filter_bytes=filter_bytes, common_words=common)
    train = [words(t) for i, t in enumerate(TEXTS) if i % 4 != 2]
    single = Counter(w for t in train for w in t)
    both = Counter(p for t in train for p in zip([None, *t], t))
    total, unit = single.total(), single.total() + 0.5 * (len(single) + 1)
    assert (model.n_tokens, model.n_words) == (total, len(single))
    rows = model.score(docs, F.col("text"), ["doc_id", "score"]).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = words(TEXTS[row.row.doc_id])
        base = [math.log10((single[w] + 0.5) / unit) for w in found]
        smooth = [
            math.log10((both[v, w] + lm.SMOOTHING * 10**b) / (single[v] + lm.SMOOTHING))
            for v, w, b in zip([None, *found], found, base)
        ]
        assert (row.n_tokens, row.n_known) == (len(found), sum(w in single for w in found))
        assert row.base_score == pytest.approx(sum(base)) and row.score == pytest.approx(sum(smooth), abs=0.05 * len(found))


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.LanguageModel(docs.where("false"), F.col("text")).score(docs, F.col("text"), ["doc_id"]).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.base_score == 0.0


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = queries.document_log_probabilities(spark, odd_dir)
    assert found.count() == docs.count() and found.where("score is null or base_score is null or held_out is null").count() == 0
