"""Mixtures against their target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import mixing, queries


def mix(df, **limits):
    return mixing.mix_sources(df, F.col("source"), F.col("doc_id"), F.col("tokens"), **limits)


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(3)
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), int(draw.integers(1, 60)), 5.0) for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, source string, tokens int, position double").cache()


def test_exponents_meet_their_limits():
    tokens = np.array([900.0, 90.0, 10.0])
    a = mixing.exponent_for_repeats(tokens, 4.0)
    assert mixing.repeats(tokens, a, None).max() == pytest.approx(4) and mixing.repeats(tokens, a, None).min() == 1
    w = mixing.weights(tokens, mixing.exponent_for_entropy(tokens, 0.8))
    assert -(w * np.log(w)).sum() == pytest.approx(0.8)
    assert mixing.exponent_for_entropy(tokens, 5.0) == 0 and mixing.exponent_for_entropy(tokens, 0.0) == 1
    with pytest.raises(ValueError):
        mixing.exponent_for_repeats(tokens, 1.0, budget=5000)


def test_every_document_is_drawn_and_weights_are_met(docs):
    drawn = mix(docs, max_repeats=2.5).select("row.*", "epoch", F.col("position").alias("place")).fillna("none", "source").toPandas()
    times = drawn.groupby("doc_id").size()
    assert len(times) == 6000 and times.max() == 3
    tokens = docs.fillna("none", "source").groupBy("source").agg(F.sum("tokens").alias("t")).toPandas().set_index("source")["t"]
    expected = mixing.weights(tokens.to_numpy(float), mixing.exponent_for_repeats(tokens.to_numpy(float), 2.5))
    for part in (drawn, drawn[drawn.place < 0.3], drawn[drawn.place > 0.6]):
        shares = part.groupby("source").tokens.sum() / part.tokens.sum()
        assert shares.reindex(tokens.index).to_numpy() == pytest.approx(expected, abs=0.02)
    assert (drawn.place.between(0, 1)).all() and (drawn.position == 5).all()


def test_budget_is_met(docs):
    total = docs.agg(F.sum("tokens")).first()[0]
    drawn = mix(docs, entropy=1.0, budget=total / 3).agg(F.sum("row.tokens")).first()[0]
    assert drawn == pytest.approx(total / 3, rel=0.02)


def test_odd_rows(spark, odd_dir):
    rows = [(None, None, None), (1, "a", 0), (1, "a", 0), (2, "b", 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    assert mix(df, max_repeats=1.0).count() == 4
    assert mix(df.where("false"), max_repeats=1.0).count() == 0
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert queries.document_mixture(spark, odd_dir).where("epoch = 0").count() == docs.count()
