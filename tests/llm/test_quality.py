"""The rule classifier: held-out accuracy and odd input."""

import os

from pyspark.sql import functions as F

from carelake.llm import quality, queries


def test_held_out_documents_are_told_apart(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert all(len(found) >= 10 and sum(found) >= 0.9 * len(found) for found in right.values())
    assert all(0 <= r.score <= 1 for r in rows)


def test_statistics(spark):
    texts = [None, "", "  ", "AB ab ab\n12 | x!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(quality.statistics(F.col("text")).alias("s")).collect()
    assert all(all(v == 0 for v in r.s.asDict().values() if v is not None) for r in rows[:3])
    found = rows[3].s
    assert (found.n_words, found.longest_word, found.words_per_line) == (6, 2, 3)
    assert found.repeated_words == 1 / 6 and found.words_without_letters == 2 / 6


def test_without_labels_nothing_is_rejected(spark):
    stats = spark.createDataFrame([("a b",), (None,)], "text string").select(quality.statistics(F.col("text")).alias("stats"))
    scores = [
        [r.score for r in stats.select(quality.fit(stats.withColumn("label", F.lit(label))).score(F.col("stats")).alias("score")).collect()]
        for label in (None, 1, 0)
    ]
    assert scores == [[1.0, 1.0], [1.0, 1.0], [0.0, 0.0]]


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = queries.document_quality(spark, odd_dir)
    assert found.count() == docs.count() and found.where("score is null or held_out is null").count() == 0
