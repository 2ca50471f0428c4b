"""The corpus pipeline: what each stage keeps and returns."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        found = corpus_pipeline.staged(stage(spark, docs, folder), name)
        sizes.append(found.count())
        if name == "quality":
            kept = labels.join(found, "doc_id").groupBy("quality").count()
            share = {r.quality: r["count"] for r in kept.collect()}
            total = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
            assert share[1] >= 0.97 * total[1] and share.get(0, 0) <= 0.1 * total[0]
        if name != "tokens":
            assert found.dtypes == docs.dtypes
        docs = found
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] <= sizes[4] == sizes[5]
    row = docs.where("n_tokens > 5").first()
    assert len(np.frombuffer(bytes(row.ids), "<u4")) == row.n_tokens


def test_odd_documents(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.where(F.col("ids").isNull()).count() == 0 and found.count() > 0


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, odd_dir), "none")
        assert docs.count() == 0
