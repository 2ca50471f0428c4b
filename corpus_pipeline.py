"""From landed documents to token files: the stages of the corpus pipeline.

Every stage takes (spark, docs, data_dir) and returns what goes on. All but
the last return the columns of ``documents``. ``run`` applies them in order
and writes each result to the cluster's shared folder, so a failure costs one
stage at most.

    python -c "import corpus_pipeline as p; from pyspark.sql import SparkSession as S; \\
        p.run(S.builder.getOrCreate(), '/path/to/landed').write.parquet('/path/to/tokens')"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality, queries
from carelake.llm.shared import packed, staged, unpacked


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject.

    It is fitted to the labelled documents among ``docs``; without any, all stay.
    """
    # The statistics are written with the rows: the model names each many times, and would compute it as often.
    rows = staged(packed(docs, doc_id=F.col("doc_id"), stats=quality.statistics(F.col("text"))), "statistics")
    model = queries.quality_model(spark, data_dir, rows)
    return unpacked(rows.where(model.score(F.col("stats")) >= queries.GOOD), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each line only where the corpus has it first."""
    return line_dedup.dedup_lines(docs, F.col("doc_id")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_of_each(docs, F.col("doc_id"), F.col("text"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, those of small sources more than once."""
    drawn = mixing.mix_sources(docs, F.col("source"), F.col("doc_id"), queries.word_count(F.col("text")), max_repeats=queries.MAX_REPEATS)
    return drawn.orderBy("position").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.Vocabulary.from_file(ranks))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", bpe.size(F.col("ids")))


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_each),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
