"""The text operators applied to whole tables of a landed folder.

Each function takes (spark, data_dir) and returns a DataFrame. Tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import byte_bpe, language_model, line_dedup, max_score, mixing, near_duplicates, nearest, quality, token_counts, url_filter, vector_codes, vectors
from carelake.llm.fragment_bpe import FragmentColumns
from carelake.llm.shared import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Longest context of the models that the token counts are for.
CONTEXT_TOKENS = 4096


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, and the URL rule that allows or blocks it."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    judged = url_filter.url_verdict(spark, F.col("host"), F.col("path"), URL_RULES)
    return pages.withColumn("judged", judged).select("page_id", "host", "path", "judged.rule", "judged.verdict")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.Vocabulary.from_file(_tokenizer("byte_bpe_multi_50k.tiktoken")))
    return _digests(_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("both")))


def document_fragment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``document_token_ids`` for a vocabulary with merges, where the strings of special tokens count as these tokens."""
    bpe = FragmentColumns(spark, _tokenizer("byte_bpe_50k.json"))
    return _digests(_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("both")))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        byte_bpe.ByteBpe.size(F.col("both.ids")).alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _vectors(spark: SparkSession, data_dir: str, vector: Column) -> DataFrame:
    return vectors.vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id"), vector)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows of highest inner product for every 20th embedding, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    # Whole numbers have no NaN or infinity, so those vectors are left out before.
    usable = F.when(vectors.is_finite(F.col("embedding")), steps)
    rows = staged(_vectors(spark, data_dir, usable), "embedding-steps")
    return max_score.top_products(rows, rows.where(F.col("id") % 20 == 0), k=20)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest rows found for every 100th embedding; zero vectors take no part."""
    rows = _vectors(spark, data_dir, F.col("embedding")).where(F.exists("vector", lambda x: x != 0))
    rows = staged(rows, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where(F.col("id") % 100 == 0), k=10)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-byte code of every embedding and what it loses, alone and summed over its label."""
    coded = vector_codes.vector_codes(_table(spark, data_dir, "embeddings"), F.col("vec_id"), F.col("embedding"), F.col("label"))
    return coded.select("row.vec_id", "code", "error", "label_error", "codebooks_sha256")


#: Score from which a document counts as good.
GOOD = 0.7
#: Most passes over the documents of a small source.
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def quality_model(spark: SparkSession, data_dir: str, stats: DataFrame) -> quality.RuleModel:
    """Rules fitted to the labelled documents that aren't held out, from (doc_id, stats)."""
    labels = _table(spark, data_dir, "labels").where(~F.coalesce(held_out("doc_id", 4, 2), F.lit(True)))
    return quality.fit(stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether an id's checksum falls into a fold; NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, by rules fitted to three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", quality.statistics(F.col("text")).alias("stats"))
    stats = staged(docs, "statistics")
    scored = stats.withColumn("score", quality_model(spark, data_dir, stats).score(F.col("stats")))
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id", 4, 2), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are drawn so that no source drowns the others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    drawn = mixing.mix_sources(docs, F.col("source"), F.col("doc_id"), F.col("n_words"), max_repeats=MAX_REPEATS)
    return drawn.select("row.doc_id", "row.source", "row.n_words", "epoch", "position")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and the number of documents it is linked to."""
    found = near_duplicates.classes(_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("text"))
    return found.select("doc_id", "class_id", "n_links")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that the corpus holds elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, F.col("doc_id"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(held_out("doc_id", 5, 1), F.lit(False)).alias("held_out"))
    model = language_model.LanguageModel(docs.where(~F.col("held_out")), F.col("text"))
    scored = model.score(docs, F.col("text"), ["doc_id", "held_out"])
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
