"""Token counts and byte-level BPE against the tokenizer libraries."""

import os

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from carelake.llm import byte_bpe, queries, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = [
    None, "", " ", "a", "a  b\n\n\tc ", "<s> </s> <|endoftext|>", "naïve café ½ ﬁ 漢字 😀", "aaaaaaaaaaaaaaaaaaa",
    "The end. " * 300, "x" * 5000, "don't we'll 12345 !!??\r\n  z", "same", "same", "é é", " lead and trail  ",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "id int, text string, n_tokens int")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_file(RANKS)


def test_counts_equal_the_library(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counted = texts.select("*", token_counts.token_count(spark, F.col("text"), MODEL, part_chars=7, batch_bytes=64).alias("n"))
    assert {r.id: r.n for r in counted.collect()} == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_cut_texts_rejoin():
    text = "One two  three\nfour, five six"
    assert " ".join(token_counts.cut(text, 4)) == text
    assert list(token_counts.cut("", 4)) == [""]


def test_ids_equal_the_library_and_decode(spark, texts, vocabulary):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, vocabulary, bytes_at_once=40)
    encoded = texts.select("id", bpe.encode(F.col("text")).alias("ids"))
    rows = encoded.select("id", "ids", bpe.size(F.col("ids")).alias("n"), bpe.decode(F.col("ids")).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.id] or ""
        expected = library.encode_ordinary(text)
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected
        assert row.n == len(expected) and bytes(row.back) == text.encode()


def test_perfect_hash_fills_every_slot(vocabulary):
    keys = vocabulary.tokens
    assert sorted(vocabulary.hash.keys.tolist()) == list(range(len(keys)))
    assert vocabulary.hash.find(keys).tolist() == list(range(len(keys)))


def test_vocabulary_without_single_bytes_is_refused():
    with pytest.raises(ValueError):
        byte_bpe.Vocabulary({b"a": 0})


def test_empty_tables(spark, texts, vocabulary):
    none = texts.where("false")
    assert none.select(token_counts.token_count(spark, F.col("text"), MODEL)).count() == 0
    assert none.select(byte_bpe.ByteBpe(spark, vocabulary).encode(F.col("text"))).count() == 0


@pytest.mark.parametrize("query", [queries.document_token_counts, queries.document_token_ids])
def test_odd_documents(spark, odd_dir, query):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = query(spark, odd_dir)
    assert found.count() == docs.count() and found.where("n_tokens is null").count() == 0
