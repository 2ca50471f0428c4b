"""Encoding by forced boundaries against the tokenizers library. The texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import fragment_bpe, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["'s", "'ll", "'", "''s", " ", "  ", "\n", "\t", "a", "B", "é", "1", "½", "漢", "!!", "<|endoftext|>", "<|endof", "\0", "\x85", "😀", "'ve", "v"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return fragment_bpe.FragmentBpe(file.read())


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def check(library, own, texts):
    for text, packed in zip(texts, own.encode(texts), strict=True):
        assert (np.frombuffer(packed, "<u4").tolist(), own.decode(packed)) == expected(library, text), text[:80]


def test_random_texts(library, own):
    rng = random.Random(5)
    check(library, own, ["".join(rng.choices(PIECES, k=rng.randint(0, 15))) for _ in range(5000)])


def test_long_texts_and_little_memory(library, own, monkeypatch):
    monkeypatch.setattr(fragment_bpe, "_BATCH_CHARS", 50)
    monkeypatch.setattr(fragment_bpe, "_KNOWN_BYTES", 1000)
    check(library, own, ["It's a long text,  isn't it? " * 40, "a" * 3000, "abcdefgh" * 200, "", "é " * 100, "<|endoftext|>" * 5])


def test_every_character_has_its_class(library, own):
    check(library, own, [f"a{chr(i)} b{chr(i)}{chr(i)}1" for i in range(0x3100)])


def test_columns(spark, library):
    texts = [None, "", "same", "same", "Ends here.<|endoftext|>  New"]
    bpe = fragment_bpe.FragmentColumns(spark, FILE)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", bpe.encode(F.col("text")).alias("ids"))
    for row in rows.select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        assert (np.frombuffer(bytes(row.ids), "<u4").tolist(), row.back) == expected(library, texts[row.id] or "")
    assert rows.where("false").select(bpe.decode(F.col("ids"))).count() == 0


def test_documents(spark, odd_dir, library):
    found = {r.doc_id: r for r in queries.document_fragment_ids(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids, text = expected(library, doc.text or "")
        row = found[doc.doc_id]
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.path.dirname(FILE), "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        fragment_bpe.FragmentBpe(file.read())
