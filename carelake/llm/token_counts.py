"""Token counts of texts under a SentencePiece model.

The counting runs in an Arrow function that returns only lengths. It encodes
in batches of equal bytes, so a batch of long texts takes no more memory than
one of short texts, and it cuts long texts where no piece can span the cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: One space between printable ASCII and a letter or digit.
_CUT = re.compile(r"(?<=[!-~]) (?=[0-9A-Za-z])")
_SPACE = "▁"
_MAX_MODEL_BYTES = 64 << 20


def cuts_are_safe(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts may be cut at single spaces without changing the count.

    True when no piece holds a space after another character, and a text
    start is encoded like a word start.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(_SPACE in p.lstrip(_SPACE) for p in pieces) and (
        model.encode("a b") == model.encode("a") + model.encode("b")
    )


def cut(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, without the spaces at the cuts."""
    start = 0
    while len(text) - start > size and (found := _CUT.search(text, start + size)):
        yield text[start : found.start()]
        start = found.end()
    yield text[start:]


def batches(texts: list[str], size: int, safe: bool, batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts with the index of each part's text, in batches of about ``batch_bytes``."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for part in cut(text, size) if safe else [text]:
            owners.append(i)
            parts.append(part)
            held += len(part.encode())
            if held >= batch_bytes:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def token_count(
    spark: SparkSession, text: Column, model_file: str, part_chars: int = 50_000, batch_bytes: int = 1 << 20
) -> Column:
    """The number of tokens of ``text`` as a long; NULL and empty texts have 0.

    Begin, end and other special tokens are not added. The model file is read
    once by the driver and broadcast; a file over 64 MB is refused.
    """
    with open(model_file, "rb") as file:
        content = file.read(_MAX_MODEL_BYTES + 1)
    if len(content) > _MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large to broadcast")
    shared = spark.sparkContext.broadcast(content)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        safe = cuts_are_safe(model)
        for column in columns:
            counts = np.zeros(len(column), dtype=np.int64)
            texts = [t or "" for t in column.to_pylist()]
            for owners, parts in batches(texts, part_chars, safe, batch_bytes):
                np.add.at(counts, owners, [len(ids) for ids in model.encode(parts, num_threads=1)])
            yield pa.array(counts)

    return count(text)
