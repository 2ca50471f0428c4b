"""Byte-pair encoding with forced boundaries, for tokenizer files in JSON.

Two neighbouring bytes that stand side by side in no token of the vocabulary are
never merged, so a text can be cut between them. The fragments between these
cuts and the pattern's own are encoded independently of each other, each
different one once, and their ids are concatenated. Cuts are found for whole
batches of texts at once, in numpy. Encoded texts are binary: the token ids as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import batches

_BATCH_CHARS = 1 << 20
#: Most bytes of fragments in either half of those kept, and what an entry takes besides its texts.
_KNOWN_BYTES, _ENTRY_BYTES = 16 << 20, 180
#: Bytes of a fragment from which its merges wait in a heap.
_LONG = 50
_MAX_FILE_BYTES = 64 << 20
#: Where a long text can be cut: before a single space between printable ASCII characters.
_SAFE_CUT = re.compile("(?<=[!-~])(?= [!-~])")

OTHER, LETTER, NUMBER, SPACE, END = range(5)


def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    found = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, "".join(points)):
            found[[ord(c) for c in run.group()]] = kind
    return found


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it is
    printable and no space, otherwise the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Known(dict):
    """The ids of fragments met lately, packed; others are encoded when asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.held, self.older = encode, 0, {}

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.older.get(fragment)
        if ids is None:
            ids = np.array(self.encode(fragment), "<u4").tobytes()
        self[fragment] = ids
        self.held += len(fragment) + len(ids) + _ENTRY_BYTES
        return ids

    def forget(self) -> None:
        """Forget what was not used since the last call, if much is held."""
        if self.held > _KNOWN_BYTES:
            self.older, self.held = dict(self), 0
            self.clear()


class FragmentBpe:
    """The vocabulary and merges of a tokenizer file, with its encoding and decoding of texts.

    Only byte-level BPE without normalization or added spaces is read; a file
    with other settings is refused.
    """

    def __init__(self, content: str):
        file = json.loads(content)
        model, split = file["model"], file["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        unused = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        added = file.get("added_tokens") or []
        special = any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or not plain or file["normalizer"] or special or any(model.get(k) for k in unused):
            raise ValueError("not a plain byte-level BPE tokenizer")
        as_byte, vocabulary = _byte_characters(), model["vocab"]
        self.tokens = {i: bytes(map(as_byte.__getitem__, t)) for t, i in vocabulary.items()}
        self.byte_ids = [vocabulary[c] for c, _ in sorted(as_byte.items(), key=lambda item: item[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.joined = np.zeros(1 << 16, dtype=bool)  # pairs of bytes that some token holds
        for token in self.tokens.values():
            for pair in zip(token, token[1:]):
                self.joined[pair[0] << 8 | pair[1]] = True
        self.added = {t["content"]: t["id"] for t in added}
        self.tokens |= {i: t.encode() for t, i in self.added.items()}
        self.classes = character_classes()
        self.known = Known(self.merged)

    def merged(self, fragment: bytes) -> list[int]:
        """The ids left once no neighbours can merge; the earliest merge goes first, from the left."""
        ids: list[int | None] = [self.byte_ids[b] for b in fragment]
        if len(ids) < _LONG:
            merge, none = self.merges.get, (len(self.merges), 0)
            found = [merge(pair, none) for pair in zip(ids, ids[1:])]
            while found and (first := min(found)) is not none:
                i = found.index(first)
                ids[i : i + 2] = [first[1]]
                del found[i]
                if i:
                    found[i - 1] = merge((ids[i - 1], ids[i]), none)
                if i < len(found):
                    found[i] = merge((ids[i], ids[i + 1]), none)
            return ids
        right, left = [*range(1, len(ids)), None], [None, *range(len(ids) - 1)]
        waiting = [(*self.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, new, i = heapq.heappop(waiting)
            j = right[i]
            if ids[i] is None or j is None or self.merges.get((ids[i], ids[j]), (0, None))[1] != new:
                continue  # one of the two was merged with another
            ids[i], ids[j], right[i] = new, None, right[j]
            if right[i] is not None:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a is not None and b is not None and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(waiting, (*self.merges[ids[a], ids[b]], a))
        return [i for i in ids if i is not None]

    def pieces(self, text: str) -> Iterator[str | int]:
        """The text between added tokens, in parts of bounded length where it can be cut, and these tokens' ids."""
        pattern = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        for i, piece in enumerate(re.split(f"({pattern})", text) if self.added else [text]):
            if i % 2:
                yield self.added[piece]
                continue
            start = 0
            while len(piece) - start > _BATCH_CHARS and (cut := _SAFE_CUT.search(piece, start + _BATCH_CHARS)):
                yield piece[start : cut.start()]
                start = cut.start()
            yield piece[start:]

    def _starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a match of the split pattern starts at each code point; ``ends`` lie between texts.

        The pattern takes contractions, runs of one class with the space
        before them, and white space, of which the last character is left
        to what follows.
        """
        kind = self.classes[points]
        kind[ends] = END
        before, after = np.append(END, kind[:-1]), np.append(kind[1:], END)
        blank = np.append(False, points[:-1] == 0x20)
        starts = kind != before
        lone = (kind == SPACE) & (after != SPACE) & (after != END)
        starts[lone] = True
        starts &= ~(blank & (kind != SPACE) & (kind != END))
        quotes = np.flatnonzero(starts & (points == 0x27) & (after == LETTER))
        if len(quotes):
            ahead = np.append(points, [0, 0])
            one, two = ahead[quotes + 1], ahead[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), dtype=bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            starts[quotes[short | long] + 1] = False
            starts[quotes[short] + 2] = True
            starts[quotes[long] + 3] = True
        return starts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        batch: list[tuple[list[bytes], int, str]] = []  # where the ids of a piece belong, and the piece
        size = 0
        for ids, text in zip(out, texts):
            for piece in self.pieces(text):
                if isinstance(piece, int):
                    ids.append(np.array([piece], "<u4").tobytes())
                elif piece:
                    batch.append((ids, len(ids), piece))
                    ids.append(b"")
                    size += len(piece)
                    if size > _BATCH_CHARS:
                        self._fill(batch)
                        batch, size = [], 0
        self._fill(batch)
        return [b"".join(ids) for ids in out]

    def _fill(self, batch: list[tuple[list[bytes], int, str]]) -> None:
        """Encode the pieces of a batch and put their ids where they belong."""
        if not batch:
            return
        self.known.forget()
        together = "\0".join(piece for _, _, piece in batch) + "\0"
        points = np.frombuffer(together.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(piece) + 1 for _, _, piece in batch]) - 1
        content = together.encode()
        octets = np.frombuffer(content, np.uint8)
        after = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        first = np.append(0, after[:-1])  # first byte of each character
        cuts = np.zeros(len(octets) + 1, dtype=bool)
        cuts[first[self._starts(points, ends)]] = True
        cuts[1:-1] |= ~self.joined[octets[:-1].astype(np.uint16) << 8 | octets[1:]]
        cuts[first[ends]] = cuts[first[ends] + 1] = True
        at = np.flatnonzero(cuts)
        fragments = [content[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
        start = 0
        for (ids, place, _), end in zip(batch, np.searchsorted(at, first[ends]).tolist()):
            ids[place] = b"".join(map(self.known.__getitem__, fragments[start:end]))
            start = end + 1

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.known = Known(self.merged)


class FragmentColumns:
    """Spark columns that encode and decode with one broadcast tokenizer."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = file.read(_MAX_FILE_BYTES + 1)
        if len(content) > _MAX_FILE_BYTES:
            raise ValueError(f"{tokenizer_file} is too large to broadcast")
        self.shared = spark.sparkContext.broadcast(FragmentBpe(content))

    def encode(self, text: Column) -> Column:
        """The packed ids of a text. NULL and empty texts have none (empty binary);
        the strings of added tokens in a text count as these tokens."""
        shared = self.shared

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.array([ids for batch in batches(texts, _BATCH_CHARS) for ids in shared.value.encode(batch)], pa.binary())

        # Marked like this, Spark encodes each text once even if a query uses the ids several times.
        return encode_texts.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """The packed ids of a text and the text that they decode to, as a struct (ids, decoded).

        Both come from one pass, which keeps one copy of the vocabulary in
        memory instead of two.
        """
        shared = self.shared

        @F.arrow_udf("ids binary, decoded string")
        def both(texts: pa.Array) -> pa.Array:
            ids = [ids for batch in batches(texts, _BATCH_CHARS) for ids in shared.value.encode(batch)]
            decoded = pa.array(map(shared.value.decode, ids), pa.string())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids; NULL for NULL. An unknown id is an error."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode_ids(packed: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(p.as_py()) if p.is_valid else None for p in packed], pa.string())

        return decode_ids(ids)
