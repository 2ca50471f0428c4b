"""Byte-level BPE encoding and decoding.

A text is split into pre-tokens by the vocabulary's pattern. A minimal perfect
hash resolves the pre-tokens that are vocabulary entries themselves; the
others are merged pair by pair from a heap over linked bytes. Encoded texts
are binary: the token ids as little-endian unsigned 32-bit integers, the form
in which training jobs map token files into memory.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_KEYS_PER_BUCKET = 2
_MERGED_KEPT = 600_000
_BYTES_AT_ONCE = 4 << 20
_MAX_TOKENS = 2_000_000
_MASK = (1 << 64) - 1
_STEP, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys take exactly n slots.

    Keys fall into buckets. Each bucket has the first displacement that sends
    its keys to free slots; a bucket of one key names its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = [xxhash.xxh64_intdigest(k) for k in keys]
        if len(set(hashes)) < self.n:
            raise ValueError("keys repeat")
        buckets: list[list[int]] = [[] for _ in range(self.n // _KEYS_PER_BUCKET + 1)]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.displaced = np.zeros(len(buckets), dtype=np.int64)
        self.keys = np.full(self.n, -1, dtype=np.int64)  # by slot
        taken, free = bytearray(self.n), self.n - 1
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) > 1:
                d = 0
                while True:
                    slots = {(((hashes[i] ^ (d * _STEP & _MASK)) * _SPREAD & _MASK) >> 32) % self.n for i in members}
                    if len(slots) == len(members) and not any(taken[s] for s in slots):
                        break
                    d += 1
                self.displaced[b] = d
                for i in members:
                    slot = (((hashes[i] ^ (d * _STEP & _MASK)) * _SPREAD & _MASK) >> 32) % self.n
                    taken[slot], self.keys[slot] = 1, i
            elif members:
                while taken[free]:
                    free -= 1
                self.displaced[b] = -1 - free
                taken[free], self.keys[free] = 1, members[0]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """For each key the index of the only known key that it can equal."""
        h = np.fromiter(map(xxhash.xxh64_intdigest, keys), dtype=np.uint64, count=len(keys))
        d = self.displaced[(h % np.uint64(len(self.displaced))).astype(np.int64)]
        mixed = (h ^ (d.astype(np.uint64) * np.uint64(_STEP))) * np.uint64(_SPREAD)
        slots = ((mixed >> np.uint64(32)) % np.uint64(self.n)).astype(np.int64)
        return self.keys[np.where(d < 0, -1 - d, slots)]


class Vocabulary:
    """Ranked byte strings, with encoding and decoding of lists of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        if len(ranks) > _MAX_TOKENS:
            raise ValueError("the vocabulary is too large to broadcast")
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.pattern = ranks, pattern
        self.tokens = list(ranks)
        self.ids = np.array(list(ranks.values()), dtype=np.uint32)
        self.hash = PerfectHash(self.tokens)
        self.merged: dict[bytes, list[int]] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> Vocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}, pattern)

    def merge(self, piece: bytes) -> list[int]:
        """The ranks that remain once no neighbours in ``piece`` can merge.

        The pair of least rank merges first, the leftmost of equal ones.
        """
        rank, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))  # starts of the parts to the right and left
        paired = [rank(piece[i : i + 2], -1) for i in range(n)]  # rank of a part merged with the next one
        paired[-1] = -1
        heap = [r << 32 | i for i, r in enumerate(paired) if r >= 0]
        heapq.heapify(heap)
        while heap:
            least = heapq.heappop(heap)
            start = least & 0xFFFFFFFF
            if paired[start] != least >> 32:
                continue  # one of the two has merged since
            merged = after[start]
            stop = after[start] = after[merged]
            before[stop], paired[merged], paired[start] = start, -1, -1
            if stop < n and (r := rank(piece[start : after[stop]], -1)) >= 0:
                paired[start] = r
                heapq.heappush(heap, r << 32 | start)
            if start:
                left = before[start]
                r = paired[left] = rank(piece[left:stop], -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def resolve(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each pre-token."""
        found = self.hash.find(pieces)
        ids = self.ids[found].tolist()
        if len(self.merged) > _MERGED_KEPT:
            self.merged.clear()
        out = []
        for piece, at, token in zip(pieces, found.tolist(), ids):
            if self.tokens[at] == piece:
                out.append([token])
            else:
                if (known := self.merged.get(piece)) is None:
                    known = self.merged[piece] = self.merge(piece)
                out.append(known)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pieces = list(map(regex.compile(self.pattern).findall, texts))
        number = {piece: i for i, piece in enumerate(dict.fromkeys(chain.from_iterable(pieces)))}
        uses = [np.fromiter(map(number.__getitem__, used), np.int64, len(used)) for used in pieces]
        resolved = self.resolve([p.encode() for p in number]) if number else []
        sizes = np.fromiter(map(len, resolved), np.int64, len(resolved))
        starts = np.cumsum(sizes) - sizes
        flat = np.fromiter((i for ids in resolved for i in ids), "<u4", int(sizes.sum()))
        out = []
        for used in uses:
            size = sizes[used]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out.append(flat[np.repeat(starts[used], size) + within].tobytes())
        return out

    def decode(self, ids: bytes) -> bytes:
        by_id = self._by_id()
        return b"".join([by_id[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def _by_id(self) -> dict[int, bytes]:
        if not hasattr(self, "_tokens_by_id"):
            self._tokens_by_id = {i: t for t, i in self.ranks.items()}
        return self._tokens_by_id


def batches(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters; NULL reads as empty."""
    held, length = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        length += len(held[-1])
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


class ByteBpe:
    """Spark columns that encode and decode with one broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, bytes_at_once: int = _BYTES_AT_ONCE):
        self.shared = spark.sparkContext.broadcast(vocabulary)
        self.bytes_at_once = bytes_at_once

    def encode(self, text: Column) -> Column:
        """The packed ids of a text; NULL and empty texts have none (empty binary)."""
        shared, at_once = self.shared, self.bytes_at_once

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.array([ids for batch in batches(texts, at_once) for ids in shared.value.encode(batch)], pa.binary())

        # Ids are often used more than once in a query. Marked like this, Spark encodes each text once.
        return encode_texts.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """The packed ids of a text and the bytes that they decode to, as a struct (ids, decoded).

        Both come from one pass, which keeps one copy of the vocabulary in
        memory instead of two.
        """
        shared, at_once = self.shared, self.bytes_at_once

        @F.arrow_udf("ids binary, decoded binary")
        def both(texts: pa.Array) -> pa.Array:
            ids = [ids for batch in batches(texts, at_once) for ids in shared.value.encode(batch)]
            decoded = pa.array(map(shared.value.decode, ids), pa.binary())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of packed ids; NULL for NULL. An unknown id is an error."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode_ids(packed: pa.Array) -> pa.Array:
            return pa.array([None if p is None else shared.value.decode(p) for p in packed.to_pylist()], pa.binary())

        return decode_ids(ids)

    @staticmethod
    def size(ids: Column) -> Column:
        """The number of packed ids, as a long."""
        return (F.octet_length(ids) / 4).cast("long")
