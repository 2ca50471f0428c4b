"""Scoring of texts by a bigram model in a log-frequency Bloom filter.

Counts of words and of word pairs are quantised to levels, in steps that grow
with the count. An n-gram of level q is put into a Bloom filter q times, once
for each level up to its own, and its count is read back by asking for level
1, 2, ... until one is missing. The filter is as large as the counted n-grams
need, up to a size that can be broadcast whatever the corpus. When there are
more n-grams than that holds at its error rate, it has the most frequent, and
the exact counts of the others are joined.

Counting and filling run in blocks of the hash range. Each task merges the
counts of its blocks, which are staged, and then fills their part of the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import shuffle_partitions, staged
from carelake.llm.words import slices, word_hashes

#: Bytes of text that are counted or scored at once.
_SLICE_BYTES = 2 << 20
#: Most bytes of the whole filter, and hash functions for each entry.
FILTER_BYTES = 64 << 20
HASHES = 5
#: Weight of the single-word probabilities, in occurrences.
SMOOTHING = 200.0
#: Words whose exact counts are broadcast; the counts of rarer ones are joined.
COMMON_WORDS = 1_000_000

_END = np.uint64(0x9B1A0F3D5C7E2468)
_PAIR, _LEVEL = np.uint64(0xA24BAED4963EE407), 0x9FB21C651E98DF25


def _steps(growth: float = 1.2, most: int = 1 << 40) -> np.ndarray:
    steps = [1]
    while steps[-1] < most:
        steps.append(max(steps[-1] + 1, int(steps[-1] * growth)))
    return np.array(steps, dtype=np.int64)


#: Least count of each level, from level 1; counts up to 5 are exact.
STEPS = _steps()
#: The count that a level stands for: the middle of its range. Level 0 is an unseen n-gram.
MIDDLES = np.concatenate([[0.0], (STEPS + np.append(STEPS[1:], STEPS[-1] + 1) - 1) / 2])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, each text followed by an end token, and the tokens of each text."""
    words, counts = word_hashes(texts)
    out = np.full(len(words) + len(texts), _END, dtype=np.uint64)
    is_word = np.ones(len(out), dtype=bool)
    is_word[np.cumsum(counts + 1) - 1] = False
    out[is_word] = words
    return out, counts + 1


def pairs(found: np.ndarray) -> np.ndarray:
    """The hash of every token with the one before it; a text starts after an end token."""
    before = np.concatenate([[_END], found[:-1]])
    return _mixed(before * _PAIR + found)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts)


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each key: ranges of equal width of the upper 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    return _mixed(keys + np.uint64(level * _LEVEL % (1 << 64)))


def _place(hashed: np.ndarray, i: int, size: int) -> np.ndarray:
    """The i-th bit of entries in a block of ``size`` bytes."""
    return ((hashed + np.uint64(i) * ((hashed >> np.uint64(32)) | np.uint64(1))) % np.uint64(8 * size)).astype(np.int64)


def filled(keys: np.ndarray, counts: np.ndarray, size: int) -> bytes:
    """A filter block of ``size`` bytes with the most frequent n-grams that it can hold."""
    levels = np.searchsorted(STEPS, counts, "right")
    room = 8 * size * np.log(2) / HASHES
    entries = np.bincount(levels, weights=levels, minlength=len(STEPS) + 2)[::-1].cumsum()[::-1]
    held = levels >= int(np.argmax(entries <= room))
    keys, levels = keys[held], levels[held]
    bits = np.zeros(8 * size, dtype=bool)
    for level in range(1, levels.max(initial=0) + 1):
        hashed = _hashed(keys[levels >= level], level)
        for i in range(HASHES):
            bits[_place(hashed, i, size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_counts(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The counts that a filter (blocks x bytes) holds for n-grams, as the middles of their levels."""
    return MIDDLES[read_levels(bits, keys)]


def read_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The levels that a filter (blocks x bytes) holds for n-grams."""
    blocks, size = bits.shape
    levels = np.zeros(len(keys), dtype=np.int64)
    block, left = block_of(keys, blocks), np.arange(len(keys))
    for level in range(1, len(STEPS) + 1):
        hashed = _hashed(keys[left], level)
        for i in range(HASHES):  # most missing entries miss the first bit
            at = _place(hashed, i, size)
            present = (bits[block[left], at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            left, hashed = left[present], hashed[present]
        if not len(left):
            break
        levels[left] = level
    return levels


def coded(keys: np.ndarray) -> bytes:
    """Sorted keys as bytes that compress well: their differences, first all lowest bytes, then all second ones, and so on."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def decoded(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _counted(batches: Iterator[pa.RecordBatch], blocks: int, most: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of the words and pairs in a column of texts, by block."""
    held: tuple[list, list] = ([], [])

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, parts in enumerate(held):
            keys, counts = _merged(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
            parts.clear()
            edges = np.searchsorted(block_of(keys, blocks), np.arange(blocks + 1))
            ranges = [(b, slice(edges[b], edges[b + 1])) for b in range(blocks) if edges[b] < edges[b + 1]]
            columns = [[b for b, _ in ranges], [kind == 1] * len(ranges), [coded(keys[r]) for _, r in ranges], [counts[r].tobytes() for _, r in ranges]]
            types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "pair", "keys", "counts"])

    for batch in batches:
        for part in slices(batch["text"].to_pylist(), _SLICE_BYTES):
            found, _ = tokens(part)
            for kind, keys in enumerate((found, pairs(found))):
                held[kind].append(_merged(keys, np.ones(len(keys), dtype=np.int64)))
            if sum(len(k) for parts in held for k, _ in parts) > most:
                yield from flush()
    if held[0]:
        yield from flush()


def _merged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its pairs and words with their counts, how many words each level has, and the filter entries of each level's n-grams."""
    held: dict[int, tuple[list, list]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            arrays = decoded(row["keys"]), np.frombuffer(row["counts"], np.int64)
            held.setdefault(row["block"], ([], []))[row["pair"]].append(arrays)
    for block, kinds in held.items():
        words, both = [_merged(*map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.uint64), np.empty(0, np.int64)) for parts in kinds]
        levels, pair_levels = [np.bincount(np.searchsorted(STEPS, counts, "right"), minlength=len(STEPS) + 2) for _, counts in (words, both)]
        entries = (levels + pair_levels) * np.arange(len(levels))
        columns = [[block], [coded(both[0])], [both[1].tobytes()], [words[0].view(np.int64)], [words[1]], [levels], [entries]]
        types = [pa.int32(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 4]
        names = ["block", "pairs", "pair_counts", "words", "counts", "levels", "entries"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _filled_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The part of the filter of each block."""
    for batch in batches:
        for block, both, pair_counts, words, counts in zip(*[batch[c] for c in ("block", "pairs", "pair_counts", "words", "counts")]):
            keys = np.concatenate([words.values.to_numpy().view(np.uint64), decoded(both.as_py())])
            bits = filled(keys, np.concatenate([counts.values.to_numpy(), np.frombuffer(pair_counts.as_py(), np.int64)]), size)
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([bits], pa.binary())], names=["block", "bits"])


def _rare_pairs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The pairs below a level, with their counts."""
    for batch in batches:
        for both, pair_counts in zip(batch["pairs"], batch["pair_counts"]):
            keys, counts = decoded(both.as_py()), np.frombuffer(pair_counts.as_py(), np.int64)
            rare = np.searchsorted(STEPS, counts, "right") < least
            yield pa.RecordBatch.from_arrays([pa.array(keys[rare].view(np.int64)), pa.array(counts[rare])], names=["pair", "both"])


class LanguageModel:
    """A bigram model fitted to a table of texts."""

    def __init__(self, texts: DataFrame, text: Column, filter_bytes: int = FILTER_BYTES, common_words: int = COMMON_WORDS):
        """Count all texts and fill the filter. NULL texts read as empty."""
        spark = texts.sparkSession
        blocks = shuffle_partitions(spark)
        counted = texts.select(text.alias("text")).mapInArrow(
            lambda batches: _counted(batches, blocks), "block int, pair boolean, keys binary, counts binary"
        )
        merged = counted.repartition(blocks, "block").mapInArrow(
            _merged_blocks,
            "block int, pairs binary, pair_counts binary, words array<long>, counts array<long>, levels array<long>, entries array<long>",
        )
        self.table = staged(merged, "language-model")
        self.vocabulary = self.table.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
            F.col("w.words").alias("word"), F.col("w.counts").alias("count")
        )
        totals = self.vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        self.n_tokens, self.n_words = totals
        size, self.least = self._size(filter_bytes // blocks)
        bits = np.zeros((blocks, size), dtype=np.uint8)
        parts = self.table.select("block", "pairs", "pair_counts", "words", "counts").mapInArrow(lambda batches: _filled_blocks(batches, size), "block int, bits binary")
        for batch in parts.toArrow().to_batches():
            for block, part in zip(batch["block"], batch["bits"]):
                bits[block.as_py()] = np.frombuffer(part.as_buffer(), np.uint8)
        common = self._common(common_words)
        self.shared = spark.sparkContext.broadcast((bits, common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()))

    def _size(self, most: int) -> tuple[int, int]:
        """Bytes of each block of the filter, at most ``most``, and the least level that all blocks hold; 0 if they hold every n-gram."""
        entries = np.array([r.entries for r in self.table.select("entries").collect()], dtype=np.int64).reshape(-1, len(STEPS) + 2)
        fullest = entries[:, ::-1].cumsum(axis=1)[:, ::-1].max(axis=0, initial=0)
        size = max(1, min(most, int(fullest[0] * HASHES / np.log(2) / 8) + 1))
        return size, int(np.argmax(fullest <= 8 * size * np.log(2) / HASHES))

    def _common(self, most: int) -> pa.Table:
        """The words of the upper levels, as many levels as hold at most ``most`` words, by word hash."""
        by_level = self.table.select(F.posexplode("levels").alias("level", "n")).groupBy("level").agg(F.sum("n").alias("n")).collect()
        sizes = np.zeros(len(STEPS) + 2)
        sizes[[r.level for r in by_level]] = [r.n for r in by_level]
        least = max(1, int(np.argmax(sizes[::-1].cumsum()[::-1] <= most)))
        common = self.vocabulary.where(F.col("count") >= int(STEPS[min(least, len(STEPS)) - 1])).toArrow()
        order = np.argsort(common["word"].to_numpy().view(np.uint64))
        return common.take(pa.array(order))

    @property
    def _unit(self) -> float:
        return self.n_tokens + 0.5 * (self.n_words + 1)

    def score(self, docs: DataFrame, text: Column, keep: list[str]) -> DataFrame:
        """The ``keep`` columns as a struct ``row``, with the scores of each text.

        ``n_tokens`` counts the words and the end of the text, ``n_known``
        those seen in training. ``base_score`` is the log10 probability by
        exact single-word counts, ``score`` the one by the bigram model.
        """
        whole = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct(F.lit(0))
        named = docs.select(F.monotonically_increasing_id().alias("number"), whole.alias("row"), text.alias("text"))
        scored = named.select("number", "row").schema
        schema = f"number long, row {scored['row'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<long>, unread array<boolean>, pairs array<long>, pair_times array<long>, seconds array<long>, second_counts array<double>"
        shared, unit, least = self.shared, self._unit, self.least

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = 0
                for part in slices(batch["text"].to_pylist(), _SLICE_BYTES):
                    rows = batch.slice(start, len(part))
                    start += len(part)
                    columns = _scores(part, *shared.value, unit, least)
                    yield pa.RecordBatch.from_arrays([rows["number"], rows["row"], *columns.values()], names=["number", "row", *columns])

        found = staged(named.mapInArrow(score_batches, schema), "scores")
        rare = found.select("number", F.explode(F.arrays_zip("rare", "times", "unread")).alias("w")).select("number", F.col("w.rare").alias("word"), "w.times", "w.unread")
        count = F.coalesce("count", F.lit(0))
        share = (count + 0.5) / F.lit(unit)
        late = rare.join(self.vocabulary, "word", "left").select(
            "number",
            F.when(count > 0, F.col("times")).otherwise(0).alias("known"),
            (F.col("times") * F.log10(share)).alias("base"),
            F.when(F.col("unread"), F.col("times") * F.log10(SMOOTHING * share / (count + SMOOTHING))).otherwise(0.0).alias("model"),
        )
        if least:
            late = late.union(self._late_pairs(found))
        late = late.groupBy("number").agg(F.sum("known").alias("late_known"), F.sum("base").alias("late_base"), F.sum("model").alias("late_model"))
        return found.join(late, "number", "left").select(
            "row",
            "n_tokens",
            (F.col("n_known") + F.coalesce("late_known", F.lit(0))).alias("n_known"),
            (F.col("base_score") + F.coalesce("late_base", F.lit(0.0))).alias("base_score"),
            (F.col("score") + F.coalesce("late_model", F.lit(0.0))).alias("score"),
        )

    def _late_pairs(self, found: DataFrame) -> DataFrame:
        """What the pairs that the filter has no room for add to the scores of texts."""
        counts = self.table.select("pairs", "pair_counts").mapInArrow(lambda batches, least=self.least: _rare_pairs(batches, least), "pair long, both long")
        asked = found.select("number", F.explode(F.arrays_zip("pairs", "pair_times", "seconds", "second_counts")).alias("p")).select(
            "number", F.col("p.pairs").alias("pair"), F.col("p.pair_times").alias("times"), "p.seconds", "p.second_counts"
        )
        # Where the second word's count is known, the pair's hash stands for the word, so that frequent words don't meet in one task.
        word = F.when(F.col("second_counts").isNull(), F.col("seconds")).otherwise(F.col("pair"))
        seen = asked.join(counts, "pair").withColumn("word", word).join(self.vocabulary, "word", "left")
        share = (F.coalesce("second_counts", "count", F.lit(0)) + 0.5) / F.lit(self._unit)
        return seen.select("number", F.lit(0).alias("known"), F.lit(0.0).alias("base"), (F.col("times") * F.log10(1 + F.col("both") / (SMOOTHING * share))).alias("model"))


def _scores(texts: list[bytes], bits: np.ndarray, words: np.ndarray, counts: np.ndarray, unit: float, least: int) -> dict[str, pa.Array]:
    found, sizes = tokens(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    distinct, which = np.unique(found, return_inverse=True)
    # Exact single-word scores of common words; the others are left to a join.
    at = np.minimum(np.searchsorted(words, distinct), max(len(words) - 1, 0))
    common = words[at] == distinct if len(words) else np.zeros(len(distinct), dtype=bool)
    exact = np.where(common, np.log10((np.where(common, counts[at], 0) + 0.5) / unit), 0.0) if len(words) else np.zeros(len(distinct))
    rare = ~common[which]
    rare_keys, times = np.unique(np.stack([owner[rare], which[rare]]), axis=1, return_counts=True)
    ends = np.searchsorted(rare_keys[0], np.arange(len(texts) + 1)).astype(np.int32)
    # The model: a pair's share of its first token's count, smoothed by the second one's share of all.
    levels = read_levels(bits, distinct)
    known = (levels >= least) | common
    read = np.where(levels >= least, MIDDLES[levels], counts[at] if len(words) else 0)
    before = np.concatenate([np.searchsorted(distinct, [_END]), which[:-1]])
    single, first = ((read + 0.5) / unit)[which], read[before]
    distinct_pairs, example, which_pair = np.unique(pairs(found), return_index=True, return_inverse=True)
    pair_levels = read_levels(bits, distinct_pairs)
    held = (pair_levels >= least)[which_pair] & known[which] & known[before]
    both = np.where(held, np.minimum(MIDDLES[pair_levels][which_pair], first), 0)
    # Words and pairs that aren't known here add their parts after a join.
    model = np.where(known[which], np.log10(both + SMOOTHING * single), 0) - np.where(known[before], np.log10(first + SMOOTHING), 0)
    asked, pair_times = np.unique(owner[~held] * len(distinct_pairs) + which_pair[~held], return_counts=True)
    asked_owner, asked_pair = np.divmod(asked, max(1, len(distinct_pairs)))
    pair_ends = np.searchsorted(asked_owner, np.arange(len(texts) + 1)).astype(np.int32)
    second = which[example[asked_pair]]

    def listed(values: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(pair_ends), pa.array(values, mask=mask))

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=len(texts))

    return {
        "n_tokens": pa.array(sizes, pa.int64()),
        "n_known": pa.array(per_text(common[which]).astype(np.int64)),
        "base_score": pa.array(per_text(exact[which])),
        "score": pa.array(per_text(model)),
        "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(distinct[rare_keys[1]].view(np.int64))),
        "times": pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int64))),
        "unread": pa.ListArray.from_arrays(pa.array(ends), pa.array(~known[rare_keys[1]])),
        "pairs": listed(distinct_pairs[asked_pair].view(np.int64)),
        "pair_times": listed(pair_times.astype(np.int64)),
        "seconds": listed(distinct[second].view(np.int64)),
        "second_counts": listed(read[second].astype(np.float64), ~known[second]),
    }
