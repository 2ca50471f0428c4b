"""Lines that may be near to each other, found by their segments.

A line that may have k edits has k + 1 segments at fixed places. In a line within
k edits of it, going from the left, there is a segment i that is unchanged after i
edits, so it lies at most i characters from its place. Instead of a whole segment,
a key holds the piece of it with the least hash. Neighbouring places mostly share
that piece, so a line needs few keys to find a segment wherever it may lie.

Keys are shuffled as packed arrays, by a hash of their segment. Lines then meet in
order of length, so a line whose segments are shared only by much shorter or much
longer ones is dropped before its text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters that are hashed at once.
CELLS = 1 << 20
#: Groups of segments; one is sorted in memory.
GROUPS = 1024
#: A line's key under a segment; ``length`` is twice the line's length, and one more if the segment is at its place in the line.
KEY = np.dtype([("segment", "<u4"), ("line", "<i8"), ("length", "<u2")])
LONGEST = (1 << 15) - 1

_BASE = 0x9E3779B97F4A7C15


class Band(NamedTuple):
    """Lines of ``least`` to under ``end`` characters, with the edits that they may have and the size of their segments."""

    least: int
    end: int
    edits: int
    size: int


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _pieces(size: int) -> int:
    """Among how many pieces of a segment the one with the least hash is taken: a power of 2."""
    return 16 if size >= 48 else 8 if size >= 20 else 4 if size >= 13 else 1


def segment_keys(lines: list[str], found: list[Band]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The segments under which lines find each other: (number of the line, segment, whether it is at its place)."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    for number, band in enumerate(found):
        # A line also looks for shorter ones in the band below.
        inside = np.flatnonzero((lengths >= band.least) & (lengths < band.end + band.edits))
        width = (band.edits + 1) * band.size + band.edits
        step = max(CELLS // width, 1)
        for chosen in (inside[i : i + step] for i in range(0, len(inside), step)):
            text = "".join([lines[i][:width].ljust(width, "\0") for i in chosen])
            characters = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(chosen), width)
            for segment, places, own in _band_keys(characters, number, band):
                yield chosen[places], segment, own & (lengths[chosen[places]] < band.end)


def _band_keys(characters: np.ndarray, number: int, band: Band) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    width, pieces = characters.shape[1], _pieces(band.size)
    length = band.size - pieces + 1
    powers = np.full(width, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.zeros((len(characters), width + 1), np.uint64)
    np.cumsum(_mixed(characters.astype(np.uint64) + np.uint64(_BASE)) * powers, axis=1, out=sums[:, 1:])
    for i in range(band.edits + 1):
        before = min(i, band.edits - i)
        start, places = i * band.size - before, before + i + 1
        count = places + pieces - 1
        # The sums are scaled alike, so that a piece has one hash wherever it is.
        hashes = (sums[:, start + length : start + length + count] - sums[:, start : start + count]) * powers[width - count - start : width - start][::-1]
        least, size = _mixed(hashes), 1
        while size < pieces:
            least, size = np.minimum(least[:, :-size], least[:, size:]), 2 * size
        new = np.ones(least.shape, bool)
        new[:, :before] = least[:, :before] != least[:, 1 : before + 1]
        new[:, before + 1 :] = least[:, before + 1 :] != least[:, before:-1]
        line, place = np.nonzero(new)
        yield _mixed(least[line, place] + np.uint64(number * 1000 + i)), line, place == before


def possible_rows(keys: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """The keys, each line once a segment, of lines that share it with another one of near length.

    ``edits`` has the edits that a line may have, by length.
    """
    # By segment, length and line, a line at its place first.
    order = keys["segment"].astype(np.uint64) << np.uint64(32)
    order |= (keys["length"] >> 1).astype(np.uint64) << np.uint64(17)
    order |= (keys["line"].astype(np.uint64) & np.uint64(0xFFFF)) << np.uint64(1)
    order |= (1 - (keys["length"] & 1)).astype(np.uint64)
    keys = keys[np.argsort(order)]
    first = np.ones(len(keys), bool)
    first[1:] = (keys["segment"][1:] != keys["segment"][:-1]) | (keys["line"][1:] != keys["line"][:-1])
    keys = keys[first]
    lengths, own = (keys["length"] >> 1).astype(np.int64), (keys["length"] & 1).astype(bool)
    segments, at = keys["segment"], np.arange(len(keys))

    def meets(places: np.ndarray, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Of ``places``, those where a line at its place shares its segment with another one within its edits in length."""
        inside = np.flatnonzero((shorter >= 0) & (shorter < len(keys)) & (longer >= 0) & (longer < len(keys)))
        short, long = shorter[inside], longer[inside]
        gap = np.abs(lengths[long] - lengths[short])
        return places[inside[own[short] & (segments[short] == segments[long]) & (gap <= edits[np.minimum(lengths[short], lengths[long])])]]

    # Lines are in order of length, so the next one, or the next one at its place, is the nearest in length.
    found = np.zeros(len(keys), bool)
    before = np.concatenate([[-1], np.maximum.accumulate(np.where(own, at, -1))[:-1]])
    after = np.concatenate([np.minimum.accumulate(np.where(own, at, len(keys))[::-1])[::-1][1:], [len(keys)]])
    for shorter, longer in ((at, at + 1), (at, at - 1), (before, at), (after, at)):
        found[meets(at, shorter, longer)] = True
    return keys[found]


def sharing_lines(lines: DataFrame, found: list[Band]) -> DataFrame:
    """The lines (key, segment, own) of ``lines`` (key, line) that share a segment with another one of near length."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names = batch.column("line").to_pylist(), batch.column("key").to_numpy()
            parts = list(segment_keys(texts, found))
            if not parts:
                continue
            line, segment, own = [np.concatenate(column) for column in zip(*parts)]
            lengths = np.minimum(np.fromiter(map(len, texts), np.int64, len(texts)), LONGEST)
            keys = np.empty(len(line), KEY)
            keys["segment"], keys["line"], keys["length"] = segment >> np.uint64(32), names[line], 2 * lengths[line] + own
            group = (segment % np.uint64(GROUPS)).astype(np.int16)
            keys = keys[np.argsort(group, kind="stable")]
            ends = np.cumsum(np.bincount(group, minlength=GROUPS)) * KEY.itemsize
            offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32).tobytes())
            column = pa.Array.from_buffers(pa.binary(), GROUPS, [None, offsets, pa.py_buffer(keys.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS, dtype=np.int32)), column], ["group", "keys"])

    def shared(rows: pa.Table) -> pa.Table:
        edits = np.zeros(LONGEST + 1, np.int64)
        for band in found:
            edits[band.least :] = band.edits
        keys = possible_rows(np.frombuffer(b"".join(rows.column("keys").to_pylist()), KEY), edits)
        segment = (keys["segment"].astype(np.int64) << 16) + rows.column("group")[0].as_py()
        return pa.table({"key": keys["line"].copy(), "segment": segment, "own": (keys["length"] & 1).astype(bool)})

    return (
        lines.select("key", "line").mapInArrow(packed, "group int, keys binary")
        .groupBy("group").applyInArrow(shared, "key long, segment long, own boolean")
    )
