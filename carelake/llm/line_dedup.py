"""Removal of repeated and nearly repeated lines from a corpus.

Equal lines are found by hash. Nearly equal ones come from a segment-partition
edit join: lines that share a segment are found first (``line_segments``), by
hashes alone. Only those of near length and letters are then read again, and
verified by edit distance, each pair once.

The longer a line, the more edits it may have, and the longer its segments:
lengths fall into bands, and a line also looks for near ones in the band below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.edit_distance import within_edits
from carelake.llm.line_segments import Band, sharing_lines
from carelake.llm.shared import packed, staged, unpacked
from carelake.operators.key_bitmap import key_matches

SEPARATOR = "\n"
#: Edits that lines may be apart, from a least length on: a typo in short lines, a changed word in longer ones.
EDITS = ((20, 1), (40, 4), (80, 8))
#: Characters that are counted to tell lines apart before their texts are compared.
LETTERS = " etaoinsrhldcu"
#: Segments of fewer characters are often shared by chance.
CHANCE_SIZE = 32
#: 64-bit words in the bitmap that is broadcast to leave out lines that share no segment.
BITMAP_WORDS = 1 << 19


def bands(edits: tuple[tuple[int, int], ...]) -> list[Band]:
    """The bands of (least length, edits) pairs, up to some thousand characters.

    Short segments are in many lines by chance. Their bands are narrow, so that segments are
    nearly as long as the lines allow; elsewhere lengths double. No band is narrower than
    the edits below it, so lines near to a line are in its band or the one before.
    """
    out = []
    for (least, k), end in zip(edits, [*[n for n, _ in edits[1:]], 1 << 31]):
        while least < end:
            size = least // (k + 1)
            width = max(least // 4, k + 1) if size < CHANCE_SIZE else least
            upper = least + width if least < 5000 and least + 2 * width <= end else end
            out.append(Band(least, upper, k, size))
            least = upper
    return out


def dedup_lines(
    docs: DataFrame, doc_id: Column, text: str = "text", edits: int | tuple[tuple[int, int], ...] = EDITS, min_length: int = 20
) -> DataFrame:
    """The documents without lines that the corpus holds elsewhere.

    A line stays at its first place, by least ``doc_id`` and then position,
    and goes everywhere else. It goes altogether when a longer line, or an
    equally long one that sorts before it, is within ``edits`` edits and
    stays itself; of lines that differ by a typo or a word, the longest thus
    stays, and every line that goes has a near one that stays. ``edits``
    is a number for all lines of at least ``min_length`` characters, or pairs
    of a least length and the edits from there on. Shorter lines go only when
    they are equal to another one, and blank lines always stay.

    No document goes: one whose lines all go has an empty text. A NULL text
    stays NULL. Rows with equal id and text count as one document. NULL ids
    come last.
    """
    lines = F.split(F.col(f"`{text}`"), SEPARATOR)
    found = docs.select(
        doc_id.alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), F.posexplode(lines).alias("position", "line")
    ).where(F.col("line").rlike(r"\S"))
    key, check = F.xxhash64("line"), F.xxhash64(F.lit(1), "line")
    places = staged(found.select("doc_id", "text_key", "position", key.alias("key"), check.alias("check")), "lines")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "position")).alias("first")
    repeated = places.groupBy("key", "check").agg(F.count("*").alias("n"), first).where("n > 1").select(
        "key", "check", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_text"), F.col("first.position").alias("first_position")
    )
    nowhere = F.lit(None)
    near = _nearly_repeated(found.select(key.alias("key"), "line"), bands(((min_length, edits),) if isinstance(edits, int) else edits)).select(
        "key", check.alias("check"), nowhere.alias("first_id"), nowhere.alias("first_text"), nowhere.alias("first_position")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_text")) & (F.col("position") == F.col("first_position"))
    gone = (
        places.join(repeated.union(near), ["key", "check"])
        .where(~F.coalesce(is_first, F.lit(False)))
        .groupBy(F.xxhash64("doc_id").alias("id_key"), "text_key")
        .agg(F.collect_set("position").alias("gone"))
    )
    keyed = packed(docs, id_key=F.xxhash64(doc_id), text_key=F.xxhash64(f"`{text}`"))
    whole = F.col("row").getField(text)
    all_lines = F.split(whole, SEPARATOR)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "gone")
    shorter = F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), SEPARATOR)
    joined = keyed.join(gone, ["id_key", "text_key"], "left")
    return unpacked(joined, docs.columns, **{text: F.when(F.col("gone").isNull(), whole).otherwise(shorter)})


def letter_counts(line: Column) -> tuple[Column, Column]:
    """How often a line has each of some frequent letters, and how many other characters it has: 8 bits each, up to 255."""
    counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS]
    parts = [F.least(n, F.lit(255)).cast("long") for n in [*counts, F.length(line) - sum(counts)]]
    low, high = [reduce(Column.bitwiseOR, [F.shiftleft(n, 8 * i) for i, n in enumerate(half)]) for half in (parts[:8], parts[8:])]
    return low, high


def may_be_near(counts: list[Column], longer: list[Column], edits: Column) -> Column:
    """Whether two lines can be within ``edits`` edits by their letter counts: an edit adds at most one letter."""

    def count(packed: Column, i: int) -> Column:
        return F.shiftright(packed, 8 * i).bitwiseAND(F.lit(255))

    return sum(F.greatest(count(b, i) - count(a, i), F.lit(0)) for a, b in zip(counts, longer) for i in range(8)) <= edits


def _nearly_repeated(lines: DataFrame, found: list[Band]) -> DataFrame:
    """The lines (key, line) that are near to a longer or earlier line that stays."""
    lines = lines.where(F.length("line") >= found[0].least)
    sharing = staged(sharing_lines(lines, found), "shared-segments")
    texts = _matching(lines, "key", sharing).groupBy("key").agg(F.first("line").alias("line"))
    low, high = letter_counts(F.col("line"))
    texts = staged(texts.withColumns({"n": F.length("line"), "low": low, "high": high}), "candidate-texts")
    candidates = staged(sharing.join(texts.drop("line"), "key"), "candidate-lines")

    def behind(pairs: DataFrame) -> DataFrame:
        """The lines of (key, longer_key) pairs that are near to the other one, if that is ahead of them."""
        longer = texts.select(F.col("key").alias("longer_key"), F.col("line").alias("longer_line"), F.col("n").alias("longer_n"))
        both = pairs.distinct().join(texts.select("key", "line", "n"), "key").join(longer, "longer_key")
        ahead = (F.col("longer_n") > F.col("n")) | ((F.col("longer_n") == F.col("n")) & (F.col("longer_line") < F.col("line")))
        return staged(both.where(ahead).where(within_edits(F.col("line"), F.col("longer_line"), _edits(found))).select("key").distinct(), "lines-behind")

    def behind_any(some: DataFrame, others: DataFrame) -> DataFrame:
        """Those of ``some`` lines that are near to one of the ``others`` ahead of them."""
        shorter, longer = _shorter(candidates.join(some, "key"), found), _longer(candidates.join(others, "key"), found)
        return behind(shorter.join(longer, _meet() & (F.col("key") != F.col("longer_key")) & _alike()).select("key", "longer_key"))

    # Most lines that are near to any are near to the next one by length. This spares large groups of near lines a comparison of all.
    keys = texts.select("key")
    open_lines = behind(_next_lines(candidates, found))
    open_lines = staged(open_lines.union(behind_any(keys.join(open_lines, "key", "left_anti"), keys)), "open-lines")
    # A line with no near line ahead stays. Those near to it go, and no longer count against
    # others, of which some may thus stay. Few lines are left after the first turn.
    kept, gone = keys.join(open_lines, "key", "left_anti"), open_lines.where("false")
    while not open_lines.isEmpty():
        near_kept = behind_any(open_lines, kept)
        gone = gone.union(near_kept)
        rest = staged(open_lines.join(near_kept, "key", "left_anti"), "open-lines")
        open_lines = behind_any(rest, rest)
        kept = rest.join(open_lines, "key", "left_anti")
    return texts.join(gone, "key").select("key", "line")


def _edits(found: list[Band]) -> Column:
    """The edits that a line of length ``n`` may have."""
    return F.coalesce(*[F.when(F.col("n") >= band.least, band.edits) for band in reversed(found)])


def _next_lines(candidates: DataFrame, found: list[Band]) -> DataFrame:
    """Pairs (key, longer_key) of lines that follow each other under a segment by length, of equally long ones either way."""
    order = Window.partitionBy("segment").orderBy("n", "key")
    following = F.lead(F.struct("key", "n", "low", "high")).over(order)
    pairs = candidates.withColumn("next", following).select("*", *[F.col(f"next.{c}").alias(f"longer_{c}") for c in ("key", "n", "low", "high")])
    pairs = pairs.withColumn("edits", _edits(found)).where(_alike())
    turned = pairs.where("n = longer_n").select(F.col("longer_key").alias("key"), F.col("key").alias("longer_key"))
    return pairs.select("key", "longer_key").union(turned)


def _meet() -> Column:
    """Lines that share a segment meet only if their lengths do: in a span of lengths, or in two neighbouring ones."""
    return (F.col("segment") == F.col("longer_segment")) & (F.col("span") == F.col("longer_span"))


def _alike() -> Column:
    """Whether a line and one that isn't shorter can be near by length and letters."""
    letters = may_be_near([F.col("low"), F.col("high")], [F.col("longer_low"), F.col("longer_high")], F.col("edits"))
    return F.col("longer_n").between(F.col("n"), F.col("n") + F.col("edits")) & letters


def _shorter(rows: DataFrame, found: list[Band]) -> DataFrame:
    """Lines of length ``n`` under their own segments, with their span of lengths and the edits that they may have."""
    return rows.where("own").withColumns({"span": F.floor(F.col("n") / _span(found)), "edits": _edits(found)})


def _longer(rows: DataFrame, found: list[Band]) -> DataFrame:
    """Lines of length ``n`` under each span in which a shorter near line can be; all columns are named ``longer_``."""
    span = _span(found)
    spans = F.array_distinct(F.array(F.floor(F.col("n") / span), F.floor((F.col("n") - span + 1) / span)))
    return rows.select(*[F.col(c).alias(f"longer_{c}") for c in ("segment", "key", "n", "low", "high")], F.explode(spans).alias("longer_span"))


def _span(found: list[Band]) -> int:
    return max(band.edits for band in found) + 1


def _matching(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key, a hash, is among the ``wanted`` ones; most others are left out before the shuffle."""
    # An inner join: Spark would move a semi join below the bitmap, and so shuffle all rows.
    likely = key_matches(rows, F.col(key), wanted, F.col(key), BITMAP_WORDS, "inner").select(*rows.columns)
    return likely.join(wanted.select(key).distinct(), key).select(*rows.columns)
