"""Line removal against a comparison of all lines."""

import random

import pytest
from pyspark.sql import functions as F

from carelake.llm import line_dedup, line_segments, queries


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def brute(rows, edits, least):
    """``edits`` is a function of a line's length."""
    lines = {line for _, t in rows for line in (t or "").split("\n") if len(line) >= least}
    stay = []
    for a in sorted(lines, key=lambda line: (-len(line), line)):
        if not any(len(b) - len(a) <= edits(len(a)) and distance(a, b) <= edits(len(a)) for b in stay):
            stay.append(a)
    seen, out = lines - set(stay), {}
    for i, t in rows:
        if t is None:
            out[i] = None
            continue
        kept = []
        for line in t.split("\n"):
            if not line.strip() or line not in seen:
                kept.append(line)
            seen.add(line)
        out[i] = "\n".join(kept)
    return out


def typo(draw, line):
    at = draw.randrange(len(line))
    return draw.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "漢" + line[at + 1 :]])


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_equals_all_pairs(spark, edits):
    draw = random.Random(edits)
    lines = ["".join(draw.choices("ab ", k=draw.randrange(0, 24))) for _ in range(60)]
    for _ in range(120):
        line = draw.choice(lines)
        for _ in range(draw.randrange(edits + 2)):
            line = typo(draw, line) if line else line
        lines.append(line)
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))) for i in range(80)] + [(80, None), (81, ""), (82, "\n\n")]
    docs = spark.createDataFrame([(t, i, "mine", 1) for i, t in rows], "text string, doc_id long, line string, key int")
    found = line_dedup.dedup_lines(docs, F.col("doc_id"), edits=edits, min_length=6)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == brute(rows, lambda n: edits, 6)


def test_longer_lines_may_differ_by_a_word(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 9))) for _ in range(40)]
    lines = [draw.choices(words, k=draw.choice([4, 8, 9, 16, 17, 34])) for _ in range(25)]
    lines += [["a", "line", "with", "one", "changed", word, "in", "its", "middle", "part"] for word in ("word", "name")]
    for line in lines[:25] * 2:
        at = draw.randrange(len(line))
        lines.append([*line[:at], *draw.choices(words, k=draw.randrange(3)), *line[at + 1 :]])
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, F.col("doc_id")).collect()}
    assert found == brute(rows, lambda n: 8 if n >= 80 else 4 if n >= 40 else 1, 20)
    assert sorted([found[25], found[26]]) == ["", rows[26][1]]


def test_a_chain_keeps_a_line_near_each_end(spark):
    chain = ["a line of a chain" + "x" * n for n in range(4, 10)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, F.col("doc_id"), edits=1, min_length=6).collect()}
    assert [i for i, text in sorted(found.items()) if text] == [1, 3, 5]


def test_short_repeated_lines_go(spark):
    docs = spark.createDataFrame([(1, "Share\n\nfirst"), (2, "Share\n\n \nShade\nfirst")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, F.col("doc_id")).collect()}
    assert found == {1: "Share\n\nfirst", 2: "\n \nShade"}


def test_edit_distance(spark):
    draw = random.Random(0)
    pairs = [("", ""), ("a", ""), ("ab", "ba"), ("kitten", "sitting")]
    for _ in range(300):
        a = "".join(draw.choices("abc", k=draw.randrange(1, 9)))
        b = a
        for _ in range(draw.randrange(5)):
            b = typo(draw, b) if b else b
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        rows = df.select("a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
        assert [r.near for r in rows] == [distance(r.a, r.b) <= edits for r in rows]


def test_odd_rows(spark, odd_dir):
    line = "a line that is long enough"
    rows = [(None, line), (3, line), (3, line), (3, "other\n" + line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(str(r.text) for r in line_dedup.dedup_lines(docs, F.col("doc_id")).collect())
    assert found in (["", "", "", "other\n" + line], ["", line, line, "other"])  # by the texts' hashes
    assert line_dedup.dedup_lines(docs.where("false"), F.col("doc_id")).count() == 0
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert queries.document_lines(spark, odd_dir).count() == documents.count()


def test_short_segments_lie_in_narrow_bands():
    bands = line_dedup.bands(line_dedup.EDITS)
    assert bands[0].least == 20 and all(a.end == b.least for a, b in zip(bands, bands[1:]))
    # A line looks for near lines in its band and the one before only.
    assert all(b.end - b.least > b.edits for b in bands)
    assert all(b.end <= 1.5 * b.least for b in bands if b.size < line_dedup.CHANCE_SIZE)


def test_a_line_needs_few_keys_to_find_near_ones():
    draw = random.Random(3)
    lines = ["".join(draw.choices("abcdefgh ", k=draw.randrange(200, 600))) for _ in range(200)]
    shifted = ["xyz" + line[3:90] + line[93:] + "xyz" for line in lines]
    found = line_dedup.bands(line_dedup.EDITS)
    keys = [list(line_segments.segment_keys(some, found)) for some in (lines, shifted)]
    # Their segments lie at 45 places.
    assert all(sum(len(line) for line, _, _ in parts) < 35 * len(lines) for parts in keys)
    own, others = [{(i, s) for line, segment, _ in parts for i, s in zip(line.tolist(), segment.tolist())} for parts in keys]
    assert {i for i, _ in own & others} == set(range(len(lines)))
