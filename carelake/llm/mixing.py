"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources weigh the same) and 1 (they weigh by size). The exponent is found
by bisection, from the entropy that the weights should have or from the most
times that any document may be repeated.

The weights are then realised as passes over each source. Its documents fall
into blocks, and every pass takes the blocks in another order. The last pass
ends in the block where the source's token budget is reached.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.shared import packed

BLOCKS = 64
_MAX_SOURCES = 1_000_000


def weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    raised = (tokens / tokens.sum()) ** exponent
    return raised / raised.sum()


def repeats(tokens: np.ndarray, exponent: float, budget: float | None) -> np.ndarray:
    """Passes over each source. Without a budget: as few as use every document at least once."""
    passes = weights(tokens, exponent) / tokens
    return passes / passes.min() if budget is None else passes * budget


def _bisect(fits, low: float = 0.0, high: float = 1.0) -> float:
    """The least exponent that fits; ``high`` must fit."""
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def exponent_for_repeats(tokens: np.ndarray, most: float, budget: float | None = None) -> float:
    """The flattest weights that repeat no source more than ``most`` times."""
    if (repeats(tokens, 1.0, budget) > most * (1 + 1e-9)).any():
        raise ValueError("the budget needs more repeats than allowed")
    return _bisect(lambda a: (repeats(tokens, a, budget) <= most * (1 + 1e-9)).all())


def exponent_for_entropy(tokens: np.ndarray, entropy: float) -> float:
    """The exponent whose weights have this entropy in nats, or the nearest that can be reached."""

    def found(a: float) -> float:
        w = weights(tokens, a)
        return float(-(w * np.log(w)).sum())

    return 1.0 if found(1.0) > entropy else _bisect(lambda a: found(a) <= entropy)


def _place(source: Column, epoch: Column, block: Column) -> Column:
    """The block's place in a pass: an affine permutation drawn for source and pass."""
    drawn = F.xxhash64(source, epoch)
    factor = F.pmod(drawn, F.lit(BLOCKS // 2)) * 2 + 1
    shift = F.pmod(F.shiftright(drawn, 32), F.lit(BLOCKS))
    return F.pmod(factor * block + shift, F.lit(BLOCKS))


def mix_sources(
    docs: DataFrame,
    source: Column,
    doc_id: Column,
    tokens: Column,
    max_repeats: float | None = None,
    entropy: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """The documents to train on, as (row, epoch, position).

    ``row`` is the whole document, once for each pass that takes it. Read in
    order of ``position`` (0 to 1), every stretch holds the sources at their
    target weights. Give either ``max_repeats`` or ``entropy``. ``budget`` is
    the number of tokens to draw; without it every document is drawn at
    least once.

    NULL is a source like any other. A source without any tokens is taken
    once. Rows with equal ids always go together. Sources are few: over a
    million are refused.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    drawn = F.xxhash64(doc_id, F.lit("block"))
    keyed = packed(
        docs,
        source=F.xxhash64(source),
        block=F.pmod(drawn, F.lit(BLOCKS)),
        part=F.pmod(F.shiftright(drawn, 8), F.lit(1 << 30)) / (1 << 30),
        tokens=F.coalesce(tokens, F.lit(0)).cast("long"),
    )
    blocks = keyed.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    passes = _passes(blocks, max_repeats, entropy, budget)
    whole = F.floor("repeats")
    last_pass = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        blocks.join(passes, "source")
        .withColumn("place", _place(F.col("source"), whole, F.col("block")))
        .withColumn("wanted", (F.col("repeats") - whole) * F.col("source_tokens") - F.coalesce(F.sum("tokens").over(last_pass), F.lit(0)))
        .select("source", "block", "repeats", F.when(F.col("tokens") > 0, F.col("wanted") / F.col("tokens")).otherwise(0.0).alias("taken"))
    )
    times = F.floor("repeats") + (F.col("part") < F.col("taken")).cast("long")
    epochs = F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1))
    within = (_place(F.col("source"), F.col("epoch"), F.col("block")) + F.col("part")) / BLOCKS
    return (
        keyed.join(plan, ["source", "block"])
        .select("row", "source", "block", "part", "repeats", F.explode(epochs).alias("epoch"))
        .select("row", F.col("epoch").cast("int").alias("epoch"), F.least((F.col("epoch") + within) / F.col("repeats"), F.lit(1.0)).alias("position"))
    )


def _passes(blocks: DataFrame, max_repeats: float | None, entropy: float | None, budget: float | None) -> DataFrame:
    """(source, source_tokens, repeats) for every source."""
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").limit(_MAX_SOURCES + 1).collect()
    if len(sources) > _MAX_SOURCES:
        raise ValueError("too many sources")
    full = [r for r in sources if r.tokens]
    passes = [(r.source, 0, 1.0) for r in sources if not r.tokens]
    if full:
        tokens = np.array([r.tokens for r in full], dtype=np.float64)
        exponent = exponent_for_entropy(tokens, entropy) if max_repeats is None else exponent_for_repeats(tokens, max_repeats, budget)
        # Passes that are whole but for rounding are whole.
        found = np.round(repeats(tokens, exponent, budget), 9).tolist()
        passes += [(r.source, r.tokens, n) for r, n in zip(full, found)]
    return blocks.sparkSession.createDataFrame(passes, "source long, source_tokens long, repeats double")
