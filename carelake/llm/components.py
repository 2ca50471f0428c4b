"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import staged


def components(edges: DataFrame) -> DataFrame:
    """Every node of edges (a, b) with the least node it is connected to, as (node, root).

    Each round links nodes to the least neighbour they know of, in turn for
    greater and smaller neighbours, until every component is a star around
    its least node. That takes few rounds even for long chains. Edges are
    grouped with partial sums and joined, so a node with very many edges is
    never gathered in one task.
    """
    current = staged(_ordered(edges), "edges")
    state = _fingerprint(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        greater = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = greater.groupBy("a").agg(F.min("b").alias("m"))
        smaller = greater.join(least, "a").select("b", "m").union(least)
        current = staged(_ordered(smaller.toDF("a", "b")), "edges")
        before, state = state, _fingerprint(current)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("x")).first()
    return row.n, row.x
