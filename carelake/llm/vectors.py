"""Searches of a query set against all vectors, shard by shard.

Vectors are dealt by a hash of their id to shards of bounded size, queries to
blocks. Every shard is turned into an index once, and the indexes are staged
in the shared folder. Each pair of shard and block is then one unit of work
that returns only its best rows, and Spark merges those per query. Memory
therefore depends on the shard and block sizes alone.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.shared import staged


def is_finite(vector: Column) -> Column:
    """Whether all components are numbers; NULL for a NULL vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def vectors(df: DataFrame, vec_id: Column, vector: Column) -> DataFrame:
    """The usable vectors as (id long, vector array<double>), one per id.

    Rows without an id and vectors that are NULL or hold NULL or non-finite
    components are left out. Of different vectors under one id the least in
    array order counts.
    """
    rows = df.select(vec_id.cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))


def fits_single(array: np.ndarray) -> bool:
    """Whether single precision holds these doubles exactly."""
    return array.dtype == np.float64 and bool((np.abs(array) < 1e38).all() and (array.astype(np.float32) == array).all())


def to_bytes(**arrays: np.ndarray) -> bytes:
    """Named arrays; doubles take half the space if they lose nothing by it."""
    out = io.BytesIO()
    np.savez(out, **{name: a.astype(np.float32) if fits_single(a) else a for name, a in arrays.items()})
    return out.getvalue()


def from_bytes(content: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(content)) as arrays:
        return {name: a.astype(np.float64) if a.dtype == np.float32 else a for name, a in arrays.items()}


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _grouped(rows: DataFrame, group_rows: int, name: str, build: Callable[..., dict[str, np.ndarray]]) -> tuple[DataFrame, int]:
    """One row (name, binary) for each group of about ``group_rows`` vectors, staged; and the number of groups."""
    groups = max(1, -(-rows.count() // group_rows))

    def built(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy())
        content = to_bytes(**build(table["id"].to_numpy()[order], matrix(table["vector"])[order]))
        return pa.table({name: table[name][:1], f"{name}_data": pa.array([content], pa.binary())})

    grouped = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return staged(grouped.groupBy(name).applyInArrow(built, f"{name} int, {name}_data binary"), f"vectors-{name}"), groups


def search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    score_type: str,
    build: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    probe: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Each query's best ``k`` rows as (query_id, rank, vec_id, score).

    ``rows`` and ``queries`` come from ``vectors``. ``build(ids, matrix)``
    makes a shard's index as named arrays; ``probe(index, query_ids,
    query_matrix)`` returns the query ids, row ids and scores of at least
    the best k rows of the shard for every query. Equal scores are ranked by
    the smaller row id. Scores are ``double`` distances, least first, or
    ``long`` products, greatest first.
    """
    kind = pa.float64() if score_type == "double" else pa.int64()
    shards, n_shards = _grouped(rows, shard_rows, "shard", build)
    blocks, n_blocks = _grouped(queries, block_rows, "block", lambda ids, vectors: {"ids": ids, "vectors": vectors})
    # Each pair is a group of two rows. A join would hold one side whole wherever Spark chose to broadcast it.
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).unionByName(
        blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))), allowMissingColumns=True
    )

    def probed(pair: pa.Table) -> pa.Table:
        index, asked = (pair[name].drop_null() for name in ("shard_data", "block_data"))
        # The hash may leave a shard or block without rows.
        found = [np.array([])] * 3
        if len(index) and len(asked):
            queries = from_bytes(asked[0].as_py())
            found = probe(from_bytes(index[0].as_py()), queries["ids"], queries["vectors"])
        return pa.table({name: pa.array(values, t) for name, values, t in zip(("query_id", "vec_id", "score"), found, (pa.int64(), pa.int64(), kind))})

    hits = pairs.groupBy("shard", "block").applyInArrow(probed, f"query_id long, vec_id long, score {score_type}")
    score = F.col("score") if score_type == "double" else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
