"""Upsert by key without a table format: a DataFrame merge.

``target`` rows whose key matches a ``batch`` key are replaced, unmatched batch
rows are inserted, the rest of the target stays; nothing is deleted. Keys are
compared NULL-safely, so a NULL key is one key and a rerun does not insert it
again. New batch columns are added; older rows read NULL there.

The target is only filtered by the batch's keys (an anti join), so when the
batch is small, adaptive execution broadcasts the batch keys and the target is
streamed through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedup import latest_per_key


def _key_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys],
    )


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    ``batch`` must already hold one row per key. With ``order`` given, a
    matched key keeps whichever of the target and batch rows is greatest by
    ``order`` (so a late, older delivery cannot overwrite a newer row);
    without it the batch row always wins.
    """
    batch_keys = batch.select(*keys).alias("b")
    cond = _key_match("t", "b", keys)
    kept = target.alias("t").join(batch_keys, cond, "left_anti")
    if order:
        matched = target.alias("t").join(batch_keys, cond, "left_semi")
        incoming = latest_per_key(
            matched.unionByName(batch, allowMissingColumns=True), keys, order
        )
    else:
        incoming = batch
    return kept.unionByName(incoming, allowMissingColumns=True)
