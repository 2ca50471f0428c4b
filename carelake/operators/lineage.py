"""Landing operators: header normalization, lineage columns and record hashes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import utc_date_text
from carelake.functions.text import normalize_header


def normalize_headers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column with ``normalize_header`` in one projection.

    Columns named in ``keep`` keep their names. Two headers that normalize to
    the same name raise ``ValueError`` instead of silently shadowing each other.
    """
    names = [c if c in keep else normalize_header(c) for c in df.columns]
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        raise ValueError(f"headers collide after normalization: {clashes}")
    return df.toDF(*names)


def record_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the non-NULL values joined by ``|`` in column
    order. NULLs are skipped, so ``(a, NULL, b)`` and ``(a, b, NULL)`` hash
    alike: the hash is a change marker, never a key."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))


def add_lineage(
    df: DataFrame,
    source_columns: Sequence[str],
    ingestion_ts: Column,
    source_file: Column,
    hashed_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Project the source columns and append the four lineage columns:
    ``ingestion_timestamp``, ``source_file_name``, ``load_date`` (UTC date of
    the ingestion instant as ``yyyy-MM-dd``) and ``record_hash``, over all
    source columns or the ``hashed_columns``."""
    return df.select(
        *[F.col(c) for c in source_columns],
        ingestion_ts.alias("ingestion_timestamp"),
        source_file.alias("source_file_name"),
        utc_date_text(ingestion_ts).alias("load_date"),
        record_hash(source_columns if hashed_columns is None else hashed_columns).alias("record_hash"),
    )
