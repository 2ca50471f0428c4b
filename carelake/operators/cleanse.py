"""Cleansing operators applied when a layer is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_strings(df: DataFrame) -> DataFrame:
    """Remove outer spaces (U+0020 only) from every string column, in one projection."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.trim(f"`{name}`") for name in texts})


def stamp_layer(df: DataFrame, stamps: dict[str, Column]) -> DataFrame:
    """Append load stamps such as ``bronze_load_timestamp`` (replacing any
    column of the same name)."""
    return df.withColumns(stamps)
