"""CSV feed files as they land from the hospital systems.

Columns are matched by header name, so files of one feed may differ in their
columns and in the order of them. Only the first line of each file is read to
find out; files with the same header are then read together.

Every column is read as text: inferring types would turn a phone number like
``0123`` into 123 and costs an extra pass over the file. Malformed lines are
tolerated, and quoted values that span lines, such as addresses, are kept whole.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.feeds import DELIVERED_AT, DELIVERY_COLUMNS, DELIVERY_FILE
from carelake.functions.text import normalize_header
from carelake.sources.files import first_line, list_files

#: Threads that read the headers of landed files.
_HEADER_READERS = 16


def csv_reader(reader, multi_line: bool = True):
    """CSV options of the hospital feeds. Values that span lines make each file
    one task; feeds without any can be read with ``multi_line`` off."""
    return (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
        # No value equals this one, so a quoted empty text isn't taken for a missing value.
        .option("nullValue", "\0")
    )


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; none for an empty file."""
    line = first_line(spark, path)
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def read_csv_feed(
    spark: SparkSession,
    paths: str | Iterable[str],
    columns: Sequence[str] = (),
    *,
    infer_schema: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header line, given as folders or files.

    Headers are the same column if their normalized names are equal. Those named
    in ``columns`` come first and in this order, NULL in files without them;
    other columns of any file follow, as the first file spells them. ``delivery_file`` and ``delivered_at`` are taken from the files'
    own columns of these names, otherwise from the name and modification time
    of each file.
    """
    spelled = {normalize_header(c): c for c in columns}
    wanted = list(spelled)
    files = [f for path in ([paths] if isinstance(paths, str) else paths) for f in list_files(spark, path)]
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: file_header(spark, f), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:
            by_header.setdefault(header, []).append(file)
            spelled = {normalize_header(h): h for h in header} | spelled
    parts = [_read_alike(spark, alike, header, infer_schema, multi_line) for header, alike in sorted(by_header.items())]
    texts = [StructField(c, StringType()) for c in wanted]
    empty = spark.createDataFrame([], StructType(texts)).withColumns(
        {DELIVERY_FILE: F.lit(None).cast("string"), DELIVERED_AT: F.lit(None).cast("timestamp")}
    )
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts or [empty])
    added = [c for c in found.columns if c not in (*wanted, *DELIVERY_COLUMNS)]
    missing = {c: F.lit(None).cast("string") for c in wanted if c not in found.columns}
    named = [missing.get(c, F.col(c)).alias(spelled[c]) for c in (*wanted, *added)]
    return found.select(*named, *DELIVERY_COLUMNS)


def _read_alike(spark: SparkSession, files: list[str], header: tuple[str, ...], infer_schema: bool, multi_line: bool) -> DataFrame:
    """Files that all have the same header."""
    names = [normalize_header(h) for h in header]
    if len(set(names)) < len(names):
        raise ValueError(f"headers collide after normalization: {sorted(header)}")
    reader = csv_reader(spark.read, multi_line)
    if infer_schema:
        rows = reader.option("inferSchema", True).csv(files)
        rows = rows.withColumnsRenamed(dict(zip(rows.columns, names)))
    else:
        rows = reader.schema(StructType([StructField(n, StringType()) for n in names])).csv(files)
    stamps = {DELIVERY_FILE: F.col("_metadata.file_name"), DELIVERED_AT: F.col("_metadata.file_modification_time")}
    if DELIVERED_AT in names:
        stamps[DELIVERED_AT] = F.col(DELIVERED_AT).try_cast("timestamp")
    if DELIVERY_FILE in names:
        stamps[DELIVERY_FILE] = F.col(DELIVERY_FILE).cast("string")
    return rows.select(*[n for n in names if n not in DELIVERY_COLUMNS], *[c.alias(n) for n, c in stamps.items()])
