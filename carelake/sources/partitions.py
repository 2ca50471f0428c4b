"""Stored tables that are updated in place, partition by partition.

The rows of such a table lie in folders by a hash of their key. An update reads
and rewrites only the folders that hold keys of the new rows, with Spark's
dynamic partition overwrite; the files of all others stay as they are. It is
the hash by which a shuffle deals rows to tasks, so rows that were grouped by
key are written from where they are.

The new content of the folders is written aside first and recorded in a small
merge file; then it replaces the folders. An update that stops before the record
leaves the table as it was. One that stops later is finished from the recorded
content by the next reader or update. A table has one writer at a time.

While one run alone has written a table, new folders are moved to their place.
Folders of earlier runs aren't the library's to remove, so Spark overwrites them.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators.key_bitmap import key_matches
from carelake.sources.files import list_dirs, list_names, move, path_exists, read_text, remove_own_folder, write_text

PARTITION = "key_partition"
HASH = "murmur3"
#: Stored rows have hashes of their content, which the default codec leaves at full length.
COMPRESSION = "zstd"

#: Most rows of a batch whose keys are broadcast. It also has at most a tenth of the rows beside it.
SMALL_BATCH = 1_000_000
#: 64-bit words in the bitmap that is broadcast for the keys of other batches, and the rows up to which it tells keys apart.
BITMAP_WORDS = 1 << 20
BITMAP_ROWS = 20_000_000
#: Each merge of some rows can add a file to a partition; after so many, the next one groups all rows again.
SMALL_MERGES = 8

_MERGES, _STAGED, _DONE = "_merges", "_staged", ".done"
#: Prefix of replaced folders, which Spark doesn't read.
_OLD = ".old-"
#: Marks the tables that this run alone has written.
_RUN = uuid.uuid4().hex


class PartitionedTable:
    """A table in one folder, partitioned by a hash of ``keys`` (needed for updates only).

    A new table gets ``partitions`` partitions for good, by default as many as
    shuffles have; at some hundred MB each, updates rewrite little.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), partitions: int | None = None):
        self.spark, self.path, self.keys = spark, path, tuple(keys)
        self._new_partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # what the table holds ---------------------------------------------------
    def _merges(self) -> list[str]:
        return sorted(list_names(self.spark, posixpath.join(self.path, _MERGES)))

    def _record(self) -> dict | None:
        """The last merge, finished now if it stopped while it replaced partitions."""
        names = self._merges()
        records = [n for n in names if n.endswith(".json")]
        if not records:
            return None
        path = posixpath.join(self.path, _MERGES, records[-1])
        record = json.loads(read_text(self.spark, path))
        if records[-1] + _DONE not in names:
            self._replace_partitions(record)
            write_text(self.spark, path + _DONE, "")
        return record

    def exists(self) -> bool:
        return bool(self._merges())

    def merged_parts(self) -> set[str]:
        """The names that earlier updates gave for what they merged."""
        record = self._record()
        return set(record["parts"]) if record else set()

    def read(self) -> DataFrame:
        """The table's rows. Rows written before a column was added have NULL there."""
        record = self._record()
        if record is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read(self.path, record).drop(PARTITION)

    def _read(self, path: str, record: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(record["schema"])).parquet(path)

    # updates ------------------------------------------------------------------
    def _partition(self, record: dict) -> Column:
        # Tables whose record names no hash were dealt by this one.
        hashed = F.hash if record.get("hash") == HASH else F.xxhash64
        return F.pmod(hashed(*self.keys), F.lit(record["partitions"])).cast("int")

    def beside(self, batch: DataFrame) -> DataFrame | None:
        """The stored rows that can share a key with ``batch``, None for a table that doesn't exist yet."""
        record = self._record()
        return None if record is None else self._split(record, batch)[0].drop(PARTITION)

    def _split(self, record: dict, batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """The rows of the partitions that hold keys of ``batch``, parted into those that can
        have its keys and the others, which then need no shuffle. All are in the first part
        if most can have its keys, if the batch is very large, or after many merges."""
        # At most one row per partition.
        touched = batch.groupBy(self._partition(record).alias(PARTITION)).count().collect()
        rows = self._read(self.path, record).where(F.col(PARTITION).isin([r[0] for r in touched]))
        size = sum(r[1] for r in touched)
        if size > BITMAP_ROWS or record.get("small_merges", 0) >= SMALL_MERGES:
            return rows, None
        stored = rows.count()
        if size > SMALL_BATCH or size * 10 > stored:
            # Some keys a word: fewer words are then shuffled than the batch has rows.
            hashed, words = F.xxhash64(*self.keys), min(size // 8 + 1, BITMAP_WORDS)
            same, others = [key_matches(rows, hashed, batch, hashed, words, how) for how in ("left_semi", "left_anti")]
            return (same, others) if same.count() * 5 < stored * 4 else (rows, None)
        keys = F.broadcast(batch.select(*[F.col(k).alias(f"batch_{k}") for k in self.keys]).distinct())
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"batch_{k}")) for k in self.keys])
        return rows.join(keys, same, "left_semi"), rows.join(keys, same, "left_anti")

    def update(self, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: Sequence[str] = ()) -> None:
        """Replace the partitions that hold keys of ``batch`` by ``merge(rows
        there, batch)``, which groups by key and returns one row each. ``merge`` gets None
        for a table that doesn't exist yet. ``parts`` are remembered as merged.
        """
        record = self._record()
        dealt = {"partitions": record["partitions"], "hash": record.get("hash")} if record else {"partitions": self._new_partitions, "hash": HASH}
        current, others = self._split(record, batch) if record else (None, None)
        merged = self._placed(merge(None if current is None else current.drop(PARTITION), batch), dealt)
        if others is not None:
            merged = merged.unionByName(others, allowMissingColumns=True)
        staged = posixpath.join(self.path, _STAGED, uuid.uuid4().hex) if record else None
        # A new table has no readers yet, so its rows need not be written aside.
        merged.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(PARTITION).parquet(staged or self.path)
        done = sorted({*(record["parts"] if record else ()), *parts})
        run = _RUN if record is None or record.get("run") == _RUN else None
        new = {**dealt, "schema": merged.schema.jsonValue(), "staged": staged, "parts": done, "run": run}
        new["small_merges"] = 0 if others is None else record.get("small_merges", 0) + 1
        name = f"{len([n for n in self._merges() if n.endswith('.json')]):08d}.json"
        write_text(self.spark, posixpath.join(self.path, _MERGES, name), json.dumps(new))
        self._replace_partitions(new)
        write_text(self.spark, posixpath.join(self.path, _MERGES, name + _DONE), "")
        if staged:
            remove_own_folder(self.spark, staged)

    def _placed(self, merged: DataFrame, dealt: dict) -> DataFrame:
        """Rows that were grouped by key, with their partition; a partition's rows are in one task.

        Keys are unique by now, so partitions are of even size however often a key was delivered.
        """
        placed = merged.withColumn(PARTITION, self._partition(dealt))
        as_shuffled = {"partitions": int(self.spark.conf.get("spark.sql.shuffle.partitions")), "hash": HASH}
        return placed if dealt == as_shuffled else placed.repartition(PARTITION)

    def _replace_partitions(self, record: dict) -> None:
        if record["staged"] is None:
            return
        if record.get("run") == _RUN:
            self._move_partitions(record["staged"])
            return
        rows = self._read(record["staged"], record)
        writer = rows.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION).parquet(self.path)

    def _move_partitions(self, staged: str) -> None:
        """Swap the staged folders with those in place. When it stops, those not yet swapped are still staged."""
        for name in list_dirs(self.spark, staged):
            if name.startswith(f"{PARTITION}="):
                new, place = posixpath.join(staged, name), posixpath.join(self.path, name)
                if path_exists(self.spark, place):
                    move(self.spark, place, posixpath.join(staged, _OLD + name))
                move(self.spark, new, place)
