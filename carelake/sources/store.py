"""The layered table store: raw, bronze, silver and gold tables as Parquet
directories under one root.

* Append tables (raw history, rejection log) are plain Parquet datasets that
  grow by appends; reads merge schemas, so a new column in a later append reads
  NULL for older rows.
* Replaced tables (bronze, silver, gold) are written whole to a fresh version
  directory ``<table>/v=<version>``. Spark's commit marker ``_SUCCESS`` makes a
  version visible and readers take the greatest committed version, so a
  table can be rebuilt from its own previous state (the bronze upsert) and a
  failed write never leaves a half-written current version.

* Tables updated in place (bronze) are partitioned by a hash of their key; see
  ``carelake.sources.partitions``.

All file-system calls go through Hadoop's FileSystem API, so the root can be
any Hadoop-supported URI (HDFS, object stores, local).
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.files import list_dirs, list_names, path_exists, write_text
from carelake.sources.partitions import COMPRESSION, PartitionedTable

#: Ending of the empty file that marks a version as retired.
_RETIRED = ".retired"
_VERSION_DIR = re.compile(r"^v=(\d{20})-([0-9a-f]{8})$")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and Spark runs in local mode (tests, a
    laptop), a fresh temporary folder is created and registered as the
    checkpoint folder. On a cluster an unset folder is an error: a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for pipeline tables")
    folder = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_warehouse_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one pipeline run's tables under the shared folder."""
    return posixpath.join(shared_work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that what follows
    depends on stored rows only."""
    path = new_warehouse_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Tables of one warehouse root, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    # append tables -----------------------------------------------------
    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").option("compression", COMPRESSION).parquet(self.path(name))

    def write_part(self, df: DataFrame, name: str, part: str) -> None:
        """Write one named part of an append table, replacing that part only.
        Used by streaming batches so a replayed batch rewrites, not repeats."""
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(posixpath.join(self.path(name), part))

    def parts(self, name: str, prefix: str = "") -> dict[str, str]:
        """An append table's committed parts whose names start with
        ``prefix``, each with an id of its content. A part that is written
        again gets a new id, since Spark never repeats a data file's name; a
        part whose write didn't finish isn't listed."""
        found = {}
        for part in list_dirs(self.spark, self.path(name)):
            files = list_names(self.spark, posixpath.join(self.path(name), part)) if part.startswith(prefix) else []
            if "_SUCCESS" in files:
                found[part] = f"{part}@{hashlib.md5(' '.join(sorted(files)).encode()).hexdigest()}"
        return found

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        """The rows of the named parts of an append table, schemas merged."""
        paths = [posixpath.join(self.path(name), p) for p in parts]
        return self.spark.read.option("mergeSchema", True).parquet(*paths)

    def read_appended(self, name: str) -> DataFrame:
        return (
            self.spark.read.option("mergeSchema", True)
            .option("recursiveFileLookup", True)
            .parquet(self.path(name))
        )

    # tables updated in place -------------------------------------------
    def partitioned(self, name: str, keys: Sequence[str] = ()) -> PartitionedTable:
        """A table whose updates rewrite only the partitions that they touch."""
        return PartitionedTable(self.spark, self.path(name), keys)

    # replaced tables ---------------------------------------------------
    def versions(self, name: str) -> dict[int, str]:
        """The versions that can be read, as number (from 1) and path, the current one last."""
        names = list_names(self.spark, self.path(name))
        retired = {n.removesuffix(_RETIRED) for n in names if n.endswith(_RETIRED)}
        committed = {
            n for n in names
            if _VERSION_DIR.match(n) and n not in retired and path_exists(self.spark, posixpath.join(self.path(name), n, "_SUCCESS"))
        }
        # Retired versions keep their numbers, also once their files are gone.
        numbered = enumerate(sorted(committed | retired), start=1)
        return {i: posixpath.join(self.path(name), n) for i, n in numbered if n in committed}

    def exists(self, name: str) -> bool:
        return bool(self.versions(name)) or self.partitioned(name).exists()

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[max(versions)] if versions else None

    def replace(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as the new current version of ``name`` (schema replaced)."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = posixpath.join(self.path(name), version)
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
        return target

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as it is now, or one of the versions that can still be read."""
        versions = self.versions(name)
        if version is None and not versions and self.partitioned(name).exists():
            return self.partitioned(name).read()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            raise FileNotFoundError(f"table {name} has no such version under {self.root}")
        return self.spark.read.parquet(versions[version])

    def restore(self, name: str, version: int) -> None:
        """Make an earlier version the current one again, as a new version with its rows."""
        self.replace(self.read(name, version), name)

    def keep_newest(self, name: str, count: int) -> list[str]:
        """Retire all but the newest ``count`` versions, and return the folders of those retired now.

        A retired version can no longer be read by its number. Its files stay,
        so a read that has begun ends with its rows; whoever runs the
        warehouse deletes the returned folders once no such read is left.
        """
        if count < 1:
            raise ValueError("the current version can't be retired")
        old = list(self.versions(name).values())[:-count]
        for path in old:
            write_text(self.spark, path + _RETIRED, "")
        return old
