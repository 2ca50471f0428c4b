"""Small files and folders through Hadoop's FileSystem API, so that a path can be
any that Spark reads and writes (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file (replacing it)."""
    fs, jpath = fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (replacing it)."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small UTF-8 text file's content, or None when it does not exist."""
    fs, jpath = fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, jpath = fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def list_files(spark: SparkSession, path: str) -> list[str]:
    """A file, or all data files under a folder (no hidden ones), in order."""
    fs, jpath = fs_and_path(spark, path)
    found, root = [], fs.getFileStatus(jpath).getPath().toString()
    listing = fs.listFiles(jpath, True)
    while listing.hasNext():
        file = listing.next().getPath().toString()
        if not any(part.startswith(("_", ".")) for part in file[len(root):].split("/")):
            found.append(file)
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file, None if it is empty. It may be compressed, as its name's ending tells."""
    fs, jpath = fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
    content = fs.open(jpath)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(content) if codec else content, "UTF-8"))
    try:
        return lines.readLine()
    finally:
        lines.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet."""
    fs, jpath = fs_and_path(spark, source)
    if not fs.rename(jpath, fs_and_path(spark, target)[1]):
        raise OSError(f"can't move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has just written."""
    fs, jpath = fs_and_path(spark, path)
    fs.delete(jpath, True)
