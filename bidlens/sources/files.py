"""Hadoop-compatible file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    if not statuses:
        return []
    # A Py4J call per entry is slow for large directories, so fetch all paths as one string: "{a/b,a/c}".
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)
    parent = entries[0].getParent().toString().rstrip("/")
    return [entry[:-1] for entry in listing.split(f"{parent}/")[1:]]


def walk_files(spark: SparkSession, folder: str, below: str = "") -> Iterator[str]:
    """Recursively yield sorted relative file paths, skipping names that start with ``_`` or ``.``."""
    for name in sorted(list_names(spark, f"{folder}/{below}")):
        if not name.startswith(("_", ".")):
            fs, path = resolve_hadoop_path(spark, f"{folder}/{below}{name}")
            if fs.getFileStatus(path).isDirectory():
                yield from walk_files(spark, folder, f"{below}{name}/")
            else:
                yield below + name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read(spark: SparkSession, file: str) -> bytes:
    """Read a small file into memory."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.create(path)) as stream:
        stream.write(content)


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target``, overwriting it atomically where supported."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.getScheme() == "file":
        # Avoid moving Hadoop's checksum files, which other readers would mistake for data.
        fs = fs.getRawFileSystem()
    elif fs.exists(target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(source_path, target_path, options)
        return
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, file)
    fs.create(path, False).close()


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path as Spark lists it, with a scheme and no trailing slash."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toString().rstrip("/")
