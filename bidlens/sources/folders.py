"""Read an archive directory's file listing and file contents as DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.operators.ordering import BlockedOrdering, sum_of
from bidlens.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, build_schema
from bidlens.sources import files
from bidlens.sources.scratch import materialize

# Objects above this size are split across tasks and never loaded as a single string.
LARGE_OBJECT_BYTES = 4 * 2**20

_ENTRIES_SCHEMA = build_schema(
    object_key=TEXT, is_file=BOOLEAN, millis=LONG, size_bytes=LONG
)


def _list_entries_on_executors(
    spark: SparkSession, store: fs.FileSystem, root: str
) -> DataFrame:
    """List entries under ``root`` breadth-first, distributing directories across tasks."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            entries = store.get_file_info(fs.FileSelector(f"{root}/{key}".rstrip("/")))
            visible_entries = [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]
            columns = [
                [entry.path[len(root) + 1 :] for entry in visible_entries],
                [entry.is_file for entry in visible_entries],
                [(entry.mtime_ns or 0) // 1_000_000 for entry in visible_entries],
                [entry.size for entry in visible_entries],
            ]
            yield pa.record_batch(columns, to_arrow_schema(_ENTRIES_SCHEMA))

    levels = []
    pending_dirs = spark.range(0, 1, 1, 1).select(F.lit("").alias("object_key"))
    while not levels or not pending_dirs.isEmpty():
        levels.append(
            materialize(pending_dirs.mapInArrow(list_directories, _ENTRIES_SCHEMA))
        )
        pending_dirs = levels[-1].where(~F.col("is_file"))
        pending_dirs = pending_dirs.repartition(spark.sparkContext.defaultParallelism)
    return reduce(DataFrame.union, levels)


def _list_entries_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    """List files on the driver, for Hadoop-only file systems that Python workers cannot access."""
    rows = []
    for key in files.walk_files(spark, root):
        hadoop_fs, path = files.resolve_hadoop_path(spark, f"{root}/{key}")
        status = hadoop_fs.getFileStatus(path)
        rows.append((key, True, status.getModificationTime(), status.getLen()))
    return spark.createDataFrame(rows, _ENTRIES_SCHEMA)


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``object_key``, ``last_modified`` and ``size_bytes`` for each file under ``folder``.

    Unlike Spark's own listing, this includes empty files. Names starting with ``_`` or ``.`` are
    treated as in-progress writes and skipped. Timestamps use the session time zone.
    """
    root = files.qualify_path(spark, folder)
    try:
        store, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", root), safe="/:@")
        )
    except (pa.ArrowException, OSError):
        entries = _list_entries_with_hadoop(spark, root)
    else:
        entries = _list_entries_on_executors(spark, store, path)
    last_modified = F.timestamp_millis("millis").cast(TIMESTAMP).alias("last_modified")
    return entries.where("is_file").select("object_key", last_modified, "size_bytes")


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one chunk per CSV record, concatenating lines spanned by a quoted field."""
    quote_parity = F.regexp_count("line", F.lit('"')) % 2
    line_order = BlockedOrdering(["object_key"], ["split", "in_split"], F.col("split"))
    numbered_lines = line_order.running(
        lines, odd_so_far=sum_of(quote_parity), line_no=sum_of(F.lit(1))
    )
    first_record = (F.col("line_no") - 1).cast("int").alias("first_record")
    content = F.concat("line", F.lit("\n")).alias("csv_text")
    is_single_line = (quote_parity == 0) & (F.col("odd_so_far") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct(first_record, content)))
    multiline_records = (
        numbered_lines.where(~is_single_line)
        .groupBy(
            "object_key",
            "last_modified",
            F.ceil(F.col("odd_so_far") / 2).alias("quote"),
        )
        .agg(F.min(first_record), F.concat_ws("", sorted_lines["csv_text"]))
    )
    single_line_records = numbered_lines.where(is_single_line).select(
        "object_key", "last_modified", first_record, content
    )
    return single_line_records.union(multiline_records.drop("quote"))


def read_objects(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``folder`` as text chunks.

    ``only`` restricts the read to a subset of the listing. It must be bounded, since its keys are
    collected to the driver.

    The result has the ``archive_objects`` columns plus ``first_record``, the chunk's position in its
    file. Small and empty files produce one chunk; large files are read line by line across tasks.
    """
    root = files.qualify_path(spark, folder)
    listing, paths = only, [root]
    if only is None:
        listing = list_objects(spark, folder)
    else:
        paths = [f"{root}/{key}" for (key,) in only.select("object_key").collect()]
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]

    def build_metadata_columns(path: Column, modified_col: str) -> list[Column]:
        key = F.regexp_replace(path, "^file:///", "file:/").substr(len(root) + 2, 2**30)
        return [
            key.alias("object_key"),
            F.col(modified_col).cast(TIMESTAMP).alias("last_modified"),
        ]

    size = F.col("size_bytes")
    empty_files = listing.where(size == 0).select(
        "object_key",
        "last_modified",
        F.lit(0).alias("first_record"),
        F.lit("").alias("csv_text"),
    )
    small_files = (
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        .where(F.col("length").between(1, LARGE_OBJECT_BYTES))
        .select(
            *build_metadata_columns(F.col("path"), "modificationTime"),
            F.lit(0),
            "content",
        )
        .withColumn("content", F.col("content").cast(TEXT))
    )
    if listing.where(size > LARGE_OBJECT_BYTES).isEmpty():
        return empty_files.union(small_files)
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    lines = (
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        .where(F.col("_metadata.file_size") > LARGE_OBJECT_BYTES)
        .select(
            *build_metadata_columns(decoded_path, "_metadata.file_modification_time"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("in_split"),
            F.col("value").alias("line"),
        )
    )
    return empty_files.union(small_files).union(_join_multiline_records(lines))
