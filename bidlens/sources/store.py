"""Output tables stored as plain directories of files, with crash-safe writes.

A :class:`Table` is updated by rewriting the partitions that contain the changed keys, and a
:class:`VersionedTable` is replaced in full. Each supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlens.operators.skew import attach
from bidlens.sources import files
from bidlens.sources.partitions import BY_AUCTION, Partitioning
from bidlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def _hash_label(label: str | None) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, label).hex if label else ""


class Table:
    """A partitioned Parquet table under ``root`` that any tool can read directly.

    ``key`` lists the columns that :meth:`upsert` matches on. The key need not be unique, and it
    determines the partition. Writes are staged next to the table and committed file by file, with
    new files overwriting old ones by name and any remaining old files replaced by empty ones.
    If a commit is interrupted, the next access to the table completes it.
    """

    suffix = ".parquet"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        key: Sequence[str] = ("auction_id",),
        partitioning: Partitioning = BY_AUCTION,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partitioning = partitioning
        parent, name = posixpath.split(self.root)
        self._staging = posixpath.join(parent, "_staging", name)

    def exists(self) -> bool:
        """Finish any interrupted commits and return whether the table has been written."""
        for name in files.list_names(self.spark, self._staging):
            staging_dir = f"{self._staging}/{name}"
            if {"_ready", "_done"} & set(files.list_names(self.spark, staging_dir)) == {
                "_ready"
            }:
                self._move_in(staging_dir)
        return files.exists(self.spark, self.root)

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame is only valid until the next write."""
        return self._rows([self.root] if self.exists() else [])

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return a materialized copy of the rows matching ``keys``, scanning only their partitions."""
        if not self.exists():
            return self._rows([])
        # Materialized keys have a known size, so Spark broadcasts a small set instead of shuffling the table.
        keys = materialize(keys.distinct())
        pruned_df = self._rows_in(self._partitions_of(keys))
        return materialize(attach(pruned_df, keys, keys.columns, "left_semi"))

    def or_create(self, build_fn: Callable[[], DataFrame]) -> Self:
        """Return this table, populating it from ``build_fn`` if it does not exist yet."""
        if not self.exists():
            self.replace(build_fn())
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._rewrite(self._partitions() if self.exists() else set(), df)

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Delete the rows matching ``keys`` (by default the keys of ``df``) and insert ``df``."""
        self._merge(df, keys, None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, skipping the write if ``label`` has already been loaded."""
        if not (label and self.has_load(label)):
            self._merge(df, df.limit(0), label)

    def has_load(self, label: str) -> bool:
        """Return whether an append has been committed under ``label``."""
        return self.exists() and files.exists(
            self.spark, f"{self.root}/_loads/{_hash_label(label)}"
        )

    def delete(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true."""
        if self.exists() and (
            affected_partitions := self._partitions_of(self.read().where(condition))
        ):
            self._rewrite(
                affected_partitions,
                self._rows_in(affected_partitions).where(~condition.eqNullSafe(True)),
            )

    def _save(self, df: DataFrame, path: str) -> None:
        # Rebalance to write few files per partition while still splitting oversized partitions.
        partition_cols = self.partitioning.folders
        df.hint("rebalance", *partition_cols).write.partitionBy(partition_cols).parquet(
            path
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _empty_file(self, df: DataFrame) -> bytes:
        buffer = pa.BufferOutputStream()
        schema = df.drop(*self.partitioning.folders).schema
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
        return buffer.getvalue().to_pybytes()

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return (
            df.select(self.schema.names)
            if self.schema
            else df.drop(self.partitioning.name)
        )

    def _partitions(self) -> set[str]:
        names = files.list_names(self.spark, self.root)
        return {name for name in names if name.startswith(f"{self.partitioning.name}=")}

    def _partitions_of(self, df: DataFrame) -> set[str]:
        partition_values = df.select(self.partitioning.number()).distinct().collect()
        return {f"{self.partitioning.name}={value}" for (value,) in partition_values}

    def _rows_in(self, partitions: set[str]) -> DataFrame:
        return self._rows(
            [f"{self.root}/{name}" for name in partitions & self._partitions()]
        )

    def _rows(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        if paths:
            reader = reader.schema(self.schema) if self.schema else reader
            return self._own_columns(self._load(reader, paths))
        if not self.schema:
            return self._rows([self.root]).limit(0)
        # Unlike a DataFrame built from an empty list, limit(0) lets the optimizer prune downstream operators.
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(null_cols).limit(0)

    def _merge(self, df: DataFrame, keys: DataFrame | None, label: str | None) -> None:
        affected_partitions: set[str] = set()
        if self.exists():
            df = materialize(self._own_columns(df))
            keys = materialize(
                (df if keys is None else keys).select(self.key).distinct()
            )
            affected_partitions = self._partitions_of(keys.union(df.select(self.key)))
            if not affected_partitions and not label:
                return
            df = attach(
                self._rows_in(affected_partitions), keys, self.key, "left_anti"
            ).unionByName(df)
        self._rewrite(affected_partitions, df, label)

    def _rewrite(
        self, partitions: set[str], df: DataFrame, label: str | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, creating new partitions as needed."""
        spark = self.spark
        staging_dir = f"{self._staging}/{uuid.uuid4()}"
        df = self._own_columns(df)
        self._save(
            df.withColumn(self.partitioning.name, self.partitioning.number()),
            staging_dir,
        )
        manifest = {
            f"{partition_dir}/part-{index:05d}{self.suffix}": file
            for partition_dir, staged_files in groupby(
                files.walk_files(spark, staging_dir), posixpath.dirname
            )
            for index, file in enumerate(staged_files)
        }
        old_files = [
            file
            for name in partitions
            for file in files.walk_files(spark, self.root, f"{name}/")
        ]
        if not manifest and not files.exists(spark, self.root):
            # Write one empty file so readers can infer the schema of an empty table.
            old_files = [f"{self.partitioning.null_folder}/part-00000{self.suffix}"]
        for file in old_files:
            if file not in manifest and file.endswith(self.suffix):
                manifest[file] = f"_empty-{len(manifest)}"
                files.write(
                    spark, f"{staging_dir}/{manifest[file]}", self._empty_file(df)
                )
        if label:
            manifest[f"_loads/{_hash_label(label)}"] = "_label"
            files.write(spark, f"{staging_dir}/_label", label.encode())
        files.write(spark, f"{staging_dir}/_sources", json.dumps(manifest).encode())
        files.create_marker(spark, f"{staging_dir}/_ready")
        self._move_in(staging_dir)
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)

    def _move_in(self, staging_dir: str) -> None:
        manifest = json.loads(files.read(self.spark, f"{staging_dir}/_sources"))
        for target, source in manifest.items():
            if files.exists(self.spark, f"{staging_dir}/{source}"):
                files.move_over(
                    self.spark, f"{staging_dir}/{source}", f"{self.root}/{target}"
                )
        files.create_marker(self.spark, f"{staging_dir}/_done")
        log.info("Wrote %d files of %s", len(manifest), self.root)


class VersionedTable:
    """A table that is replaced atomically, so readers never see a partial write.

    Each version is a plain Parquet directory under ``root``, visible once its commit marker exists.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions())

    def is_at(self, label: str) -> bool:
        """Return whether the latest version was published under ``label``."""
        return self.exists() and self.folder().endswith(_hash_label(label))

    def folder(self) -> str:
        """Return the path of the latest version. Other version directories may be expired."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"No table has been published at {self.root}")
        return f"{self.root}/{versions[-1]}"

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.spark.read.parquet(self.folder())

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish ``df`` as a new version unless ``check`` raises, and return the written data."""
        version_number = (
            max((int(name.split("-")[1]) for name in self._versions()), default=0) + 1
        )
        version = (
            f"version-{version_number:010d}-{uuid.uuid4().hex[:8]}{_hash_label(label)}"
        )
        df.write.parquet(f"{self.root}/{version}")
        written_df = self.spark.read.schema(df.schema).parquet(f"{self.root}/{version}")
        if check:
            check(written_df)
        files.create_marker(self.spark, f"{self.root}/_published/{version}")
        log.info("Published %s of %s", version, self.root)
        return written_df

    def _versions(self) -> list[str]:
        return sorted(files.list_names(self.spark, f"{self.root}/_published"))
