"""Batch and streaming reads of the input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.schemas import INPUT_SCHEMAS

# Limits how much a stream reprocesses if it restarts while catching up on a backlog.
FILES_PER_BATCH = 10_000
# By default Spark ignores new files dated over a week before the newest one, such as restored files.
_MAX_FILE_AGE = "100000d"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema, from a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read table ``name`` as a stream that picks up new files regardless of modification time."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file source requires a directory or a glob, so the braces turn the path into a glob.
    return reader.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def validate_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in INPUT_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a hash that changes whenever a file in the named tables is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load([f"{data_dir}/{name}.parquet" for name in names])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(listing.select(digest).first()[0])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_in_catalog(
    spark: SparkSession, path: str, database: str, name: str
) -> None:
    """Create or replace the persistent view ``database.name`` over the Parquet files at ``path``."""
    database, name, path = (
        "`" + identifier.replace("`", "``") + "`"
        for identifier in (database, name, path)
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.{path}"
    )
