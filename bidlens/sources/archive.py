"""Output sinks for the collector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.csv_text import format_csv_record
from bidlens.functions.text import null_if_empty
from bidlens.schemas import AUCTION_SCHEMA, BID_HISTORY_SCHEMA
from bidlens.session import run_concurrently
from bidlens.sources import files
from bidlens.sources.database import append_to_database, connection_properties
from bidlens.sources.store import Table

# Object key prefixes within an archive.
BIDS_PREFIX = "bid_history/"
AUCTIONS_PREFIX = "auctions/"

_CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\r\n",
    "escape": '"',
    "mode": "FAILFAST",
}


def object_size(objects: DataFrame) -> Column:
    """Return each object's size in bytes, preferring listing metadata to avoid opening files."""
    if "size_bytes" in objects.columns:
        return F.col("size_bytes")
    return F.octet_length("csv_text").cast("long")


class CsvTable(Table):
    """A headerless CSV table in which an upsert replaces all rows for an auction.

    When files are read in filename order, each auction's rows are contiguous and bids are sorted
    by ``bid_number``, even if an auction spans multiple files.
    """

    suffix = ".csv"
    # Multiline CSV files are not splittable across tasks, so cap their size.
    RECORDS_PER_FILE = 2_000_000

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert by auction ID, treating empty IDs as null to match how CSV is read back."""
        auction_ids = (df if keys is None else keys).select(
            null_if_empty(F.col("auction_id"))
        )
        super().upsert(df, auction_ids.toDF("auction_id"))

    def declare(self, table_name: str) -> DataFrame:
        """Register the files as the external table ``table_name`` and return it."""
        catalog = self.spark.catalog
        location = files.qualify_path(self.spark, self.root)
        if not catalog.tableExists(table_name):
            options = {**_CSV_OPTIONS, "recursiveFileLookup": "true"}
            catalog.createTable(table_name, location, "csv", self.schema, **options)
        elif catalog.getTable(table_name).tableType == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) SET LOCATION {location!r}", [table_name]
            )
        else:
            raise ValueError(f"{table_name} exists and is not an external table")
        catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _save(self, df: DataFrame, path: str) -> None:
        sort_cols = [self.partitioning.name, *self.schema.names[:2]]
        records = df.orderBy(sort_cols).select(
            sort_cols[0], format_csv_record(self.schema).alias("record")
        )
        writer = records.write.partitionBy(sort_cols[0])
        writer.option("maxRecordsPerFile", self.RECORDS_PER_FILE).text(
            path, lineSep="\r\n"
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**_CSV_OPTIONS).csv(paths)

    def _empty_file(self, df: DataFrame) -> bytes:
        return b""


class Archive:
    """A CSV archive of closed auctions: bids under one prefix, one row per auction under another."""

    def __init__(self, spark: SparkSession, root: str):
        self.bids = CsvTable(spark, f"{root}/{BIDS_PREFIX}", BID_HISTORY_SCHEMA)
        self.auctions = CsvTable(spark, f"{root}/{AUCTIONS_PREFIX}", AUCTION_SCHEMA)

    def store(
        self, auctions: DataFrame, bids: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace the auctions in ``keys`` (default: ``auctions``) with the given rows.

        ``auctions`` must have one row per auction. Bids with no matching auction are not archived.
        Bids are written first, so an auction row always indicates a complete write.
        """
        keys = auctions if keys is None else keys
        self.bids.upsert(bids.join(auctions.select("auction_id"), "auction_id"), keys)
        self.auctions.upsert(auctions, keys)


@dataclass(frozen=True)
class SinkSettings:
    """Sink configuration for closed auctions. Inactive sinks are neither written nor read.

    Setting a JDBC URL enables the database sink. It is append-only, so writing an auction again
    leaves duplicates until the database tables are cleaned.
    """

    csv_path: str
    archive_path: str
    csv_active: bool = True
    archive_active: bool = True
    database_url: str | None = None


class Sinks:
    """A collector's active sinks: a bids-only CSV directory, the archive and a database."""

    def __init__(self, spark: SparkSession, settings: SinkSettings):
        self.spark = spark
        self.csv = (
            CsvTable(spark, settings.csv_path, BID_HISTORY_SCHEMA)
            if settings.csv_active
            else None
        )
        self.archive = (
            Archive(spark, settings.archive_path) if settings.archive_active else None
        )
        self.database_url = settings.database_url

    def store(
        self, auctions: DataFrame, bids: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Write ``auctions`` and their ``bids`` to every active sink; see :meth:`Archive.store`."""
        writes = []
        if self.csv:
            writes.append(
                lambda: self.csv.upsert(bids, auctions if keys is None else keys)
            )
        if self.archive:
            writes.append(lambda: self.archive.store(auctions, bids, keys))
        if url := self.database_url:
            jdbc_properties = connection_properties(self.spark)
            writes.append(
                lambda: append_to_database(
                    auctions, bids, url, properties=jdbc_properties
                )
            )
        run_concurrently(self.spark, *writes)

    def contents(self) -> DataFrame:
        """Return one row per stored auction with its archived columns and bid count per file sink."""
        if self.archive:
            report = self.archive.auctions.read()
        else:
            report = self.spark.createDataFrame([], AUCTION_SCHEMA)
        sinks = {
            "archive_bids": self.archive and self.archive.bids,
            "csv_bids": self.csv,
        }
        for count_col, sink in sinks.items():
            if sink:
                bid_counts = (
                    sink.read().groupBy("auction_id").agg(F.count("*").alias(count_col))
                )
                report = report.join(
                    bid_counts, "auction_id", "left" if self.archive else "right"
                )
            else:
                report = report.withColumn(count_col, F.lit(0).cast("long"))
        return report.fillna(0, list(sinks))
