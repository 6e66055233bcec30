"""Output path resolution and output tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import archive_records, cleaning
from bidlens.plans.inputs import read_auctions, read_raw_bids
from bidlens.schemas import AUCTION_SCHEMA, BID_HISTORY_SCHEMA, REJECTED_RECORDS_SCHEMA
from bidlens.sources import files
from bidlens.sources.archive import Archive, CsvTable
from bidlens.sources.partitions import BY_OBJECT
from bidlens.sources.scratch import materialize, new_scratch_path
from bidlens.sources.store import VersionedTable, Table
from bidlens.sources.tables import publish_view


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in shared scratch space for a one-off run."""
    return output or new_scratch_path(spark, "output")


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``output`` and register a SQL view of the same name."""
    spark = df.sparkSession
    table = VersionedTable(spark, f"{resolve_output_folder(spark, output)}/{name}")
    return publish_view(table.replace(df), name)


def find_stored_tables(
    spark: SparkSession, output: str
) -> dict[str, Table | VersionedTable]:
    """Return the committed tables and sinks under ``output``, keyed by name."""
    archive = Archive(spark, f"{output}/archive")
    tables: dict[str, Table | VersionedTable] = {
        "csv_bids": CsvTable(spark, f"{output}/csv", BID_HISTORY_SCHEMA),
        "archive_bids": archive.bids,
        "archive_auctions": archive.auctions,
    }
    for name in set(files.list_names(spark, output)) - {"csv", "archive"}:
        is_partitioned = any(
            "=" in entry for entry in files.list_names(spark, f"{output}/{name}")
        )
        tables[name] = (Table if is_partitioned else VersionedTable)(
            spark, f"{output}/{name}"
        )
    return {name: table for name, table in tables.items() if table.exists()}


def _quarantine_invalid_records(
    records: DataFrame, objects: DataFrame, quarantine_path: str
) -> DataFrame:
    records = materialize(records)
    table = Table(
        records.sparkSession,
        quarantine_path,
        REJECTED_RECORDS_SCHEMA,
        ["object_key"],
        BY_OBJECT,
    )
    table.upsert(archive_records.get_rejected_records(records), keys=objects)
    return archive_records.get_valid_records(records)


def validate_archive_bids(objects: DataFrame, output: str) -> DataFrame:
    """Return valid bid records from ``objects``; write the rest to ``bid_quarantine``."""
    records = archive_records.parse_bid_records(objects)
    return _quarantine_invalid_records(records, objects, f"{output}/bid_quarantine")


def validate_archive_auctions(objects: DataFrame, output: str) -> DataFrame:
    """Return valid auction records from ``objects``; write the rest to ``auction_quarantine``."""
    records = archive_records.parse_auction_records(objects)
    return _quarantine_invalid_records(records, objects, f"{output}/auction_quarantine")


def open_merged_bids_table(spark: SparkSession, data_dir: str, output: str) -> Table:
    """Open the merge target for archived bids, creating it from cleaned bids if missing."""
    table = Table(spark, f"{output}/merged_bids", BID_HISTORY_SCHEMA)
    return table.or_create(lambda: cleaning.clean_bids(read_raw_bids(spark, data_dir)))


def open_merged_auctions_table(
    spark: SparkSession, data_dir: str, output: str
) -> Table:
    """Open the merge target for archived auctions, creating it from cleaned auctions if missing."""
    table = Table(spark, f"{output}/merged_auctions", AUCTION_SCHEMA)
    return table.or_create(lambda: read_auctions(spark, data_dir))
