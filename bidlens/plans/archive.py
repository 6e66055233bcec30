"""Jobs that write and read the CSV archive and merge it back into the stored tables.

When ``archive_dir`` is given, jobs read the files in that directory instead of ``archive_objects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import archive_records, cleaning, merging
from bidlens.operators.skew import attach
from bidlens.plans import outputs
from bidlens.plans.inputs import read_auctions, read_archive_objects, read_raw_bids
from bidlens.plans.outputs import resolve_output_folder
from bidlens.schemas import AUCTION_SCHEMA, BID_HISTORY_SCHEMA, BID_KEY
from bidlens.session import run_concurrently
from bidlens.sources.archive import Archive, CsvTable
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import publish_view, read_table


def bid_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the cleaned bids into the CSV export by auction, and read the export back."""
    csv_table = CsvTable(
        spark, f"{resolve_output_folder(spark, output)}/csv", BID_HISTORY_SCHEMA
    )
    csv_table.upsert(
        cleaning.clean_bids(read_raw_bids(spark, data_dir)),
        read_raw_bids(spark, data_dir),
    )
    return csv_table.read()


def archive_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the cleaned auctions and bids, and return per-auction totals from the archive."""
    archive = Archive(spark, f"{resolve_output_folder(spark, output)}/archive")
    auctions = materialize(read_auctions(spark, data_dir))
    archive.store(auctions, cleaning.clean_bids(read_raw_bids(spark, data_dir)))
    totals = (
        archive.bids.read()
        .groupBy("auction_id")
        .agg(
            F.count("*").alias("count_bids"),
            F.count_distinct("bidder").alias("count_bidders"),
            F.sum("price").alias("sum_price"),
            F.max("retrieval_time").alias("last_retrieval_time"),
        )
    )
    auctions_with_totals = attach(
        archive.auctions.read(), totals, ["auction_id"], "left"
    )
    return auctions_with_totals.fillna(0, ["count_bids", "count_bidders"])


def archive_read_bids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Publish archived bids as a typed view; invalid records go to ``bid_quarantine``."""
    objects = read_archive_objects(spark, data_dir, archive_dir)
    bids = outputs.validate_archive_bids(objects, resolve_output_folder(spark, output))
    return publish_view(
        bids.select("object_key", *BID_HISTORY_SCHEMA.names), "archive_read_bids"
    )


def archive_read_auctions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Publish archived auctions as a typed view; invalid records go to ``auction_quarantine``."""
    objects = read_archive_objects(spark, data_dir, archive_dir)
    auctions = outputs.validate_archive_auctions(
        objects, resolve_output_folder(spark, output)
    )
    return publish_view(auctions.drop("record_no"), "archive_read_auctions")


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
    bids_table: str = "compacted_bids",
    auctions_table: str = "compacted_auctions",
) -> DataFrame:
    """Compact the archive's many small objects into a few plain CSV files, and read them back.

    Drops exact duplicate bids, keeps the latest version of each auction, and quarantines invalid
    records. The files are registered as two external tables. The result has one row per bid,
    left-joined to its auction, plus one row per auction without bids.
    """
    output = resolve_output_folder(spark, output)
    objects = read_archive_objects(spark, data_dir, archive_dir)
    bids, auctions = run_concurrently(
        spark,
        lambda: outputs.validate_archive_bids(objects, output),
        lambda: outputs.validate_archive_auctions(objects, output),
    )
    compacted = Archive(spark, f"{output}/archive")
    compacted.bids.replace(bids.select(BID_HISTORY_SCHEMA.names).distinct())
    compacted.auctions.replace(archive_records.get_latest_versions(auctions))
    bids = compacted.bids.declare(bids_table)
    auctions = compacted.auctions.declare(auctions_table)
    auctions_without_bids = auctions.join(
        bids.select("auction_id").distinct(), "auction_id", "left_anti"
    )
    return auctions_without_bids.unionByName(
        bids.join(auctions, "auction_id", "left"), allowMissingColumns=True
    )


def archive_audit(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Count invalid records per object and flag objects left unpaired by interrupted writes."""
    return archive_records.archive_audit(
        read_archive_objects(spark, data_dir, archive_dir)
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each auction's two object keys and flag key collisions between auctions."""
    return archive_records.archive_manifest(read_table(spark, data_dir, "auction"))


def merge_archive_bids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Backfill the cleaned bid table from the archive, and return each bid's merge action."""
    output = resolve_output_folder(spark, output)
    target, archived = run_concurrently(
        spark,
        lambda: outputs.open_merged_bids_table(spark, data_dir, output),
        lambda: outputs.validate_archive_bids(
            read_archive_objects(spark, data_dir, archive_dir), output
        ),
    )
    merging.merge_bids(target, archived)
    affected_ids = merging.materialize_auction_ids(archived)
    before = cleaning.get_distinct_bids(
        merging.filter_by_auction_ids(read_raw_bids(spark, data_dir), affected_ids)
    )
    return merging.with_merge_action(
        target.read(), before, affected_ids, BID_KEY, cleaning.BID_DETAILS
    )


def upsert_archive_auctions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest archived auction versions, and return each auction's merge action."""
    output = resolve_output_folder(spark, output)
    target = outputs.open_merged_auctions_table(spark, data_dir, output)
    archived = outputs.validate_archive_auctions(
        read_archive_objects(spark, data_dir, archive_dir), output
    )
    target.upsert(archive_records.get_latest_versions(archived), keys=archived)
    before = read_auctions(spark, data_dir)
    affected_ids = merging.materialize_auction_ids(archived)
    return merging.with_merge_action(
        target.read(), before, affected_ids, ["auction_id"], AUCTION_SCHEMA.names
    )
