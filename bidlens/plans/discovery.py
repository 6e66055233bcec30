"""Jobs that discover auctions on captured home pages and track each collector's work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import archive_records, coverage, discovery, link_queue, pages
from bidlens.plans.inputs import read_archive_objects, read_raw_bids
from bidlens.plans.outputs import publish_table
from bidlens.sources.tables import read_table


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link, price and countdown of each auction card on the home pages."""
    return pages.listing_cards(read_table(spark, data_dir, "listing_pages"))


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select links to auctions that have just started or are about to start."""
    return discovery.filter_capture_candidates(listing_cards(spark, data_dir)).drop(
        "retrieval_time"
    )


def in_flight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links that a collector has admitted but not yet completed."""
    return link_queue.in_flight_links(read_table(spark, data_dir, "link_events"))


def queue_new_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish discovered links that are not yet in flight to the ``queued_links`` table."""
    new_links = discovery.get_new_links(
        discover_links(spark, data_dir), in_flight_links(spark, data_dir)
    )
    return publish_table(new_links, output, "queued_links")


def capture_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links admitted and the links waiting for a worker in each discovery cycle."""
    return link_queue.capture_backlog(read_table(spark, data_dir, "link_events"))


def link_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each admitted link through queueing, capture and completion."""
    return link_queue.link_lifecycle(read_table(spark, data_dir, "link_events"))


def discovery_funnel(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Count the discovered auctions that were captured, completed and stored, by day."""
    records = archive_records.parse_auction_records(
        read_archive_objects(spark, data_dir, archive_dir)
    )
    archived_ids = archive_records.get_valid_records(records).select("auction_id")
    stored_ids = (
        read_table(spark, data_dir, "auction").select("auction_id").union(archived_ids)
    )
    return coverage.discovery_funnel(
        read_table(spark, data_dir, "link_events"), stored_ids
    )


def listing_price_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the capture lag, in bids, relative to the price shown on the home page."""
    return discovery.listing_price_lag(
        listing_cards(spark, data_dir), read_raw_bids(spark, data_dir)
    )
