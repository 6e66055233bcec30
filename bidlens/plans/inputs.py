"""Input readers shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import cleaning
from bidlens.operators.auctions import auction_summary
from bidlens.sources.folders import list_objects, read_objects
from bidlens.sources.tables import read_table


def read_raw_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bids as appended by the collectors, including duplicates."""
    return read_table(spark, data_dir, "bid_history")


def read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated bids. Renumbering is skipped because the analyses order bids by price."""
    return cleaning.get_distinct_bids(read_raw_bids(spark, data_dir))


def read_bid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one timestamp per bid, which is cheaper than deduplicating full rows."""
    return cleaning.get_distinct_bids(
        read_raw_bids(spark, data_dir), through="retrieval_time"
    )


def read_bid_times_and_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the timestamp and bidder of each deduplicated bid."""
    return cleaning.get_distinct_bids(read_raw_bids(spark, data_dir), through="bidder")


def read_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the auction table, deduplicated to one row per auction."""
    return cleaning.clean_auctions(read_table(spark, data_dir, "auction"))


def read_auction_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per auction with its bidding features."""
    return auction_summary(read_auctions(spark, data_dir), read_bids(spark, data_dir))


def read_archive_objects(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """Read the files under ``archive_dir`` as text, or the ``archive_objects`` table if unset."""
    if archive_dir:
        return read_objects(spark, archive_dir)
    return read_table(spark, data_dir, "archive_objects")


def read_archive_listing(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """List the same objects as :func:`read_archive_objects` without opening any archive file."""
    if archive_dir:
        return list_objects(spark, archive_dir)
    return read_table(spark, data_dir, "archive_objects")
