"""Reports on individual auctions and on site activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import auctions, calendar
from bidlens.plans.inputs import (
    read_auctions,
    read_bid_times_and_bidders,
    read_bid_times,
    read_raw_bids,
    read_auction_summaries,
)
from bidlens.sources.tables import publish_view


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view summarising each auction's duration, lock status and bids."""
    return publish_view(read_auction_summaries(spark, data_dir), "auction_summary")


def banded_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the small and large retail value buckets to each won auction's summary."""
    return auctions.with_price_bands(read_auction_summaries(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won auctions by retail value, in buckets of 5 from 0 to 100."""
    return auctions.price_histogram(read_auctions(spark, data_dir), "small_bucket")


def price_histogram_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won auctions by retail value, in buckets of 20 from 100 to 500."""
    return auctions.price_histogram(read_auctions(spark, data_dir), "large_bucket")


def recent_bids(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each auction with its ``limit`` most recent bids, oldest first."""
    return auctions.recent_bids(
        read_auctions(spark, data_dir), read_raw_bids(spark, data_dir), limit
    )


def lock_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bidder participation before and after each auction locked."""
    return auctions.lock_effect(read_raw_bids(spark, data_dir))


def bid_timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of bids by method, countdown second and lock state."""
    return auctions.bid_timing_profile(
        read_auctions(spark, data_dir), read_raw_bids(spark, data_dir)
    )


def auction_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve: the probability that an auction continues past each price."""
    return auctions.auction_survival(
        read_auctions(spark, data_dir), read_raw_bids(spark, data_dir)
    )


def bid_calendar(spark: SparkSession, data_dir: str, padded: bool = True) -> DataFrame:
    """Return daily bid counts with all date dimension attributes."""
    return calendar.bid_calendar(read_bid_times(spark, data_dir), padded).orderBy(
        "date_dim_id"
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids, auctions, bidders and new bidders per day, including days with no activity."""
    return calendar.daily_activity(read_bid_times_and_bidders(spark, data_dir))


def hour_of_week_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise auction closing prices and bidder counts by hour of the week."""
    bids = read_bid_times_and_bidders(spark, data_dir)
    return calendar.hour_of_week_prices(read_auctions(spark, data_dir), bids)


def concurrent_auctions(
    spark: SparkSession, data_dir: str, workers_per_host: int = 15
) -> DataFrame:
    """Estimate the required collector capacity from the hourly peak of concurrent auctions."""
    return calendar.concurrent_auctions(
        read_raw_bids(spark, data_dir), workers_per_host
    )
