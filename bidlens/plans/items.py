"""Item-level reporting jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import items
from bidlens.operators.auctions import sales
from bidlens.plans.inputs import read_auctions, read_bid_times, read_auction_summaries
from bidlens.rules import BID_COST


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(read_auctions(spark, data_dir), read_bid_times(spark, data_dir))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale prices and bidding competition for each item."""
    return items.item_summary(read_auction_summaries(spark, data_dir))


def item_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price stability and the shares of automatic and locked auctions per item ID."""
    return items.item_traits(read_auction_summaries(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range, mean and standard deviation of auction duration and time to lock per item."""
    return items.duration_stats(read_auction_summaries(spark, data_dir))


def item_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vouchers bundled with each item."""
    return items.item_vouchers(read_auctions(spark, data_dir))


def item_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lower, median and upper winning price quantiles per item and voucher."""
    return items.item_price_quantiles(read_auctions(spark, data_dir))


def item_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each winning price with the same item's prices over the preceding week."""
    return items.item_price_trend(_read_sales(spark, data_dir))


def retail_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's retail price history as validity intervals (SCD Type 2)."""
    return items.retail_price_history(_read_sales(spark, data_dir))


def site_margin_rollup(
    spark: SparkSession, data_dir: str, bid_cost: Decimal = BID_COST
) -> DataFrame:
    """Roll up the site's margin over retail value by item and week, with subtotals."""
    return items.site_margin_rollup(_read_sales(spark, data_dir), bid_cost)
