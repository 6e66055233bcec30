"""Bidder network analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import company, ratings, rivalry, suspicion
from bidlens.plans.inputs import (
    read_auctions,
    read_bid_times_and_bidders,
    read_raw_bids,
)


def bidding_duels(spark: SparkSession, data_dir: str, min_bids: int = 10) -> DataFrame:
    """Find runs of consecutive bids that alternate between two bidders."""
    return rivalry.bidding_duels(read_raw_bids(spark, data_dir), min_bids)


def bidder_rivals(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """List the rivals who outbid each bidder most often."""
    return rivalry.bidder_rivals(read_raw_bids(spark, data_dir), top)


def co_bidding_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find all bidder pairs that co-occur in at least ``min_shared`` auctions."""
    return company.co_bidding_pairs(
        read_bid_times_and_bidders(spark, data_dir), min_shared
    )


def bidder_rings(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.3
) -> DataFrame:
    """Group bidders by the Jaccard similarity of their auctions to flag possible collusion."""
    return company.bidder_rings(
        read_bid_times_and_bidders(spark, data_dir), min_jaccard=min_jaccard
    )


def bidder_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Rank bidders by PageRank on the graph of who outbids whom."""
    return ratings.bidder_rank(read_raw_bids(spark, data_dir), iterations)


def bidder_strength(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rate bidders by the strength of the opponents they have beaten."""
    auctions = read_auctions(spark, data_dir)
    bids = read_bid_times_and_bidders(spark, data_dir)
    return ratings.bidder_strength(auctions, bids, iterations)


def suspicious_bidder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bidders on bot and shill signals: timing, sustained activity, wins and co-bidding."""
    auctions = read_auctions(spark, data_dir)
    bids = read_raw_bids(spark, data_dir)
    return suspicion.suspicious_bidder_scores(auctions, bids)
