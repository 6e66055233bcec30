"""Segmentation, nearest-neighbour search and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import forecasts, neighbours, segments
from bidlens.operators.cohorts import FEATURE_COLUMNS, behaviour_points
from bidlens.plans.bidders import cohort_z_scores
from bidlens.plans.inputs import (
    read_auctions,
    read_bid_times_and_bidders,
    read_bid_times,
    read_bids,
)


def _build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour_points(cohort_z_scores(spark, data_dir))


def similar_bidders(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    slack: float = neighbours.APPROXIMATION_FACTOR,
) -> DataFrame:
    """Find each established bidder's nearest neighbours, with approximation factor ``slack``."""
    feature_vectors = _build_feature_vectors(spark, data_dir)
    return neighbours.nearest_neighbours(
        feature_vectors, len(FEATURE_COLUMNS), count, slack=slack
    )


def bidder_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster established bidders into behavioural segments."""
    return segments.bidder_segments(
        _build_feature_vectors(spark, data_dir), len(FEATURE_COLUMNS), count
    )


def bidder_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project established bidders onto the first two principal components."""
    return segments.bidder_components(
        _build_feature_vectors(spark, data_dir), len(FEATURE_COLUMNS)
    )


def win_price_model(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Predict winning prices in the holdout period from features known at auction start."""
    auctions = read_auctions(spark, data_dir)
    bids = read_bid_times(spark, data_dir)
    return forecasts.win_price_model(auctions, bids, holdout_days)


def final_bid_model(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Estimate the probability that each bid in the holdout period is its auction's final bid."""
    auctions = read_auctions(spark, data_dir)
    bids = read_bids(spark, data_dir)
    return forecasts.final_bid_model(auctions, bids, holdout_days)


def bidder_return_model(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Predict which previously seen bidders will bid again in the holdout period."""
    return forecasts.bidder_return_model(
        read_bid_times_and_bidders(spark, data_dir), holdout_days
    )
