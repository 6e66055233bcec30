"""Jobs that compute bidder features, z-scores and cohorts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import bidders, cohorts, sketches
from bidlens.operators.cohorts import MIN_AUCTIONS, MIN_SPAN_FRACTION
from bidlens.plans.inputs import (
    read_auctions,
    read_bid_times_and_bidders,
    read_raw_bids,
)
from bidlens.plans.outputs import publish_table
from bidlens.rules import BID_COST
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import publish_view


def _build_user_summary(
    spark: SparkSession, data_dir: str, bid_cost: Decimal = BID_COST
) -> DataFrame:
    activity = bidders.bid_activity(read_raw_bids(spark, data_dir))
    return bidders.user_summary(activity, read_auctions(spark, data_dir), bid_cost)


def _build_scores_and_cohort(
    spark: SparkSession, data_dir: str, span_share: float, min_auctions: int
) -> tuple[DataFrame, DataFrame]:
    users = materialize(_build_user_summary(spark, data_dir))
    cohort = cohorts.cohort_features(
        users, read_raw_bids(spark, data_dir), span_share, min_auctions
    )
    return cohorts.user_z_scores(users), cohort


def user_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bid_cost: Decimal = BID_COST,
) -> DataFrame:
    """Publish a summary table of each bidder's behaviour, winnings and cost."""
    return publish_table(
        _build_user_summary(spark, data_dir, bid_cost), output, "user_summary"
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the ten behaviour features over all bidders."""
    return cohorts.feature_moments(_build_user_summary(spark, data_dir))


def user_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of each bidder's feature z-scores, relative to all bidders."""
    users = materialize(_build_user_summary(spark, data_dir))
    return publish_view(cohorts.user_z_scores(users), "user_z_scores")


def observation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the stored bids, against which bidder tenure is measured."""
    return cohorts.observation_span(read_raw_bids(spark, data_dir))


def cohort_features(
    spark: SparkSession,
    data_dir: str,
    span_share: float = MIN_SPAN_FRACTION,
    min_auctions: int = MIN_AUCTIONS,
) -> DataFrame:
    """Export features for the cohort of long-tenured, frequent bidders."""
    users = _build_user_summary(spark, data_dir)
    raw_bids = read_raw_bids(spark, data_dir)
    return cohorts.cohort_features(users, raw_bids, span_share, min_auctions)


def cohort_z_scores(
    spark: SparkSession,
    data_dir: str,
    span_share: float = MIN_SPAN_FRACTION,
    min_auctions: int = MIN_AUCTIONS,
) -> DataFrame:
    """Export z-scores for the cohort of long-tenured, frequent bidders."""
    scores, cohort = _build_scores_and_cohort(spark, data_dir, span_share, min_auctions)
    return cohorts.cohort_z_scores(scores, cohort)


def cohort_z_scores_wide(
    spark: SparkSession,
    data_dir: str,
    span_share: float = MIN_SPAN_FRACTION,
    min_auctions: int = MIN_AUCTIONS,
) -> DataFrame:
    """Export the cohort's z-scores, keeping the bidder name from both sides of the join."""
    scores, cohort = _build_scores_and_cohort(spark, data_dir, span_share, min_auctions)
    return cohorts.cohort_z_scores_wide(scores, cohort)


def bidder_outliers(
    spark: SparkSession, data_dir: str, limit: float = 3.0
) -> DataFrame:
    """Flag outlier features of long-tenured bidders, using ``limit`` as the z-score threshold."""
    scores, cohort = _build_scores_and_cohort(
        spark, data_dir, MIN_SPAN_FRACTION, MIN_AUCTIONS
    )
    return cohorts.bidder_outliers(scores, cohort, limit)


def bidder_auction_results(
    spark: SparkSession, data_dir: str, bid_cost: Decimal = BID_COST
) -> DataFrame:
    """Compute each bidder's cost and net result in every auction they entered."""
    auctions = read_auctions(spark, data_dir)
    bids = read_raw_bids(spark, data_dir)
    return bidders.bidder_auction_results(auctions, bids, bid_cost)


def bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bidder's activity into sessions at inactivity gaps of over 30 minutes."""
    return bidders.bidder_sessions(read_bid_times_and_bidders(spark, data_dir))


def bidder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new bidders."""
    return bidders.bidder_retention(read_bid_times_and_bidders(spark, data_dir))


def approx_item_bidders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish bidder sketches per item and week, and estimate each item's distinct bidders."""
    bids = read_raw_bids(spark, data_dir)
    weekly_sketches = sketches.item_week_sketches(read_auctions(spark, data_dir), bids)
    return sketches.approx_item_bidders(
        publish_table(weekly_sketches, output, "item_week_sketches")
    )


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles for each frequent bidder."""
    return sketches.approx_response_quantiles(read_raw_bids(spark, data_dir))


def approx_heavy_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bidders who account for roughly 1% or more of each day's raw rows."""
    return sketches.approx_heavy_bidders(read_raw_bids(spark, data_dir))
