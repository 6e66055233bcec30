"""Compute z-scores of bidder features and select the cohort of long-standing, frequent bidders.

``users`` is the materialized output of :func:`bidlens.operators.bidders.user_summary`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.stats import clamp, sample_stddev
from bidlens.functions.times import seconds_between

FEATURE_COLUMNS = [
    "count_bids",
    "bidomatic_ratio",
    "voucher_bid_ratio",
    "count_auctions",
    "active_days_ratio",
    "bids_per_active_day",
    "avg_bid_response_time_seconds",
    "max_bid_response_time_seconds",
    "bid_back_ratio",
    "max_bid_ratio",
]
Z_SCORE_COLUMNS = [f"z_score_{feature}" for feature in FEATURE_COLUMNS]

# Cohort thresholds: minimum active fraction of the observation period, and minimum auction count.
MIN_SPAN_FRACTION = 0.75
MIN_AUCTIONS = 20


def feature_moments(users: DataFrame) -> DataFrame:
    """Return one row with the mean and sample standard deviation of every feature."""
    moments = []
    for name in FEATURE_COLUMNS:
        moments += [
            F.avg(name).alias(f"avg_{name}"),
            sample_stddev(name).alias(f"stddev_{name}"),
        ]
    return users.select(moments)


def user_z_scores(users: DataFrame) -> DataFrame:
    """Compute each bidder's feature z-scores; features with zero variance yield null."""
    moments = F.col("moments")
    scores = [
        F.try_divide(
            F.col(name) - moments[f"avg_{name}"], moments[f"stddev_{name}"]
        ).alias(score)
        for name, score in zip(FEATURE_COLUMNS, Z_SCORE_COLUMNS)
    ]
    moments_subquery = feature_moments(users).select(F.struct("*")).scalar()
    return users.withColumn("moments", moments_subquery).select("bidder", *scores)


def observation_span(bids: DataFrame) -> DataFrame:
    """Return one row with the first and last bid times and the seconds between them."""
    first = F.min("retrieval_time")
    last = F.max("retrieval_time")
    return bids.select(
        first.alias("first_bid_at"),
        last.alias("last_bid_at"),
        seconds_between(first, last).alias("span_seconds"),
    )


def cohort_features(
    users: DataFrame,
    raw_bids: DataFrame,
    span_share: float = MIN_SPAN_FRACTION,
    min_auctions: int = MIN_AUCTIONS,
) -> DataFrame:
    """Select bidders active for at least ``span_share`` of the observed time and ``min_auctions``."""
    span = observation_span(raw_bids).select("span_seconds").scalar()
    is_long_standing = F.col("duration_active") >= span * F.lit(
        Decimal(str(span_share))
    )
    is_frequent = F.col("count_auctions") >= min_auctions
    return users.where(is_long_standing & is_frequent).drop("duration_active")


def cohort_z_scores(scores: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter z-scores to the cohort. They remain standardized against all bidders."""
    return scores.join(cohort, "bidder", "left_semi")


def cohort_z_scores_wide(scores: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the cohort's z-scores with the join key repeated as ``cohort_bidder``."""
    members = cohort.select(F.col("bidder").alias("cohort_bidder"))
    return scores.join(members, F.col("bidder") == F.col("cohort_bidder"))


def bidder_outliers(
    scores: DataFrame, cohort: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return one row per cohort bidder and feature whose absolute z-score reaches ``threshold``."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col(score).alias("z_score"),
            F.when(F.col(score) > 0, "high").otherwise("low").alias("direction"),
        )
        for name, score in zip(FEATURE_COLUMNS, Z_SCORE_COLUMNS)
    ]
    outliers = F.filter(
        F.array(*feature_structs), lambda x: F.abs(x.z_score) >= threshold
    )
    return (
        scores.join(cohort, "bidder")
        .select("bidder", outliers.alias("extremes"))
        .select(
            "bidder", F.inline("extremes"), F.size("extremes").alias("flagged_features")
        )
    )


def behaviour_points(scores: DataFrame, limit: float = 3.0) -> DataFrame:
    """Assemble each bidder's z-scores into the array ``point``, filling nulls with 0 and clipping
    to +/- ``limit`` so that one extreme feature cannot dominate distances."""
    point = F.array(
        *[clamp(F.zeroifnull(score), -limit, limit) for score in Z_SCORE_COLUMNS]
    )
    return scores.select("bidder", point.alias("point"))
