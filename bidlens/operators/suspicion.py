"""Heuristic scores for bot and shill accounts. A high score warrants review but is not proof."""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.stats import clamp
from bidlens.functions.times import HOUR, MINUTE, date_of
from bidlens.operators.auctions import filter_won_auctions
from bidlens.operators.bidders import (
    bid_responses,
    bidder_sessions,
    filter_known_bidders,
)
from bidlens.operators.company import co_bidding_pairs
from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

SIGNALS = ("timing", "stamina", "winnings", "company")

# The timing score gets half weight at this many manual responses, to discount small samples.
_RESPONSES_FOR_HALF_WEIGHT = 30
# Scores below this threshold are treated as normal variation and not reported as the main signal.
_NOTABLE_SCORE = 0.25


def _scale_to_unit_interval(value: Column, ordinary: float, extreme: float) -> Column:
    """Scale ``value`` linearly from 0 at ``ordinary`` to 1 at ``extreme``, clamped to [0, 1]."""
    return clamp((value - ordinary) / (extreme - ordinary), 0.0, 1.0)


def _score_timing_regularity(bids: DataFrame) -> DataFrame:
    """Score bidders on how much less their manual response times vary than the median bidder's."""
    is_manual_response = ~F.col("is_automatic") & F.col("response_seconds").between(
        0, MINUTE
    )
    response_stats = materialize(
        filter_known_bidders(bids)
        .where(is_manual_response)
        .groupBy("bidder")
        .agg(
            F.stddev_samp("response_seconds").alias("spread"),
            F.count("*").alias("responses"),
        )
    )
    median_stddev = response_stats.select(F.percentile_approx("spread", 0.5)).scalar()
    sample_weight = F.col("responses") / (
        F.col("responses") + _RESPONSES_FOR_HALF_WEIGHT
    )
    regularity = _scale_to_unit_interval(
        F.try_divide("spread", median_stddev), ordinary=0.9, extreme=0.3
    )
    return response_stats.select(
        "bidder", (sample_weight * regularity).alias("timing_score")
    )


def _score_sustained_activity(bids: DataFrame) -> DataFrame:
    """Score bidders on longest session or average hours per active day, whichever scores higher."""
    session_stats = (
        bidder_sessions(bids)
        .groupBy("bidder")
        .agg(
            F.sum("count_bids").alias("count_bids"),
            F.max("duration_seconds").alias("longest"),
        )
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("retrieval_time"))
    active_hours = (
        filter_known_bidders(bids)
        .groupBy("bidder", date_of("retrieval_time"))
        .agg(F.zeroifnull(F.bit_count(F.bit_or(hour_bit))).alias("hours"))
        .groupBy("bidder")
        .agg(F.avg("hours").alias("hours_per_day"))
    )
    score = F.greatest(
        _scale_to_unit_interval(F.col("longest"), ordinary=4 * HOUR, extreme=16 * HOUR),
        _scale_to_unit_interval(F.col("hours_per_day"), ordinary=8, extreme=16),
    )
    return session_stats.join(active_hours, "bidder").withColumn("stamina_score", score)


def _score_win_anomaly(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Score how far a bidder's wins deviate from those expected from their bid share per auction."""
    bid_counts = bids.groupBy("auction_id", "bidder").count()
    auction_totals = bid_counts.groupBy("auction_id").agg(F.sum("count").alias("total"))
    auction_totals = auction_totals.join(
        filter_won_auctions(auctions).select("auction_id", "winner"), "auction_id"
    )
    win_prob = F.col("count") / F.col("total")
    excess_wins = F.count_if(F.col("bidder") == F.col("winner")) - F.sum(win_prob)
    abs_z_score = F.abs(excess_wins) / F.sqrt(F.sum(win_prob * (1 - win_prob)) + 1)
    return (
        attach(filter_known_bidders(bid_counts), auction_totals, ["auction_id"])
        .groupBy("bidder")
        .agg(
            _scale_to_unit_interval(abs_z_score, ordinary=2.0, extreme=5.0).alias(
                "winnings_score"
            )
        )
    )


def _score_co_bidding(bids: DataFrame) -> DataFrame:
    """Score bidders on the highest Jaccard similarity of their auctions to another account's."""
    min_jaccard = 0.15
    return (
        co_bidding_pairs(bids, min_jaccard=min_jaccard)
        .select(F.explode(F.array("bidder_a", "bidder_b")).alias("bidder"), "jaccard")
        .groupBy("bidder")
        .agg(
            _scale_to_unit_interval(F.max("jaccard"), min_jaccard, extreme=0.6).alias(
                "company_score"
            )
        )
    )


def suspicious_bidder_scores(auctions: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Compute each bidder's four signal scores in [0, 1], combined score and strongest signal.

    Signals are combined as independent probabilities (noisy-OR), each at most 0.8: one extreme
    signal gives a high score, and several moderate ones accumulate.
    """
    bids = materialize(bid_responses(raw_bids).drop("price", "is_bid_back"))
    signal_dfs = [
        _score_sustained_activity(bids),
        _score_timing_regularity(bids),
        _score_win_anomaly(auctions, bids),
        _score_co_bidding(bids),
    ]
    scores = {signal: F.col(f"{signal}_score") for signal in SIGNALS}
    benign_prob = prod(1 - 0.8 * score for score in scores.values())
    signal_structs = [
        F.struct(score.alias("score"), F.lit(signal).alias("signal"))
        for signal, score in scores.items()
    ]
    strongest = F.greatest(*signal_structs)
    return (
        reduce(lambda acc, df: acc.join(df, "bidder", "left"), signal_dfs)
        .fillna(0.0)
        .select(
            "bidder",
            "count_bids",
            *scores.values(),
            (1 - benign_prob).alias("suspicion_score"),
            F.when(strongest.score >= _NOTABLE_SCORE, strongest.signal).alias(
                "main_signal"
            ),
        )
    )
