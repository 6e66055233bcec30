"""Auction-level reports. All ``auctions`` inputs must already be cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.money import to_cents
from bidlens.functions.times import seconds_between
from bidlens.operators.cleaning import clean_bids, apply_in_bid_order
from bidlens.operators.ordering import BlockedOrdering, counter_block, min_of, sum_of
from bidlens.rules import AUTOMATIC_BID, NO_WINNER, SINGLE_BID
from bidlens.schemas import AUCTION_SCHEMA

# Retail price buckets as (lower bound, upper bound, bucket count).
PRICE_BANDS = {"small_bucket": (0, 100, 20), "large_bucket": (100, 500, 20)}


def filter_won_auctions(auctions: DataFrame) -> DataFrame:
    """Return the auctions with a known winner."""
    return auctions.where(F.col("winner") != NO_WINNER)


def get_bid_time_ranges(bids: DataFrame) -> DataFrame:
    """Return each auction's first and last bid times as ``opened_at`` and ``closed_at``."""
    return bids.groupBy("auction_id").agg(
        F.min("retrieval_time").alias("opened_at"),
        F.max("retrieval_time").alias("closed_at"),
    )


def sales(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return won auctions that have bids, joined with :func:`get_bid_time_ranges`."""
    return filter_won_auctions(auctions).join(get_bid_time_ranges(bids), "auction_id")


def auction_summary(
    auctions: DataFrame,
    bids: DataFrame,
    single_label: str = SINGLE_BID,
    automatic_label: str = AUTOMATIC_BID,
) -> DataFrame:
    """Summarize each auction's duration, lock details, and bid counts by method and by the winner.

    Bids are pre-aggregated per bidder before joining to winners to avoid skew from hot auctions.
    """
    is_locked = F.col("lock_state")
    bidder_stats = bids.groupBy("auction_id", "bidder").agg(
        F.min("retrieval_time").alias("first_at"),
        F.max("retrieval_time").alias("last_at"),
        F.min(F.when(is_locked, F.col("retrieval_time"))).alias("locked_at"),
        F.min(F.when(is_locked, F.col("price"))).alias("locked_price"),
        F.count("*").alias("total"),
        F.count_if(F.col("bid_method") == single_label).alias("single"),
        F.count_if(F.col("bid_method") == automatic_label).alias("automatic"),
    )
    winners = auctions.select(
        "auction_id", F.col("winner").alias("bidder"), F.lit(1).alias("won")
    )
    count_exprs = {
        "count_total_bids": F.sum("total"),
        "count_single_bid": F.sum("single"),
        "count_bidomatic": F.sum("automatic"),
        "count_winner_bids": F.sum(F.col("total") * F.col("won")),
    }
    features = (
        bidder_stats.join(winners, ["auction_id", "bidder"], "left")
        .groupBy("auction_id")
        .agg(
            seconds_between(F.min("first_at"), F.max("last_at")).alias("duration"),
            F.min("locked_at").isNotNull().alias("is_auction_locked"),
            seconds_between(F.min("first_at"), F.min("locked_at")).alias(
                "duration_when_locked"
            ),
            F.min("locked_price").alias("price_when_locked"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    return (
        auctions.drop("auction_link")
        .join(features, "auction_id", "left")
        .fillna({"is_auction_locked": False, **dict.fromkeys(count_exprs, 0)})
    )


def price_band(bucket: str) -> Column:
    """Return the bucket number of ``actual_price``: 0 below the range, bucket count + 1 above it."""
    low, high, num_buckets = PRICE_BANDS[bucket]
    return (
        F.width_bucket("actual_price", F.lit(low), F.lit(high), num_buckets)
        .cast("int")
        .alias(bucket)
    )


def with_price_bands(auctions: DataFrame) -> DataFrame:
    """Filter auctions or their summaries to won auctions and add both retail price buckets."""
    return filter_won_auctions(auctions).select("*", *map(price_band, PRICE_BANDS))


def price_histogram(auctions: DataFrame, bucket: str = "small_bucket") -> DataFrame:
    """Return the count and retail price range of won auctions in each non-empty bucket."""
    return (
        filter_won_auctions(auctions)
        .groupBy(price_band(bucket))
        .agg(
            F.count("*").alias("count_auctions"),
            F.min("actual_price").alias("min_actual_price"),
            F.max("actual_price").alias("max_actual_price"),
        )
        .orderBy(bucket)
    )


def recent_bids(auctions: DataFrame, raw_bids: DataFrame, limit: int = 10) -> DataFrame:
    """Join each auction's details to its last ``limit`` bids, sorted oldest first.

    Each task applies the limit before the shuffle, so a large auction is never shuffled in full to
    one partition.
    """
    latest_first_window = Window.partitionBy("auction_id").orderBy(F.desc("bid_number"))
    latest_bids = (
        clean_bids(raw_bids)
        .withColumn("from_end", F.row_number().over(latest_first_window))
        .where(F.col("from_end") <= limit)
        .drop("from_end", "lock_state")
    )
    details = auctions.select(AUCTION_SCHEMA.names).drop("voucher", "bidomatic_on")
    return details.join(latest_bids, "auction_id", "left").orderBy(
        "auction_id", "bid_number"
    )


def lock_effect(raw_bids: DataFrame) -> DataFrame:
    """Count bids and bidders before and after the price at which each auction locked."""
    lock_price = min_of(F.when(F.col("lock_state"), F.col("price")))
    with_lock_price = apply_in_bid_order(
        raw_bids,
        lambda bids, by_auction: by_auction.running(bids, locked_at=lock_price),
    )
    active_before, active_after = (
        F.isnotnull("bidder") & (F.col(phase) > 0) for phase in ("early", "late")
    )
    return (
        with_lock_price.groupBy("auction_id", "bidder")
        .agg(
            F.min("locked_at").alias("locked_at"),
            F.count_if(F.isnull("locked_at")).alias("early"),
            F.count("locked_at").alias("late"),
        )
        .groupBy("auction_id")
        .agg(
            F.min("locked_at").alias("price_when_locked"),
            F.sum("early").alias("bids_before"),
            F.sum("late").alias("bids_after"),
            F.count_if(active_before).alias("bidders_before"),
            F.count_if(active_after).alias("bidders_after"),
            F.count_if(active_before & active_after).alias("bidders_stayed"),
            F.count_if(active_after & ~active_before).alias("bidders_new"),
        )
        .where(F.isnotnull("price_when_locked"))
    )


def bid_timing_profile(
    auctions: DataFrame, raw_bids: DataFrame, last_seconds: int = 10
) -> DataFrame:
    """Compute the bid win rate by method, lock state and seconds remaining.

    Timer values above ``last_seconds`` are grouped together and reported as ``last_seconds + 1``.
    """
    win_prices = filter_won_auctions(auctions).select("auction_id", "win_price")
    timer = F.col("seconds_remaining")
    timer_second = F.when(timer > last_seconds, last_seconds + 1).otherwise(timer)
    return (
        apply_in_bid_order(
            raw_bids, lambda bids, by_auction: by_auction.joined(bids, win_prices)
        )
        .groupBy("bid_method", timer_second.alias("timer_second"), "lock_state")
        .agg(
            F.count("*").alias("count_bids"),
            F.count_if(F.col("price") == F.col("win_price")).alias("winning_bids"),
        )
        .withColumn("win_rate", F.col("winning_bids") / F.col("count_bids"))
    )


def auction_survival(auctions: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that an auction continues past each winning price.

    Auctions that have bids but no outcome are censored at their highest captured price.
    """
    closed = filter_won_auctions(auctions).select(
        F.col("win_price").alias("price"), F.lit(1).alias("won")
    )
    censored = (
        raw_bids.groupBy("auction_id")
        .agg(F.max("price").alias("price"))
        .join(auctions, "auction_id", "left_anti")
        .select("price", F.lit(0).alias("won"))
    )
    exit_counts = (
        closed.union(censored)
        .groupBy("price")
        .agg(F.count("*").alias("exits"), F.sum("won").alias("count_closed"))
    )
    block = counter_block(to_cents("price"))
    hazard = F.col("hazard")
    hazards = (
        BlockedOrdering([], [F.desc("price")], -block)
        .running(exit_counts, at_risk=sum_of(F.col("exits")))
        .where(F.col("count_closed") > 0)
        .withColumn("hazard", F.col("count_closed") / F.col("at_risk"))
    )
    curve = BlockedOrdering([], ["price"], block).running(
        hazards, log=sum_of(F.log1p(-hazard))
    )
    survival = F.when(hazard == 1, 0.0).otherwise(F.exp("log"))
    return curve.select(
        "price", "at_risk", "count_closed", "hazard", survival.alias("survival")
    )
