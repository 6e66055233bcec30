"""Bidder rivalry analysis: outbid events, top rivals and two-bidder duels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.times import seconds_between
from bidlens.operators.bidders import filter_known_bidders
from bidlens.operators.cleaning import select_details_through, apply_in_bid_order
from bidlens.operators.ordering import Ordering, max_of
from bidlens.rules import PRICE_STEP
from bidlens.sources.scratch import materialize


def _pair_consecutive_bids(
    bids: DataFrame, by_auction: Ordering, **lags: tuple[str, int]
) -> DataFrame:
    rival_bids = bids.select(
        "auction_id",
        "price",
        F.col("bidder").alias("rival"),
        F.col("retrieval_time").alias("outbid_at"),
    )
    bid_pairs = by_auction.lagged(
        rival_bids,
        price_before=("price", 1),
        bidder=("rival", 1),
        bid_at=("outbid_at", 1),
        **lags,
    )
    is_consecutive = F.col("price") - F.col("price_before") == PRICE_STEP
    outbid_bidder = F.when(
        is_consecutive & (F.col("bidder") != F.col("rival")), F.col("bidder")
    )
    return bid_pairs.withColumn("bidder", outbid_bidder).where(F.isnotnull("rival"))


def get_outbid_events(raw_bids: DataFrame) -> DataFrame:
    """Return each bid placed by a known ``rival``, with the ``bidder`` it outbid.

    ``bidder`` is null unless a different known bidder bid exactly one cent lower.
    """
    return apply_in_bid_order(
        select_details_through(raw_bids, "bidder"), _pair_consecutive_bids
    )


def bidder_rivals(raw_bids: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` rivals who most often outbid each bidder."""
    pair_counts = materialize(
        filter_known_bidders(get_outbid_events(raw_bids))
        .groupBy("auction_id", "bidder", "rival")
        .count()
        .groupBy("bidder", "rival")
        .agg(F.sum("count").alias("times_outbid"), F.count("*").alias("count_auctions"))
    )
    totals = pair_counts.groupBy("bidder").agg(F.sum("times_outbid").alias("total"))
    rank_window = Window.partitionBy("bidder").orderBy(F.desc("times_outbid"), "rival")
    return (
        pair_counts.withColumn("rival_rank", F.row_number().over(rank_window))
        .where(F.col("rival_rank") <= top_n)
        .join(totals, "bidder")
        .select(
            "bidder",
            "rival_rank",
            "rival",
            "times_outbid",
            "count_auctions",
            (F.col("times_outbid") / F.col("total")).alias("outbid_share"),
        )
    )


def _find_alternating_runs(bids: DataFrame, by_auction: Ordering) -> DataFrame:
    """Find runs of consecutive bids, of any length, in which two bidders alternate."""
    outbid_events = filter_known_bidders(
        _pair_consecutive_bids(
            bids, by_auction, price_two_back=("price", 2), two_back=("rival", 2)
        )
    )
    prev_is_consecutive = F.col("price_before") - F.col("price_two_back") == PRICE_STEP
    continues_run = (
        prev_is_consecutive & (F.col("two_back") == F.col("rival"))
    ).eqNullSafe(True)
    run_start = F.struct(
        F.col("price_before").alias("first_price"),
        F.col("bidder").alias("opener"),
        F.col("rival").alias("responder"),
    )
    marked_events = outbid_events.select(
        "auction_id",
        "price",
        "bid_at",
        "outbid_at",
        F.when(~continues_run, run_start).alias("opens"),
    )
    return (
        by_auction.running(marked_events, opening=max_of(F.col("opens")))
        .groupBy(
            "auction_id", "opening.first_price", "opening.opener", "opening.responder"
        )
        .agg(
            F.max("price").alias("last_price"),
            (F.count("*") + 1).alias("count_bids"),
            F.min(F.least("bid_at", "outbid_at")).alias("first_at"),
            F.max(F.greatest("bid_at", "outbid_at")).alias("last_at"),
        )
    )


def bidding_duels(raw_bids: DataFrame, min_bids: int = 10) -> DataFrame:
    """Find maximal runs of at least ``min_bids`` bids in which two bidders strictly alternate."""
    count_bids = F.col("count_bids")
    duels = apply_in_bid_order(
        select_details_through(raw_bids, "bidder"),
        lambda bids, by_auction: _find_alternating_runs(bids, by_auction).where(
            count_bids >= min_bids
        ),
    )
    last_bidder = F.when(count_bids % 2 == 1, F.col("opener")).otherwise(
        F.col("responder")
    )
    return duels.select(
        "auction_id",
        "first_price",
        "last_price",
        "count_bids",
        "opener",
        "responder",
        last_bidder.alias("last_bidder"),
        seconds_between("first_at", "last_at").alias("duration_seconds"),
    )
