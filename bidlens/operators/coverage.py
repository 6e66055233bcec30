"""Measure the collectors' coverage of the site and identify the stages where data was lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.money import to_cents
from bidlens.functions.times import date_of
from bidlens.operators.captures import auction_outcomes, get_first_observations
from bidlens.operators.ordering import BlockedOrdering, counter_block, in_order
from bidlens.operators.pages import with_link_pieces
from bidlens.schemas import CAPTURE_KEY
from bidlens.sources.scratch import materialize


def discovery_funnel(events: DataFrame, stored_outcomes: DataFrame) -> DataFrame:
    """Count discovered, started, completed and stored auctions by the date they were first logged.

    Each auction counts once across all its links and collectors. ``stored_outcomes`` holds the
    ``auction_id`` of every stored outcome; ``count_lost`` counts completed auctions without one.
    """
    links = events.groupBy("auction_link").agg(
        F.min("ts").alias("first_at"),
        F.bool_or(F.col("kind") == "started").alias("started"),
        F.bool_or(F.col("kind") == "completed").alias("completed"),
    )
    auctions = (
        with_link_pieces(links)
        .where(F.isnotnull("auction_id"))
        .groupBy("auction_id")
        .agg(
            date_of(F.min("first_at")).alias("discovered_on"),
            F.bool_or("started").alias("started"),
            F.bool_or("completed").alias("completed"),
        )
    )
    outcomes = stored_outcomes.select(
        "auction_id", F.lit(True).alias("stored")
    ).distinct()
    return (
        auctions.join(outcomes, "auction_id", "left")
        .groupBy("discovered_on")
        .agg(
            F.count("*").alias("count_discovered"),
            F.count_if("started").alias("count_started"),
            F.count_if("completed").alias("count_completed"),
            F.count("stored").alias("count_stored"),
            F.count_if(F.col("completed") & F.isnull("stored")).alias("count_lost"),
            (F.count("stored") / F.count("*")).alias("stored_share"),
        )
    )


def missed_bid_causes(facts: DataFrame) -> DataFrame:
    """Count each capture's missed bids by cause, since each cause needs a different fix.

    Bids are missed at the start when a capture begins late, in bursts when more arrive between two
    polls than a page shows, in outages when pages are lost or unreadable, and at the close. The
    last count is null without an outcome. Captures with no observed bids are omitted.
    """
    had_outage = F.col("snapshot_seq") - F.col("previous_seq") > 1
    observed_bids = materialize(
        get_first_observations(facts).select(
            *CAPTURE_KEY,
            to_cents("price").alias("step"),
            had_outage.eqNullSafe(True).alias("outage"),
        )
    )
    by_step = BlockedOrdering(CAPTURE_KEY, ["step"], counter_block(F.col("step")))
    lagged_bids = in_order(
        observed_bids, by_step, lambda df, order: order.lagged(df, before=("step", 1))
    )
    is_first = F.isnull("before")

    def count_missed(condition: Column) -> Column:
        gap_size = F.col("step") - F.zeroifnull("before") - 1
        return F.sum(F.when(condition & (gap_size > 0), gap_size).otherwise(0))

    counts = lagged_bids.groupBy(CAPTURE_KEY).agg(
        F.count("*").alias("captured_bids"),
        count_missed(is_first).alias("missed_at_start"),
        count_missed(~is_first & ~F.col("outage")).alias("missed_in_bursts"),
        count_missed(~is_first & F.col("outage")).alias("missed_in_outages"),
        F.max("step").alias("last_step"),
    )
    closing_gap = to_cents("win_price") - F.col("last_step")
    return (
        counts.join(
            auction_outcomes(facts).select(*CAPTURE_KEY, "win_price"),
            CAPTURE_KEY,
            "left",
        )
        .withColumn(
            "missed_at_close", F.when(closing_gap < 0, 0).otherwise(closing_gap)
        )
        .drop("last_step", "win_price")
    )
