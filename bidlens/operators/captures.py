"""Reconstruct bid histories and outcomes from the polled pages of each capture.

``facts`` is the materialized output of :func:`bidlens.operators.pages.parse_auction_pages` and may
contain duplicates. Pages are ordered by ``snapshot_seq`` because polls can share a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import is_auction_link, link_pieces
from bidlens.operators.ordering import (
    BlockedOrdering,
    OrderedStep,
    Ordering,
    counter_block,
    in_order,
    max_of,
)
from bidlens.operators.pages import with_link_pieces
from bidlens.operators.skew import attach, first_row_per_key
from bidlens.schemas import (
    AUCTION_SCHEMA,
    BID_HISTORY_SCHEMA,
    BID_KEY,
    CAPTURE_KEY,
    CAPTURED_BIDS_SCHEMA,
    REJECTED_PAGES_SCHEMA,
)


def apply_in_page_order(pages: DataFrame, transform: OrderedStep) -> DataFrame:
    """Apply ``transform`` to each capture's pages in polling order."""
    by_poll = BlockedOrdering(
        CAPTURE_KEY, ["snapshot_seq"], counter_block(F.col("snapshot_seq"))
    )
    return in_order(pages, by_poll, transform)


def until_close(facts: DataFrame, by_capture: Ordering) -> DataFrame:
    """Return each capture's deduplicated pages up to and including its first ended page."""
    has_ended = max_of(F.col("phase") == "ended")
    pages = by_capture.without_ties(facts)
    flagged = by_capture.running(pages, inclusive=False, was_closed=has_ended)
    return flagged.where(~F.col("was_closed").eqNullSafe(True)).select(facts.columns)


def previous_timer(pages: DataFrame, by_capture: Ordering) -> DataFrame:
    """Return live pages with the previous live page's timer as ``seconds_remaining``.

    A bid resets the countdown before it appears in the table, so only the previous timer shows how
    much time was left. ``previous_seq`` and ``previous_prices`` hold the previous page's sequence
    number and bid prices.
    """
    live = pages.where(F.col("phase") == "live").withColumn(
        "prices", F.col("bids.price")
    )
    return by_capture.lagged(
        live,
        seconds_remaining=("timer", 1),
        previous_seq=("snapshot_seq", 1),
        previous_prices=("prices", 1),
    ).drop("prices")


def get_new_observations(live_pages: DataFrame) -> DataFrame:
    """Return one row per bid whose price was not on the previous live page. Most bids repeat."""
    is_repeat = F.array_contains("previous_prices", F.col("price")).eqNullSafe(True)
    observations = live_pages.select("*", F.inline("bids"))
    return observations.where(~is_repeat).drop("bids", "previous_prices")


def first_seen_bids(live_pages: DataFrame, by_capture: Ordering) -> DataFrame:
    """Return the first observation of each price, numbered from 0, bottom row of a page first."""
    by_observation = by_capture.then_by(F.desc("row_pos"))
    first_seen = first_row_per_key(
        get_new_observations(live_pages), [*CAPTURE_KEY, "price"], by_observation.order
    )
    return by_observation.numbered(first_seen, "bid_number", start=0)


def get_first_observations(facts: DataFrame) -> DataFrame:
    """Return bids first seen before the close, with page columns, for captures with valid links."""

    def reconstruct_bids(pages: DataFrame, by_capture: Ordering) -> DataFrame:
        return (
            pages.transform(until_close, by_capture)
            .transform(previous_timer, by_capture)
            .transform(first_seen_bids, by_capture)
        )

    valid_pages = facts.where(is_auction_link(F.col("auction_link"))).drop("outcome")
    return apply_in_page_order(valid_pages, reconstruct_bids)


def extract_capture_bids(facts: DataFrame) -> DataFrame:
    """Return each capture's bid history with the columns of ``CAPTURED_BIDS_SCHEMA``."""
    return with_link_pieces(get_first_observations(facts)).select(
        CAPTURED_BIDS_SCHEMA.names
    )


def _get_distinct_observations(facts: DataFrame, by_capture: Ordering) -> DataFrame:
    """Return each capture's distinct bid observations up to the close, with their earliest time."""
    return (
        until_close(facts, by_capture)
        .select("*", F.inline("bids"))
        .groupBy(*CAPTURE_KEY, "price", "bidder", "bid_method", "lock_state")
        .agg(F.min("retrieval_time").alias("retrieval_time"))
    )


def get_observed_bids(facts: DataFrame) -> DataFrame:
    """Return one observation per auction and price seen up to a capture's close, with a null timer.

    Deduplication prefers observations with a non-null bidder, then the earliest.
    """
    valid_pages = facts.where(is_auction_link(F.col("auction_link")))
    observations = with_link_pieces(
        apply_in_page_order(valid_pages, _get_distinct_observations)
    )
    tie_breakers = map(
        F.asc_nulls_last, ["retrieval_time", "bidder", "bid_method", "lock_state"]
    )
    null_columns = dict.fromkeys(
        ["bid_number", "seconds_remaining"], F.lit(None).cast("int")
    )
    bids = observations.withColumns(null_columns).select(BID_HISTORY_SCHEMA.names)
    return first_row_per_key(bids, BID_KEY, [F.isnull("bidder"), *tie_breakers])


def auction_outcomes(facts: DataFrame) -> DataFrame:
    """Return the outcome of each capture whose link and first ended page can both be parsed."""
    closing_pages = first_row_per_key(
        facts.where(F.col("phase") == "ended"), CAPTURE_KEY, ["snapshot_seq"]
    )
    return (
        with_link_pieces(closing_pages)
        .where(F.isnotnull("auction_id") & F.isnotnull("outcome"))
        .select("*", "outcome.*")
        .select(
            "capture_id",
            *AUCTION_SCHEMA.names,
            F.col("retrieval_time").alias("closed_at"),
        )
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each auction's latest outcome, whose capture supersedes the others in the sinks."""
    order = [F.desc(name) for name in ("closed_at", *CAPTURE_KEY)]
    return first_row_per_key(outcomes, ["auction_id"], order)


def filter_by_captures(
    df: DataFrame, captures: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``df`` that belong to ``captures``, or exclude them with ``left_anti``."""
    return attach(df, captures.select(CAPTURE_KEY), CAPTURE_KEY, how)


def get_completed_capture_bids(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the bid histories of the captures that have a row in ``outcomes``."""
    return extract_capture_bids(filter_by_captures(facts, outcomes))


def with_nested_bids(outcomes: DataFrame, bids: DataFrame) -> DataFrame:
    """Add each capture's bid count and array of bids, sorted by ``bid_number``, to its outcome."""
    bid = F.struct(*[name for name in BID_HISTORY_SCHEMA.names if name != "auction_id"])
    nested = bids.groupBy(CAPTURE_KEY).agg(
        F.count("*").alias("count_bids"),
        F.sort_array(F.collect_list(bid)).alias("bids"),
    )
    return outcomes.join(nested, CAPTURE_KEY, "left").select(
        *outcomes.columns,
        F.zeroifnull("count_bids").alias("count_bids"),
        F.coalesce("bids", F.array()).alias("bids"),
    )


def with_rejection_reason(facts: DataFrame) -> DataFrame:
    """Add the first matching rejection ``reason`` and keep ``html`` only for rejected pages.

    ``bad_link`` marks a page with a malformed link, ``unreadable`` one that is neither live nor
    closing, and ``bad_outcome`` an ended page with no outcome. Retaining their HTML avoids a join
    back to all pages when writing the quarantine.
    """
    reason = (
        F.when(link_pieces(F.col("auction_link")).isNull(), "bad_link")
        .when(F.col("phase") == "unreadable", "unreadable")
        .when((F.col("phase") == "ended") & F.isnull("outcome"), "bad_outcome")
    )
    flagged_pages = facts.withColumn("reason", reason)
    return flagged_pages.withColumn(
        "html", F.when(F.isnotnull("reason"), F.col("html"))
    )


def get_rejected_pages(flagged_pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine from materialized :func:`with_rejection_reason` output.

    Includes all pages with a malformed link, and other rejected pages up to the capture's close.
    """
    is_closing = (F.col("phase") == "ended") & ~F.col("reason").eqNullSafe("bad_link")
    candidates = flagged_pages.where(F.isnotnull("reason") | is_closing).select(
        *REJECTED_PAGES_SCHEMA.names, F.when(is_closing, "ended").alias("phase")
    )
    return (
        apply_in_page_order(candidates, until_close)
        .where(F.isnotnull("reason"))
        .drop("phase")
    )
