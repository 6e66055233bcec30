"""Remove duplicates caused by overlapping collectors and retried loads.

Throughout the operators, ``bids`` has one row per auction and price. An operator that takes
``raw_bids`` handles duplicates itself, usually in the same shuffle as its own transformation, and
also accepts cleaned bids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.money import to_cents
from bidlens.operators.ordering import (
    BlockedOrdering,
    OrderedStep,
    Ordering,
    counter_block,
    in_order,
)
from bidlens.operators.skew import first_row_per_key
from bidlens.schemas import AUCTION_SCHEMA, BID_HISTORY_SCHEMA, BID_KEY

# Bid detail columns recorded by a collector, in tie-breaking order for deduplication.
BID_DETAILS = [
    "retrieval_time",
    "bidder",
    "bid_method",
    "seconds_remaining",
    "lock_state",
]


def select_details_through(raw_bids: DataFrame, last_column: str) -> DataFrame:
    """Select the columns needed to deduplicate bid details up to and including ``last_column``.

    Later tie-breakers cannot change those values, but the optimizer cannot infer that to prune them.
    """
    detail_columns = BID_DETAILS[: BID_DETAILS.index(last_column) + 1]
    return raw_bids.select(
        *dict.fromkeys([*BID_KEY, *detail_columns, "seconds_remaining"])
    )


def _deduplication_order(raw_bids: DataFrame) -> list[Column]:
    """Return the sort order that ranks duplicate bids, preferred record first.

    A record with a timer was observed live and ranks above one from a capture's first page; next,
    the earliest is preferred. The remaining columns only make the result deterministic.
    """
    tie_breakers = [
        F.asc_nulls_last(name) for name in BID_DETAILS if name in raw_bids.columns
    ]
    return [F.isnull("seconds_remaining"), *tie_breakers]


def deduplicate_bids(raw_bids: DataFrame) -> DataFrame:
    """Return the preferred record for each bid, keeping its collector-assigned ``bid_number``."""
    return first_row_per_key(raw_bids, BID_KEY, _deduplication_order(raw_bids))


def apply_in_bid_order(raw_bids: DataFrame, transform: OrderedStep) -> DataFrame:
    """Apply ``transform`` to each auction's deduplicated bids in the order they were placed."""

    def deduplicate_and_transform(df: DataFrame, by_auction: Ordering) -> DataFrame:
        return transform(
            by_auction.without_ties(df, *_deduplication_order(df)), by_auction
        )

    by_price = BlockedOrdering(
        ["auction_id"], ["price"], counter_block(to_cents("price"))
    )
    return in_order(raw_bids, by_price, deduplicate_and_transform)


def get_distinct_bids(raw_bids: DataFrame, through: str = BID_DETAILS[-1]) -> DataFrame:
    """Return deduplicated bid keys and details ending at ``through``, partitioned by auction."""
    deduplicated = apply_in_bid_order(
        select_details_through(raw_bids, through), lambda bids, _: bids
    )
    return deduplicated.drop(*BID_DETAILS[BID_DETAILS.index(through) + 1 :])


def clean_bids(raw_bids: DataFrame) -> DataFrame:
    """Deduplicate bids to one row per auction and price, renumbered by price from 0."""
    numbered = apply_in_bid_order(
        raw_bids, lambda bids, order: order.numbered(bids, "bid_number", 0)
    )
    return numbered.select(BID_HISTORY_SCHEMA.names)


def clean_auctions(auctions: DataFrame) -> DataFrame:
    """Deduplicate auctions, preferring the row with the fewest nulls, then the highest price."""
    null_count = sum(F.isnull(name).cast("int") for name in AUCTION_SCHEMA.names)
    tie_breakers = [
        name for name in AUCTION_SCHEMA.names if name not in ("auction_id", "win_price")
    ]
    order = [null_count, F.desc("win_price"), *map(F.asc_nulls_last, tie_breakers)]
    return first_row_per_key(auctions, ["auction_id"], order).select(
        AUCTION_SCHEMA.names
    )
