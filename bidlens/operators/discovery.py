"""Select auctions to capture from the listing cards on the home page."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.money import to_cents
from bidlens.functions.times import HOUR, period_index
from bidlens.operators.cleaning import get_distinct_bids
from bidlens.operators.ordering import BlockedOrdering, Ordering, in_order, max_of
from bidlens.operators.pages import with_link_pieces
from bidlens.operators.skew import attach, first_row_per_key
from bidlens.schemas import CARD_KEY, MONEY, QUEUE_KEY
from bidlens.sources.scratch import materialize

_CYCLES_PER_BLOCK = 256
_AUCTION_TIME_KEY = ["auction_id", "retrieval_time"]


def _with_auction_link(cards: DataFrame) -> DataFrame:
    return cards.withColumn("auction_link", F.concat("url", "href"))


def filter_capture_candidates(
    cards: DataFrame,
    price_threshold: Decimal = Decimal("0.05"),
    min_seconds: int = 20,
    max_seconds: int = 600,
) -> DataFrame:
    """Return the cards of auctions whose full bid history can still be captured.

    A card qualifies when bidding has just started, or when the countdown leaves time to open the
    page without blocking a worker for long. An auction without a readable timer has ended.
    """
    price = F.col("current_price")
    has_just_started = (price > 0) & (price < price_threshold)
    starts_soon = F.col("seconds_remaining").between(min_seconds, max_seconds)
    return (
        _with_auction_link(cards)
        .select(
            *CARD_KEY,
            "auction_link",
            "current_price",
            "seconds_remaining",
            "retrieval_time",
        )
        .dropna()
        .where(has_just_started | starts_soon)
    )


def get_new_links(candidates: DataFrame, in_flight: DataFrame) -> DataFrame:
    """Return candidate links not in flight for their collector, numbered in discovery order."""
    by_discovery = BlockedOrdering(
        ["collector_id"],
        ["cycle_no", "card_pos"],
        F.floor(F.col("cycle_no") / _CYCLES_PER_BLOCK),
    )
    new_links = first_row_per_key(candidates, QUEUE_KEY, by_discovery.order).join(
        in_flight, QUEUE_KEY, "left_anti"
    )
    numbered = in_order(
        materialize(new_links),
        by_discovery,
        lambda links, order: order.numbered(links, "queue_position", start=1),
    )
    return numbered.select(*QUEUE_KEY, "cycle_no", "queue_position")


def _highest_bid_as_of(instants: DataFrame, by_auction: Ordering) -> DataFrame:
    """Return the highest bid as of each card's timestamp, for auctions with at least one bid."""
    max_price = max_of(F.col("price"))
    return (
        by_auction.overall(
            by_auction.running(instants, so_far=max_price), ever=max_price
        )
        .where(F.col("has_card") & F.isnotnull("ever"))
        .select(
            *_AUCTION_TIME_KEY,
            F.zeroifnull("so_far").cast(MONEY).alias("captured_price"),
        )
    )


def listing_price_lag(cards: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Compare each card's price with its auction's highest stored bid as of the same timestamp.

    The as-of join is a running maximum over the union of bid and card timestamps, which avoids a
    cards-by-bids row explosion for popular auctions.
    """
    card_prices = with_link_pieces(_with_auction_link(cards)).select(
        *CARD_KEY, *_AUCTION_TIME_KEY, "current_price"
    )
    card_prices = materialize(card_prices.dropna())
    listed_auctions = materialize(card_prices.select("auction_id").distinct())
    instants = materialize(
        get_distinct_bids(
            attach(raw_bids, listed_auctions, ["auction_id"], "left_semi"),
            "retrieval_time",
        )
        .select(*_AUCTION_TIME_KEY, "price", F.lit(False).alias("has_card"))
        .union(card_prices.select(*_AUCTION_TIME_KEY, F.lit(None), F.lit(True)))
        .groupBy(_AUCTION_TIME_KEY)
        .agg(F.max("price").alias("price"), F.max("has_card").alias("has_card"))
    )
    by_time = BlockedOrdering(
        ["auction_id"], ["retrieval_time"], period_index("retrieval_time", HOUR)
    )
    joined = attach(
        card_prices, in_order(instants, by_time, _highest_bid_as_of), _AUCTION_TIME_KEY
    )
    return joined.withColumn(
        "bids_behind", to_cents("current_price") - to_cents("captured_price")
    )
