"""A live board of tracked auctions, enriched with item sales history and regular-bidder counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.auctions import filter_won_auctions
from bidlens.operators.captures import extract_capture_bids
from bidlens.operators.cleaning import get_distinct_bids
from bidlens.operators.ordering import Ordering, sum_of
from bidlens.operators.pages import with_link_pieces
from bidlens.operators.skew import attach
from bidlens.schemas import (
    CAPTURE_SCHEMA,
    CAPTURE_KEY,
    CAPTURED_BIDS_SCHEMA,
    BOOLEAN,
    LONG,
    MONEY,
    TEXT,
    build_schema,
)
from bidlens.sources.partitions import BY_AUCTION
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import publish_view
from bidlens.streaming.captures import CaptureJob
from bidlens.streaming.memory import HistoryReader

_AUCTION_CAPTURE_KEY = ["auction_id", *CAPTURE_KEY]
_AUCTION_CAPTURES_SCHEMA = build_schema(
    CAPTURE_SCHEMA, auction_id=TEXT, item_id=TEXT, is_closed=BOOLEAN
)
_BOARD_SCHEMA = build_schema(
    auction_id=TEXT,
    item_id=TEXT,
    current_price=MONEY,
    leader=TEXT,
    count_bidders=LONG,
    count_regulars=LONG,
    is_closed=BOOLEAN,
    past_auctions=LONG,
).add("share_went_higher", "double")


def _summarize_auction_bids(
    raw_bids: DataFrame, regular_bidders: DataFrame
) -> DataFrame:
    """Return each auction's highest bid, leader, bidder count and regular-bidder count."""
    max_bids = (
        get_distinct_bids(raw_bids, "bidder")
        .groupBy("auction_id", "bidder")
        .max("price")
    )
    return (
        max_bids.join(
            regular_bidders.withColumn("is_regular", F.lit(True)), "bidder", "left"
        )
        .groupBy("auction_id")
        .agg(
            F.max("max(price)").alias("current_price"),
            F.max_by("bidder", "max(price)").alias("leader"),
            F.count("bidder").alias("count_bidders"),
            F.count("is_regular").alias("count_regulars"),
        )
    )


def _compare_with_past_sales(live_auctions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the count of the item's other sales and the fraction that closed above the current price.

    A running sum over each item's live and past prices avoids joining every auction to every sale.
    """
    price_counts = (
        sales.select(
            "item_id", F.col("win_price").alias("current_price"), F.lit(1).alias("sold")
        )
        .union(live_auctions.select("item_id", "current_price", F.lit(0)))
        .groupBy("item_id", "current_price")
        .agg(F.sum("sold").alias("sold"))
    )
    price_desc = Ordering(["item_id"], [F.desc("current_price")])
    sum_sold = sum_of(F.col("sold"))
    ranked_prices = price_desc.overall(
        price_desc.running(price_counts, False, higher=sum_sold), total=sum_sold
    )
    own_price = F.col("win_price")
    other_count = F.col("total") - own_price.isNotNull().cast("int")
    higher_count = F.zeroifnull("higher") - F.when(
        own_price > F.col("current_price"), 1
    ).otherwise(0)
    return (
        live_auctions.join(ranked_prices, ["item_id", "current_price"])
        .join(sales, ["auction_id", "item_id"], "left")
        .withColumns(
            {
                "past_auctions": other_count,
                "share_went_higher": F.try_divide(higher_count, other_count),
            }
        )
    )


class AuctionBoard(CaptureJob):
    """Maintains one row per auction with bids, recomputed from all its captures when a page arrives."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: HistoryReader,
        past_auctions: DataFrame,
        regular_bidders: DataFrame,
    ):
        super().__init__(spark, root, history)
        self.sales = filter_won_auctions(past_auctions).select(
            "auction_id", "item_id", "win_price"
        )
        self.regulars = regular_bidders
        self.watches = self.table(
            "watches", _AUCTION_CAPTURES_SCHEMA, _AUCTION_CAPTURE_KEY, BY_AUCTION
        )
        self.bids = self.table(
            "bids", CAPTURED_BIDS_SCHEMA, _AUCTION_CAPTURE_KEY, BY_AUCTION
        )
        self.board = self.table(
            "auction_board", _BOARD_SCHEMA, ["auction_id"], BY_AUCTION
        )

    def deliver(self, pages: DataFrame, captures: DataFrame) -> None:
        is_closed = F.bool_or(F.col("phase") == "ended").alias("is_closed")
        auction_captures = with_link_pieces(pages.groupBy(CAPTURE_KEY).agg(is_closed))
        auction_captures = materialize(
            auction_captures.where(F.isnotnull("auction_id"))
        )
        self.watches.upsert(auction_captures)
        self.bids.upsert(extract_capture_bids(pages), auction_captures)

        affected_ids = auction_captures.select("auction_id")
        auction_states = (
            self.watches.lookup(affected_ids)
            .groupBy("auction_id")
            .agg(
                F.min("item_id").alias("item_id"),
                F.bool_or("is_closed").alias("is_closed"),
            )
        )
        bid_summary = _summarize_auction_bids(
            self.bids.lookup(affected_ids), self.regulars
        )
        live_auctions = materialize(bid_summary.join(auction_states, "auction_id"))
        sales = attach(
            self.sales,
            live_auctions.select("item_id").distinct(),
            ["item_id"],
            "left_semi",
        )
        self.board.upsert(_compare_with_past_sales(live_auctions, sales), affected_ids)
        self.result()

    def result(self) -> DataFrame:
        return publish_view(self.board.read(), "auction_board")
