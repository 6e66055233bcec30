"""Streaming jobs over stored bids: deduplication, bid rates and winner confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.money import price_bitmask, price_bitmap_bucket
from bidlens.functions.times import DAY, MINUTE, period_index, period_start
from bidlens.operators.auctions import filter_won_auctions
from bidlens.operators.bidders import filter_known_bidders
from bidlens.operators.cleaning import deduplicate_bids
from bidlens.operators.skew import attach, apply_per_key
from bidlens.schemas import (
    BID_HISTORY_SCHEMA,
    BID_KEY,
    BOOLEAN,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bidlens.sources.partitions import BY_AUCTION
from bidlens.sources.scratch import materialize
from bidlens.streaming.job import StreamJob
from bidlens.streaming.memory import HistoryReader, RecentLog, in_time_range

# Bids are delivered up to this many seconds late.
BID_LATENESS = 2 * DAY

_AUCTION_MINUTE_KEY = ["minute", "auction_id"]
_MINUTE_STATS_SCHEMA = build_schema(
    minute=LONG,
    auction_id=TEXT,
    bidder=TEXT,
    price_word=LONG,
    prices=LONG,
    max_price=MONEY,
    any_locked=BOOLEAN,
)
_RATES_SCHEMA = build_schema(
    auction_id=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    count_bids=LONG,
    count_bidders=LONG,
    max_price=MONEY,
    any_locked=BOOLEAN,
)
_OBSERVED_BIDS_SCHEMA = build_schema(
    auction_id=TEXT, price=MONEY, bidder=TEXT, bid_time=TIMESTAMP
)
_WINNER_KEY = ["auction_id", "winner", "win_price"]
_VERDICTS_SCHEMA = build_schema(
    auction_id=TEXT, winner=TEXT, win_price=MONEY, status=TEXT, bid_time=TIMESTAMP
)


class BidDeduplication(StreamJob):
    """Appends each bid once, from the first batch that contains it.

    The sink doubles as the deduplication state, so duplicates are dropped however late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bids = self.table("bids", BID_HISTORY_SCHEMA, BID_KEY, BY_AUCTION)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return deduplicate_bids(batch)

    def absorb(self, reduced: DataFrame) -> None:
        existing_bids = self.bids.lookup(reduced.select("auction_id"))
        self.bids.append(reduced.join(existing_bids, BID_KEY, "left_anti"))

    def result(self) -> DataFrame:
        return self.bids.read()


def _merge_minute_stats(minute_stats: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per auction, minute, price bitmap bucket and any ``extra_keys``."""
    max_cols = [
        name
        for name in ("max_price", "any_locked", "is_new")
        if name in minute_stats.columns
    ]
    return minute_stats.groupBy(*_AUCTION_MINUTE_KEY, *extra_keys, "price_word").agg(
        F.bit_or("prices").alias("prices"),
        *[F.max(name).alias(name) for name in max_cols],
    )


def _explode_adjacent_minutes(df: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Explode each row into one row per minute from ``minute - before`` to ``minute + after``."""
    minute = F.col("minute")
    return df.withColumn(
        "minute", F.explode(F.sequence(minute - before, minute + after))
    )


def _compute_sliding_rates(minute_stats: DataFrame, window_minutes: int) -> DataFrame:
    """Count distinct prices and bidders in each sliding window that contains an ``is_new`` row."""
    minute = F.col("minute")
    prices = _merge_minute_stats(
        _explode_adjacent_minutes(_merge_minute_stats(minute_stats), window_minutes - 1)
    )
    # To count each bidder once per window, skip windows that contain their previous active minute.
    previous_minute = F.lag(minute).over(
        Window.partitionBy("auction_id", "bidder").orderBy(minute)
    )
    bidders = (
        filter_known_bidders(minute_stats)
        .select(*_AUCTION_MINUTE_KEY, "bidder")
        .distinct()
        .withColumn(
            "first_window",
            F.greatest(minute - (window_minutes - 1), previous_minute + 1),
        )
        .withColumn("minute", F.explode(F.sequence("first_window", minute)))
    )
    return (
        prices.unionByName(bidders, allowMissingColumns=True)
        .groupBy(_AUCTION_MINUTE_KEY)
        .agg(
            F.sum(F.bit_count("prices")).alias("count_bids"),
            F.count("bidder").alias("count_bidders"),
            *[
                F.max(name).alias(name)
                for name in ("max_price", "any_locked", "is_new")
            ],
        )
        .where("is_new")
    )


class BidRates(StreamJob):
    """Aggregates each auction's activity in windows of ``minutes`` that slide by one minute.

    Recent bids are logged as price bitmaps per bidder and minute, so duplicates count once. Each
    batch recomputes the windows it affects, reading only those minutes from the log.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: HistoryReader, minutes: int = 5
    ):
        super().__init__(spark, root)
        self.minutes = minutes
        self.rates = self.table(
            "rates", _RATES_SCHEMA, ["auction_id", "window_start"], BY_AUCTION
        )
        self.logged = RecentLog(
            self.state(
                "minutes", _MINUTE_STATS_SCHEMA, _AUCTION_MINUTE_KEY, BY_AUCTION
            ),
            self.clock,
            period_start("minute", MINUTE),
            BID_LATENESS + minutes * MINUTE,
            lambda start, end: self.reduce(
                history().where(in_time_range("retrieval_time", start, end))
            ),
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        per_bid_stats = batch.select(
            period_index("retrieval_time", MINUTE).alias("minute"),
            "auction_id",
            "bidder",
            price_bitmap_bucket("price").alias("price_word"),
            price_bitmask("price").alias("prices"),
            F.col("price").alias("max_price"),
            F.col("lock_state").alias("any_locked"),
        )
        return _merge_minute_stats(per_bid_stats, "bidder")

    def absorb(self, reduced: DataFrame) -> None:
        batch_keys = reduced.select(_AUCTION_MINUTE_KEY).distinct()
        overlap = self.minutes - 1
        lookup_keys = _explode_adjacent_minutes(
            batch_keys, overlap, overlap
        ).withColumn("since", self.logged.time)
        stored_stats = self.logged.lookup(lookup_keys)
        window_bounds = {
            "window_start": period_start("minute", MINUTE),
            "window_end": period_start(F.col("minute") + self.minutes, MINUTE),
        }
        minute_stats = reduced.withColumn("is_new", F.lit(True)).unionByName(
            stored_stats, allowMissingColumns=True
        )
        rates = apply_per_key(
            minute_stats,
            ["auction_id"],
            lambda df: _compute_sliding_rates(df, self.minutes),
        )
        self.rates.upsert(rates.withColumns(window_bounds))
        self.logged.add(reduced)

    def result(self) -> DataFrame:
        return self.rates.read()


class WinnerConfirmation(StreamJob):
    """Validates each announced winner against the bids captured at the winning price.

    Either side may arrive first with unbounded delay, which rules out a watermarked stream-stream
    join. A verdict is recomputed whenever its auction receives new bids.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sightings = self.state(
            "sightings", _OBSERVED_BIDS_SCHEMA, BID_KEY, BY_AUCTION
        )
        self.verdicts = self.table(
            "verdicts", _VERDICTS_SCHEMA, _WINNER_KEY, BY_AUCTION
        )

    @staticmethod
    def combine(auctions: DataFrame, bids: DataFrame) -> DataFrame:
        """Union bids and winners into the job's input stream. Winner rows have a null ``bid_time``."""
        winners = filter_won_auctions(auctions).select(
            "auction_id", "win_price", "winner", F.lit(None)
        )
        observed_bids = bids.select(*BID_KEY, "bidder", "retrieval_time")
        return observed_bids.union(winners).toDF(*_OBSERVED_BIDS_SCHEMA.names)

    def absorb(self, reduced: DataFrame) -> None:
        new_bids = reduced.where(F.isnotnull("bid_time"))
        new_winners = reduced.where(F.isnull("bid_time")).select(
            "auction_id", "bidder", "price"
        )
        affected_verdicts = self.verdicts.lookup(new_bids.select("auction_id"))
        winners = materialize(
            new_winners.union(affected_verdicts.select(_WINNER_KEY)).distinct()
        )
        winning_bid_keys = winners.select(BID_KEY).distinct()
        matched_bids = materialize(
            attach(new_bids, winning_bid_keys, BID_KEY, "left_semi")
            .union(self.sightings.lookup(winning_bid_keys))
            .groupBy(winners.columns)
            .agg(F.min("bid_time").alias("bid_time"))
        )
        first_bid_times = matched_bids.groupBy(BID_KEY).agg(
            F.min("bid_time").alias("bid_time")
        )
        bidders = matched_bids.select(winners.columns).withColumn(
            "by_winner", F.lit(True)
        )
        status = F.when(F.col("by_winner"), "confirmed").when(
            F.isnotnull("bid_time"), "mismatch"
        )
        verdicts = (
            attach(
                winners.join(bidders, winners.columns, "left"),
                first_bid_times,
                BID_KEY,
                "left",
            )
            .select(*winners.columns, status.otherwise("not_captured"), "bid_time")
            .toDF(*_VERDICTS_SCHEMA.names)
        )
        self.verdicts.upsert(verdicts, keys=winners.toDF(*_WINNER_KEY))
        self.sightings.append(new_bids)

    def result(self) -> DataFrame:
        return self.verdicts.read()
