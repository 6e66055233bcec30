"""Reports on bidder behaviour, winnings and spending.

All ``auctions`` inputs must already be cleaned. Bidder names are matched exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.money import total_bid_cost
from bidlens.functions.times import (
    MINUTE,
    date_of,
    period_index,
    seconds_between,
    week_start,
)
from bidlens.operators.cleaning import select_details_through, apply_in_bid_order
from bidlens.operators.ordering import Ordering, sum_of
from bidlens.operators.skew import attach, apply_per_key
from bidlens.rules import AUTOMATIC_BID, BID_COST
from bidlens.schemas import BID_KEY, MONEY_TOTAL
from bidlens.sources.scratch import materialize


def filter_known_bidders(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null bidder."""
    return df.where(F.isnotnull("bidder"))


def _compute_bid_responses(bids: DataFrame, by_auction: Ordering) -> DataFrame:
    is_automatic = (F.col("bid_method") == AUTOMATIC_BID).alias("is_automatic")
    projected = bids.select(*BID_KEY, "bidder", "retrieval_time", is_automatic)
    bidder = F.col("bidder")
    return by_auction.lagged(
        projected,
        time_before=("retrieval_time", 1),
        one_before=("bidder", 1),
        two_before=("bidder", 2),
    ).select(
        *projected.columns,
        seconds_between("time_before", "retrieval_time").alias("response_seconds"),
        ((F.col("two_before") == bidder) & (F.col("one_before") != bidder)).alias(
            "is_bid_back"
        ),
    )


def bid_responses(raw_bids: DataFrame) -> DataFrame:
    """Return each bid with the seconds since the auction's previous bid and a flag for whether
    the bidder bid back immediately after being outbid by someone else."""
    return apply_in_bid_order(
        select_details_through(raw_bids, "bid_method"), _compute_bid_responses
    )


def _aggregate_activity(bids: DataFrame, by_auction: Ordering) -> DataFrame:
    daily_stats = (
        _compute_bid_responses(bids, by_auction)
        .groupBy("auction_id", "bidder", date_of("retrieval_time").alias("bid_date"))
        .agg(
            F.count("*").alias("bids"),
            F.count_if("is_automatic").alias("automatic_bids"),
            F.count_if("is_bid_back").alias("bid_backs"),
            F.count("response_seconds").alias("responses"),
            F.sum("response_seconds").alias("response_total"),
            F.max("response_seconds").alias("response_max"),
            F.min("retrieval_time").alias("first_at"),
            F.max("retrieval_time").alias("last_at"),
        )
    )
    # One row per date, so the window partition stays small for any bidder and auction.
    auction_bidder_window = Window.partitionBy("auction_id", "bidder")
    return by_auction.overall(daily_stats, auction_bids=sum_of(F.col("bids"))).select(
        *daily_stats.columns,
        (F.col("bid_date") == F.min("bid_date").over(auction_bidder_window)).alias(
            "is_entry_date"
        ),
        (F.sum("bids").over(auction_bidder_window) / F.col("auction_bids")).alias(
            "auction_share"
        ),
    )


def bid_activity(raw_bids: DataFrame) -> DataFrame:
    """Aggregate bids by auction, known bidder and date, with the bidder's share of the auction.

    Each row depends only on its own auction, so stored results can be refreshed incrementally.
    """
    return filter_known_bidders(
        apply_in_bid_order(
            select_details_through(raw_bids, "bid_method"), _aggregate_activity
        )
    )


def _aggregate_bidder_behaviour(activity: DataFrame, auctions: DataFrame) -> DataFrame:
    vouchers = auctions.select("auction_id", "voucher").dropna()
    return (
        attach(activity, vouchers, ["auction_id"], "left")
        .groupBy("bidder")
        .agg(
            F.sum("bids").alias("count_bids"),
            F.sum("automatic_bids").alias("automatic_bids"),
            F.sum(F.when(F.isnull("voucher"), 0).otherwise(F.col("bids"))).alias(
                "voucher_bids"
            ),
            F.sum("bid_backs").alias("bid_backs"),
            F.count_if("is_entry_date").alias("count_auctions"),
            F.count_distinct("bid_date").alias("active_days"),
            F.try_divide(F.sum("response_total"), F.sum("responses")).alias(
                "response_mean"
            ),
            F.max("response_max").alias("response_max"),
            F.max("auction_share").alias("max_bid_ratio"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def user_summary(
    activity: DataFrame, auctions: DataFrame, bid_cost: Decimal = BID_COST
) -> DataFrame:
    """Summarize behaviour, winnings and cost per bidder from the output of :func:`bid_activity`.

    Auctions that include a voucher pay out partly in bids, so they are excluded from both winnings
    and cost.
    """
    winnings = (
        auctions.where(F.isnull("voucher"))
        .groupBy(F.col("winner").alias("bidder"))
        .agg(F.sum("actual_price").alias("value_won"))
    )
    bid_count = F.col("count_bids")
    active_days = F.col("active_days")
    lifetime_days = F.datediff(date_of("last_at"), date_of("first_at")) + 1
    value_won = F.zeroifnull("value_won").cast(MONEY_TOTAL)
    value_per_auction = value_won.cast("double") / F.col("count_auctions")
    return (
        _aggregate_bidder_behaviour(activity, auctions)
        .join(winnings, "bidder", "left")
        .select(
            "bidder",
            "count_bids",
            (F.col("automatic_bids") / bid_count).alias("bidomatic_ratio"),
            (F.col("voucher_bids") / bid_count).alias("voucher_bid_ratio"),
            "count_auctions",
            (active_days / lifetime_days).alias("active_days_ratio"),
            (bid_count / active_days).alias("bids_per_active_day"),
            F.col("response_mean").alias("avg_bid_response_time_seconds"),
            F.col("response_max").alias("max_bid_response_time_seconds"),
            (F.col("bid_backs") / bid_count).alias("bid_back_ratio"),
            "max_bid_ratio",
            value_won.alias("sum_value_won_less_vouchers"),
            value_per_auction.alias("sum_value_won_less_vouchers_per_auction"),
            total_bid_cost(bid_count - F.col("voucher_bids"), bid_cost).alias(
                "cost_bids_less_vouchers"
            ),
            seconds_between("first_at", "last_at").alias("duration_active"),
        )
    )


def bidder_auction_results(
    auctions: DataFrame, raw_bids: DataFrame, bid_cost: Decimal = BID_COST
) -> DataFrame:
    """Compute each bidder's spend and net result (null if the winner is unknown) per auction."""

    def aggregate_bidder_stats(bids: DataFrame, by_auction: Ordering) -> DataFrame:
        bidder_stats = bids.groupBy("auction_id", "bidder").agg(
            F.count("*").alias("count_bids"),
            F.min("price").alias("entry_price"),
            F.max("price").alias("exit_price"),
        )
        with_totals = by_auction.overall(
            bidder_stats, auction_bids=sum_of(F.col("count_bids"))
        )
        return by_auction.joined(filter_known_bidders(with_totals), auctions, "left")

    cost = total_bid_cost(F.col("count_bids"), bid_cost)
    is_winner = F.col("winner") == F.col("bidder")
    gain = F.when(is_winner, F.col("actual_price") - F.col("win_price")).when(
        ~is_winner, 0
    )
    return apply_in_bid_order(
        select_details_through(raw_bids, "bidder"), aggregate_bidder_stats
    ).select(
        "bidder",
        "auction_id",
        "count_bids",
        "entry_price",
        "exit_price",
        (F.col("count_bids") / F.col("auction_bids")).alias("bid_share"),
        cost.alias("bid_cost"),
        is_winner.alias("is_winner"),
        (gain - cost).cast(MONEY_TOTAL).alias("net_result"),
    )


def _sessionize_by_visit(visits: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Assign ``session_no`` to each visit using a window over all of the bidder's visits."""
    bidder_window = Window.partitionBy("bidder").orderBy("first_at")
    previous_end = F.max("last_at").over(
        bidder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Visits with null timestamps sort first and form a single session.
    is_same_session = F.when(
        F.isnull("first_at"), F.row_number().over(bidder_window) > 1
    ).otherwise(seconds_between(previous_end, "first_at") <= max_gap_seconds)
    flagged_visits = visits.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
    return flagged_visits.withColumn(
        "session_no", F.sum("opens").over(bidder_window).cast("int")
    )


def _sessionize_by_period(visits: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Assign ``session_no`` to each visit using a window over one row per bidder and period."""
    period_key = ["bidder", "period"]
    bidder_window = Window.partitionBy("bidder").orderBy("period")
    is_same_session = (
        seconds_between(F.lag("last_at").over(bidder_window), "first_at")
        <= max_gap_seconds
    )
    session_numbers = (
        visits.groupBy(period_key)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .select(
            *period_key,
            F.sum("opens").over(bidder_window).cast("int").alias("session_no"),
        )
    )
    return attach(visits, session_numbers, period_key)


def _aggregate_sessions(visits: DataFrame) -> DataFrame:
    return visits.groupBy("bidder", "session_no").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("duration_seconds"),
        F.sum("bids").alias("count_bids"),
        F.count_distinct("auction_id").alias("count_auctions"),
    )


def bidder_sessions(bids: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each bidder's bids, splitting on inactivity longer than ``max_gap_seconds``.

    Bids within one period of that length always share a session, so they are pre-aggregated into
    visits: one row per bidder, period and auction. Visits of non-skewed bidders are shuffled once.
    For hot bidders the window holds one row per period, so it grows with elapsed time rather than
    bid count.
    """
    visits = materialize(
        filter_known_bidders(bids)
        .groupBy(
            "bidder",
            period_index("retrieval_time", max_gap_seconds).alias("period"),
            "auction_id",
        )
        .agg(
            F.min("retrieval_time").alias("first_at"),
            F.max("retrieval_time").alias("last_at"),
            F.count("*").alias("bids"),
        )
    )
    return apply_per_key(
        visits,
        ["bidder"],
        lambda regular_visits: _aggregate_sessions(
            _sessionize_by_visit(regular_visits, max_gap_seconds)
        ),
        lambda skewed_visits: _aggregate_sessions(
            _sessionize_by_period(skewed_visits, max_gap_seconds)
        ),
    )


def bidder_retention(bids: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of bidders grouped by the week of their first bid."""
    # One row per week, so the window partition stays small for any bidder.
    first_week = F.min("week").over(Window.partitionBy("bidder"))
    cohort_activity = materialize(
        filter_known_bidders(bids)
        .select("bidder", week_start("retrieval_time").alias("week"))
        .distinct()
        .withColumn("first_week", first_week)
        .groupBy("first_week", "week")
        .agg(F.count("*").alias("bidders"))
    )
    max_week_offset = (F.datediff("last_week", "first_week") / 7).cast("int")
    cohort_spine = (
        cohort_activity.where(F.col("week") == F.col("first_week"))
        .withColumn("last_week", cohort_activity.select(F.max("week")).scalar())
        .select(
            "first_week",
            F.explode(F.sequence(F.lit(0), max_week_offset)).alias("weeks_later"),
            F.col("bidders").alias("cohort_size"),
        )
    )
    return (
        cohort_spine.withColumn(
            "week", F.date_add("first_week", F.col("weeks_later") * 7)
        )
        .join(cohort_activity, ["first_week", "week"], "left")
        .select(*cohort_spine.columns, F.zeroifnull("bidders").alias("active_bidders"))
        .withColumn("retention", F.col("active_bidders") / F.col("cohort_size"))
    )
