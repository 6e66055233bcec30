"""Item-level price statistics, bidding activity and price trends."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.money import to_cents, total_bid_cost
from bidlens.functions.stats import all_equal, summary_stats, flag_ratio
from bidlens.functions.times import MINUTE, WEEK, add_seconds, period_index, week_start
from bidlens.operators.auctions import filter_won_auctions
from bidlens.operators.ordering import (
    BlockedOrdering,
    Ordering,
    counter_block,
    in_order,
    sum_of,
)
from bidlens.operators.skew import attach
from bidlens.rules import BID_COST
from bidlens.schemas import MONEY_TOTAL
from bidlens.sources.scratch import materialize

ITEM_KEY = ("item_id", "item_name", "voucher")


def _is_price_stable() -> Column:
    return all_equal("actual_price").alias("is_actual_price_stable")


def item_summary(auction_summaries: DataFrame) -> DataFrame:
    """Aggregate price, duration, lock and bid count statistics of won auctions per item."""
    bid_count_cols = [
        "count_total_bids",
        "count_single_bid",
        "count_bidomatic",
        "count_winner_bids",
    ]
    return (
        filter_won_auctions(auction_summaries)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("count_auctions"),
            *summary_stats("win_price"),
            _is_price_stable(),
            *summary_stats("actual_price"),
            flag_ratio("bidomatic_on").alias("bidomatic_on_ratio"),
            *summary_stats("duration", with_deviation=False),
            flag_ratio("is_auction_locked").alias("auctions_locked_ratio"),
            *summary_stats("duration_when_locked", with_deviation=False),
            *summary_stats("price_when_locked"),
            *[column for name in bid_count_cols for column in summary_stats(name)],
        )
        .orderBy(
            "item_id", F.desc_nulls_first("voucher"), F.asc_nulls_last("item_name")
        )
    )


def item_traits(
    auction_summaries: DataFrame, keys: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Compute retail price stability and the auto-bid and locked auction ratios by ``keys``."""
    return (
        filter_won_auctions(auction_summaries)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("count_auctions"),
            _is_price_stable(),
            flag_ratio("bidomatic_on").alias("bidomatic_on_ratio"),
            flag_ratio("is_auction_locked").alias("auctions_locked_ratio"),
        )
    )


def duration_stats(
    auction_summaries: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Compute duration and time-to-lock statistics for won auctions, in seconds."""
    return (
        filter_won_auctions(auction_summaries)
        .groupBy(*keys)
        .agg(
            F.count("duration").alias("count_timed"),
            F.count("duration_when_locked").alias("count_locked"),
            *summary_stats("duration"),
            *summary_stats("duration_when_locked"),
        )
    )


def item_vouchers(auctions: DataFrame) -> DataFrame:
    """List the distinct vouchers each item sold with and flag whether its retail price is stable."""
    return (
        filter_won_auctions(auctions)
        .groupBy("item_id", "item_name")
        .agg(
            F.count("*").alias("count_auctions"),
            F.array_join(F.sort_array(F.collect_set("voucher")), ",").alias(
                "voucher_agg"
            ),
            _is_price_stable(),
        )
    )


def _item_voucher_key() -> Column:
    """Build a non-null composite key from the item and voucher."""
    return F.struct("item_id", "voucher").alias("lot")


def item_price_quantiles(
    auctions: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact discrete quantiles of the winning price per item and voucher.

    Uses a cumulative count over distinct prices, so no task has to hold all of an item's rows.
    """
    auction_count = sum_of(F.col("count"))

    def add_cumulative_counts(price_counts: DataFrame, by_lot: Ordering) -> DataFrame:
        return by_lot.overall(
            by_lot.running(price_counts, covered=auction_count),
            count_auctions=auction_count,
        )

    def quantile(percentile: int) -> Column:
        reaches_percentile = (
            F.col("covered") * 100 >= F.col("count_auctions") * percentile
        )
        return F.min(F.when(reaches_percentile, F.col("win_price"))).alias(
            f"p{percentile}_win_price"
        )

    price_counts = materialize(
        filter_won_auctions(auctions).groupBy(_item_voucher_key(), "win_price").count()
    )
    by_price = BlockedOrdering(
        ["lot"], ["win_price"], counter_block(to_cents("win_price"))
    )
    return (
        in_order(price_counts, by_price, add_cumulative_counts)
        .groupBy("lot.item_id", "lot.voucher", "count_auctions")
        .agg(*map(quantile, percentiles))
    )


def item_price_trend(sales: DataFrame, lookback_seconds: int = WEEK) -> DataFrame:
    """Add the item's rolling price statistics over the ``lookback_seconds`` before each sale.

    A sliding window would rescan its frame for every sale. Instead, time is bucketed into periods
    of the lookback length. Each lookback is then a prefix of the current period plus a suffix of
    the previous one, and both are running aggregates. A window partition holds at most two rows
    per second of its period.
    """
    sales = materialize(sales.select("auction_id", "item_id", "closed_at", "win_price"))
    sale_events = sales.groupBy("item_id", "closed_at").agg(
        F.count("*").alias("count"),
        F.sum("win_price").alias("total"),
        F.min("win_price").alias("low"),
        F.max("win_price").alias("high"),
    )
    expiry_events = sale_events.withColumn(
        "closed_at", add_seconds("closed_at", lookback_seconds)
    )
    is_sale = F.col("is_sale")
    timeline = sale_events.withColumn("is_sale", F.lit(True)).union(
        expiry_events.withColumn("is_sale", F.lit(False))
    )
    period_window = Window.partitionBy("item_id", "period")
    period_window = period_window.rowsBetween(Window.unboundedPreceding, -1)

    def partial_aggs(agg_func, name: str) -> list[Column]:
        current_period_agg = agg_func(F.when(is_sale, F.col(name))).over(
            period_window.orderBy("closed_at")
        )
        previous_period_agg = agg_func(F.when(~is_sale, F.col(name))).over(
            period_window.orderBy(F.desc("closed_at"), "is_sale")
        )
        return [current_period_agg, previous_period_agg]

    prior_count = sum(map(F.zeroifnull, partial_aggs(F.sum, "count")))
    prior_total = sum(map(F.zeroifnull, partial_aggs(F.sum, "total")))
    rolling_stats = timeline.withColumn(
        "period", period_index("closed_at", lookback_seconds)
    ).select(
        "item_id",
        "closed_at",
        "is_sale",
        prior_count.alias("prior_auctions"),
        F.try_divide(prior_total.cast("double"), prior_count).alias("prior_avg_price"),
        F.least(*partial_aggs(F.min, "low")).alias("prior_min_price"),
        F.greatest(*partial_aggs(F.max, "high")).alias("prior_max_price"),
    )
    return attach(
        sales, rolling_stats.where(is_sale).drop("is_sale"), ["item_id", "closed_at"]
    )


def _build_price_versions(sales: DataFrame, by_lot: Ordering) -> DataFrame:
    lagged_sales = by_lot.lagged(sales, price_before=("actual_price", 1))
    price_changed = ~F.col("actual_price").eqNullSafe(F.col("price_before"))
    return (
        by_lot.running(lagged_sales, version_no=sum_of(price_changed.cast("int")))
        .groupBy(
            "lot", F.col("version_no").cast("int").alias("version_no"), "actual_price"
        )
        .agg(
            F.min("closed_at").alias("valid_from"), F.count("*").alias("count_auctions")
        )
    )


def retail_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the retail price per item and voucher."""
    sales = materialize(
        sales.select(_item_voucher_key(), "closed_at", "auction_id", "actual_price")
    )
    by_close_time = BlockedOrdering(
        ["lot"], ["closed_at", "auction_id"], period_index("closed_at", MINUTE)
    )
    versions = materialize(in_order(sales, by_close_time, _build_price_versions))
    next_versions = versions.select(
        "lot",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["lot", "version_no"], "left").select(
        "lot.*",
        "version_no",
        "actual_price",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "count_auctions",
    )


def item_week_rollup(df: DataFrame, *measures: Column) -> DataFrame:
    """Roll up ``measures`` by item and week, by item, and overall; ``grain`` labels the level."""
    grain = (
        F.when(F.grouping("item_id") == 1, "total")
        .when(F.grouping("week_start") == 1, "item")
        .otherwise("item_week")
    )
    totals = df.rollup("item_id", "week_start").agg(grain.alias("grain"), *measures)
    return totals.select("grain", *totals.drop("grain").columns)


def site_margin_rollup(sales: DataFrame, bid_cost: Decimal = BID_COST) -> DataFrame:
    """Roll up the site's margin: bid fees plus winning prices, minus retail value."""
    revenue = total_bid_cost(to_cents("win_price"), bid_cost) + F.col("win_price")
    margin = revenue - F.col("actual_price")
    return item_week_rollup(
        sales.withColumn("week_start", week_start("closed_at")),
        F.count("*").alias("count_auctions"),
        F.count_if(margin < 0).alias("loss_auctions"),
        F.sum(revenue).cast(MONEY_TOTAL).alias("revenue"),
        F.sum("actual_price").cast(MONEY_TOTAL).alias("retail_value"),
        F.sum(margin).cast(MONEY_TOTAL).alias("margin"),
    )
