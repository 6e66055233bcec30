"""Approximate aggregations built on fixed-size sketches that merge across partitions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import date_of, week_start
from bidlens.operators.bidders import bid_responses, filter_known_bidders
from bidlens.operators.items import item_week_rollup

# 2**14 registers give a standard error below one percent.
_HLL_PRECISION_BITS = 14


def item_week_sketches(auctions: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of bidders per item and week. Duplicate bids have no effect."""
    # Hash bidder names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("bidder"), _HLL_PRECISION_BITS)
    return (
        filter_known_bidders(raw_bids)
        .groupBy("auction_id", week_start("retrieval_time").alias("week_start"))
        .agg(sketch.alias("sketch"))
        .join(auctions.select("auction_id", "item_id"), "auction_id")
        .groupBy("item_id", "week_start")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def approx_item_bidders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bidders per item and week, per item and overall by merging the sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return item_week_rollup(sketches, estimate.alias("approx_bidders"))


def approx_response_quantiles(
    raw_bids: DataFrame, min_responses: int = 50, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 response times per bidder with ``min_responses`` or more."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "response_seconds", [pct / 100 for pct in percentiles], ceil(1 / rank_error)
    )
    return (
        filter_known_bidders(bid_responses(raw_bids))
        .groupBy("bidder")
        .agg(
            F.count("response_seconds").alias("count_responses"),
            *[
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ],
        )
        .where(F.col("count_responses") >= min_responses)
    )


def approx_heavy_bidders(raw_bids: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find daily heavy hitters: bidders with roughly ``min_share`` or more of the day's rows.

    The frequent-items sketch's error is well under a quarter of ``min_share``. A threshold of 75%
    of ``min_share`` therefore keeps every bidder who reaches it and none below half of it.
    """
    top_k = F.expr(
        f"approx_top_k(bidder, {ceil(2 / min_share)}, {ceil(50 / min_share)})"
    )
    return (
        filter_known_bidders(raw_bids)
        .groupBy(date_of("retrieval_time").alias("bid_date"))
        .agg(top_k.alias("top"), F.count("*").alias("day_rows"))
        .select("bid_date", F.inline("top").alias("bidder", "approx_rows"), "day_rows")
        .where(F.col("approx_rows") >= F.col("day_rows") * min_share * 0.75)
    )
