"""Data quality checks on the raw tables: missing bids, duplicates and constraint violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.money import (
    cent_bitmask,
    cent_bitmap_bucket,
    to_cents,
    from_cents,
    price_bitmask,
    price_bitmap_bucket,
)
from bidlens.functions.stats import all_equal
from bidlens.functions.times import seconds_between
from bidlens.operators.ordering import (
    BlockedOrdering,
    Ordering,
    counter_block,
    in_order,
)
from bidlens.operators.skew import apply_per_key
from bidlens.schemas import BID_KEY
from bidlens.sources.scratch import materialize


class DuplicateKeyError(ValueError):
    """Raised when a table contains multiple rows for the same key."""


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` with an example duplicate if ``key`` is not unique."""
    duplicates = (
        rows.groupBy(*key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    )
    if duplicate_key := duplicates.drop("_rows").first():
        raise DuplicateKeyError(f"more than one row for {duplicate_key.asDict()}")


def audit_missing_bids(auctions: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Compare the bid count implied by each winning price with the distinct prices captured."""
    captured_counts = (
        raw_bids.groupBy("auction_id", price_bitmap_bucket("price"))
        .agg(F.bit_or(price_bitmask("price")).alias("prices"))
        .groupBy("auction_id")
        .agg(F.sum(F.bit_count("prices")).alias("captured"))
    )
    return auctions.join(captured_counts, "auction_id", "left").select(
        "auction_id",
        "win_price",
        to_cents("win_price").alias("expected_bids"),
        F.zeroifnull("captured").alias("captured_bids"),
        (to_cents("win_price") - F.zeroifnull("captured")).alias("missing_bids"),
    )


def _consecutive_price_ranges(steps: DataFrame) -> DataFrame:
    """Return each auction's ranges of consecutive cents, from ``step`` to ``last_step``.

    Prices are packed into 64-bit bitmaps map-side, so only the bitmaps are shuffled. As a result,
    ranges are split at every 64-cent boundary.
    """
    step, bits = F.col("step"), F.col("bits")
    bitmaps = steps.groupBy("auction_id", cent_bitmap_bucket(step).alias("word")).agg(
        F.bit_or(cent_bitmask(step)).alias("bits")
    )

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        positions = F.filter(
            F.lit(list(range(64))), lambda pos: F.getbit(boundary_bits, pos) == 1
        )
        return F.transform(positions, lambda pos: F.col("word") * 64 + pos)

    ranges = F.arrays_zip(
        find_boundaries(F.shiftleft(bits, 1)),
        find_boundaries(F.shiftrightunsigned(bits, 1)),
    )
    return bitmaps.select("auction_id", F.inline(ranges).alias("step", "last_step"))


def missing_bid_ranges(auctions: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Return the price ranges, up to the winning price, that were never captured.

    Gaps are derived from adjacent ranges of captured prices, with a sentinel one cent above the
    winning price. This avoids enumerating or sorting individual prices.
    """
    sentinels = materialize(
        auctions.select("auction_id", (to_cents("win_price") + 1).alias("end"))
    )
    steps = raw_bids.select("auction_id", to_cents("price").alias("step")).union(
        sentinels
    )
    step = F.col("step")
    price_ranges = materialize(_consecutive_price_ranges(steps.where(step > 0)))
    gap_start = F.zeroifnull("step_before") + 1
    gap_end = step - 1

    def find_gaps(rows: DataFrame, by_auction: Ordering) -> DataFrame:
        gaps = by_auction.lagged(rows, step_before=("last_step", 1)).where(
            gap_start <= gap_end
        )
        return by_auction.joined(gaps, sentinels).where(step <= F.col("end"))

    by_step = BlockedOrdering(["auction_id"], ["step"], counter_block(step))
    at_start = gap_start == 1
    at_end = step == F.col("end")
    gap_position = (
        F.when(at_start & at_end, "whole").when(at_start, "start").when(at_end, "end")
    )
    return in_order(price_ranges, by_step, find_gaps).select(
        "auction_id",
        from_cents(gap_start).alias("first_price"),
        from_cents(gap_end).alias("last_price"),
        (gap_end - gap_start + 1).alias("missing_bids"),
        gap_position.otherwise("middle").alias("gap_place"),
    )


def _count_rows_per_key(
    rows: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count total (``_rows``) and distinct (``_variants``) rows per key.

    ``extra_aggs`` are evaluated over the distinct rows.
    """

    def count_rows(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(rows.columns)
            .agg(F.count("*").alias("_copies"))
            .groupBy(*key)
            .agg(
                F.sum("_copies").alias("_rows"),
                F.count("*").alias("_variants"),
                *extra_aggs,
            )
        )

    return apply_per_key(rows, key[:1], count_rows)


def duplicate_bid_audit(raw_bids: DataFrame) -> DataFrame:
    """Count duplicate raw bids and the conflicts between them for each auction."""
    price_stats = _count_rows_per_key(
        raw_bids,
        BID_KEY,
        (~all_equal("bidder")).alias("bidder_conflict"),
        (~all_equal("lock_state")).alias("lock_conflict"),
        seconds_between(F.min("retrieval_time"), F.max("retrieval_time")).alias(
            "spread"
        ),
    )
    return price_stats.groupBy("auction_id").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count("*").alias("distinct_prices"),
        (F.sum("_rows") - F.count("*")).alias("removed_rows"),
        (F.sum("_rows") - F.sum("_variants")).alias("identical_repeats"),
        F.count_if("bidder_conflict").alias("bidder_conflicts"),
        F.count_if("lock_conflict").alias("lock_conflicts"),
        F.max("spread").alias("max_spread_seconds"),
    )


def key_audit(
    rows: DataFrame,
    table_name: str,
    key: Sequence[str],
    required: Sequence[str],
    reference_table: DataFrame | None = None,
) -> DataFrame:
    """Return one row per constraint with its violation count.

    If ``reference_table`` is given, also count the auction IDs that are missing from it.
    """
    has_required_null = F.array_contains(
        F.array(F.lit(False), *map(F.isnull, required)), True
    )
    incomplete_count = F.sum(F.when(has_required_null, F.col("_copies"))).alias(
        "_incomplete"
    )
    key_counts = _count_rows_per_key(rows, key, incomplete_count)
    rules = {
        "repeated_keys": F.count_if(F.col("_rows") > 1),
        "surplus_rows": F.sum(F.col("_rows") - 1),
        "identical_rows": F.sum(F.col("_rows") - F.col("_variants")),
        "null_required": F.sum("_incomplete"),
        "row_count": F.sum("_rows"),
    }
    totals = key_counts.agg(
        *[F.zeroifnull(expr).alias(name) for name, expr in rules.items()]
    )
    if reference_table is not None:
        source_ids, reference_ids = (
            df.select("auction_id").distinct() for df in (rows, reference_table)
        )
        unmatched = source_ids.join(reference_ids, "auction_id", "left_anti")
        totals = totals.withColumn(
            "unmatched_auctions", unmatched.select(F.count("*")).scalar()
        )
    return totals.unpivot("row_count", None, "rule_name", "violations").select(
        F.lit(table_name).alias("table_name"), "rule_name", "violations", "row_count"
    )
