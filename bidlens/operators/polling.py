"""Collector polling quality metrics, computed from page sequence numbers and timestamps only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import MINUTE, period_index, seconds_between
from bidlens.operators.captures import apply_in_page_order
from bidlens.operators.ordering import BlockedOrdering, Ordering, in_order, sum_of
from bidlens.operators.pages import with_link_pieces
from bidlens.schemas import CAPTURE_KEY, PAGE_KEY
from bidlens.sources.scratch import materialize

# A capture's overlaps are generated in chunks of this size so they can be spread across tasks.
_OVERLAPS_PER_CHUNK = 4_096


def capture_health(pages: DataFrame, slow_seconds: int = 1) -> DataFrame:
    """Compute missing and duplicate page counts and polling gap statistics for each capture."""
    gap = seconds_between("previous_time", "retrieval_time")

    def compute_metrics(df: DataFrame, by_capture: Ordering) -> DataFrame:
        polls = df.groupBy(*PAGE_KEY, "retrieval_time").agg(
            F.count("*").alias("copies")
        )
        return (
            by_capture.lagged(polls, previous_time=("retrieval_time", 1))
            .groupBy(CAPTURE_KEY)
            .agg(
                F.count("*").alias("count_pages"),
                F.sum(F.col("copies") - 1).alias("repeated_pages"),
                (F.max("snapshot_seq") - F.count("*") + 1).alias("lost_pages"),
                F.avg(gap).alias("avg_gap_seconds"),
                F.max(gap).alias("max_gap_seconds"),
                F.count_if(gap > slow_seconds).alias("slow_polls"),
            )
        )

    return apply_in_page_order(pages, compute_metrics)


def _rank_by_start(spans: DataFrame, by_auction: Ordering) -> DataFrame:
    """Add ``rank``, the capture's rank by start time within its auction, and ``last_rank``,
    the rank of the last capture to start while it was still running."""
    endpoints = spans.select(
        "*", F.posexplode(F.array("start", "end")).alias("is_end", "time")
    )
    return (
        by_auction.running(endpoints, starts=sum_of(1 - F.col("is_end")))
        .groupBy(spans.columns)
        .agg(F.min("starts").alias("rank"), F.max("starts").alias("last_rank"))
    )


def capture_overlaps(pages: DataFrame) -> DataFrame:
    """Find pairs of captures of the same auction whose time intervals overlap.

    Among higher ranks, a capture overlaps exactly those up to its ``last_rank``, so only
    overlapping pairs are ever generated.
    """
    spans = materialize(
        pages.groupBy(CAPTURE_KEY)
        .agg(
            F.min("retrieval_time").alias("start"), F.max("retrieval_time").alias("end")
        )
        .transform(with_link_pieces)
        .where(F.isnotnull("auction_id"))
        .select("auction_id", F.struct(*CAPTURE_KEY).alias("capture"), "start", "end")
    )
    time_ordering = BlockedOrdering(
        ["auction_id"], ["time", "is_end", "capture"], period_index("time", MINUTE)
    )
    ranked = materialize(in_order(spans, time_ordering, _rank_by_start))

    chunk_starts = F.sequence(
        F.col("rank") + 1, "last_rank", F.lit(_OVERLAPS_PER_CHUNK)
    )
    chunk_end = F.least(F.col("run_start") + _OVERLAPS_PER_CHUNK - 1, "last_rank")
    earlier = (
        ranked.where(F.col("last_rank") > F.col("rank"))
        .withColumn("run_start", F.explode(chunk_starts))
        .repartition("auction_id", "rank", "run_start")
        .select(
            "auction_id",
            F.explode(F.sequence("run_start", chunk_end)).alias("rank"),
            F.col("capture").alias("earlier"),
            F.col("end").alias("earlier_end"),
        )
    )
    sides = {"a": F.least("earlier", "capture"), "b": F.greatest("earlier", "capture")}
    overlap_end = F.least("earlier_end", "end")
    return earlier.join(ranked, ["auction_id", "rank"]).select(
        "auction_id",
        *[
            side[name].alias(f"{name}_{suffix}")
            for suffix, side in sides.items()
            for name in CAPTURE_KEY
        ],
        F.col("start").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        seconds_between("start", overlap_end).alias("overlap_seconds"),
    )
