"""Streaming jobs over the input tables.

Each job processes the available files, ``files_per_batch`` per micro-batch, and returns its sink.
Rerunning with the same ``output`` processes only new files. Set ``every`` to a trigger interval,
such as ``"1 minute"``, to keep the job running. Given ``archive_dir``, a job monitors that directory
instead of ``archive_objects`` and also detects overwritten, empty and backdated files.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.times import HOUR
from bidlens.operators.bidders import bid_activity, user_summary
from bidlens.operators.cleaning import clean_bids
from bidlens.operators.cohorts import cohort_features
from bidlens.operators.monitoring import HOURLY_THRESHOLDS
from bidlens.plans.inputs import read_auctions, read_raw_bids
from bidlens.plans.outputs import resolve_output_folder
from bidlens.rules import BID_COST
from bidlens.sources.archive import SinkSettings
from bidlens.sources.scratch import materialize
from bidlens.sources.store import VersionedTable
from bidlens.sources.tables import FILES_PER_BATCH, read_table, stream_table
from bidlens.streaming.archive import ArchiveIngest, ArchiveMirror, FreshnessMonitor
from bidlens.streaming.bids import BidDeduplication, BidRates, WinnerConfirmation
from bidlens.streaming.board import AuctionBoard
from bidlens.streaming.captures import (
    AbandonedCaptures,
    ArchiveCollector,
    AuctionClose,
    BidCapture,
)
from bidlens.streaming.links import LinkAdmission, Watchlist
from bidlens.streaming.memory import HistoryReader
from bidlens.streaming.workers import QueueThroughput, StalledWatches


def _make_history_reader(
    spark: SparkSession, data_dir: str, name: str = "auction_pages"
) -> HistoryReader:
    return partial(read_table, spark, data_dir, name)


def stream_bid_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract bids from auction pages as they arrive."""
    job = BidCapture(
        spark,
        resolve_output_folder(spark, output),
        _make_history_reader(spark, data_dir),
    )
    return job.run(
        stream_table(spark, data_dir, "auction_pages", files_per_batch), every
    )


def stream_auction_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit each watched auction with all its bids once its closing page arrives."""
    job = AuctionClose(
        spark,
        resolve_output_folder(spark, output),
        _make_history_reader(spark, data_dir),
    )
    return job.run(
        stream_table(spark, data_dir, "auction_pages", files_per_batch), every
    )


def stream_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    csv_active: bool = True,
    csv_path: str | None = None,
    archive_active: bool = True,
    archive_path: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Write each auction to the active sinks when it closes.

    If a JDBC ``database_url`` is set, the auction is also appended to that database, and appended
    again if a late-arriving page updates it.
    """
    output = resolve_output_folder(spark, output)
    sink_paths = csv_path or f"{output}/csv", archive_path or f"{output}/archive"
    settings = SinkSettings(*sink_paths, csv_active, archive_active, database_url)
    job = ArchiveCollector(
        spark, output, _make_history_reader(spark, data_dir), settings
    )
    return job.run(
        stream_table(spark, data_dir, "auction_pages", files_per_batch), every
    )


def stream_abandoned_captures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report unclosed captures that have been inactive for a day, so they can be retried."""
    job = AbandonedCaptures(spark, resolve_output_folder(spark, output))
    return job.run(
        stream_table(spark, data_dir, "auction_pages", files_per_batch), every
    )


def stream_auction_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each watched auction's price, leader, regular bidders and historical item prices.

    Stored auctions and bids are read once at startup. Query the result in SQL as ``auction_board``.
    """
    auctions = materialize(read_auctions(spark, data_dir))
    raw_bids = read_raw_bids(spark, data_dir)
    regular_bidders = cohort_features(
        user_summary(bid_activity(raw_bids), auctions, BID_COST), raw_bids
    )
    output_dir = resolve_output_folder(spark, output)
    history_reader = _make_history_reader(spark, data_dir)
    job = AuctionBoard(
        spark,
        output_dir,
        history_reader,
        auctions,
        materialize(regular_bidders.select("bidder")),
    )
    return job.run(
        stream_table(spark, data_dir, "auction_pages", files_per_batch), every
    )


def stream_watchlist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the watchlist of auction links as listing pages arrive."""
    job = Watchlist(spark, resolve_output_folder(spark, output))
    return job.run(
        stream_table(spark, data_dir, "listing_pages", files_per_batch), every
    )


def stream_link_admission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Admit discovered links to the work queue unless they are already in flight."""
    history_reader = _make_history_reader(spark, data_dir, "link_events")
    job = LinkAdmission(spark, resolve_output_folder(spark, output), history_reader)
    return job.run(stream_table(spark, data_dir, "link_events", files_per_batch), every)


def stream_queue_throughput(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count queue events per collector and hour to detect worker backlogs."""
    history_reader = _make_history_reader(spark, data_dir, "link_events")
    job = QueueThroughput(spark, resolve_output_folder(spark, output), history_reader)
    return job.run(stream_table(spark, data_dir, "link_events", files_per_batch), every)


def stream_stalled_watches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    limit_hours: int = 12,
) -> DataFrame:
    """Alert on each link that a worker started but did not complete within ``limit_hours``."""
    history_reader = _make_history_reader(spark, data_dir, "link_events")
    job = StalledWatches(
        spark, resolve_output_folder(spark, output), history_reader, limit_hours * HOUR
    )
    return job.run(stream_table(spark, data_dir, "link_events", files_per_batch), every)


def stream_clean_bids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate bids as they arrive from overlapping collectors."""
    job = BidDeduplication(spark, resolve_output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "bid_history", files_per_batch), every)


def stream_bid_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each auction's bids and bidders in sliding five-minute windows."""
    job = BidRates(
        spark,
        resolve_output_folder(spark, output),
        _make_history_reader(spark, data_dir, "bid_history"),
    )
    return job.run(stream_table(spark, data_dir, "bid_history", files_per_batch), every)


def stream_winning_bids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate each announced winner against the bid captured at the winning price."""
    job = WinnerConfirmation(spark, resolve_output_folder(spark, output))
    auctions = stream_table(spark, data_dir, "auction", files_per_batch)
    bids = stream_table(spark, data_dir, "bid_history", files_per_batch)
    return job.run(job.combine(auctions, bids), every)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    archive_dir: str | None = None,
) -> DataFrame:
    """Ingest new archive objects into a deduplicated, date-partitioned bid table."""
    job = ArchiveIngest(spark, resolve_output_folder(spark, output))
    if archive_dir:
        return job.follow(archive_dir, files_per_batch, every)
    return job.run(
        stream_table(spark, data_dir, "archive_objects", files_per_batch), every
    )


def stream_archive_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    archive_dir: str | None = None,
) -> DataFrame:
    """Sync the auction and bid tables with an archive whose objects can be overwritten.

    The tables are initialized from the cleaned stored auctions and their bids. Each write then
    replaces all rows for its key, so an empty object acts as a delete. Returns per-auction totals
    for both tables.
    """
    job = ArchiveMirror(spark, resolve_output_folder(spark, output))
    if not job.auctions.exists():
        job.start_from(
            read_auctions(spark, data_dir), clean_bids(read_raw_bids(spark, data_dir))
        )
    if archive_dir:
        return job.follow(archive_dir, files_per_batch, every)
    return job.run(
        stream_table(spark, data_dir, "archive_objects", files_per_batch), every
    )


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    archive_dir: str | None = None,
    thresholds: Mapping[int, int] = HOURLY_THRESHOLDS,
    thresholds_table: str | None = None,
    clock_offset: int = 0,
) -> DataFrame:
    """Emit a freshness status for every monitor check, even when no data is being written.

    See ``freshness_check`` for how to configure the thresholds and clock offset.
    """
    threshold_source = (
        VersionedTable(spark, thresholds_table) if thresholds_table else thresholds
    )
    job = FreshnessMonitor(
        spark,
        resolve_output_folder(spark, output),
        threshold_source,
        clock_offset,
        archive_dir,
    )
    checks = stream_table(spark, data_dir, "monitor_checks", files_per_batch)
    if archive_dir:
        # Process an empty batch to update earlier statuses even if no new check has arrived.
        job.process(read_table(spark, data_dir, "monitor_checks").limit(0))
        return job.run(checks, every)
    objects = stream_table(spark, data_dir, "archive_objects", files_per_batch)
    return job.run(job.combine(objects, checks), every)
