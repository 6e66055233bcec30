"""Streaming collector jobs over auction pages: bids, closed auctions, sinks and abandoned captures."""

from __future__ import annotations

import logging
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.times import DAY, add_seconds
from bidlens.operators.captures import (
    auction_outcomes,
    extract_capture_bids,
    with_nested_bids,
    get_completed_capture_bids,
    apply_in_page_order,
    get_latest_outcomes,
    filter_by_captures,
    until_close,
)
from bidlens.operators.pages import parse_auction_pages, with_link_pieces
from bidlens.operators.skew import attach
from bidlens.schemas import (
    CAPTURE_SCHEMA,
    CAPTURE_KEY,
    CAPTURED_BIDS_SCHEMA,
    CLOSED_AUCTIONS_SCHEMA,
    BOOLEAN,
    LONG,
    OUTCOMES_SCHEMA,
    PARSED_PAGES_SCHEMA,
    PAGE_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bidlens.sources.archive import Sinks, SinkSettings
from bidlens.sources.partitions import BY_AUCTION, BY_LINK
from bidlens.sources.scratch import materialize
from bidlens.streaming.job import StreamJob
from bidlens.streaming.memory import HistoryReader, time_literal

log = logging.getLogger(__name__)

# Pages are delivered up to this many seconds late.
PAGE_LATENESS = DAY

_RELEASED_SCHEMA = build_schema(
    CAPTURE_SCHEMA, count_pages=LONG, last_seq=LONG, is_settled=BOOLEAN
)
_ABANDONED_SCHEMA = build_schema(
    CAPTURE_SCHEMA,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_seq=LONG,
    last_phase=TEXT,
)
_PROGRESS_SCHEMA = build_schema(_ABANDONED_SCHEMA, has_ended=BOOLEAN)


def _exclude_captures(df: DataFrame, captures: DataFrame) -> DataFrame:
    return filter_by_captures(df, captures, "left_anti")


class CaptureJob(StreamJob):
    """Stores the parsed pages of open captures as state and reprocesses captures that get new pages.

    A capture's pages are evicted, leaving one summary row, once every page up to its close has
    arrived or after a day of inactivity. If a page arrives after that timeout, the other pages are
    reloaded from the input. If any are no longer available, the page goes to ``late_pages`` instead.
    """

    def __init__(self, spark: SparkSession, root: str, history: HistoryReader):
        super().__init__(spark, root)
        self.history = history
        self.released = self.state("released", _RELEASED_SCHEMA, CAPTURE_KEY, BY_LINK)
        self.open_pages = self.state(
            "open_pages", PARSED_PAGES_SCHEMA, CAPTURE_KEY, BY_LINK
        )
        self.late_pages = self.table(
            "late_pages", PARSED_PAGES_SCHEMA, PAGE_KEY, BY_LINK
        )

    @abstractmethod
    def deliver(self, pages: DataFrame, captures: DataFrame) -> None:
        """Update the sink for ``captures``, given all their ``pages`` received so far."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        return parse_auction_pages(batch)

    def recall(self, captures: DataFrame) -> DataFrame:
        """Reload and parse the pages of ``captures`` from the input history."""
        return materialize(
            parse_auction_pages(filter_by_captures(self.history(), captures))
        )

    def absorb(self, reduced: DataFrame) -> None:
        evicted_captures = self.released.lookup(reduced.select(CAPTURE_KEY))
        incoming_pages = _exclude_captures(
            reduced, evicted_captures.where("is_settled")
        )
        expired_captures = evicted_captures.where(~F.col("is_settled"))
        if has_expired := not expired_captures.isEmpty():
            incoming_pages = self._with_recalled(incoming_pages, expired_captures)
        captures = materialize(incoming_pages.select(CAPTURE_KEY).distinct())
        pages = self.open_pages.lookup(captures).union(incoming_pages)
        pages = materialize(apply_in_page_order(pages, until_close))
        self.deliver(pages, captures)
        self.clock.advance(reduced, "retrieval_time")
        newly_evicted = self._release(pages, captures)
        if has_expired:
            reopened_captures = _exclude_captures(
                filter_by_captures(expired_captures, captures), newly_evicted
            )
            self.released.upsert(reopened_captures.limit(0), keys=reopened_captures)

    def _with_recalled(
        self, incoming_pages: DataFrame, expired_captures: DataFrame
    ) -> DataFrame:
        reloaded_pages = self.recall(expired_captures)
        recovered_captures = (
            attach(reloaded_pages, expired_captures, CAPTURE_KEY)
            .where(F.col("snapshot_seq") <= F.col("last_seq"))
            .groupBy(*CAPTURE_KEY, "count_pages")
            .agg(F.count_distinct("snapshot_seq").alias("found"))
            .where(F.col("found") >= F.col("count_pages"))
        )
        unrecoverable_captures = materialize(
            _exclude_captures(expired_captures, recovered_captures)
        )
        if count := unrecoverable_captures.count():
            log.warning(
                "Late pages of %d captures are in %s", count, self.late_pages.root
            )
            self.late_pages.upsert(
                filter_by_captures(incoming_pages, unrecoverable_captures)
            )
        return _exclude_captures(
            incoming_pages.union(reloaded_pages), unrecoverable_captures
        )

    def _release(self, pages: DataFrame, captures: DataFrame) -> DataFrame:
        """Store the pages of open captures, evict complete or idle ones, and return the evicted summaries."""
        is_contiguous = (F.min("snapshot_seq") == 0) & (
            F.max("snapshot_seq") == F.count("*") - 1
        )
        newly_evicted = materialize(
            _exclude_captures(self.open_pages.read(), captures)
            .union(pages)
            .groupBy(CAPTURE_KEY)
            .agg(
                F.count("*").alias("count_pages"),
                F.max("snapshot_seq").alias("last_seq"),
                (F.bool_or(F.col("phase") == "ended") & is_contiguous).alias(
                    "is_settled"
                ),
                (F.max("retrieval_time") < self.clock.before(PAGE_LATENESS)).alias(
                    "is_silent"
                ),
            )
            .where(F.col("is_settled") | F.col("is_silent"))
        )
        # Write summaries first, so every capture still has its pages or its summary after a crash.
        self.released.upsert(newly_evicted)
        changed_keys = captures.union(newly_evicted.select(CAPTURE_KEY))
        self.open_pages.upsert(_exclude_captures(pages, newly_evicted), changed_keys)
        return newly_evicted


class BidCapture(CaptureJob):
    """Stores each bid when it is first seen, and corrects it if an earlier page arrives late."""

    def __init__(self, spark: SparkSession, root: str, history: HistoryReader):
        super().__init__(spark, root, history)
        self.bids = self.table("bids", CAPTURED_BIDS_SCHEMA, CAPTURE_KEY, BY_LINK)

    def deliver(self, pages: DataFrame, captures: DataFrame) -> None:
        self.bids.upsert(extract_capture_bids(pages), captures)

    def result(self) -> DataFrame:
        return self.bids.read()


class AuctionClose(CaptureJob):
    """Maintains one record, with nested bids, for each capture whose closing page has arrived."""

    def __init__(self, spark: SparkSession, root: str, history: HistoryReader):
        super().__init__(spark, root, history)
        self.closed = self.table(
            "closed_auctions", CLOSED_AUCTIONS_SCHEMA, CAPTURE_KEY, BY_LINK
        )

    def deliver(self, pages: DataFrame, captures: DataFrame) -> None:
        outcomes = materialize(auction_outcomes(pages))
        self.closed.upsert(
            with_nested_bids(outcomes, get_completed_capture_bids(pages, outcomes)),
            captures,
        )

    def result(self) -> DataFrame:
        return self.closed.read()


class ArchiveCollector(CaptureJob):
    """Writes each closed auction to the active sinks, using its latest completed capture.

    State holds one outcome per completed capture, because a late page can change which is the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: HistoryReader,
        sink_settings: SinkSettings,
    ):
        super().__init__(spark, root, history)
        self.sinks = Sinks(spark, sink_settings)
        self.outcomes = self.state(
            "outcomes", OUTCOMES_SCHEMA, ["auction_id", *CAPTURE_KEY], BY_AUCTION
        )

    def deliver(self, pages: DataFrame, captures: DataFrame) -> None:
        new_outcomes = materialize(auction_outcomes(pages))
        auction_captures = with_link_pieces(captures).where(F.isnotnull("auction_id"))
        old_outcomes = self.outcomes.lookup(auction_captures.select("auction_id"))
        latest = materialize(
            get_latest_outcomes(
                new_outcomes.unionByName(_exclude_captures(old_outcomes, captures))
            )
        )
        unchanged = filter_by_captures(
            latest, _exclude_captures(get_latest_outcomes(old_outcomes), captures)
        )
        changed = materialize(_exclude_captures(latest, unchanged))
        if not (captures_to_reload := _exclude_captures(changed, captures)).isEmpty():
            pages = pages.union(self.recall(captures_to_reload))
        affected_ids = new_outcomes.unionByName(old_outcomes).select("auction_id")
        bids = materialize(get_completed_capture_bids(pages, changed))
        self.sinks.store(
            changed, bids, keys=affected_ids.subtract(unchanged.select("auction_id"))
        )
        # Update state last, so a replay can still tell which auctions were stored before this batch.
        self.outcomes.upsert(new_outcomes, auction_captures)

    def result(self) -> DataFrame:
        return self.sinks.contents()


def _merge_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy(CAPTURE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_phase", "last_seq").alias("last_phase"),
        F.bool_or("has_ended").alias("has_ended"),
    )


class AbandonedCaptures(StreamJob):
    """Lists captures that have no closing page and have been idle for over ``timeout_seconds``.

    Idleness is measured in event time, against the latest page timestamp seen. Each batch re-evaluates
    only its own captures and those that time out as it advances event time.
    """

    def __init__(self, spark: SparkSession, root: str, timeout_seconds: int = DAY):
        super().__init__(spark, root)
        self.patience = timeout_seconds
        self.abandoned = self.table(
            "abandoned", _ABANDONED_SCHEMA, CAPTURE_KEY, BY_LINK
        )
        self.progress = self.state("progress", _PROGRESS_SCHEMA, CAPTURE_KEY, BY_LINK)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return _merge_progress(
            parse_auction_pages(batch, visible_rows=0).select(
                *CAPTURE_KEY,
                F.col("retrieval_time").alias("first_seen"),
                F.col("retrieval_time").alias("last_seen"),
                F.col("snapshot_seq").alias("last_seq"),
                F.col("phase").alias("last_phase"),
                (F.col("phase") == "ended").alias("has_ended"),
            )
        )

    def absorb(self, reduced: DataFrame) -> None:
        captures = reduced.select(CAPTURE_KEY)
        merged_progress = _merge_progress(reduced.union(self.progress.lookup(captures)))
        self.progress.upsert(merged_progress, captures)

        old_cutoff = self.clock.before(self.patience)
        batch_cutoff = time_literal(
            reduced, add_seconds(F.max("last_seen"), -self.patience)
        )
        new_cutoff = F.greatest(old_cutoff, batch_cutoff)
        last_seen = F.col("last_seen")
        candidates = (
            self.progress.read().where(last_seen >= old_cutoff).union(merged_progress)
        )
        timed_out = candidates.where(
            ~F.col("has_ended") & (last_seen < new_cutoff)
        ).distinct()
        self.abandoned.upsert(
            timed_out, keys=captures.union(timed_out.select(CAPTURE_KEY))
        )
        self.clock.advance(reduced, "last_seen")

    def result(self) -> DataFrame:
        return self.abandoned.read()
