"""Streaming link discovery jobs: the watchlist and work queue admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.discovery import filter_capture_candidates
from bidlens.operators.link_queue import admissions
from bidlens.operators.pages import listing_cards
from bidlens.operators.skew import attach, first_row_per_key
from bidlens.schemas import (
    ADMISSIONS_SCHEMA,
    INT,
    LINK_EVENTS_SCHEMA,
    MONEY,
    QUEUE_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bidlens.sources.partitions import BY_LINK
from bidlens.sources.scratch import materialize
from bidlens.streaming.job import StreamJob
from bidlens.streaming.memory import HistoryReader
from bidlens.streaming.workers import EVENT_LATENESS

_WATCHLIST_SCHEMA = build_schema(
    auction_link=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    min_seconds_remaining=INT,
    max_price=MONEY,
)


def _merge_watchlist_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("auction_link").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("min_seconds_remaining").alias("min_seconds_remaining"),
        F.max("max_price").alias("max_price"),
    )


class Watchlist(StreamJob):
    """Maintains one row per link that has appeared as a capture candidate on any home page."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.links = self.table(
            "watchlist", _WATCHLIST_SCHEMA, ["auction_link"], BY_LINK
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        candidates_df = filter_capture_candidates(listing_cards(batch_df)).select(
            "auction_link",
            "retrieval_time",
            "retrieval_time",
            "seconds_remaining",
            "current_price",
        )
        return _merge_watchlist_entries(candidates_df.toDF(*_WATCHLIST_SCHEMA.names))

    def absorb(self, reduced_df: DataFrame) -> None:
        existing_df = self.links.lookup(reduced_df.select("auction_link"))
        self.links.upsert(
            _merge_watchlist_entries(existing_df.union(reduced_df)), keys=reduced_df
        )

    def result(self) -> DataFrame:
        return self.links.read()


def _filter_by_links(
    df: DataFrame, links: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return attach(df, links.select(QUEUE_KEY), QUEUE_KEY, how)


class LinkAdmission(StreamJob):
    """Admits a link unless its collector has it in flight; each completion allows readmission.

    A late completion can turn an earlier ``seen`` event into an admission, so recent events are kept
    in state and replayed in order. Older events are compacted to the latest one per link (its settled
    event), which records whether the link is in flight. An event that precedes the settled event
    triggers a reload of that link's history from the source.
    """

    def __init__(self, spark: SparkSession, root: str, history: HistoryReader):
        super().__init__(spark, root)
        self.history = history
        self.recent = self.state(
            "recent_events", LINK_EVENTS_SCHEMA, QUEUE_KEY, BY_LINK
        )
        self.settled = self.state(
            "last_settled", LINK_EVENTS_SCHEMA, QUEUE_KEY, BY_LINK
        )
        self.admissions = self.table(
            "admissions", ADMISSIONS_SCHEMA, QUEUE_KEY, BY_LINK
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.where(F.col("kind").isin("seen", "completed"))

    def absorb(self, reduced_df: DataFrame) -> None:
        self._admit(
            reduced_df, links=materialize(reduced_df.select(QUEUE_KEY).distinct())
        )
        self.clock.advance(reduced_df, "ts")
        is_expired = F.col("ts") < self.clock.before(EVENT_LATENESS)
        expired_df = materialize(self.recent.read().union(reduced_df).where(is_expired))
        expired_df = expired_df.union(self.settled.lookup(expired_df.select(QUEUE_KEY)))
        self.settled.upsert(
            first_row_per_key(expired_df, QUEUE_KEY, [F.desc("event_seq")])
        )
        self.recent.delete(is_expired)
        self.recent.append(reduced_df.where(~is_expired))

    def _admit(self, incoming_df: DataFrame, links: DataFrame) -> None:
        settled_df = self.settled.lookup(links)
        events_df = incoming_df.union(self.recent.lookup(links))
        settled_seqs_df = settled_df.select(
            *QUEUE_KEY, F.col("event_seq").alias("settled_seq")
        )
        seq = F.col("event_seq")
        settled_seq = F.col("settled_seq")
        is_settled = (seq <= settled_seq).eqNullSafe(True)
        late_df = attach(incoming_df, settled_seqs_df, QUEUE_KEY).where(
            seq < settled_seq
        )
        if not late_df.isEmpty():
            late_df = materialize(late_df.select(QUEUE_KEY).distinct())
            events_df = materialize(
                events_df.union(_filter_by_links(self.reduce(self.history()), late_df))
            )
            settled_seqs_df = _filter_by_links(settled_seqs_df, late_df, "left_anti")
        unchanged_df = attach(
            self.admissions.lookup(links), settled_seqs_df, QUEUE_KEY
        ).where(is_settled)
        replay_df = (
            attach(events_df, settled_seqs_df, QUEUE_KEY, "left")
            .where(~is_settled)
            .drop("settled_seq")
        )
        # A settled "seen" event becomes the replay's first admission, so avoid counting it twice.
        already_counted = F.when(F.col("kind") == "seen", 1).otherwise(0)
        offsets_df = (
            unchanged_df.groupBy(*QUEUE_KEY, "settled_seq")
            .agg(F.count("*").alias("before"))
            .join(settled_df, QUEUE_KEY)
            .select(
                *QUEUE_KEY,
                "settled_seq",
                (F.col("before") - already_counted).alias("offset"),
            )
        )
        recomputed_df = (
            attach(
                admissions(replay_df.union(settled_df)), offsets_df, QUEUE_KEY, "left"
            )
            .where(~is_settled)
            .withColumn(
                "admission_no",
                (F.col("admission_no") + F.zeroifnull("offset")).cast(INT),
            )
        )
        self.admissions.upsert(
            unchanged_df.unionByName(recomputed_df.drop("offset")), links
        )

    def result(self) -> DataFrame:
        return self.admissions.read()
