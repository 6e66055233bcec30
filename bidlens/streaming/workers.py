"""Streaming health metrics for collector workers. Events update stored results regardless of lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.times import DAY, HOUR, add_seconds, period_index, period_start
from bidlens.operators.ordering import BlockedOrdering, Ordering, in_order
from bidlens.operators.skew import attach
from bidlens.schemas import (
    LINK_EVENTS_SCHEMA,
    LONG,
    QUEUE_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bidlens.sources.partitions import BY_LINK, Partitioning, by_week
from bidlens.sources.scratch import materialize
from bidlens.streaming.job import StreamJob
from bidlens.streaming.memory import HistoryReader, RecentLog, in_time_range

# Events are delivered up to a day late; the extra hour allows for clock skew.
EVENT_LATENESS = DAY + HOUR

_EVENT_KINDS = ("seen", "started", "completed")
_HOUR_KEY = ["collector_id", "hour_start"]
_HOURLY_EVENTS_SCHEMA = build_schema(
    collector_id=LONG, hour_start=TIMESTAMP, event_seq=LONG, kind=TEXT
)
_THROUGHPUT_SCHEMA = build_schema(
    collector_id=LONG, hour_start=TIMESTAMP, **dict.fromkeys(_EVENT_KINDS, LONG)
)
_STALLED_SCHEMA = build_schema(
    collector_id=LONG, auction_link=TEXT, started_seq=LONG, started_at=TIMESTAMP
)
_BY_HOUR_OF_DAY = Partitioning("hour_of_day", lambda: F.hour("hour_start"))


class QueueThroughput(StreamJob):
    """Counts seen, started and completed link events per collector and hour."""

    def __init__(self, spark: SparkSession, root: str, history: HistoryReader):
        super().__init__(spark, root)
        self.hours = self.table(
            "queue_throughput", _THROUGHPUT_SCHEMA, _HOUR_KEY, by_week("hour_start")
        )
        self.events = RecentLog(
            self.state("events", _HOURLY_EVENTS_SCHEMA, _HOUR_KEY, _BY_HOUR_OF_DAY),
            self.clock,
            F.col("hour_start"),
            EVENT_LATENESS,
            lambda start, end: self.reduce(
                history().where(in_time_range("ts", start, end))
            ),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        hour_start = period_start(period_index("ts", HOUR), HOUR)
        return batch_df.withColumn("hour_start", hour_start).select(
            _HOURLY_EVENTS_SCHEMA.names
        )

    def absorb(self, reduced_df: DataFrame) -> None:
        existing_df = self.events.lookup(
            reduced_df.select(*_HOUR_KEY, F.col("hour_start").alias("since"))
        )
        counts = [
            F.count_if(F.col("kind") == kind).alias(kind) for kind in _EVENT_KINDS
        ]
        self.hours.upsert(
            reduced_df.union(existing_df).distinct().groupBy(_HOUR_KEY).agg(*counts)
        )
        self.events.add(reduced_df)

    def result(self) -> DataFrame:
        return self.hours.read()


def _with_next_event_time(events: DataFrame, newest_first: Ordering) -> DataFrame:
    return newest_first.lagged(events.distinct(), next_ts=("ts", 1))


class StalledWatches(StreamJob):
    """Detects link starts not followed by another start or a completion within ``limit`` seconds.

    A crashed worker never releases its link, so the link is never watched again. A stall is reported
    once the allowed lateness has also elapsed, and retracted if a late completion disproves it.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: HistoryReader, limit: int
    ):
        super().__init__(spark, root)
        self.limit = limit
        self.quiet = self.table(
            "quiet_starts", _STALLED_SCHEMA, ["auction_link", "started_seq"], BY_LINK
        )
        self.events = RecentLog(
            self.state("events", LINK_EVENTS_SCHEMA, QUEUE_KEY, BY_LINK),
            self.clock,
            F.col("ts"),
            EVENT_LATENESS + limit,
            lambda start, end: history().where(
                in_time_range("ts", start, end) & self._is_work()
            ),
        )

    @staticmethod
    def _is_work() -> Column:
        return F.col("kind").isin("started", "completed")

    def absorb(self, reduced_df: DataFrame) -> None:
        incoming_df = reduced_df.where(self._is_work())
        since = add_seconds(F.min("ts"), -self.limit).alias("since")
        links_df = materialize(incoming_df.groupBy(QUEUE_KEY).agg(since))
        events_df = materialize(incoming_df.unionByName(self.events.lookup(links_df)))
        sort_order = [F.desc("ts"), F.desc("event_seq")]
        newest_first = BlockedOrdering(QUEUE_KEY, sort_order, -period_index("ts", HOUR))
        starts_df = materialize(
            attach(
                in_order(events_df, newest_first, _with_next_event_time),
                links_df,
                QUEUE_KEY,
            )
            .where((F.col("kind") == "started") & (F.col("ts") >= F.col("since")))
            .withColumnsRenamed({"event_seq": "started_seq", "ts": "started_at"})
        )
        has_timely_followup = F.col("next_ts") <= add_seconds("started_at", self.limit)
        self.quiet.upsert(
            starts_df.where(~has_timely_followup.eqNullSafe(True)), keys=starts_df
        )
        self.events.add(incoming_df)

    def result(self) -> DataFrame:
        is_overdue = F.col("started_at") <= self.clock.before(
            EVENT_LATENESS + self.limit
        )
        return self.quiet.read().where(is_overdue)
