"""Reconstruct each collector's work queue from its event log.

A link is admitted by the first ``seen`` event since it was last ``completed``, and stays in flight
until it is completed again. Events are deduplicated and ordered by ``event_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import seconds_between
from bidlens.operators.ordering import (
    BlockedOrdering,
    OrderedStep,
    Ordering,
    counter_block,
    in_order,
    max_of,
    sum_of,
)
from bidlens.schemas import ADMISSIONS_SCHEMA, QUEUE_KEY
from bidlens.sources.scratch import materialize


def _event_seq_for_kind(kind: str) -> Column:
    return F.when(F.col("kind") == kind, F.col("event_seq"))


def _is_admission() -> Column:
    return (F.col("kind") == "seen") & ~F.col("was_in_flight")


def _apply_in_event_order(events: DataFrame, transform: OrderedStep) -> DataFrame:
    by_seq = BlockedOrdering(
        QUEUE_KEY, ["event_seq"], counter_block(F.col("event_seq"))
    )
    return in_order(events, by_seq, transform)


def _with_in_flight_state(events: DataFrame, by_link: Ordering) -> DataFrame:
    """Deduplicate events and add the link's prior state: ``last_completed``, ``was_in_flight``."""
    events_with_state = by_link.running(
        events.distinct(),
        inclusive=False,
        last_seen=max_of(_event_seq_for_kind("seen")),
        last_completed=max_of(_event_seq_for_kind("completed")),
    )
    seen_since_completion = F.col("last_seen") == F.greatest(
        "last_seen", "last_completed"
    )
    return events_with_state.withColumn(
        "was_in_flight", seen_since_completion.eqNullSafe(True)
    )


def summarize_admissions(events: DataFrame) -> DataFrame:
    """Return one row per admission with its first start, completion and ``seen`` event count."""
    in_flight_start_seq = F.when(F.col("was_in_flight"), _event_seq_for_kind("started"))
    return (
        _apply_in_event_order(events, _with_in_flight_state)
        .groupBy(*QUEUE_KEY, "last_completed")
        .agg(
            F.min(_event_seq_for_kind("seen")).alias("admitted_seq"),
            F.min_by("cycle_no", _event_seq_for_kind("seen")).alias("admitted_cycle"),
            F.min_by("ts", _event_seq_for_kind("seen")).alias("admitted_at"),
            F.min_by("ts", in_flight_start_seq).alias("started_at"),
            F.min_by("ts", _event_seq_for_kind("completed")).alias("completed_at"),
            F.count(_event_seq_for_kind("seen")).alias("times_seen"),
        )
        .where(F.isnotnull("admitted_seq"))
        .drop("last_completed")
    )


def in_flight_links(events: DataFrame) -> DataFrame:
    """Return the links that were admitted and have not been completed since."""
    return (
        summarize_admissions(events.where(F.col("kind").isin("seen", "completed")))
        .where(F.isnull("completed_at"))
        .select(
            *QUEUE_KEY, "admitted_seq", "admitted_cycle", "admitted_at", "times_seen"
        )
    )


def link_lifecycle(events: DataFrame) -> DataFrame:
    """Compute the wait time, watch time and status of each admitted link."""
    status = (
        F.when(F.isnotnull("completed_at"), "completed")
        .when(F.isnotnull("started_at"), "watching")
        .otherwise("waiting")
    )
    return summarize_admissions(events).select(
        "admitted_seq",
        *QUEUE_KEY,
        "admitted_at",
        "started_at",
        "completed_at",
        seconds_between("admitted_at", "started_at").alias("wait_seconds"),
        seconds_between("started_at", "completed_at").alias("watch_seconds"),
        status.alias("status"),
    )


def admissions(events: DataFrame) -> DataFrame:
    """Return the ``seen`` events that admitted a link, numbered from 1 per collector and link."""

    def number_admissions(df: DataFrame, by_link: Ordering) -> DataFrame:
        admission_events = _with_in_flight_state(df, by_link).where(_is_admission())
        return by_link.numbered(admission_events, "admission_no", start=1)

    return _apply_in_event_order(events, number_admissions).select(
        ADMISSIONS_SCHEMA.names
    )


def capture_backlog(events: DataFrame) -> DataFrame:
    """Count admissions, starts and links still waiting for a worker per discovery cycle."""
    cycle_counts = materialize(
        _apply_in_event_order(events, _with_in_flight_state)
        .groupBy("collector_id", "cycle_no")
        .agg(
            F.count_if(_is_admission()).alias("admitted"),
            F.count(_event_seq_for_kind("started")).alias("started"),
        )
    )
    by_cycle = BlockedOrdering(
        ["collector_id"], ["cycle_no"], counter_block(F.col("cycle_no"))
    )
    net_change = sum_of(F.col("admitted") - F.col("started"))
    backlog = in_order(
        cycle_counts,
        by_cycle,
        lambda df, ordering: ordering.running(df, waiting=net_change),
    )
    return backlog.select(
        *cycle_counts.columns, "waiting", (F.col("waiting") > 0).alias("is_backlogged")
    )
