"""State retention for streaming jobs: an event-time clock and a time-bounded log of recent rows.

Rows normally arrive within a known lateness threshold, so state is retained only for that window.
The input files remain the source of truth for older data. When a row arrives beyond the threshold,
such as during an out-of-order backfill, the history it needs is reread from them. Late data adds
processing time but does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.times import HOUR, add_seconds, period_index, period_start
from bidlens.operators.skew import attach
from bidlens.schemas import TIMESTAMP
from bidlens.sources import files
from bidlens.sources.store import Table

# Reads the current snapshot of a stream's input table.
HistoryReader = Callable[[], DataFrame]


def time_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Evaluate a timestamp aggregate over ``df`` as a literal, so scans can skip row groups."""
    return F.lit(df.select(agg_expr.cast("string")).first()[0]).cast(TIMESTAMP)


@dataclass(frozen=True)
class StreamClock:
    """Tracks a stream's maximum event time, persisted in a small ``file``."""

    spark: SparkSession
    file: str

    def before(self, seconds: int) -> Column:
        """Return the maximum event time minus ``seconds`` as a constant, or null if the clock is unset."""
        return add_seconds(F.lit(self._latest()).cast(TIMESTAMP), -seconds)

    def advance(self, df: DataFrame, time_col: Column | str) -> None:
        """Advance the clock to the maximum ``time_col`` in ``df``, if that is later."""
        timestamps = (
            self._latest(),
            df.select(F.max(time_col).cast("string")).first()[0],
        )
        if latest := max(
            filter(None, timestamps), key=datetime.fromisoformat, default=None
        ):
            files.write(self.spark, f"{self.file}.next", latest.encode())
            files.move_over(self.spark, f"{self.file}.next", self.file)

    def _latest(self) -> str | None:
        is_set = files.exists(self.spark, self.file)
        return files.read(self.spark, self.file).decode() if is_set else None


@dataclass(frozen=True)
class RecentLog:
    """Retains rows whose ``time`` is within ``lateness`` seconds of the clock.

    The cutoff is rounded down to the hour. ``recall(start, end)`` reads an earlier time range from
    the source. Lookups may return duplicate rows.
    """

    table: Table
    clock: StreamClock
    time: Column
    lateness: int
    recall: Callable[[Column, Column], DataFrame]

    def start(self) -> Column:
        """Return the retention cutoff, from which the log is complete."""
        return period_start(period_index(self.clock.before(self.lateness), HOUR), HOUR)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows matching a key in ``keys_df`` from its ``since`` onward; may include extra rows."""
        recent_df = self.table.lookup(keys_df.drop("since"))
        cutoff = self.start()
        late_df = keys_df.where(F.col("since") < cutoff)
        if late_df.isEmpty():
            return recent_df
        history_df = self.recall(time_literal(late_df, F.min("since")), cutoff)
        late_keys_df = late_df.drop("since").distinct()
        return recent_df.unionByName(
            attach(history_df, late_keys_df, late_keys_df.columns, "left_semi")
        )

    def add(self, df: DataFrame) -> None:
        """Advance the clock, evict expired rows and append the unexpired rows of ``df``."""
        self.clock.advance(df, self.time)
        self.table.delete(self.time < self.start())
        self.table.append(df.where(self.time >= self.start()))


def in_time_range(time_col: str, start: Column, end: Column) -> Column:
    """Return whether ``time_col`` is in the half-open interval ``[start, end)``."""
    return (F.col(time_col) >= start) & (F.col(time_col) < end)
