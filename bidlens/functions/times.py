"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` convert ``timestamp_ntz`` values through
the session time zone, which shifts them around DST transitions. Plain subtraction does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return (_to_column(end) - _to_column(start)).cast("long")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return _to_column(timestamp) + F.lit(seconds).cast("long").cast("interval second")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(seconds_between(_epoch(), timestamp) / period_seconds)


def period_start(index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period identified by :func:`period_index`."""
    return add_seconds(_epoch(), _to_column(index) * period_seconds)


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return _to_column(timestamp).cast("date")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(timestamp)) + 1


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(date_of(timestamp), "week")
