"""Monitor archive freshness using object modification times.

Check times are always passed in; the system clock is never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    date_of,
    period_index,
    seconds_between,
)
from bidlens.operators.ordering import BlockedOrdering, Ordering, max_of, min_of
from bidlens.sources.archive import object_size

# Staleness thresholds by hour of day, in seconds since the last write.
HOURLY_THRESHOLDS = {
    0: 6939,
    1: 3728,
    2: 2264,
    3: 3975,
    4: 2168,
    5: 3727,
    6: 2995,
    7: 4927,
    8: 4911,
    9: 6049,
    10: 4736,
    11: 5044,
    12: 3167,
    13: 2153,
    14: 2867,
    15: 1494,
    16: 1665,
    17: 2700,
    18: 4419,
    19: 3361,
    20: 2422,
    21: 2576,
    22: 2069,
    23: 4368,
}
DEFAULT_THRESHOLD_SECONDS = DAY
# No further collector is requested once this many are running.
MAX_COLLECTORS = 4

# Seconds by hour of day, or the result of :func:`hour_thresholds` or :func:`daily_thresholds`.
Thresholds = Mapping[int, int] | DataFrame


def threshold_for_hour(
    hour: Column, thresholds: Mapping[int, int] = HOURLY_THRESHOLDS
) -> Column:
    """Look up the staleness threshold for an hour of the day, defaulting to one day."""
    threshold_map = F.create_map(
        *[F.lit(int(number)) for entry in thresholds.items() for number in entry]
    )
    return F.coalesce(
        F.try_element_at(threshold_map.cast("map<int,int>"), hour),
        F.lit(DEFAULT_THRESHOLD_SECONDS),
    )


def with_threshold(checks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add each check's ``seconds_threshold``; ``is_learned`` flags those found in a DataFrame."""
    if isinstance(thresholds, Mapping):
        threshold = threshold_for_hour(F.hour("as_of"), thresholds)
        return checks.withColumns(
            {"seconds_threshold": threshold, "is_learned": F.lit(False)}
        )
    join_keys = {"check_date": date_of("as_of"), "hour_of_day": F.hour("as_of")}
    return (
        checks.withColumns(join_keys)
        .join(
            thresholds,
            [name for name in join_keys if name in thresholds.columns],
            "left",
        )
        .select(
            *checks.columns,
            F.coalesce("seconds_threshold", F.lit(DEFAULT_THRESHOLD_SECONDS)).alias(
                "seconds_threshold"
            ),
            F.isnotnull("seconds_threshold").alias("is_learned"),
        )
    )


def adjust_write_times(objects: DataFrame, clock_offset: int) -> DataFrame:
    """Shift write times to the monitor's clock, ``clock_offset`` seconds behind the archive's."""
    return objects.select(
        add_seconds("last_modified", -clock_offset).alias("last_modified")
    )


def _is_stale(threshold: str) -> Column:
    return F.isnull("age_seconds") | (F.col("age_seconds") >= F.col(threshold))


def freshness_check(
    checks: DataFrame,
    objects: DataFrame,
    thresholds: Thresholds = HOURLY_THRESHOLDS,
    max_collectors: int = MAX_COLLECTORS,
) -> DataFrame:
    """Evaluate freshness using the latest write as of each check.

    Writes and checks are unioned into one timeline, where the latest write is a running maximum.
    """
    writes = (
        objects.select("last_modified")
        .distinct()
        .withColumn("time", F.col("last_modified"))
    )
    events = writes.unionByName(
        checks.withColumn("time", F.col("as_of")), allowMissingColumns=True
    )
    by_time = BlockedOrdering(
        [], ["time", F.asc_nulls_first("as_of")], period_index("time", HOUR)
    )
    return (
        by_time.running(events, newest_modified=max_of(F.col("last_modified")))
        .where(F.isnotnull("as_of"))
        .transform(with_threshold, thresholds)
        .select(
            "as_of",
            "running_collectors",
            "newest_modified",
            seconds_between("newest_modified", "as_of").alias("age_seconds"),
            F.col("seconds_threshold").cast("int"),
        )
        .withColumn("is_stale", _is_stale("seconds_threshold"))
        .withColumn(
            "needs_capacity",
            F.col("is_stale") & (F.col("running_collectors") < max_collectors),
        )
    )


def _compute_write_gaps(objects: DataFrame) -> DataFrame:
    """Compute the gap in ``seconds`` between consecutive distinct write times."""
    by_write_time = BlockedOrdering(
        [], ["last_modified"], period_index("last_modified", HOUR)
    )
    return (
        by_write_time.lagged(
            objects.select("last_modified").distinct(), before=("last_modified", 1)
        )
        .where(F.isnotnull("before"))
        .select(
            date_of("last_modified").alias("check_date"),
            F.hour("last_modified").alias("hour_of_day"),
            seconds_between("before", "last_modified").alias("seconds"),
        )
    )


def hour_thresholds(objects: DataFrame) -> DataFrame:
    """Compute the longest gap between writes, grouped by the hour of day in which the gap ends."""
    max_gap = F.max("seconds").alias("seconds_threshold")
    gap_count = F.count("*").alias("count_gaps")
    return _compute_write_gaps(objects).groupBy("hour_of_day").agg(max_gap, gap_count)


def daily_thresholds(objects: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute :func:`hour_thresholds` for each check date, using only writes before that date."""
    date_hour_grid = (
        checks.select(date_of("as_of").alias("check_date"))
        .distinct()
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    max_gaps = (
        _compute_write_gaps(objects)
        .unionByName(date_hour_grid, allowMissingColumns=True)
        .groupBy(date_hour_grid.columns)
        .agg(
            F.max("seconds").alias("longest"),
            F.bool_or(F.isnull("seconds")).alias("is_checked"),
        )
    )
    return (
        Ordering(["hour_of_day"], ["check_date"])
        .running(max_gaps, inclusive=False, seconds_threshold=max_of(F.col("longest")))
        .where(F.col("is_checked") & F.isnotnull("seconds_threshold"))
        .select(*date_hour_grid.columns, "seconds_threshold")
    )


def freshness_backtest(
    checks: DataFrame, objects: DataFrame, test_days: int = 14
) -> DataFrame:
    """Count stale checks in the last ``test_days`` under built-in and learned thresholds.

    Thresholds are learned only from writes before the test period.
    """
    cutoff = checks.select(add_seconds(F.max("as_of"), -test_days * DAY)).scalar()
    learned_thresholds = hour_thresholds(objects.where(F.col("last_modified") < cutoff))
    return (
        freshness_check(checks.where(F.col("as_of") >= cutoff), objects)
        .select(
            F.hour("as_of").alias("hour_of_day"),
            "age_seconds",
            F.col("seconds_threshold").cast("long").alias("builtin"),
        )
        .join(learned_thresholds, "hour_of_day", "left")
        .fillna({"seconds_threshold": DEFAULT_THRESHOLD_SECONDS})
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("count_checks"),
            F.max("builtin").alias("builtin_threshold"),
            F.max("seconds_threshold").alias("derived_threshold"),
            F.count_if(_is_stale("builtin")).alias("stale_builtin"),
            F.count_if(_is_stale("seconds_threshold")).alias("stale_derived"),
        )
    )


def stale_episodes(check_results: DataFrame) -> DataFrame:
    """Group consecutive stale checks into episodes, keyed by the time of the next fresh check."""
    by_time_desc = BlockedOrdering([], [F.desc("as_of")], -period_index("as_of", DAY))
    fresh_at = F.when(~F.col("is_stale"), F.col("as_of"))
    return (
        by_time_desc.running(check_results, next_fresh=min_of(fresh_at))
        .where("is_stale")
        .groupBy("next_fresh")
        .agg(
            F.min("as_of").alias("first_stale_at"),
            F.max("as_of").alias("last_stale_at"),
            F.col("next_fresh").alias("recovered_at"),
            F.count("*").alias("count_checks"),
            F.count_if("needs_capacity").alias("capacity_requests"),
            F.max("age_seconds").alias("max_age_seconds"),
        )
        .drop("next_fresh")
    )


def object_ages(
    objects: DataFrame, checks: DataFrame, clock_offset: int = 0
) -> DataFrame:
    """Return the prefix, size and age of every object as of the latest check.

    ``clock_offset`` is how many seconds the archive's clock runs ahead of the monitor's.
    """
    key = F.col("object_key")
    latest_check_time = checks.select(
        add_seconds(F.max("as_of"), clock_offset)
    ).scalar()
    return objects.select(
        key,
        F.when(key.contains("/"), F.substring_index(key, "/", 1)).alias("prefix"),
        "last_modified",
        object_size(objects).alias("size_bytes"),
        seconds_between("last_modified", latest_check_time).alias("age_seconds"),
    )
