"""Archive freshness monitoring. These jobs only report; starting collectors is up to the consumer.

If ``archive_dir`` is set, jobs list the files in it instead of reading ``archive_objects``.
``clock_offset`` is the number of seconds by which the archive's clock is ahead of the monitor's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.times import HOUR
from bidlens.operators import monitoring
from bidlens.plans.inputs import read_archive_listing
from bidlens.plans.outputs import resolve_output_folder, publish_table
from bidlens.schemas import BOOLEAN, LONG, TIMESTAMP, build_schema
from bidlens.sources.partitions import by_week
from bidlens.sources.store import VersionedTable, Table
from bidlens.sources.tables import publish_view, read_table

_TUNED_VERDICTS_SCHEMA = build_schema(
    as_of=TIMESTAMP,
    seconds_threshold=LONG,
    is_learned=BOOLEAN,
    age_seconds=LONG,
    is_stale=BOOLEAN,
    needs_capacity=BOOLEAN,
)


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    thresholds: Mapping[int, int] = monitoring.HOURLY_THRESHOLDS,
    as_of: str | None = None,
    running_collectors: int = 0,
    thresholds_table: str | None = None,
    clock_offset: int = 0,
) -> DataFrame:
    """Check for stale data and insufficient collector capacity at each ``monitor_checks`` time.

    To check a single point in time instead, a scheduler can pass ``as_of`` (for example
    ``2021-01-02 03:04:05``) and the number of ``running_collectors``. ``thresholds_table`` is the
    path to learned thresholds published by another job, and overrides ``thresholds``.
    """
    if as_of:
        checks = spark.range(1).select(
            F.lit(as_of).cast(TIMESTAMP).alias("as_of"),
            F.lit(running_collectors).alias("running_collectors"),
        )
    else:
        checks = read_table(spark, data_dir, "monitor_checks")
    writes = monitoring.adjust_write_times(
        read_archive_listing(spark, data_dir, archive_dir), clock_offset
    )
    effective_thresholds = (
        VersionedTable(spark, thresholds_table).read()
        if thresholds_table
        else thresholds
    )
    return monitoring.freshness_check(checks, writes, effective_thresholds)


def hour_thresholds(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    output: str | None = None,
    clock_offset: int = 0,
) -> DataFrame:
    """Learn the maximum expected gap between writes for each hour of the day.

    The thresholds are registered as a view. If ``output`` is set, they are also published there
    as a table for the monitors to read.
    """
    writes = monitoring.adjust_write_times(
        read_archive_listing(spark, data_dir, archive_dir), clock_offset
    )
    thresholds = monitoring.hour_thresholds(writes)
    if output:
        return publish_table(thresholds, output, "hour_thresholds")
    return publish_view(thresholds, "hour_thresholds")


def self_tuning_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
    clock_offset: int = 5 * HOUR,
) -> DataFrame:
    """Evaluate each day's freshness checks with hourly thresholds learned from all prior writes.

    The thresholds are published as ``daily_thresholds`` under ``output`` for the other monitors
    to read, and one result per check is upserted into ``tuned_verdicts``.
    """
    output = resolve_output_folder(spark, output)
    checks = read_table(spark, data_dir, "monitor_checks")
    writes = monitoring.adjust_write_times(
        read_archive_listing(spark, data_dir, archive_dir), clock_offset
    )
    learned_thresholds = publish_table(
        monitoring.daily_thresholds(writes, checks), output, "daily_thresholds"
    )
    learned_flags = monitoring.with_threshold(checks, learned_thresholds).select(
        "as_of", "is_learned"
    )
    results = monitoring.freshness_check(checks, writes, learned_thresholds).join(
        learned_flags, "as_of"
    )
    results_table = Table(
        spark,
        f"{output}/tuned_verdicts",
        _TUNED_VERDICTS_SCHEMA,
        ["as_of"],
        by_week("as_of"),
    )
    results_table.upsert(results.to(_TUNED_VERDICTS_SCHEMA))
    return results_table.read()


def freshness_backtest(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    test_days: int = 14,
) -> DataFrame:
    """Backtest the default and learned thresholds by counting recent alerts under each."""
    checks = read_table(spark, data_dir, "monitor_checks")
    objects = read_archive_listing(spark, data_dir, archive_dir)
    return monitoring.freshness_backtest(checks, objects, test_days)


def stale_episodes(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Group consecutive stale checks into outages, each with its recovery time."""
    return monitoring.stale_episodes(freshness_check(spark, data_dir, archive_dir))


def object_ages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    clock_offset: int = 0,
) -> DataFrame:
    """List each archive object with its size and its age at the latest check."""
    checks = read_table(spark, data_dir, "monitor_checks")
    return monitoring.object_ages(
        read_archive_listing(spark, data_dir, archive_dir), checks, clock_offset
    )
