"""Boundary tests for archive freshness monitoring, with hand-computed expected values."""

import pytest

from bidlens.operators import monitoring
from bidlens.plans.monitoring import (
    freshness_check,
    hour_thresholds,
    object_ages,
    self_tuning_monitor,
)
from bidlens.plans.streams import stream_freshness
from tests.rows import at, make_health_check, make_stored_object
from tests.support import create_input_df, values, write_file, write_tables

THREE_PM_SECONDS = 15 * 3600
SECONDS_PER_DAY = 86_400


@pytest.fixture
def written_at(spark):
    def create_objects_df(*write_times):
        rows = [
            make_stored_object(str(i), seconds=time)
            for i, time in enumerate(write_times)
        ]
        return create_input_df(spark, "archive_objects", rows)

    return create_objects_df


def test_freshness_status_and_stale_episodes_at_threshold(spark, written_at):
    check_inputs = [(-1, 3), (0, 3), (1493.9, 3), (1494, 3), (1495, 4)]
    checks = create_input_df(
        spark,
        "monitor_checks",
        [
            make_health_check(THREE_PM_SECONDS + age, hosts)
            for age, hosts in check_inputs
        ],
    )
    freshness_df = monitoring.freshness_check(
        checks, written_at(THREE_PM_SECONDS, 2 * THREE_PM_SECONDS)
    )
    assert values(
        freshness_df.orderBy("as_of"), "age_seconds", "is_stale", "needs_capacity"
    ) == [
        (None, True, True),
        (0, False, False),
        (1493, False, False),
        (1494, True, True),
        (1495, True, False),
    ]
    assert sorted(values(monitoring.stale_episodes(freshness_df))) == [
        (
            at(THREE_PM_SECONDS - 1),
            at(THREE_PM_SECONDS - 1),
            at(THREE_PM_SECONDS),
            1,
            1,
            None,
        ),
        (at(THREE_PM_SECONDS + 1494), at(THREE_PM_SECONDS + 1495), None, 2, 1, 1495),
    ]


@pytest.mark.parametrize(
    "thresholds, limits", [({1: 60}, [86_400, 60]), ({}, [86_400, 86_400])]
)
def test_missing_hour_threshold_defaults_to_one_day(
    spark, written_at, thresholds, limits
):
    checks = create_input_df(
        spark, "monitor_checks", [make_health_check(0), make_health_check(3600)]
    )
    freshness_df = monitoring.freshness_check(checks, written_at(), thresholds)
    assert values(freshness_df.orderBy("as_of"), "seconds_threshold") == limits


def test_gap_is_assigned_to_hour_of_later_write(written_at):
    thresholds = monitoring.hour_thresholds(written_at(0, 0, 50, 2 * 86_400 + 3650))
    assert sorted(values(thresholds)) == [(0, 50, 1), (1, 2 * 86_400 + 3600, 1)]


def test_monitors_filesystem_directory(spark, tmp_path):
    write_file(tmp_path / "my archive" / "auctions" / "1.csv", "ž", at(10))
    data_dir = write_tables(tmp_path, monitor_checks=[make_health_check(70)])
    archive_dir = str(tmp_path / "my archive")

    assert values(freshness_check(spark, data_dir, archive_dir), "age_seconds") == [60]
    single_check_df = freshness_check(
        spark, data_dir, archive_dir, as_of="2021-03-01 03:00:10"
    )
    assert values(single_check_df, "age_seconds", "needs_capacity") == [(10_800, True)]
    ages = object_ages(spark, data_dir, archive_dir, clock_offset=5)
    assert values(ages) == [("auctions/1.csv", "auctions", at(10), 2, 65)]


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_empty_files_count_as_writes(spark, tmp_path, mounted, through_hadoop):
    write_file(tmp_path / "archive" / "auctions" / "1.csv", "x", at(0))
    write_file(
        tmp_path / "archive" / "bid_history" / "deep" / "2.csv",
        "",
        at(THREE_PM_SECONDS),
    )
    write_file(
        tmp_path / "archive" / "_staging" / "3.csv", "x", at(THREE_PM_SECONDS + 1)
    )
    data_dir = write_tables(
        tmp_path, monitor_checks=[make_health_check(THREE_PM_SECONDS + 60)]
    )
    archive_dir = f"{mounted if through_hadoop else tmp_path}/archive"

    assert values(freshness_check(spark, data_dir, archive_dir), "age_seconds") == [60]
    assert values(hour_thresholds(spark, data_dir, archive_dir)) == [
        (15, THREE_PM_SECONDS, 1)
    ]
    sizes = values(
        object_ages(spark, data_dir, archive_dir), "object_key", "size_bytes"
    )
    assert sorted(sizes) == [("auctions/1.csv", 1), ("bid_history/deep/2.csv", 0)]


def test_daily_thresholds_are_learned_from_prior_days_only(spark, tmp_path):
    # On the monitor's clock, 100 seconds behind, the first day's only gap is 50 seconds.
    write_times = [100, 150, SECONDS_PER_DAY + 110, SECONDS_PER_DAY + 400]
    objects = [make_stored_object(str(time), seconds=time) for time in write_times]
    check_rows = [
        make_health_check(70),
        make_health_check(SECONDS_PER_DAY + 59),
        make_health_check(SECONDS_PER_DAY + 60),
        make_health_check(SECONDS_PER_DAY + 3600),
        make_health_check(2 * SECONDS_PER_DAY, 4),
    ]
    data_dir = write_tables(
        tmp_path, archive_objects=objects, monitor_checks=check_rows
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        results = sorted(
            values(self_tuning_monitor(spark, data_dir, output, clock_offset=100))
        )
    assert results == [
        (at(70), SECONDS_PER_DAY, False, 20, False, False),
        (at(SECONDS_PER_DAY + 59), 50, True, 49, False, False),
        (at(SECONDS_PER_DAY + 60), 50, True, 50, True, True),
        (at(SECONDS_PER_DAY + 3600), SECONDS_PER_DAY, False, 3300, False, False),
        (
            at(2 * SECONDS_PER_DAY),
            SECONDS_PER_DAY - 40,
            True,
            SECONDS_PER_DAY - 300,
            False,
            False,
        ),
    ]

    hour_thresholds(spark, data_dir, output=output, clock_offset=100)
    expected_thresholds = {
        "daily": [row[1] for row in results],
        "hour": [SECONDS_PER_DAY - 40] * 3 + [SECONDS_PER_DAY, SECONDS_PER_DAY - 40],
    }
    for job in (freshness_check, stream_freshness):
        for name, expected in expected_thresholds.items():
            settings = {
                "thresholds_table": f"{output}/{name}_thresholds",
                "clock_offset": 100,
            }
            freshness_df = job(spark, data_dir, **settings).orderBy("as_of")
            assert values(freshness_df, "seconds_threshold") == expected
            assert values(freshness_df, "age_seconds") == [row[3] for row in results]


def test_backtest_trains_only_on_data_before_cutoff(spark, written_at):
    check_rows = [
        make_health_check(SECONDS_PER_DAY - 1),
        make_health_check(SECONDS_PER_DAY + 100),
        make_health_check(SECONDS_PER_DAY + 3600),
        make_health_check(2 * SECONDS_PER_DAY),
    ]
    checks = create_input_df(spark, "monitor_checks", check_rows)
    writes = written_at(0, 30, SECONDS_PER_DAY + 60)
    backtest_df = monitoring.freshness_backtest(checks, writes, test_days=1)
    assert sorted(values(backtest_df)) == [
        (0, 2, 6939, 30, 1, 2),
        (1, 1, 3728, SECONDS_PER_DAY, 0, 0),
    ]
