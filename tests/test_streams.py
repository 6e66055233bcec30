"""Streams match batch results regardless of batch boundaries, order, duplicates and restarts."""

import os
from pathlib import Path
from threading import Lock
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bidlens.plans import sql, streams
from bidlens.sources.archive import SinkSettings
from bidlens.sources.store import Table
from bidlens.streaming.bids import BidRates
from bidlens.streaming.captures import AbandonedCaptures, ArchiveCollector, BidCapture
from bidlens.streaming.job import StreamJob
from bidlens.streaming.links import LinkAdmission
from tests import awkward
from tests.rows import (
    at,
    auction,
    bid,
    bid_row_html,
    card_html,
    make_health_check,
    ended_html,
    make_event,
    href,
    auction_url,
    make_listing_page,
    live_html,
    money,
    make_auction_page,
    make_stored_object,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    run_duckdb_query,
    run_concurrently,
    stopped_before_commit,
    values,
    write_file,
    write_tables,
)

SECONDS_PER_DAY = 86_400
INPUT_TABLES_BY_JOB = {
    "stream_archive": ["auction_pages"],
    "stream_bid_capture": ["auction_pages"],
    "stream_auction_close": ["auction_pages"],
    "stream_abandoned_captures": ["auction_pages"],
    "stream_watchlist": ["listing_pages"],
    "stream_link_admission": ["link_events"],
    "stream_queue_throughput": ["link_events"],
    "stream_stalled_watches": ["link_events"],
    "stream_auction_board": ["auction_pages"],
    "stream_archive_sync": ["archive_objects"],
    "stream_clean_bids": ["bid_history"],
    "stream_bid_rates": ["bid_history"],
    "stream_winning_bids": ["auction", "bid_history"],
    "stream_archive_ingest": ["archive_objects"],
    "stream_freshness": ["archive_objects", "monitor_checks"],
}


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Return each stream's sink output after processing shuffled input split into three files.

    The first run processes the first file but fails before Spark commits the batch, so the second
    run replays that batch before processing the other two files.
    """
    tables = awkward.tables()
    base_dir = tmp_path_factory.mktemp("streams")
    original_process = StreamJob.process
    failed_roots = set()
    lock = Lock()

    def process_and_fail_once(job, batch_df):
        original_process(job, batch_df)
        with lock:
            if job.root not in failed_roots:
                failed_roots.add(job.root)
                raise Stopped

    def run_with_restart(name):
        def write_input_part(part):
            return write_tables(
                base_dir / name,
                **{t: tables[t][part::3] for t in INPUT_TABLES_BY_JOB[name]},
            )

        static_tables = {
            t: tables[t]
            for t in ("auction", "bid_history")
            if t not in INPUT_TABLES_BY_JOB[name]
        }
        write_tables(base_dir / name, **static_tables)
        job = getattr(streams, name)
        data_dir = write_input_part(0)
        output_dir = str(base_dir / f"{name}_out")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, data_dir, output_dir)
        write_input_part(1)
        write_input_part(2)
        result = job(spark, data_dir, output_dir, files_per_batch=1).toArrow()
        assert Path(output_dir, "checkpoint", "commits", "2").exists()
        return result

    with patch.object(StreamJob, "process", process_and_fail_once):
        return run_concurrently(run_with_restart, INPUT_TABLES_BY_JOB)


@pytest.mark.parametrize(
    "name", [name for name in INPUT_TABLES_BY_JOB if name in sql.names()]
)
def test_interrupted_stream_matches_reference_sql(interrupted, awkward_dir, name):
    assert_same_rows(
        interrupted[name].result(),
        run_duckdb_query(sql.build_statement(name), awkward_dir),
    )


def test_clean_bids_deduplicates_to_one_unmodified_row_per_key(interrupted):
    clean_bids = interrupted["stream_clean_bids"].result().to_pylist()
    raw_tables = awkward.tables()
    keys = {(bid["auction_id"], bid["price"]) for bid in raw_tables["bid_history"]}
    assert sorted((bid["auction_id"], bid["price"]) for bid in clean_bids) == sorted(
        keys
    )
    assert all(bid in raw_tables["bid_history"] for bid in clean_bids)


def test_preferred_duplicate_in_new_file_moves_bid_to_new_date_partition(
    spark, tmp_path
):
    bids_dir = tmp_path / "archive" / "bid_history"
    bids_dir.mkdir(parents=True)

    def ingest(filename, *records):
        (bids_dir / filename).write_text("\r\n".join(records))
        output_dir = str(tmp_path / "out")
        archive_dir = str(bids_dir.parent)
        return streams.stream_archive_ingest(
            spark, "unused", output_dir, archive_dir=archive_dir
        )

    ingest(
        "1.csv",
        *[f"{auction_id},0,al,0.02,,,2021-03-02 00:00:01,False" for auction_id in "12"],
    )
    bids_df = ingest("1 (1).csv", "1,7,al,0.02,,3,2021-03-01 23:59:59,False")
    assert sorted(values(bids_df, "auction_id", "bid_number", "bid_date")) == [
        ("1", 0, at(days=0).date()),
        ("2", 0, at(days=1).date()),
    ]
    assert list(tmp_path.glob("out/bids/*/bid_date=2021-03-01"))


@pytest.mark.parametrize("name", ["stream_queue_throughput", "stream_stalled_watches"])
def test_out_of_order_backlog_drops_no_events(spark, data_root, tmp_path, name):
    events = pq.read_table(data_root / "sf0.01" / "link_events.parquet").to_pylist()
    for part in range(4):
        data_dir = write_tables(tmp_path, link_events=events[part::4])
    assert_matches_sql(
        getattr(streams, name)(spark, data_dir, files_per_batch=1), name, data_dir
    )


def test_winner_is_confirmed_by_file_with_month_old_mtime(spark, tmp_path):
    def run_winning_bids():
        result_df = streams.stream_winning_bids(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(values(result_df, "auction_id", "status", "bid_time"))

    auctions = [auction(1), auction(2), auction(3, winner="No Winner")]
    write_tables(
        tmp_path, auction=auctions, bid_history=[bid(9), bid(10, None, auction_id="2")]
    )
    assert run_winning_bids() == [
        ("1", "not_captured", None),
        ("2", "mismatch", at(10)),
    ]
    write_tables(tmp_path, bid_history=[bid(10), bid(10, "bo", seconds=7)])
    backdated_file = tmp_path / "bid_history.parquet" / "part-1.parquet"
    os.utime(backdated_file, (0, backdated_file.stat().st_mtime - 30 * SECONDS_PER_DAY))
    assert run_winning_bids() == [("1", "confirmed", at(7)), ("2", "mismatch", at(10))]


def test_archive_consumers_process_overwritten_empty_and_backdated_files(
    spark, tmp_path
):
    stored_bids = [bid(1, auction_id=auction_id) for auction_id in "123"]
    tables = {"auction": [auction(2), auction(3)], "bid_history": stored_bids}
    data_dir = write_tables(tmp_path, monitor_checks=[make_health_check(100)], **tables)

    def write_bid_csv(auction_id, prices, mtime_seconds):
        records = "".join(
            f"{auction_id},0,al,{price},,,{at(0)},False\n" for price in prices
        )
        write_file(
            tmp_path / "archive" / "bid_history" / f"{auction_id}.csv",
            records,
            at(mtime_seconds),
        )

    def run_consumer(name):
        job = getattr(streams, f"stream_{name}")
        archive_dir = str(tmp_path / "archive")
        result_df = job(
            spark,
            data_dir,
            str(tmp_path / name),
            archive_dir=archive_dir,
            files_per_batch=2,
        )
        return sorted(values(result_df, *columns_by_job[name]))

    def run_all_consumers():
        return [
            future.result()
            for future in run_concurrently(run_consumer, columns_by_job).values()
        ]

    columns_by_job = {
        "archive_ingest": ["auction_id", "price"],
        "archive_sync": ["auction_id", "auction_rows", "sum_price"],
        "freshness": ["age_seconds"],
    }
    write_bid_csv(1, [1, "bad"], 10)
    assert run_all_consumers() == [
        [("1", 1)],
        [("1", 0, 1), ("2", 1, money(1)), ("3", 1, money(1))],
        [90],
    ]
    assert (
        Table(spark, str(tmp_path / "archive_sync" / "quarantine")).read().count() == 1
    )
    write_bid_csv(1, [2, 2], 20)
    write_bid_csv(2, [], 30)
    write_bid_csv(4, [5], -30 * SECONDS_PER_DAY)
    assert run_all_consumers() == [
        [("1", 1), ("1", 2), ("4", 5)],
        [("1", 0, 4), ("2", 1, None), ("3", 1, money(1)), ("4", 0, 5)],
        [70],
    ]
    assert Table(spark, str(tmp_path / "archive_sync" / "quarantine")).read().isEmpty()


def test_stale_object_version_does_not_overwrite_newer_version(spark, tmp_path):
    for write_times in ([5, 3, 5], [4]):
        objects = [
            make_stored_object("auctions/1.csv", f"1,C7,x,link,al,1,{n}", n)
            for n in write_times
        ]
        data_dir = write_tables(
            tmp_path, archive_objects=objects, auction=[], bid_history=[]
        )
        synced_df = streams.stream_archive_sync(spark, data_dir, str(tmp_path / "out"))
        assert values(synced_df, "auction_rows", "max_actual_price") == [(1, 5)]


def test_watchlist_aggregates_offers_per_link(spark, tmp_path):
    offers = [("$0.02", 700), ("$9.00", 30), ("$20.00", 5)]
    listings = [
        make_listing_page(cycle, [card_html(href(1), *offer)])
        for cycle, offer in enumerate(offers, 1)
    ]
    watchlist_df = streams.stream_watchlist(
        spark, write_tables(tmp_path, listing_pages=listings * 2)
    )
    assert values(watchlist_df) == [(auction_url(1), at(60), at(120), 30, 9)]


def test_late_live_page_is_merged_into_closed_auction(spark, tmp_path):
    def run_auction_close(*pages):
        data_dir = write_tables(tmp_path, auction_pages=pages)
        closed_df = streams.stream_auction_close(spark, data_dir, str(tmp_path / "out"))
        return values(closed_df, "winner", "closed_at", "count_bids", "bids.price")

    open_page = make_auction_page(0, live_html(9, [1]), 2)
    assert run_auction_close(make_auction_page(1, ended_html("bo")), open_page) == [
        ("bo", at(1), 0, [])
    ]
    late_pages = [
        make_auction_page(0, live_html(9, [2, 1])),
        make_auction_page(2, live_html(9, [3])),
    ]
    assert run_auction_close(*late_pages) == [("bo", at(1), 2, [money(1), money(2)])]


def test_auction_board_tracks_live_auction(spark, tmp_path):
    def run_auction_board(*pages):
        data_dir = write_tables(tmp_path, auction_pages=pages)
        streams.stream_auction_board(spark, data_dir, str(tmp_path / "out"))
        return values(spark.table("auction_board").drop("auction_id", "item_id"))

    past_auctions = [
        auction(i, win_price=money(cents)) for i, cents in enumerate([2, 9, 3, 4, 9])
    ]
    frequent_bidder_bids = [bid(1, "bo", i, auction_id=str(i)) for i in range(10, 30)]
    write_tables(
        tmp_path,
        auction=[*past_auctions, auction(7, winner=None)],
        bid_history=frequent_bidder_bids,
    )
    assert run_auction_board(make_auction_page(0, live_html(9, [2]))) == [
        (money(2), "al", 1, 0, False, 4, 0.75)
    ]
    second_capture = [
        make_auction_page(0, live_html(9, [bid_row_html(4, "bo")]), 2),
        make_auction_page(1, ended_html(), 2),
    ]
    assert run_auction_board(*second_capture) == [(money(4), "bo", 2, 1, True, 4, 0.25)]


def test_state_retains_only_recent_rows_and_summaries_after_three_weeks(
    spark, tmp_path
):
    def make_daily_pages(day):
        """Build pages for three captures: closed, closed with a missing page, and abandoned."""
        live, ended = live_html(9, [2, 1]), ended_html()
        polls = [(1, 0, live), (1, 1, ended), (2, 0, live), (2, 2, ended), (3, 0, live)]
        return [
            make_auction_page(
                seq, html, capture_id, str(day), day * SECONDS_PER_DAY + seq
            )
            for capture_id, seq, html in polls
        ]

    def make_daily_events(day):
        event_types = ["seen", "completed", "seen", "seen"][: 2 + day % 3]
        return [
            make_event(10 * day + n, event_type, ts=at(n, days=day))
            for n, event_type in enumerate(event_types)
        ]

    def make_daily_bids(day):
        return [
            bid(day + 1, seconds=day * SECONDS_PER_DAY),
            bid(99, "late", seconds=(day - 2) * SECONDS_PER_DAY + 60),
        ]

    cases = {
        "stream_bid_capture": (BidCapture, "auction_pages", make_daily_pages),
        "stream_link_admission": (LinkAdmission, "link_events", make_daily_events),
        "stream_bid_rates": (BidRates, "bid_history", make_daily_bids),
    }

    def run_job(name):
        job_class, table_name, make_rows = cases[name]
        job = job_class(
            spark,
            str(tmp_path / name),
            Mock(side_effect=AssertionError("input reread")),
        )
        data_dir = write_tables(tmp_path / f"{name}_input", link_events=[])
        for day in range(21):
            job.process(create_input_df(spark, table_name, make_rows(day)))
            write_tables(data_dir, **{table_name: make_rows(day)})
        assert_matches_sql(job.result(), name, data_dir)
        return {
            path.name: len(pq.read_table(path))
            for path in Path(job.root).glob("state/[!_.]*")
        }

    assert {
        name: future.result()
        for name, future in run_concurrently(run_job, cases).items()
    } == {
        "stream_bid_capture": {"released": 60, "open_pages": 5},
        "stream_link_admission": {"last_settled": 1, "recent_events": 7},
        "stream_bid_rates": {"minutes": 4},
    }


def process_pages(job, *pages):
    job.process(create_input_df(job.spark, "auction_pages", pages))


def test_late_page_rebuilds_evicted_capture_or_is_quarantined(spark, tmp_path):
    closed_pages = [
        make_auction_page(0, live_html(9, [1]), 1),
        make_auction_page(1, ended_html(), 1),
    ]
    idle_page = make_auction_page(1, live_html(8, [3]), 2)
    active_page = make_auction_page(0, live_html(7), 3, seconds=2 * SECONDS_PER_DAY)
    expired_page = make_auction_page(1, live_html(8, [5]), 4)
    job = BidCapture(
        spark,
        str(tmp_path),
        lambda: create_input_df(spark, "auction_pages", [idle_page]),
    )
    process_pages(job, *closed_pages, idle_page, active_page, expired_page)
    assert values(job.open_pages.read(), "capture_id") == [3]

    process_pages(
        job,
        make_auction_page(2, live_html(6, [2]), 1),
        *(make_auction_page(0, live_html(4, [2]), n) for n in (2, 4)),
    )
    bids_df = job.result().orderBy("capture_id", "price")
    assert values(
        bids_df, "capture_id", "bid_number", "price", "seconds_remaining"
    ) == [
        (1, 0, money(1), None),
        (2, 0, money(2), None),
        (2, 1, money(3), 4),
        (4, 0, money(5), None),
    ]
    assert values(job.open_pages.read(), "capture_id") == [3]
    assert values(job.late_pages.read(), "capture_id", "snapshot_seq") == [(4, 0)]


def test_late_page_can_revert_auction_to_another_capture(spark, tmp_path):
    sink_settings = SinkSettings(
        str(tmp_path / "csv"), str(tmp_path / "archive"), csv_active=False
    )
    first_capture = [
        make_auction_page(0, live_html(9, [1]), 1),
        make_auction_page(1, ended_html("al"), 1),
    ]
    retained_input_df = create_input_df(spark, "auction_pages", first_capture)
    job = ArchiveCollector(
        spark, str(tmp_path), lambda: retained_input_df, sink_settings
    )
    process_pages(
        job,
        *first_capture,
        make_auction_page(0, live_html(9, [3, 2]), 2),
        make_auction_page(5, ended_html("bo"), 2),
    )
    assert values(job.result(), "winner", "archive_bids") == [("bo", 2)]

    invalid_closing_page = make_auction_page(4, ended_html(retail=None), 2)
    with stopped_before_commit("auctions"):
        process_pages(job, invalid_closing_page)
    process_pages(job, invalid_closing_page)
    assert values(job.result(), "winner", "archive_bids") == [("al", 1)]
    assert not (tmp_path / "csv").exists()
    state_tables = {path.name for path in tmp_path.glob("state/[!_.]*")}
    assert state_tables == {"open_pages", "released", "outcomes"}


def test_capture_idle_over_one_day_is_abandoned_until_closing_page_arrives(
    spark, tmp_path
):
    job = AbandonedCaptures(spark, str(tmp_path))
    process_pages(
        job,
        make_auction_page(0, live_html(9), 1),
        make_auction_page(0, None, 2, seconds=SECONDS_PER_DAY),
    )
    assert job.result().isEmpty()
    process_pages(job, make_auction_page(1, None, 2, seconds=SECONDS_PER_DAY + 1))
    assert values(job.result(), "capture_id", "last_phase") == [(1, "live")]
    process_pages(job, make_auction_page(1, ended_html(), 1, seconds=0))
    assert job.result().isEmpty()


def test_throughput_deduplicates_events_across_restart(spark, tmp_path):
    def run_throughput(*events):
        data_dir = write_tables(tmp_path, link_events=events)
        return streams.stream_queue_throughput(spark, data_dir, str(tmp_path / "out"))

    # This hour falls in New York's daylight saving time gap; event timestamps must not shift.
    dst_gap_hour = at(days=13, hours=2)
    run_throughput(
        make_event(1, "seen", ts=dst_gap_hour),
        make_event(5, "completed", ts=at(days=14, hours=2)),
    )
    hourly_df = run_throughput(
        make_event(1, "seen", ts=dst_gap_hour),
        make_event(2, "started", ts=dst_gap_hour),
        make_event(0, "seen", ts=at(0)),
    )
    assert sorted(values(hourly_df)) == [
        (1, at(0), 1, 0, 0),
        (1, dst_gap_hour, 1, 1, 0),
        (1, at(days=14, hours=2), 0, 0, 1),
    ]


def test_stalled_watch_is_reported_after_completion_timeout(spark, tmp_path):
    def run_stalled_watches(*events):
        data_dir = write_tables(tmp_path, link_events=events)
        stalled_df = streams.stream_stalled_watches(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(values(stalled_df, "auction_link"))

    on_time_events = [
        make_event(2, "completed", 2, ts=at(1, hours=12)),
        make_event(1, "started", 2),
    ]
    recent_starts = [make_event(seq, "started", seq, ts=at(days=2)) for seq in (3, 4)]
    assert run_stalled_watches(
        make_event(0, "started", 1),
        make_event(0, "started", 1),
        *on_time_events,
        *recent_starts,
    ) == [auction_url(1)]
    late_completion = make_event(5, "completed", 3, ts=at(days=2, hours=1))
    assert run_stalled_watches(
        make_event(6, "started", 6, ts=at(days=4)), late_completion
    ) == [auction_url(1), auction_url(4)]
    assert run_stalled_watches(make_event(7, "completed", 1, ts=at(hours=3))) == [
        auction_url(4)
    ]
