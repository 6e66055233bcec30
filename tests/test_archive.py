"""Tests for the sinks and the archive: round trips, idempotent reruns and failure recovery.

Names and malformed records are synthetic.
"""

import csv
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bidlens.operators import archive_records
from bidlens.plans import archive, capture
from bidlens.schemas import BID_HISTORY_SCHEMA
from bidlens.sources import folders
from bidlens.sources.archive import Archive, CsvTable
from bidlens.sources.database import SETTING_PREFIX, append_to_database
from bidlens.sources.store import Table
from tests.rows import (
    PENDING_HTML,
    at,
    auction,
    bid,
    bid_row_html,
    ended_html,
    live_html,
    money,
    make_auction_page,
    make_stored_object,
)
from tests.support import (
    assert_matches_sql,
    create_input_df,
    stopped_among_moves,
    stopped_before_commit,
    values,
    write_file,
    write_tables,
)

EDGE_CASE_NAMES = [
    " a ",
    "a,b",
    '"',
    '""a"',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "NULL",
    "ž😀",
]
EDGE_CASE_NAMES += ["#a", "\t", "a\x00b", "﻿a", "x" * 100_000, None]
CSV_RECORD = "1,0,al,0.1,Single Bid,,2021-03-01 00:00:00,False"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_csv_round_trips_edge_case_names_in_spark_and_stdlib(spark, output):
    bids = [
        bid(n + 1, name, bid_number=n, bid_method=name)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    csv_table = CsvTable(spark, output, BID_HISTORY_SCHEMA)
    csv_table.upsert(create_input_df(spark, "bid_history", bids[::-1]))
    assert csv_table.read().orderBy("price").toArrow().to_pylist() == bids

    (file,) = Path(output).glob("*/*")
    assert file.read_bytes().startswith(
        b"1,0, a ,0.01, a ,5,2021-03-01 00:00:01,False\r\n"
    )
    with file.open(newline="", encoding="utf-8") as lines:
        assert [fields[2] or None for fields in csv.reader(lines)] == EDGE_CASE_NAMES


def test_upsert_replaces_only_matching_auctions(spark, output):
    sink = Archive(spark, output)
    initial_bids = [
        bid(1),
        bid(2),
        bid(1, auction_id="2"),
        bid(1, auction_id=""),
        bid(1, auction_id="9"),
    ]
    initial_auctions = [auction(1), auction(2), auction("")]
    sink.store(
        create_input_df(spark, "auction", initial_auctions),
        create_input_df(spark, "bid_history", initial_bids),
    )
    updated_auctions = [auction(1, winner="bo"), auction("")]
    sink.store(
        create_input_df(spark, "auction", updated_auctions),
        create_input_df(spark, "bid_history", [bid(7)]),
    )

    winners = values(sink.auctions.read().orderBy("auction_id"), "auction_id", "winner")
    assert winners == [(None, "al"), ("1", "bo"), ("2", "al")]
    prices = values(sink.bids.read(), "auction_id", "price")
    assert sorted(prices) == [("1", money(7)), ("2", money(1))]


def read_csv_records(directory):
    """Read all files under a directory with the stdlib CSV reader, in path order."""
    records = []
    for file in sorted(path for path in Path(directory).rglob("*") if path.is_file()):
        assert file.suffix == ".csv"
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.reader(lines)
    return records


def test_archive_has_no_duplicates_after_interrupted_write_and_reruns(
    spark, tmp_path, output
):
    def write_batch(name, **prices_by_auction):
        bids = [
            bid(cents, auction_id=key[1:])
            for key, prices in prices_by_auction.items()
            for cents in prices
        ]
        auctions = [auction(key[1:]) for key in prices_by_auction]
        data_dir = write_tables(tmp_path / name, auction=auctions, bid_history=bids)
        archive.archive_write(spark, data_dir, output)

    write_batch("first", a1=[1, 2], a2=[1], a1000001=[1], a2000001=[1], a3000001=[1])
    (untouched_file,) = Path(output).glob("archive/bid_history/auction_range=3/*")
    original_mtime = untouched_file.stat().st_mtime_ns
    with stopped_among_moves("bid_history"):
        write_batch("stopped", a1=[5], a1000001=[6], a2000001=[])
    for name in ("resumed", "repeated"):
        write_batch(name, a1=[5], a1000001=[6], a2000001=[])

    expected = [("1", "0.05"), ("1000001", "0.06"), ("2", "0.01"), ("3000001", "0.01")]
    records = read_csv_records(f"{output}/archive/bid_history")
    assert sorted((record[0], record[3]) for record in records) == expected
    assert len(read_csv_records(f"{output}/archive/auctions")) == 5
    bids_df = archive.archive_read_bids(
        spark, "unused", archive_dir=f"{output}/archive"
    )
    assert (
        sorted(values(bids_df, "auction_id", F.col("price").cast("string"))) == expected
    )
    assert untouched_file.stat().st_mtime_ns == original_mtime


def test_large_auction_stays_contiguous_and_ordered_across_files(spark, output):
    bid_numbers = F.explode(F.sequence(F.lit(159_999), F.lit(0)))
    seed_df = create_input_df(
        spark, "bid_history", [bid(1, auction_id=auction_id) for auction_id in "312"]
    )
    bids_df = seed_df.withColumn("bid_number", bid_numbers).where(
        "auction_id = '2' OR bid_number < 2"
    )
    CsvTable(spark, output, BID_HISTORY_SCHEMA).upsert(
        bids_df.withColumn("bidder", F.uuid())
    )
    assert len(list(Path(output).glob("*/*.csv"))) > 1
    bid_counts = {"1": 2, "2": 160_000, "3": 2}
    expected = [
        [auction_id, str(number)]
        for auction_id, count in bid_counts.items()
        for number in range(count)
    ]
    assert [record[:2] for record in read_csv_records(output)] == expected


def test_in_place_compaction_preserves_rows(spark, awkward_dir, output):
    archive.compact_archive(spark, awkward_dir, output)
    records_before = sorted(read_csv_records(f"{output}/archive/bid_history"))
    recompacted_df = archive.compact_archive(
        spark, "unused", output, f"{output}/archive"
    )
    assert_matches_sql(recompacted_df, "compact_archive", awkward_dir)
    assert sorted(read_csv_records(f"{output}/archive/bid_history")) == records_before
    assert spark.newSession().table("compacted_bids").count() == len(records_before)


def test_incremental_load_appends_only_newly_completed_captures(
    spark, tmp_path, output
):
    def load(*snapshots):
        data_dir = write_tables(
            tmp_path, auction_pages=snapshots, auction=[], bid_history=[]
        )
        return sorted(values(capture.table_append_load(spark, data_dir, output)))

    completed_capture = [
        make_auction_page(0, live_html(9, [2, 1])),
        make_auction_page(1, ended_html()),
    ]
    with stopped_before_commit("loaded_files"):
        load(*completed_capture)
    assert load(make_auction_page(0, live_html(9, [1]), auction_id="2")) == [
        ("1", 1, 2, 1, 2)
    ]
    ended_pages = [
        make_auction_page(2, ended_html()),
        make_auction_page(1, ended_html(), auction_id="2"),
    ]
    with stopped_before_commit("auction"):
        load(*completed_capture, *ended_pages)
    assert load(make_auction_page(0, ended_html(), auction_id="3")) == [
        ("1", 1, 2, 0, 0),
        ("2", 1, 1, 0, 0),
        ("3", 1, 0, 1, 0),
    ]


def test_merges_report_merge_action_per_row(spark, tmp_path):
    bid_records = [
        "1,0,al,0.01,Single Bid,5,2021-03-01 00:00:01,False",
        CSV_RECORD.replace("0.1", "0.02"),
    ]
    bid_records += [
        "1,9,cy,0.03,,4,2021-03-01 00:00:02,True",
        CSV_RECORD.replace("0.1", "0.04"),
    ]
    objects = [
        make_stored_object("bid_history/1.csv", "\n".join(bid_records)),
        make_stored_object("auctions/b.csv", "1,C7,x,link,older,0.1,40", seconds=1),
        make_stored_object(
            "auctions/a.csv", "1,C7,,link,newer,0.1,40\n3,C7,x,link,cy,1,2", seconds=2
        ),
    ]
    existing_bids = [bid(1), bid(3, "bo"), bid(4, "bo"), bid(1, auction_id="2")]
    data_dir = write_tables(
        tmp_path,
        bid_history=existing_bids,
        auction=[auction(1), auction(2)],
        archive_objects=objects,
    )
    bids_df = archive.merge_archive_bids(spark, data_dir)
    assert sorted(
        values(bids_df, "auction_id", "bid_number", "bidder", "merge_action")
    ) == [
        ("1", 0, "al", "unchanged"),
        ("1", 1, "al", "inserted"),
        ("1", 2, "cy", "updated"),
        ("1", 3, "bo", "unchanged"),
        ("2", 0, "al", "unchanged"),
    ]
    auctions_df = archive.upsert_archive_auctions(spark, data_dir)
    assert sorted(
        values(auctions_df, "auction_id", "item_name", "winner", "merge_action")
    ) == [
        ("1", None, "newer", "updated"),
        ("2", "blue-ring", "al", "unchanged"),
        ("3", "x", "cy", "inserted"),
    ]


def test_backfill_recovers_bids_beyond_row_limit_or_on_ended_pages(
    spark, tmp_path, output
):
    closing_html = ended_html() + live_html(
        0, [bid_row_html(12, "cy"), bid_row_html(11, "bo")], locked=True
    )
    snapshots = [
        make_auction_page(0, live_html(9, range(10, 0, -1))),
        make_auction_page(1, PENDING_HTML + live_html(0, [bid_row_html(11, None)])),
        make_auction_page(2, closing_html),
        make_auction_page(3, live_html(9, [13])),
        make_auction_page(0, live_html(9, range(30, 20, -1)), auction_link="malformed"),
    ]
    data_dir = write_tables(
        tmp_path, auction_pages=snapshots * 2, bid_history=[bid(2, "stored")]
    )
    for _ in range(2):
        assert sorted(
            values(capture.backfill_missed_bids(spark, data_dir, output))
        ) == [
            ("1", 0, "al", money(1), "Single Bid", None, at(0), False),
            ("1", 10, "bo", money(11), "Single Bid", None, at(2), True),
            ("1", 11, "cy", money(12), "Single Bid", None, at(2), True),
        ]
    assert Table(spark, f"{output}/repaired_bids").read().count() == 12


def test_backfill_looks_up_table_twice_and_preserves_existing_rows(
    spark, tmp_path, output
):
    table = Table(spark, f"{output}/repaired_bids", BID_HISTORY_SCHEMA)
    table.replace(
        create_input_df(
            spark, "bid_history", [bid(2, "held", 99, seconds_remaining=None)]
        )
    )
    snapshots = [make_auction_page(0, PENDING_HTML + live_html(0, [2, 1]))]
    data_dir = write_tables(tmp_path, auction_pages=snapshots, bid_history=[])
    with patch.object(
        Table, "lookup", autospec=True, side_effect=Table.lookup
    ) as mock_lookup:
        capture.backfill_missed_bids(spark, data_dir, output)
    assert sorted(values(table.read(), "bid_number", "bidder")) == [
        (0, "al"),
        (1, "held"),
    ]
    assert mock_lookup.call_count == 2


def test_auctions_are_not_written_before_bids_commit(spark, awkward_dir, output):
    with stopped_before_commit("bid_history"):
        archive.archive_write(spark, awkward_dir, output)
    assert not Path(output, "archive", "auctions").exists()


@pytest.mark.parametrize("sink, counts", [("csv", (2, 0)), ("archive", (0, 2))])
def test_inactive_sink_is_not_written(spark, tmp_path, output, sink, counts):
    snapshots = [
        make_auction_page(0, live_html(9, [2, 1])),
        make_auction_page(1, "<h1>502</h1>"),
        make_auction_page(2, ended_html()),
    ]
    incomplete_capture = [make_auction_page(0, live_html(9, [1]), auction_id="2")]
    data_dir = write_tables(tmp_path, auction_pages=snapshots + incomplete_capture)
    result_df = capture.collect_auctions(
        spark, data_dir, output, **{f"{sink}_active": False}
    )

    assert values(result_df, "auction_id", "archive_bids", "csv_bids") == [
        ("1", *counts)
    ]
    assert not Path(output, sink).exists()
    quarantine_df = Table(spark, f"{output}/page_quarantine").read()
    assert values(quarantine_df, "html", "reason") == [("<h1>502</h1>", "unreadable")]


def test_malformed_records_on_disk_are_quarantined_until_fixed(spark, tmp_path, output):
    bad_records = {
        "1,0,al": "field_count",
        CSV_RECORD.replace("0.1", "x"): "price",
        "x" + CSV_RECORD: "auction_id",
    }
    file = tmp_path / "archive" / "bid_history" / "1.csv"
    file.parent.mkdir(parents=True)

    def load_and_read_quarantine(*lines):
        file.write_text("\n".join(lines))
        archive.archive_read_bids(spark, "unused", output, str(tmp_path / "archive"))
        return values(
            Table(spark, f"{output}/bid_quarantine").read(), "record", "problem"
        )

    assert (
        dict(load_and_read_quarantine(CSV_RECORD, "", *bad_records, CSV_RECORD))
        == bad_records
    )
    row = (
        "bid_history/1.csv",
        "1",
        0,
        "al",
        money(10),
        "Single Bid",
        None,
        at(0),
        False,
    )
    assert values(spark.sql("SELECT * FROM archive_read_bids")) == [row, row]
    assert load_and_read_quarantine(CSV_RECORD) == []


def test_parses_legacy_and_current_auction_schemas(spark):
    legacy_record = '1,C7,"",link,NULL,0.1,12'
    text = "\r\n".join(
        [
            legacy_record,
            legacy_record + ",15",
            legacy_record + ",15,TRUE",
            legacy_record + ",,maybe",
        ]
    )
    objects_df = create_input_df(
        spark, "archive_objects", [make_stored_object("auctions/1.csv", text)]
    )
    records_df = archive_records.parse_auction_records(objects_df)
    assert values(records_df, "problem") == [None, "field_count", None, "bidomatic_on"]
    valid_rows = values(
        archive_records.get_valid_records(records_df),
        "item_name",
        "winner",
        "voucher",
        "bidomatic_on",
    )
    assert valid_rows == [(None, "NULL", None, None), (None, "NULL", "15", True)]


def test_large_object_read_path_matches_reference_sql(spark, awkward_dir):
    with patch.object(folders, "LARGE_OBJECT_BYTES", 1_000):
        bids_df = archive.archive_read_bids(spark, awkward_dir)
    assert_matches_sql(bids_df, "archive_read_bids", awkward_dir)


@pytest.mark.parametrize("large", [10, 10**6])
def test_audit_is_identical_for_whole_file_and_line_based_reads(spark, tmp_path, large):
    names = ['"a\r\n\nb"', '"say ""hi"""', '"\n1,2,""\n"']
    records = [CSV_RECORD.replace(",al,", f",{name},") for name in names]
    contents = {
        "bid_history/1 +%[x].csv": "\r\n".join([*records, "", "cut,short", CSV_RECORD])
        + "\n"
        + CSV_RECORD,
        "bid_history/2.csv": "",
        "auctions/2.csv": "2,C7,x,link,al,0.1,40\r\n",
        "Auctions/3.csv": "stray",
    }
    for key, text in contents.items():
        write_file(tmp_path / key, text, at(0))
    with patch.object(folders, "LARGE_OBJECT_BYTES", large):
        audit_df = archive.archive_audit(spark, "unused", str(tmp_path))
        bids_df = archive.archive_read_bids(spark, "unused", archive_dir=str(tmp_path))
        max_length_df = folders.read_objects(spark, str(tmp_path)).agg(
            F.max(F.length("csv_text"))
        )
    assert sorted(values(audit_df)) == [
        ("Auctions/3.csv", "other", None, None, None),
        ("auctions/2.csv", "auction", 1, 0, True),
        ("bid_history/1 +%[x].csv", "bids", 5, 1, False),
        ("bid_history/2.csv", "bids", 0, 0, True),
    ]
    assert sorted(values(bids_df, "bidder")) == [
        '\n1,2,"\n',
        "a\r\n\nb",
        "al",
        "al",
        'say "hi"',
    ]
    assert (max_length_df.first()[0] < 2 * len(CSV_RECORD)) == (large == 10)


def test_manifest_flags_object_key_collisions(spark):
    auctions_df = create_input_df(
        spark, "auction", map(auction, ["12", "1200", "123450", "123450", "a", "b"])
    )
    assert sorted(values(archive_records.archive_manifest(auctions_df))) == [
        ("12", "bid_history/21.csv", "auctions/21.csv", True),
        ("1200", "bid_history/21.csv", "auctions/21.csv", True),
        ("123450", "bid_history/54321.csv", "auctions/54321.csv", False),
        ("a", None, None, False),
        ("b", None, None, False),
    ]


def test_database_append_writes_bids_before_auctions(spark):
    auctions_df = create_input_df(spark, "auction", [auction()])
    bids_df = create_input_df(spark, "bid_history", [bid(1)])
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        append_to_database(
            auctions_df, bids_df, "jdbc:example", "site", max_connections=4
        )
    assert [call.args[1] for call in mock_jdbc.call_args_list] == [
        "site.bid_history",
        "site.auction",
    ]
    assert mock_jdbc.call_args.kwargs == {
        "mode": "append",
        "properties": {"numPartitions": "4"},
    }


def test_collector_appends_ended_auctions_to_configured_database(spark, tmp_path):
    snapshots = [
        make_auction_page(0, live_html(9, [2, 1])),
        make_auction_page(1, ended_html()),
    ]
    incomplete_capture = [make_auction_page(0, live_html(9, [1]), auction_id="2")]
    data_dir = write_tables(tmp_path, auction_pages=snapshots + incomplete_capture)
    jdbc_writes = []
    sink_options = {
        "output": str(tmp_path / "out"),
        "csv_active": False,
        "archive_active": False,
    }

    def record_jdbc_write(writer, url, table, mode, properties):
        jdbc_writes.append(
            (url, table, properties["user"], values(writer._df, "auction_id"))
        )

    # Dummy username for this test.
    spark.conf.set(f"{SETTING_PREFIX}user", "collector")
    with patch.object(DataFrameWriter, "jdbc", record_jdbc_write):
        capture.collect_auctions(
            spark, data_dir, database_url="jdbc:example", **sink_options
        )
    spark.conf.unset(f"{SETTING_PREFIX}user")
    assert jdbc_writes == [
        ("jdbc:example", "auctions.bid_history", "collector", ["1", "1"]),
        ("jdbc:example", "auctions.auction", "collector", ["1"]),
    ]
