"""Tests for the CLI: parsing options, running jobs and querying their output tables."""

from decimal import Decimal

import pytest

from bidlens.cli import build_parser, main
from tests.rows import auction, bid
from tests.support import values, write_tables


def test_persisted_table_can_be_queried_with_sql_command(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, auction=[auction()], bid_history=[bid(1), bid(2)])
    output = str(tmp_path / "out")
    save_path = str(tmp_path / "saved")
    main(
        [
            "user_summary",
            data_dir,
            "--output",
            output,
            "--bid-cost",
            "0.6",
            "--save",
            save_path,
        ]
    )
    assert values(spark.read.parquet(save_path), "cost_bids_less_vouchers") == [
        Decimal("1.20")
    ]

    spark.catalog.dropTempView("user_summary")
    main(["sql", output, "SELECT bidder || ':' || count_bids FROM user_summary"])
    assert "al:2" in capsys.readouterr().out


def test_options_are_typed_and_can_be_read_from_file(tmp_path):
    (tmp_path / "sinks").write_text("--no-csv-active\n--archive-path=elsewhere\n")
    parser = build_parser()
    stream_args = parser.parse_args(
        ["stream_archive", "tables", f"@{tmp_path / 'sinks'}"]
    )
    assert (stream_args.csv_active, stream_args.archive_path) == (False, "elsewhere")
    freshness_args = parser.parse_args(
        ["freshness_check", "tables", "--thresholds", '{"3": 60}']
    )
    assert freshness_args.thresholds == {"3": 60}


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "refresh_analytics" in capsys.readouterr().out
