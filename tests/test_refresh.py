"""Tests for publishing analytics tables, failure recovery and incremental user summary updates."""

from pathlib import Path

import pytest

from bidlens.plans import sql
from bidlens.plans.outputs import find_stored_tables
from bidlens.plans.refresh import RELATION_KEYS, refresh_analytics, refresh_user_summary
from bidlens.sources.tables import SchemaMismatch
from tests.rows import auction, bid, money, make_stored_object
from tests.support import (
    assert_matches_sql,
    create_input_df,
    stopped_before_commit,
    values,
    write_tables,
)


def test_refresh_resumes_after_interruption_and_republishes_on_new_input(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, auction=[auction()], bid_history=[bid(1), bid(2, "bo")]
    )
    output = tmp_path / "out"
    with stopped_before_commit("user_summary"):
        refresh_analytics(spark, data_dir, str(output))
    published = find_stored_tables(spark, str(output))
    assert "clean_bids" in published and "user_summary" not in published

    report = refresh_analytics(spark, data_dir, str(output), database="reports")
    assert_matches_sql(report, "refresh_analytics", data_dir)
    assert len(list(output.glob("clean_bids/version-*"))) == 1
    for name in set(RELATION_KEYS) - {"date_dimension"}:
        assert_matches_sql(spark.table(name), name, data_dir)

    write_tables(tmp_path, bid_history=[bid(3, "cy")])
    refresh_analytics(spark, data_dir, str(output), database="reports")
    assert spark.newSession().sql("SELECT * FROM reports.user_summary").count() == 3


def test_schema_mismatch_fails_refresh_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path, auction=[auction()])
    bids = create_input_df(spark, "bid_history", [bid(1)])
    bids.drop("bidder").write.parquet(f"{data_dir}/bid_history.parquet")
    with pytest.raises(SchemaMismatch, match="bidder should be string but is missing"):
        refresh_analytics(spark, data_dir, f"{data_dir}/out")
    assert not Path(data_dir, "out").exists()


def test_bidders_are_upserted_and_deleted_after_interrupted_refresh(spark, tmp_path):
    bids = [
        bid(1, "replaced", 5),
        bid(2, "neighbour", 9),
        bid(1, "winner", auction_id="2"),
    ]
    auctions = [auction(1, winner=None), auction(2, winner="winner")]
    data_dir = write_tables(
        tmp_path, auction=auctions, bid_history=bids, archive_objects=[]
    )
    output = str(tmp_path / "out")
    refresh_user_summary(spark, data_dir, output)

    earlier_duplicate = "1,0,newcomer,0.01,Single Bid,5,2021-03-01 00:00:02,False"
    objects = {
        "bid_history/1.csv": earlier_duplicate,
        "auctions/2.csv": "2,C7,x,link,winner,0.1,40",
    }
    write_tables(
        tmp_path,
        archive_objects=[make_stored_object(*entry) for entry in objects.items()],
    )
    with stopped_before_commit("summarised_auctions"):
        refresh_user_summary(spark, data_dir, output)
    users = refresh_user_summary(spark, data_dir, output).orderBy("bidder")

    columns = [
        "bidder",
        "max_bid_response_time_seconds",
        "sum_value_won_less_vouchers",
        "is_new",
    ]
    assert values(users, *columns) == [
        ("neighbour", 7, 0, False),
        ("newcomer", None, 0, True),
        ("winner", None, 40, False),
    ]


def test_adding_or_removing_voucher_also_updates_losing_bidders(spark, tmp_path):
    input_tables = {
        "auction": [auction()],
        "bid_history": [bid(1, "bo"), bid(2)],
        "archive_objects": [],
    }
    data_dir = write_tables(tmp_path, **input_tables)
    output = str(tmp_path / "out")

    def refresh_and_get_costs():
        users = refresh_user_summary(spark, data_dir, output)
        return sorted(
            values(users, "bidder", "voucher_bid_ratio", "cost_bids_less_vouchers")
        )

    def archive_voucher(voucher, version):
        archive_object = make_stored_object(
            f"auctions/{version}", f"1,C7,x,link,al,0.1,25,{voucher},", version
        )
        write_tables(tmp_path, archive_objects=[archive_object])

    archive_voucher("15", version=1)
    assert refresh_and_get_costs() == [("al", 1.0, 0), ("bo", 1.0, 0)]
    archive_voucher("", version=2)
    with stopped_before_commit("merged_user_summary"):
        refresh_and_get_costs()
    assert refresh_and_get_costs() == [("al", 0.0, money(50)), ("bo", 0.0, money(50))]
