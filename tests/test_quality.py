"""Tests for deduplication and data quality audits, with hand-computed expected values."""

from unittest.mock import patch

import pytest

from bidlens.operators import audits, cleaning
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import read_table
from tests.rows import auction, bid, money
from tests.support import assert_same_rows, create_input_df, values


def test_bid_deduplication_keeps_preferred_row_intact(spark, either_path):
    duplicate_pairs = [
        (bid(2, None, seconds=9), bid(2, seconds=1, seconds_remaining=None)),
        (bid(3, "zed", seconds=1), bid(3, seconds=2)),
        (bid(9, "zed"), bid(9, None)),
        (bid(10, "￮"), bid(10, "😀")),
        (bid(70), bid(70, lock_state=True)),
    ]
    raw_df = create_input_df(
        spark, "bid_history", [row for pair in duplicate_pairs for row in pair[::-1]]
    )
    assert cleaning.clean_bids(raw_df).orderBy("price").toArrow().to_pylist() == [
        {**preferred, "bid_number": i}
        for i, (preferred, _) in enumerate(duplicate_pairs)
    ]


def test_auction_deduplication_keeps_most_complete_row_intact(spark):
    duplicate_pairs = [
        (auction(1, voucher="5"), auction(1, win_price=money(99))),
        (auction(2, win_price=money(99), winner="zed"), auction(2)),
        (auction(3, winner=None, voucher="5"), auction(3, item_name=None, voucher="5")),
    ]
    raw_df = create_input_df(
        spark, "auction", [row for pair in duplicate_pairs for row in pair[::-1]]
    )
    cleaned_df = cleaning.clean_auctions(raw_df).orderBy("auction_id")
    assert cleaned_df.toArrow().to_pylist() == [
        preferred for preferred, _ in duplicate_pairs
    ]


@pytest.mark.parametrize(
    "table, clean",
    [("bid_history", cleaning.clean_bids), ("auction", cleaning.clean_auctions)],
)
def test_cleaning_is_idempotent(spark, awkward_dir, table, clean):
    cleaned_df = materialize(clean(read_table(spark, awkward_dir, table)))
    assert_same_rows(clean(cleaned_df.repartition(5)).toArrow(), cleaned_df.toArrow())


def test_reports_missing_bid_counts_and_ranges(spark, either_path):
    prices_by_auction = {"1": [0, 3, 3, 4, 8, 11, 15], "3": [1, 2], "9": [5]}
    bids = [
        bid(cents, auction_id=auction_id)
        for auction_id, prices in prices_by_auction.items()
        for cents in prices
    ]
    bids = create_input_df(spark, "bid_history", bids)
    auctions = create_input_df(
        spark, "auction", [auction(1), auction(2), auction(3, win_price=money(0))]
    )

    missing = audits.audit_missing_bids(auctions, bids)
    assert dict(values(missing, "auction_id", "missing_bids")) == {
        "1": 4,
        "2": 10,
        "3": -2,
    }
    assert sorted(values(audits.missing_bid_ranges(auctions, bids))) == [
        ("1", money(1), money(2), 2, "start"),
        ("1", money(5), money(7), 3, "middle"),
        ("1", money(9), money(10), 2, "end"),
        ("2", money(1), money(10), 10, "whole"),
    ]


def test_detects_gaps_without_sorting_every_price(spark, either_path):
    gaps = [(63, 64), (127, 127), (192, 192), (300, 520), (639, 639)]
    missing_prices = {cents for first, last in gaps for cents in range(first, last + 1)}
    bids = create_input_df(
        spark,
        "bid_history",
        [bid(cents) for cents in set(range(700)) - missing_prices] * 2,
    )
    auctions = create_input_df(spark, "auction", [auction(win_price=money(639))])
    with patch.object(audits, "in_order", wraps=audits.in_order) as in_order_spy:
        ranges = audits.missing_bid_ranges(auctions, bids).orderBy("first_price")
    assert values(ranges, "first_price", "last_price") == [
        tuple(map(money, gap)) for gap in gaps
    ]
    assert values(ranges, "gap_place") == ["middle"] * 4 + ["end"]
    assert in_order_spy.call_args.args[0].count() < 20


def test_key_audit_uses_given_key_and_required_columns(spark):
    bids = create_input_df(
        spark, "bid_history", [bid(1, None), bid(1, None), bid(2, ""), bid(3, None)]
    )
    report = audits.key_audit(bids, "bids", key=["bidder"], required=["bidder"])
    assert dict(values(report, "rule_name", "violations")) == {
        "repeated_keys": 1,
        "surplus_rows": 2,
        "identical_rows": 1,
        "null_required": 3,
    }


def test_duplicate_key_error_includes_key_value(spark):
    with pytest.raises(audits.DuplicateKeyError, match="'auction_id': '2'"):
        auctions = create_input_df(
            spark, "auction", [auction(1), auction(2), auction(2)]
        )
        audits.require_unique(auctions, ["auction_id"])
