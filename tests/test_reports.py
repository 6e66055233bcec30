"""Boundary tests for auction, item and bidder reports, with hand-computed expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidlens.operators import auctions, bidders, cohorts, items
from bidlens.schemas import LONG, TEXT, build_schema
from tests.rows import auction, bid, money
from tests.support import create_input_df, create_df_from_tuples, values

SECONDS_PER_DAY = 86_400


@pytest.fixture
def tables(spark):
    return lambda auction_rows, bids=(): (
        create_input_df(spark, "auction", auction_rows),
        create_input_df(spark, "bid_history", bids),
    )


def test_auction_summary(tables):
    bids = [
        bid(1, seconds=10),
        bid(2, None, seconds=15, bid_method="BidOMatic", lock_state=True),
        bid(3, "Al", seconds=14, bid_method="bidomatic", lock_state=True),
    ]
    summary = auctions.auction_summary(
        *tables([auction(1), auction(2, winner=None)], bids)
    )
    assert values(summary.orderBy("auction_id"), *summary.columns[8:]) == [
        (5, True, 4, money(2), 3, 1, 1, 1),
        (None, False, None, None, 0, 0, 0, 0),
    ]


def test_price_bucket_boundaries(tables):
    expected_buckets = {
        -100: (0, 0),
        0: (1, 0),
        499: (1, 0),
        500: (2, 0),
        9_999: (20, 0),
    }
    expected_buckets |= {10_000: (21, 1), 49_999: (21, 20), 50_000: (21, 21)}
    auctions_df, _ = tables(
        [auction(cents, actual_price=money(cents)) for cents in expected_buckets]
    )
    bucketed_df = auctions.with_price_bands(auctions_df).orderBy("actual_price")
    assert values(bucketed_df, "small_bucket", "large_bucket") == list(
        expected_buckets.values()
    )
    histogram = values(
        auctions.price_histogram(auctions_df), "small_bucket", "count_auctions"
    )
    assert histogram == [(0, 1), (1, 2), (2, 1), (20, 1), (21, 3)]


def test_item_summary_keeps_won_auctions_and_sorts_null_vouchers_first(tables):
    auction_rows = [
        auction(n, voucher=voucher) for n, voucher in enumerate(["15", None, "5", "5"])
    ]
    auction_rows += [
        auction(7, voucher="5", actual_price=money(2501)),
        auction(8, item_id="A1"),
    ]
    auction_rows += [auction(20, winner="No Winner"), auction(21, winner=None)]
    report = items.item_summary(auctions.auction_summary(*tables(auction_rows)))
    columns = [
        "item_id",
        "voucher",
        "count_auctions",
        "stddev_win_price",
        "is_actual_price_stable",
    ]
    assert values(report, *columns) == [
        ("A1", None, 1, None, True),
        ("C7", None, 1, None, True),
        ("C7", "5", 3, 0.0, False),
        ("C7", "15", 1, None, True),
    ]


def test_recent_bids_returns_last_ten_in_ascending_order(tables, either_path):
    recent = auctions.recent_bids(
        *tables([auction(2), auction(1)], map(bid, range(12, 0, -1)))
    )
    expected = [("1", bid_number) for bid_number in range(2, 12)] + [("2", None)]
    assert values(recent, "auction_id", "bid_number") == expected


def test_price_trend_lookback_is_exactly_one_week(tables):
    close_times = {1: 0, 2: 0, 4: 7 * SECONDS_PER_DAY, 8: 7 * SECONDS_PER_DAY + 1}
    auction_rows = [auction(cents, win_price=money(cents)) for cents in close_times]
    bids = [
        bid(1, seconds=seconds, auction_id=str(auction_id))
        for auction_id, seconds in close_times.items()
    ]
    trend = items.item_price_trend(auctions.sales(*tables(auction_rows, bids))).orderBy(
        "auction_id"
    )
    assert values(trend, "prior_auctions", "prior_min_price", "prior_max_price") == [
        (0, None, None),
        (0, None, None),
        (2, money(1), money(2)),
        (1, money(4), money(4)),
    ]


def test_survival_curve_accounts_for_censored_auctions(tables):
    auction_rows = [auction(cents, win_price=money(cents)) for cents in (1, 5, 90_000)]
    curve = auctions.auction_survival(
        *tables(auction_rows, [bid(5, auction_id="open")])
    ).orderBy("price")
    assert values(curve, "at_risk") == [4, 3, 1]
    assert values(curve, "survival") == [
        pytest.approx(3 / 4),
        pytest.approx(1 / 2),
        0.0,
    ]


def test_user_summary(tables, either_path):
    bid_events = [("al", 0), ("bo", 4), ("al", 3), (None, 10), ("al", 15)]
    bids = [bid(cents, *event) for cents, event in enumerate(bid_events, start=2)]
    bids.append(
        bid(1, "al", 3 * SECONDS_PER_DAY, auction_id="2", bid_method="BidOMatic")
    )
    auctions_df, bids = tables([auction(1), auction(2, voucher="5"), auction(3)], bids)
    users = bidders.user_summary(
        bidders.bid_activity(bids), auctions_df, bid_cost=Decimal("0.60")
    )
    assert users.where(F.col("bidder") == "al").first().asDict() == {
        "bidder": "al",
        "count_bids": 4,
        "bidomatic_ratio": 0.25,
        "voucher_bid_ratio": 0.25,
        "count_auctions": 2,
        "active_days_ratio": 0.5,
        "bids_per_active_day": 2.0,
        "avg_bid_response_time_seconds": 2.0,
        "max_bid_response_time_seconds": 5,
        "bid_back_ratio": 0.25,
        "max_bid_ratio": 1.0,
        "sum_value_won_less_vouchers": 50,
        "sum_value_won_less_vouchers_per_auction": 25.0,
        "cost_bids_less_vouchers": money(180),
        "duration_active": 3 * SECONDS_PER_DAY,
    }


def test_z_scores_skip_nulls_and_are_null_for_constant_features(spark):
    users = create_df_from_tuples(
        spark, zip("abcd", [1, 2, 3, None]), build_schema(bidder=TEXT, count_bids=LONG)
    )
    features_df = users.withColumns(
        {name: F.lit(0.1) for name in cohorts.FEATURE_COLUMNS[1:]}
    )
    scores = cohorts.user_z_scores(features_df).orderBy("bidder")
    assert values(scores, *cohorts.Z_SCORE_COLUMNS[:2]) == [
        (-1, None),
        (0, None),
        (1, None),
        (None, None),
    ]


def test_cohort_thresholds_are_inclusive(spark, tables):
    users = create_df_from_tuples(
        spark,
        [("kept", 300, 20), ("brief", 299, 20), ("rare", 300, 19)],
        build_schema(bidder=TEXT, duration_active=LONG, count_auctions=LONG),
    )
    _, bids = tables([], [bid(1, None, seconds=0), bid(1, seconds=400)])
    assert values(cohorts.cohort_features(users, bids), "bidder") == ["kept"]
    assert (
        cohorts.cohort_features(users, bids, span_share=0.7, min_auctions=19).count()
        == 3
    )


def test_gap_of_exactly_30_minutes_continues_session(tables):
    times = [1799, 3599, 3599, 5400, 5401]
    _, bids = tables(
        [], [bid(n, seconds=t, auction_id=str(n % 2)) for n, t in enumerate(times)]
    )
    sessions = bidders.bidder_sessions(bids).orderBy("session_no")
    assert values(
        sessions, "session_no", "duration_seconds", "count_bids", "count_auctions"
    ) == [
        (1, 1800, 3, 2),
        (2, 1, 2, 2),
    ]
