"""Test reports on a small auction dataset against hand-calculated expected values."""

from datetime import date, datetime
from math import sqrt

import pytest

from bidlens.plans.registry import all_jobs
from tests.rows import at, auction, bid, money
from tests.support import run_concurrently, values, write_tables

SECONDS_PER_WEEK = 7 * 86_400
MONDAY = date(2021, 3, 1)
TWO_WEEKS_ON = date(2021, 3, 15)

AUCTIONS = [
    auction(1, win_price=money(4), actual_price=money(100), bidomatic_on=True),
    auction(2, winner="bo", win_price=money(2), actual_price=money(200)),
    auction(3, winner="cy", win_price=money(9), actual_price=money(100)),
    auction(4, item_id="C8", voucher="5"),
    auction(5, item_id="C8", voucher="10"),
    auction(6, winner="No Winner", actual_price=money(0)),
]
BIDS = [
    *[bid(1, "bo", 0)] * 2,
    bid(1, "impostor", 7, lock_state=True),
    bid(2, "al", 10),
    bid(3, "cy", 20, lock_state=True, seconds_remaining=40),
    bid(4, "al", 30),
    bid(1, "al", 100, auction_id="2"),
    bid(2, "bo", 110, auction_id="2"),
    bid(7, None, 2 * SECONDS_PER_WEEK + 3600, auction_id="3", seconds_remaining=None),
    bid(8, "bo", 2 * SECONDS_PER_WEEK + 3620, auction_id="3"),
]
EMPTY_DURATION_STATS = (0, 0, *[None] * 8)

EXPECTED = {
    "duplicate_bid_audit": [
        ("1", 6, 4, 2, 1, 1, 1, 7),
        ("2", 2, 2, 0, 0, 0, 0, 0),
        ("3", 2, 2, 0, 0, 0, 0, 0),
    ],
    "lock_effect": [("1", money(3), 2, 2, 2, 2, 1, 1)],
    "bid_timing_profile": [
        ("Single Bid", 5, False, 6, 2, 1 / 3),
        ("Single Bid", 11, True, 1, 0, 0.0),
        ("Single Bid", None, False, 1, 0, 0.0),
    ],
    "hour_of_week_prices": [(1, 0, 2, 0.03, 0.025, 2.5), (1, 1, 1, 0.09, 0.09, 1.0)],
    "item_traits": [("C7", 3, False, 0.333, 0.333), ("C8", 2, True, 0.0, 0.0)],
    "duration_stats": [
        ("C7", "blue-ring", None, 3, 1, 10, 30, 20.0, 10.0, 20, 20, 20.0, None),
        ("C8", "blue-ring", "10", *EMPTY_DURATION_STATS),
        ("C8", "blue-ring", "5", *EMPTY_DURATION_STATS),
    ],
    "item_vouchers": [
        ("C7", "blue-ring", 3, "", False),
        ("C8", "blue-ring", 2, "10,5", True),
    ],
    "item_price_quantiles": [
        ("C7", None, 3, money(2), money(4), money(9)),
        ("C8", "10", 1, *[money(10)] * 3),
        ("C8", "5", 1, *[money(10)] * 3),
    ],
    "retail_price_history": [
        ("C7", None, 1, 1, at(30), at(110), False, 1),
        ("C7", None, 2, 2, at(110), at(2 * SECONDS_PER_WEEK + 3620), False, 1),
        ("C7", None, 3, 1, at(2 * SECONDS_PER_WEEK + 3620), None, True, 1),
    ],
    "site_margin_rollup": [
        ("item", "C7", None, 3, 1, money(765), 4, money(365)),
        ("item_week", "C7", MONDAY, 2, 1, money(306), 3, money(6)),
        ("item_week", "C7", TWO_WEEKS_ON, 1, 0, money(459), 1, money(359)),
        ("total", None, None, 3, 1, money(765), 4, money(365)),
    ],
    "bidder_auction_results": [
        ("al", "1", 2, money(2), money(4), 0.5, 1, True, money(-4)),
        ("al", "2", 1, money(1), money(1), 0.5, money(50), False, money(-50)),
        ("bo", "1", 1, money(1), money(1), 0.25, money(50), False, money(-50)),
        ("bo", "2", 1, money(2), money(2), 0.5, money(50), True, money(148)),
        ("bo", "3", 1, money(8), money(8), 0.5, money(50), False, money(-50)),
        ("cy", "1", 1, money(3), money(3), 0.25, money(50), False, money(-50)),
    ],
    "bidder_retention": [
        (MONDAY, 0, 3, 3, 1.0),
        (MONDAY, 1, 3, 0, 0.0),
        (MONDAY, 2, 3, 1, 1 / 3),
    ],
    "bidder_rivals": [
        ("al", 1, "bo", 1, 1, 0.5),
        ("al", 2, "cy", 1, 1, 0.5),
        ("bo", 1, "al", 1, 1, 1.0),
        ("cy", 1, "al", 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), auction=AUCTIONS, bid_history=BIDS
    )
    return run_concurrently(
        lambda name: values(all_jobs()[name](spark, data_dir)), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    actual_rows, expected_rows = (
        sorted(rows, key=repr) for rows in (reports[name].result(), EXPECTED[name])
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for actual, expected in zip(actual_row, expected_row, strict=True):
            assert (
                float(actual) == pytest.approx(expected)
                if type(expected) is float
                else actual == expected
            )


def test_cohort_z_scores_use_all_bidders_as_baseline(spark, tmp_path):
    # With fifteen equal values, one outlier is (16 - 1) / sqrt(16) sample stddevs from the mean.
    outlier_z = 15 / sqrt(16)
    frequent_bidder_bids = [
        bid(1, "al", 300 * (i > 0), auction_id=str(i)) for i in range(20)
    ]
    one_time_bidder_bids = [
        bid(1, f"v{n}", 400, auction_id=f"9{n}", bid_method="BidOMatic")
        for n in range(15)
    ]
    data_dir = write_tables(
        tmp_path, auction=[], bid_history=frequent_bidder_bids + one_time_bidder_bids
    )
    scores_df, wide_df, outliers_df = (
        all_jobs()[name](spark, data_dir)
        for name in ("cohort_z_scores", "cohort_z_scores_wide", "bidder_outliers")
    )
    expected = (
        "al",
        outlier_z,
        -outlier_z,
        None,
        outlier_z,
        None,
        outlier_z,
        None,
        None,
        None,
        None,
    )
    assert values(scores_df) == [pytest.approx(expected)]
    assert values(wide_df) == [pytest.approx((*expected, "al"))]
    assert sorted(values(outliers_df)) == [
        pytest.approx(("al", "bidomatic_ratio", 0, -outlier_z, "low", 4)),
        pytest.approx(("al", "bids_per_active_day", 20, outlier_z, "high", 4)),
        pytest.approx(("al", "count_auctions", 20, outlier_z, "high", 4)),
        pytest.approx(("al", "count_bids", 20, outlier_z, "high", 4)),
    ]


def test_bid_calendar_covers_pre_epoch_and_far_future_dates(spark, tmp_path):
    days = [datetime(1969, 12, 31), datetime(2050, 1, 1)]
    bids = [bid(cents, retrieval_time=day) for cents, day in enumerate(days, 1)]
    calendar_df = all_jobs()["bid_calendar"](
        spark, write_tables(tmp_path, bid_history=bids)
    )
    assert values(calendar_df, "date_dim_id", "count_bids") == [
        (19691231, 1),
        (20500101, 1),
    ]
