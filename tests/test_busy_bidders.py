"""Tests that skew handling for high-volume bidders does not change results."""

from unittest.mock import patch

from bidlens.operators import bidders, company
from tests.rows import bid
from tests.support import create_input_df, values


def test_co_bidding_counts_sum_correctly_across_tasks(spark):
    auctions_by_bidder = {
        "a": range(12),
        "b": range(3, 12),
        "c": range(5),
        "d": range(8, 20),
    }
    bids = [
        bid(1, name, auction_id=str(auction_id))
        for name, ids in auctions_by_bidder.items()
        for auction_id in ids
    ]
    with patch.object(company, "MEETINGS_PER_TASK", 2 * company.TILE_SIZE):
        pairs_df = company.co_bidding_pairs(create_input_df(spark, "bid_history", bids))
    assert sorted(values(pairs_df.drop("jaccard"))) == [
        ("a", "b", 9, 12, 9),
        ("a", "c", 5, 12, 5),
    ]


def test_session_gap_is_measured_from_latest_bid_in_any_auction(spark, either_path):
    bid_times = {"1": [0, 1_700], "2": [10, 20], "3": [3_500, 5_301]}
    bids = [
        bid(time, auction_id=auction_id)
        for auction_id, times in bid_times.items()
        for time in times
    ]
    sessions_df = bidders.bidder_sessions(create_input_df(spark, "bid_history", bids))
    actual = values(
        sessions_df, "session_no", "duration_seconds", "count_bids", "count_auctions"
    )
    assert sorted(actual) == [(1, 3_500, 5, 3), (2, 0, 1, 1)]
