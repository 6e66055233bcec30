"""Tests for extracting bids and outcomes from page snapshots, with hand-computed expected values."""

import pytest

from bidlens.operators import captures, coverage, pages, polling
from bidlens.schemas import PAGE_KEY
from bidlens.sources.scratch import materialize
from tests.rows import (
    BASE_URL,
    PENDING_HTML,
    at,
    bid_row_html,
    ended_html,
    live_html,
    money,
    make_auction_page,
)
from tests.support import create_input_df, values


@pytest.fixture
def facts(spark):
    return lambda rows: materialize(
        pages.parse_auction_pages(create_input_df(spark, "auction_pages", rows))
    )


def test_parser_is_reused_across_batches_in_a_task(spark):
    rows_per_task = 25_000
    num_tasks = spark.sparkContext.defaultParallelism
    pages_df = spark.range(0, rows_per_task * num_tasks, 1, num_tasks).selectExpr(
        "id", "string(id) AS html"
    )

    def parse_pages(htmls):
        return ([index, int(html)] for index, html in enumerate(htmls))

    parsed_df = pages._extract_html_fields(pages_df, ["id"], parse_pages, "array<long>")
    assert (
        parsed_df.where(f"found = array(id % {rows_per_task}, id)").count()
        == rows_per_task * num_tasks
    )


def test_extracts_bids_from_first_snapshot_to_auction_end(facts, either_path):
    htmls = [
        live_html(9, [2, 1]),
        live_html(8, [bid_row_html(2, "someone else"), 1]),
        live_html(10, [4, 3, 2, 1]),
        PENDING_HTML + live_html(1, [5, 4]),
        live_html("Going", [5, 4, 3], locked=True),
        live_html(7, range(15, 5, -1), locked=True),
        ended_html() + live_html(0, [16, 15]),
        live_html(3, [17, 16]),
    ]
    # Timestamps decrease, so only the sequence numbers give the correct order.
    snapshots = [
        make_auction_page(seq * 3, html, seconds=-seq) for seq, html in enumerate(htmls)
    ]
    bids_df = captures.extract_capture_bids(facts(snapshots + snapshots[:3])).orderBy(
        "bid_number"
    )

    expected = [
        (1, None, False),
        (2, None, False),
        (3, 8, False),
        (4, 8, False),
        (5, 10, True),
    ]
    expected += [(cents, None, True) for cents in range(8, 16)]
    assert values(
        bids_df, "bid_number", "bidder", "price", "seconds_remaining", "lock_state"
    ) == [
        (number, "al", money(cents), *rest)
        for number, (cents, *rest) in enumerate(expected)
    ]


def test_unparseable_rows_count_toward_eight_row_limit(facts):
    blank_row = "<tr><td><td><td>&nbsp;<td></tr>"
    short_row = "<tr><td><td>al<td>$0.99</tr>"
    bids_df = pages.visible_bids(
        facts(
            [
                make_auction_page(
                    0, live_html(9, [blank_row, short_row, *range(9, 0, -1)])
                )
            ]
        )
    )
    assert values(bids_df, "row_pos", "price") == [
        (row, money(11 - row)) for row in range(2, 8)
    ]


def test_classifies_snapshot_phases(facts):
    htmls = [live_html(9), live_html("", locked=True), PENDING_HTML, ended_html(), None]
    htmls += [
        '<p class="time large-timer">00:00:09</p>',
        '<table id="bid-history"></table>',
    ]
    states_df = pages.snapshot_states(
        facts([make_auction_page(*entry) for entry in enumerate(htmls)])
    )
    assert values(
        states_df.orderBy("snapshot_seq"), "phase", "timer", "lock_state"
    ) == [
        ("live", 9, False),
        ("live", None, True),
        ("pending", None, None),
        ("ended", None, None),
        *[("unreadable", None, None)] * 3,
    ]


def test_outcomes_use_only_first_ended_page(spark):
    ended_htmls = [
        ended_html(" b&o ", " $1.20\n", "$1,299.00", voucher="15", automatic=True),
        ended_html("No Winner", "$0.00", retail=None, voucher=""),
        ended_html("").replace("won_", "&#119;on_"),
        ended_html(winner=None),
        ended_html(retail="n/a"),
    ]
    snapshots = [
        make_auction_page(0, html, capture_id)
        for capture_id, html in enumerate(ended_htmls)
    ]
    snapshots += [
        make_auction_page(1, ended_html("too late"), capture_id)
        for capture_id in range(5)
    ]
    candidates_df = pages.filter_possibly_ended_pages(
        create_input_df(spark, "auction_pages", snapshots)
    )
    outcomes_df = captures.auction_outcomes(
        pages.parse_auction_pages(candidates_df)
    ).orderBy("capture_id")
    assert values(
        outcomes_df, "winner", "win_price", "actual_price", "voucher", "bidomatic_on"
    ) == [
        (" b&o ", money(120), 1299, "15", True),
        ("No Winner", 0, 0, None, None),
        (None, money(16), 25, None, None),
    ]


def test_rejected_pages_get_first_matching_reason(spark, either_path):
    htmls = [
        None,
        live_html("Going"),
        ended_html(retail=None),
        None,
        ended_html(retail=None),
    ]
    snapshots = [make_auction_page(seq, html) for seq, html in enumerate(htmls)]
    snapshots += [
        make_auction_page(seq, html, 2, auction_link=BASE_URL)
        for seq, html in enumerate(htmls)
    ]
    parsed_df = pages.parse_auction_pages(
        create_input_df(spark, "auction_pages", snapshots * 2), keep_html=True
    )
    rejected_df = captures.get_rejected_pages(
        materialize(captures.with_rejection_reason(parsed_df))
    )
    assert values(rejected_df.orderBy(PAGE_KEY), "snapshot_seq", "html", "reason") == [
        (0, None, "unreadable"),
        (2, htmls[2], "bad_outcome"),
        *[(seq, html, "bad_link") for seq, html in enumerate(htmls)],
    ]


def test_missed_bids_are_counted_by_cause(facts):
    prices_by_seq = {0: [3], 1: [7, 6], 3: [12, 11]}
    snapshots = [
        make_auction_page(seq, live_html(9, prices))
        for seq, prices in prices_by_seq.items()
    ]
    snapshots += [
        make_auction_page(2, None),
        make_auction_page(4, ended_html(price="$0.16")),
        make_auction_page(0, live_html(9, [1]), 2),
    ]
    causes_df = coverage.missed_bid_causes(facts(snapshots)).drop("auction_link")
    assert sorted(values(causes_df)) == [(1, 5, 2, 2, 3, 4), (2, 1, 0, 0, 0, None)]


def test_capture_health(spark, either_path):
    polls = [(1, 0), (2, 1), (2, 1), (9, 6)]
    snapshots = [
        make_auction_page(seq, None, seconds=seconds) for seq, seconds in polls
    ] + [make_auction_page(0, None, 2)]
    health_df = polling.capture_health(
        create_input_df(spark, "auction_pages", snapshots)
    ).drop("auction_link")
    assert sorted(values(health_df)) == [
        (1, 3, 1, 7, 3.0, 5, 1),
        (2, 1, 0, 0, None, None, 0),
    ]


def test_capture_overlap_bounds_are_inclusive(spark, either_path):
    spans = {4: (0, 100), 2: (100, 200), 3: (10, 20), 1: (201, 300)}
    snapshots = [
        make_auction_page(seq, None, capture_id, seconds=seconds)
        for capture_id, span in spans.items()
        for seq, seconds in enumerate(span)
    ]
    snapshots.append(make_auction_page(0, None, 5, auction_id="2", seconds=15))
    overlaps_df = polling.capture_overlaps(
        create_input_df(spark, "auction_pages", snapshots)
    )
    actual = values(
        overlaps_df, "capture_id_a", "capture_id_b", "overlap_start", "overlap_seconds"
    )
    assert sorted(actual) == [(2, 4, at(100), 0), (3, 4, at(10), 10)]
