"""Tests for link discovery from listing pages to the work queue, with hand-computed expected values."""

from bidlens.operators import coverage, discovery, link_queue, pages
from bidlens.plans.discovery import queue_new_links
from tests.rows import (
    at,
    auction,
    bid,
    card_html,
    make_event,
    href,
    auction_url,
    make_listing_page,
    money,
)
from tests.support import create_input_df, values, write_tables


def parse_listing_cards(spark, *listings):
    return pages.listing_cards(create_input_df(spark, "listing_pages", listings))


def test_capture_candidate_price_and_timer_boundaries(spark):
    accepted = [("$0.01", 5), ("$0.04", 601), ("$0.00", 20), ("$9.00", 600)]
    rejected = [
        ("$0.00", 19),
        ("$0.05", 19),
        ("$0.05", 601),
        ("$0.03", "Ended"),
        ("free", 30),
    ]
    cards = [
        card_html(href(1), price, timer) for price, timer in accepted + rejected
    ] + [card_html(None)]
    candidates_df = discovery.filter_capture_candidates(
        parse_listing_cards(
            spark, make_listing_page(0, cards), make_listing_page(1, None)
        )
    )
    assert sorted(values(candidates_df, "card_pos", "auction_link")) == [
        (n, auction_url(1)) for n in range(4)
    ]


def test_queue_excludes_only_links_in_flight_on_same_collector(spark, tmp_path):
    ids_by_cycle = [[4, 1, 2], [3, 4, "1US-C7-x?ref="]]
    data_dir = write_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(
                cycle, [card_html(href(auction_id)) for auction_id in ids]
            )
            for cycle, ids in enumerate(ids_by_cycle)
        ],
        link_events=[
            make_event(0, "seen", 1),
            make_event(1, "seen", 2),
            make_event(2, "completed", 2),
            make_event(3, "seen", 3, collector_id=9),
        ],
    )
    for _ in range(2):
        queue_df = queue_new_links(spark, data_dir, str(tmp_path / "out"))
    assert sorted(values(queue_df, "queue_position", "cycle_no", "auction_link")) == [
        (1, 0, auction_url(4)),
        (2, 0, auction_url(2)),
        (3, 1, auction_url(3)),
        (4, 1, auction_url("1US-C7-x?ref=")),
    ]


def test_link_is_readmitted_after_completion(spark, either_path):
    event_types = [
        "completed",
        "started",
        "seen",
        "seen",
        "started",
        "completed",
        "seen",
        "seen",
    ]
    events = [
        make_event(seq, event_type, cycle_no=seq // 3)
        for seq, event_type in enumerate(event_types)
    ]
    events_df = create_input_df(spark, "link_events", events * 2)

    assert sorted(
        values(link_queue.admissions(events_df), "event_seq", "admission_no")
    ) == [
        (2, 1),
        (6, 2),
    ]
    in_flight_df = link_queue.in_flight_links(events_df)
    assert values(in_flight_df, "admitted_seq", "admitted_at", "times_seen") == [
        (6, at(6), 2)
    ]
    lifecycle_df = link_queue.link_lifecycle(events_df).orderBy("admitted_seq")
    assert values(lifecycle_df, "wait_seconds", "watch_seconds", "status") == [
        (2, 1, "completed"),
        (None, None, "waiting"),
    ]
    backlog_df = link_queue.capture_backlog(events_df).orderBy("cycle_no")
    assert values(backlog_df, "admitted", "started", "waiting") == [
        (1, 1, 0),
        (0, 1, -1),
        (1, 0, 0),
    ]


def test_price_lag_counts_bids_at_or_before_listing_timestamp(spark):
    cards = [card_html(href(1), "$0.03"), card_html(href(2))]
    cards_df = parse_listing_cards(
        spark, *[make_listing_page(cycle, cards) for cycle in range(3)]
    )
    ignored_duplicate = bid(5, seconds=0, seconds_remaining=None)
    bids_df = create_input_df(
        spark,
        "bid_history",
        [bid(2, seconds=60), bid(5, seconds=61), ignored_duplicate],
    )
    lag_df = discovery.listing_price_lag(cards_df, bids_df).orderBy("cycle_no")
    assert values(lag_df, "captured_price", "bids_behind") == [
        (0, 3),
        (money(2), 1),
        (money(5), -2),
    ]


def test_funnel_deduplicates_auctions_across_links_and_collectors(spark):
    event_types = {
        1: ["seen"],
        2: ["seen", "started"],
        3: ["started", "completed"],
        4: ["completed"],
    }
    events = [
        make_event(0, event_type, auction_id)
        for auction_id, types in event_types.items()
        for event_type in types
    ]
    events += [
        make_event(9, "seen", collector_id=2, auction_link=auction_url(3) + "?x"),
        make_event(9, "seen", "x"),
    ]
    auctions_df = create_input_df(
        spark, "auction", [auction(3), auction(3), auction(9)]
    )
    funnel_df = coverage.discovery_funnel(
        create_input_df(spark, "link_events", events), auctions_df
    )
    assert values(funnel_df) == [(at().date(), 4, 2, 2, 1, 1, 0.25)]
