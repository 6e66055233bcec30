"""Small edge-case input tables with duplicates, gaps, ties, nulls and malformed text.

All data is synthetic. It is skewed towards auction 1, its first capture, its link and the bidder
``al``, and spans five weeks that include a daylight saving time (DST) transition.
"""

import csv
import io
import random

from tests import rows
from tests.rows import at, money

BIDDER_NAMES = ["al"] * 5 + [
    "Al",
    " al",
    "bo",
    'c,"d"',
    "e\\f",
    "g\nh",
    "NULL",
    "žofia",
    "😀",
    "￮",
    None,
]
AUCTION_IDS = [str(number) for number in range(1, 41)] + ["1200", "012"]
# Spacing of auction start times. Auction 1 spans New York's spring-forward DST gap.
AUCTION_SPACING_SECONDS = 72_000
DST_GAP_START = 13 * 86_400 + 2 * 3_600


def _auction_start_seconds(auction_id):
    return (
        DST_GAP_START - 900
        if auction_id == "1"
        else int(auction_id) % 41 // 2 * 2 * AUCTION_SPACING_SECONDS
    )


def _generate_bids(rng, auction_id, num_bids):
    seconds = _auction_start_seconds(auction_id)
    bidders = ["al", "bo"]
    locked_from = rng.randint(3, 2 * num_bids)
    for cents in range(1, num_bids + 1):
        seconds += rng.choice(
            [0, 0, 1, 9, 40, 1800, 1801] if num_bids < 99 else [0, 7, 50]
        )
        if rng.random() < 0.2:
            bidders[cents % 2] = rng.choice(BIDDER_NAMES)
        bid = rows.bid(
            cents,
            bidders[cents % 2],
            seconds,
            auction_id=auction_id,
            bid_number=cents - 1,
            bid_method=rng.choice(
                ["Single Bid", "BidOMatic", "BidOMatic", "bidomatic ", None]
            ),
            seconds_remaining=rng.choice([None, 0, 1, 10, 11, 600]),
            lock_state=cents >= locked_from and rng.random() < 0.9,
        )
        if rng.random() < 0.92:
            yield from [bid] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.2:
            yield {**bid, "retrieval_time": at(seconds + rng.choice([-3, 2]))}
        if rng.random() < 0.05:
            yield {**bid, "bidder": rng.choice(BIDDER_NAMES), "lock_state": True}


def _generate_auction(rng, auction_id):
    return rows.auction(
        auction_id,
        item_id=rng.choice(["C7", "C7", "C7", "C8", "c8"]),
        item_name=rng.choice(["blue-ring"] * 4 + ['a "b", c', None]),
        winner=rng.choice([*BIDDER_NAMES, "No Winner", "no winner"]),
        win_price=money(rng.choice([0, 1, 8, 12, 12, 20, 25])),
        actual_price=money(rng.choice([0, 499, 500, 2500, 2500, 2500, 10_000, 50_000])),
        voucher=rng.choice([None] * 5 + ["5", "10", " 5"]),
        bidomatic_on=rng.choice([True, None]),
    )


def _generate_capture(rng, capture_id, auction_id, num_pages):
    cents, seconds = rng.randint(0, 9), _auction_start_seconds(
        auction_id
    ) + rng.randint(0, 9)
    for seq in range(num_pages):
        cents += rng.choice([0, 0, 1, 1, 2, 11])
        seconds += rng.choice([0, 1, 1, 4])
        bid_rows = [
            rows.bid_row_html(price, rng.choice(BIDDER_NAMES))
            for price in range(cents, 0, -1)[:10]
        ]
        if rng.random() < 0.1:
            bid_rows.insert(0, "<tr><td><td><td>&nbsp;<td></tr>")
        live_html = rows.live_html(
            rng.choice([1, 9, 75, "Going"]), bid_rows, locked=cents > 30
        )
        html = rng.choice([live_html] * 12 + [None, "<h1>502</h1>", rows.PENDING_HTML])
        if seq > num_pages - 5 and rng.random() < 0.45:
            html = rows.ended_html(
                rng.choice([*BIDDER_NAMES, "No Winner"]),
                f"${money(cents)}",
                rng.choice(["$25.00"] * 4 + ["$1,299.00", "n/a", None]),
                rng.choice([None, "15"]),
                automatic=rng.random() < 0.5,
            )
        page = rows.make_auction_page(seq, html, capture_id, auction_id, seconds)
        yield from [page] * rng.choice([0] + [1] * 12 + [2])


def _generate_pages(rng):
    captures = [(1, "1", 120)] + [(i % 4 + 2, str(i % 9 + 1), 9) for i in range(22)]
    pages = [page for capture in captures for page in _generate_capture(rng, *capture)]
    malformed = {"auction_link": rows.BASE_URL + "help"}
    return pages + [page | malformed for page in _generate_capture(rng, 1, "2", 8)]


def _generate_listings(rng):
    for cycle_no in range(24):
        cards = [
            rows.card_html(
                rng.choice(
                    [None, "help", *map(rows.href, ["1"] * 20 + AUCTION_IDS + ["99"])]
                ),
                rng.choice(["$0.00", "$0.01", "$0.04", "$0.05", "$3.10", "free"]),
                rng.choice([19, 20, 600, 601, "Ended"]),
            )
            for _ in range(12)
        ]
        listing = rows.make_listing_page(
            cycle_no * 100, cards if cycle_no != 5 else None, cycle_no // 20
        )
        listing["retrieval_time"] = at(DST_GAP_START + (cycle_no // 2 - 4) * 500)
        yield from [listing] * rng.choice([1, 1, 2])


def _generate_events(rng):
    for seq in range(240):
        event = rows.make_event(
            seq,
            rng.choice(
                ["seen"] * 4 + ["started", "started", "completed", "completed", "Seen"]
            ),
            rng.choice(["1"] * 5 + ["2", "3", "4", "x"]),
            collector_id=rng.choice([0, 0, 0, 1, 2]),
            cycle_no=seq // 6,
            ts=at(
                DST_GAP_START - 3_000,
                milliseconds=seq * 45_300 + rng.randint(-70_000, 0),
            ),
        )
        yield from [event] * rng.choice([0, 1, 1, 1, 2])


def _to_csv(records, num_columns=None):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        list(record.values())[:num_columns] for record in records
    )
    return buffer.getvalue()


def _generate_objects(rng):
    malformed_lines = [
        "",
        "",
        "\r\n",
        "auction_id,bid_number\r\n",
        "7,0,al,0.105,x,,soon,True\n",
        "7,1",
    ]
    for auction_id in [*AUCTION_IDS[:12], "77", "78"]:
        written_at = _auction_start_seconds(auction_id) + 4_000
        bids_csv = _to_csv(
            _generate_bids(rng, auction_id, 60 if auction_id == "1" else 8)
        )
        bids_csv += rng.choice(malformed_lines)
        yield rows.make_stored_object(
            f"bid_history/{auction_id}.csv", bids_csv, written_at
        )
        for suffix in rng.choice([[], [""], [""], ["", " (1)"]]):
            versions = [
                _generate_auction(rng, auction_id) for _ in range(rng.choice([1, 2]))
            ]
            auction_csv = _to_csv(versions, rng.choice([7, 8, 9, 9, 9])) + rng.choice(
                malformed_lines
            )
            yield rows.make_stored_object(
                f"auctions/{auction_id}{suffix}.csv", auction_csv, written_at
            )
    yield rows.make_stored_object(
        "bid_history/1 (1).csv", _to_csv(_generate_bids(rng, "1", 20)), 7
    )
    yield rows.make_stored_object("bid_history/empty.csv", "", 32 * 86_400)
    yield rows.make_stored_object("notes", "ż", 99 * 86_400)


def tables():
    """Return deterministic, shuffled rows for all seven input tables."""
    rng = random.Random(7)
    bid_counts = {
        auction_id: 300 if auction_id == "1" else rng.randint(2, 25)
        for auction_id in AUCTION_IDS[:-3]
    }
    listed_ids = [
        auction_id for auction_id in AUCTION_IDS if auction_id not in ("5", "6")
    ]
    rows_by_table = {
        "bid_history": [
            bid for entry in bid_counts.items() for bid in _generate_bids(rng, *entry)
        ],
        "auction": [
            _generate_auction(rng, auction_id)
            for auction_id in listed_ids + listed_ids[::3]
        ],
        "auction_pages": _generate_pages(rng),
        "listing_pages": list(_generate_listings(rng)),
        "link_events": list(_generate_events(rng)),
        "archive_objects": list(_generate_objects(rng)),
        "monitor_checks": [
            rows.make_health_check(i * 2_400.25 - 5_000, i % 6) for i in range(1_200)
        ],
    }
    rows_by_table["auction"] += rows_by_table["auction"][:3]
    return {
        name: rng.sample(records, len(records))
        for name, records in rows_by_table.items()
    }
