"""Factories for individual input rows. All names, URLs and pages are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal
from html import escape

BASE_URL = "http://auctions.example/en/"
START_TIME = datetime(2021, 3, 1)


def at(seconds=0, **kwargs):
    return START_TIME + timedelta(seconds=seconds, **kwargs)


def money(cents):
    return Decimal(cents).scaleb(-2)


def href(auction_id):
    return f"auction-{auction_id}US-C7-blue-ring"


def auction_url(auction_id):
    return BASE_URL + href(auction_id)


def bid(cents, bidder="al", seconds=None, **changes):
    return {
        "auction_id": "1",
        "bid_number": 0,
        "bidder": bidder,
        "price": money(cents),
        "bid_method": "Single Bid",
        "seconds_remaining": 5,
        "retrieval_time": at(cents if seconds is None else seconds),
        "lock_state": False,
        **changes,
    }


def auction(auction_id="1", **changes):
    return {
        "auction_id": str(auction_id),
        "item_id": "C7",
        "item_name": "blue-ring",
        "auction_link": auction_url(auction_id),
        "winner": "al",
        "win_price": money(10),
        "actual_price": money(2500),
        "voucher": None,
        "bidomatic_on": None,
        **changes,
    }


def clock(timer):
    return timer if isinstance(timer, str) else f"00:{timer // 60:02d}:{timer % 60:02d}"


def bid_row_html(cents, bidder="al"):
    cells = ["", escape(bidder or "", quote=False), f"${money(cents)}", "Single Bid"]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def live_html(timer, rows=(), locked=False):
    """Build a live auction page. ``rows`` are prices in cents or raw HTML rows, newest first."""
    rows_html = "".join(
        bid_row_html(row) if isinstance(row, int) else row for row in rows
    )
    display = "block" if locked else "none"
    return (
        f'<p class="time large-timer">{clock(timer)}</p>'
        f'<div class="tooltip-bottom locked big" style="display: {display};"></div>'
        f'<table id="bid-history">{rows_html}</table>'
    )


def ended_html(
    winner="al", price="$0.16", retail="$25.00", voucher=None, automatic=False
):
    parts = [f'<span class="won_price">{price}</span>']
    if winner is not None:
        parts.append(f'<span class="won_username">{escape(winner, quote=False)}</span>')
    if retail is not None:
        retail_html = f'<span class="float-right">{retail}</span>'
        parts.append(f'<div class="price-breakdown">{retail_html}</div>')
    if voucher is not None:
        parts.append(f'<div class="tooltip-bottom voucher-on">{voucher}</div>')
    if automatic:
        parts.append('<div class="tooltip-bottom bidomatic-on"></div>')
    return "".join(parts)


PENDING_HTML = ended_html(price="...")


def make_auction_page(seq, html, capture_id=1, auction_id="1", seconds=None, **changes):
    return {
        "capture_id": capture_id,
        "auction_link": auction_url(auction_id),
        "snapshot_seq": seq,
        "retrieval_time": at(seq if seconds is None else seconds),
        "html": html,
        **changes,
    }


def card_html(link, price="$0.01", timer=30):
    anchor = "" if link is None else f'<a href="{link}">Lot</a>'
    return (
        f'<div class="auction-item-wrapper normal">{anchor}'
        f'<div><h2 class="time bold">{clock(timer)}</h2><h3> {price} </h3></div></div>'
    )


def make_listing_page(cycle_no, cards, collector_id=1):
    return {
        "collector_id": collector_id,
        "cycle_no": cycle_no,
        "url": BASE_URL,
        "retrieval_time": at(minutes=cycle_no),
        "html": None if cards is None else "".join(cards),
    }


def make_event(seq, kind, auction_id="1", collector_id=1, cycle_no=0, **changes):
    return {
        "event_seq": seq,
        "collector_id": collector_id,
        "cycle_no": cycle_no,
        "ts": at(seq),
        "auction_link": auction_url(auction_id),
        "kind": kind,
        **changes,
    }


def make_stored_object(key, csv_text="", seconds=0):
    return {"object_key": key, "last_modified": at(seconds), "csv_text": csv_text}


def make_health_check(seconds, running_collectors=1):
    return {"as_of": at(seconds), "running_collectors": running_collectors}
