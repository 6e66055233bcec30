"""Explicit schemas and keys for the stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, then nullable ``columns``, in order."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BID_HISTORY_SCHEMA = build_schema(
    auction_id=TEXT,
    bid_number=INT,
    bidder=TEXT,
    price=MONEY,
    bid_method=TEXT,
    seconds_remaining=INT,
    retrieval_time=TIMESTAMP,
    lock_state=BOOLEAN,
)
AUCTION_SCHEMA = build_schema(
    auction_id=TEXT,
    item_id=TEXT,
    item_name=TEXT,
    auction_link=TEXT,
    winner=TEXT,
    win_price=MONEY,
    actual_price=MONEY,
    voucher=TEXT,
    bidomatic_on=BOOLEAN,
)
CAPTURE_SCHEMA = build_schema(capture_id=LONG, auction_link=TEXT)
AUCTION_PAGES_SCHEMA = build_schema(
    CAPTURE_SCHEMA, snapshot_seq=LONG, retrieval_time=TIMESTAMP, html=TEXT
)
LISTING_PAGES_SCHEMA = build_schema(
    collector_id=LONG, cycle_no=LONG, url=TEXT, retrieval_time=TIMESTAMP, html=TEXT
)
LINK_EVENTS_SCHEMA = build_schema(
    event_seq=LONG,
    collector_id=LONG,
    cycle_no=LONG,
    ts=TIMESTAMP,
    auction_link=TEXT,
    kind=TEXT,
)
ARCHIVE_OBJECTS_SCHEMA = build_schema(
    object_key=TEXT, last_modified=TIMESTAMP, csv_text=TEXT
)
MONITOR_CHECKS_SCHEMA = build_schema(as_of=TIMESTAMP, running_collectors=INT)

INPUT_SCHEMAS = {
    "bid_history": BID_HISTORY_SCHEMA,
    "auction": AUCTION_SCHEMA,
    "auction_pages": AUCTION_PAGES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "link_events": LINK_EVENTS_SCHEMA,
    "archive_objects": ARCHIVE_OBJECTS_SCHEMA,
    "monitor_checks": MONITOR_CHECKS_SCHEMA,
}

PARSED_PAGES_SCHEMA = build_schema(
    CAPTURE_SCHEMA,
    snapshot_seq=LONG,
    retrieval_time=TIMESTAMP,
    phase=TEXT,
    timer=INT,
    lock_state=BOOLEAN,
    bids=ArrayType(
        build_schema(row_pos=INT, bidder=TEXT, price=MONEY, bid_method=TEXT)
    ),
    outcome=build_schema(
        winner=TEXT,
        win_price=MONEY,
        actual_price=MONEY,
        voucher=TEXT,
        bidomatic_on=BOOLEAN,
    ),
)
CAPTURED_BIDS_SCHEMA = build_schema(CAPTURE_SCHEMA, BID_HISTORY_SCHEMA)
OUTCOMES_SCHEMA = build_schema(
    build_schema(capture_id=LONG), AUCTION_SCHEMA, closed_at=TIMESTAMP
)
CLOSED_AUCTIONS_SCHEMA = build_schema(
    OUTCOMES_SCHEMA, count_bids=LONG, bids=ArrayType(BID_HISTORY_SCHEMA[1:])
)
ADMISSIONS_SCHEMA = build_schema(
    event_seq=LONG,
    collector_id=LONG,
    auction_link=TEXT,
    cycle_no=LONG,
    ts=TIMESTAMP,
    admission_no=INT,
)
REJECTED_PAGES_SCHEMA = build_schema(AUCTION_PAGES_SCHEMA, reason=TEXT)
REJECTED_RECORDS_SCHEMA = build_schema(
    object_key=TEXT, record_no=INT, record=TEXT, problem=TEXT
)

# Every bid raises the price, so the price uniquely identifies a bid within its auction.
BID_KEY = ["auction_id", "price"]
# A capture is one polling session for an auction; a page is one snapshot from that session.
CAPTURE_KEY = ["capture_id", "auction_link"]
PAGE_KEY = [*CAPTURE_KEY, "snapshot_seq"]
CARD_KEY = ["collector_id", "cycle_no", "card_pos"]
QUEUE_KEY = ["collector_id", "auction_link"]
