"""Parse captured HTML into typed rows.

Each page is parsed once, in the task that scans it. Only the extracted fields are shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bidlens.functions import markup
from bidlens.functions.text import (
    countdown_seconds,
    link_pieces,
    null_if_empty,
    shown_money,
)
from bidlens.operators.skew import first_row_per_key, spread
from bidlens.rules import NO_WINNER
from bidlens.schemas import MONEY, PAGE_KEY, build_schema

# Number of rows to read from the top of a page's bid table.
VISIBLE_ROWS = 8

_PAGES_PER_BATCH = 256

# Serialize the markup module with the task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)


def _extract_html_fields(
    pages: DataFrame,
    passthrough_cols: list[str],
    parser: Callable[[Iterable[str]], Iterator],
    result_ddl: str,
) -> DataFrame:
    """Run ``parser`` on ``html``, returning ``passthrough_cols`` and the result as ``found``."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reuse one parser across batches so its cached page layouts last for the whole task.
        html_queue: deque[pa.Array] = deque()
        html_columns = (html_queue.popleft() for _ in repeat(None))
        results = parser(
            html.as_py() or "" for column in html_columns for html in column
        )
        for batch in batches:
            html_queue.append(batch["html"])
            # Small chunks limit the number of live Python objects, which reduces GC pressure.
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH).select(passthrough_cols)
                parsed = pa.array(islice(results, chunk.num_rows), arrow_type)
                yield chunk.append_column("found", parsed)

    schema = build_schema(pages.select(passthrough_cols).schema, found=result_type)
    return spread(pages).mapInArrow(parse_batches, schema)


def _parse_bid(cells: Column, row_pos: Column) -> Column:
    return F.struct(
        row_pos.alias("row_pos"),
        null_if_empty(F.get(cells, 1)).alias("bidder"),
        F.when(F.size(cells) >= 4, shown_money(F.get(cells, 2))).alias("price"),
        null_if_empty(F.get(cells, 3)).alias("bid_method"),
    )


def _parse_outcome(fields: Column) -> Column:
    win_price = shown_money(fields.won_price)
    actual_price = F.when(fields.winner == NO_WINNER, F.lit(0).cast(MONEY)).otherwise(
        shown_money(fields.retail_value)
    )
    return F.when(
        fields.winner.isNotNull() & win_price.isNotNull() & actual_price.isNotNull(),
        F.struct(
            null_if_empty(fields.winner).alias("winner"),
            win_price.alias("win_price"),
            actual_price.alias("actual_price"),
            null_if_empty(fields.voucher).alias("voucher"),
            F.when(fields.has_bidomatic, True).alias("bidomatic_on"),
        ),
    )


def parse_auction_pages(
    pages: DataFrame,
    visible_rows: int | None = VISIBLE_ROWS,
    keep_html: bool = False,
    closing_bids: bool = False,
) -> DataFrame:
    """Parse each auction page into one row without a shuffle; duplicate pages are kept.

    ``phase`` is ``ended`` once a winning price is shown, ``pending`` while that field is present
    but blank, ``live`` with a countdown and a bid table, and otherwise ``unreadable``. ``timer``,
    ``lock_state`` and the ``bids`` array are set on live pages. With ``closing_bids``, the latter
    two are also set on pending and ended pages. The ``outcome`` struct is set on ended pages
    whose winner and prices can be parsed.
    """
    fields = F.col("found")
    phase = (
        F.when(fields.won_price.rlike("[0-9]"), "ended")
        .when(fields.won_price.isNotNull(), "pending")
        .when(fields.timer.isNotNull(), "live")
        .otherwise("unreadable")
    )
    include_bids = phase != "unreadable" if closing_bids else fields.timer.isNotNull()
    bids = F.transform(fields.rows, _parse_bid)
    parser = partial(markup.read_auction_pages, max_rows=visible_rows)
    passthrough_cols = [*PAGE_KEY, "retrieval_time", *(["html"] if keep_html else [])]
    return _extract_html_fields(
        pages, passthrough_cols, parser, markup.AUCTION_PAGE_FIELDS
    ).select(
        *passthrough_cols,
        phase.alias("phase"),
        countdown_seconds(fields.timer).alias("timer"),
        F.when(include_bids, fields.is_locked).alias("lock_state"),
        F.when(include_bids, F.filter(bids, lambda bid: bid.price.isNotNull())).alias(
            "bids"
        ),
        _parse_outcome(fields).alias("outcome"),
    )


def filter_possibly_ended_pages(pages: DataFrame) -> DataFrame:
    """Keep pages that may contain a winning price, as plain text or HTML character references."""
    return pages.where(F.col("html").contains("won") | F.col("html").contains("&#"))


def snapshot_states(parsed_pages: DataFrame) -> DataFrame:
    """Return the phase, countdown and lock state of each distinct page."""
    return parsed_pages.select(
        *PAGE_KEY, "retrieval_time", "phase", "timer", "lock_state"
    ).distinct()


def visible_bids(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per parsed bid on each distinct live page; ``row_pos`` 0 is the latest."""
    return first_row_per_key(parsed_pages, PAGE_KEY, ["retrieval_time"]).select(
        *PAGE_KEY, F.inline("bids")
    )


def listing_cards(pages: DataFrame) -> DataFrame:
    """Return one row per auction card on each distinct home page; unparseable fields are null."""
    page_columns = ["collector_id", "cycle_no", "url", "retrieval_time"]
    return (
        _extract_html_fields(
            pages, page_columns, markup.read_listing_pages, markup.LISTING_PAGE_FIELDS
        )
        .select(*page_columns, F.posexplode("found").alias("card_pos", "card"))
        .select(
            "collector_id",
            "cycle_no",
            "card_pos",
            "url",
            "retrieval_time",
            "card.href",
            shown_money(F.col("card.price")).alias("current_price"),
            countdown_seconds(F.col("card.timer")).alias("seconds_remaining"),
        )
        .distinct()
    )


def with_link_pieces(rows: DataFrame) -> DataFrame:
    """Add ``auction_id``, ``item_id`` and ``item_name`` from ``auction_link``; null if malformed."""
    parsed_links = rows.withColumn("_pieces", link_pieces(F.col("auction_link")))
    return parsed_links.select(*rows.columns, "_pieces.*")


def auction_keys(links: DataFrame) -> DataFrame:
    """Parse each distinct ``auction_link``, flagging malformed links with ``parse_error``."""
    parsed_links = with_link_pieces(links.select("auction_link").distinct())
    return parsed_links.withColumn("parse_error", F.isnull("auction_id"))
