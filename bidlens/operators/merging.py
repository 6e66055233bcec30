"""Incremental merges into stored tables.

Only the affected partitions are written. Merges are idempotent, so an interrupted merge can safely
be rerun.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import date_of
from bidlens.operators.bidders import bid_activity, user_summary
from bidlens.operators.cleaning import clean_bids
from bidlens.operators.skew import attach
from bidlens.schemas import BID_HISTORY_SCHEMA, BID_KEY
from bidlens.sources.scratch import materialize
from bidlens.sources.store import Table


def materialize_auction_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct auction ids in ``df``."""
    return materialize(df.select("auction_id").distinct())


def filter_by_auction_ids(df: DataFrame, auction_ids: DataFrame) -> DataFrame:
    """Filter ``df`` to the auctions in ``auction_ids``."""
    return attach(df, auction_ids, ["auction_id"], "left_semi")


def _upsert_merged_bids(
    target: Table, existing: DataFrame, incoming: DataFrame
) -> None:
    merged = clean_bids(
        existing.select(BID_HISTORY_SCHEMA.names).union(
            incoming.select(BID_HISTORY_SCHEMA.names)
        )
    )
    merged_with_date = merged.withColumn("bid_date", date_of("retrieval_time"))
    target.upsert(merged_with_date, incoming.select("auction_id"))


def merge_bids(target: Table, incoming: DataFrame) -> None:
    """Merge raw bids into a cleaned table keyed by ``auction_id``.

    Bids in the affected auctions are renumbered. ``bid_date`` is populated if the target has it.
    """
    _upsert_merged_bids(target, target.lookup(incoming.select("auction_id")), incoming)


def insert_bids(target: Table, incoming: DataFrame) -> None:
    """Insert new bids like :func:`merge_bids`, but never overwrite an existing bid."""
    existing = target.lookup(incoming.select("auction_id"))
    new_bids = materialize(incoming.join(existing, BID_KEY, "left_anti"))
    _upsert_merged_bids(
        target,
        filter_by_auction_ids(existing, materialize_auction_ids(new_bids)),
        new_bids,
    )


def with_merge_action(
    merged: DataFrame,
    previous: DataFrame,
    affected_ids: DataFrame,
    key: list[str],
    compare_cols: list[str],
) -> DataFrame:
    """Label each ``merged`` row ``inserted``, ``updated`` or ``unchanged`` against ``previous``.

    Only the auctions in ``affected_ids`` are compared, so ``previous`` may omit the others.
    """
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == F.struct(*compare_cols), "unchanged")
        .otherwise("updated")
    )
    unaffected = attach(merged, affected_ids, ["auction_id"], "left_anti")
    return (
        filter_by_auction_ids(merged, affected_ids)
        .join(
            previous.select(*key, F.struct(*compare_cols).alias("_before")), key, "left"
        )
        .select(*merged.columns, action.alias("merge_action"))
        .union(unaffected.withColumn("merge_action", F.lit("unchanged")))
    )


class BidderTables(NamedTuple):
    """The bidder summary table and its upstream tables."""

    bids: Table
    auctions: Table
    activity: Table
    users: Table


def _replace_auction_rows(
    df: DataFrame, auction_ids: DataFrame, replacements: DataFrame
) -> DataFrame:
    return attach(df, auction_ids, ["auction_id"], "left_anti").unionByName(
        replacements
    )


def merge_into_user_summary(
    tables: BidderTables,
    new_bids: DataFrame,
    new_auctions: DataFrame,
    bid_cost: Decimal,
) -> None:
    """Merge bids and auction versions, and insert, update or delete the affected bidder summaries.

    Affected bidders are the old and new bidders and winners of the changed auctions. Their rows are
    recomputed from stored per-auction totals, which avoids rescanning the bids of other auctions.
    """
    new_auctions = materialize(new_auctions)
    bid_auction_ids = materialize_auction_ids(new_bids)
    updated_auction_ids = new_auctions.select("auction_id")
    merge_bids(tables.bids, new_bids)
    new_activity = materialize(bid_activity(tables.bids.lookup(bid_auction_ids)))

    # Adding or removing a voucher also changes what the auction's losing bidders paid.
    bidders = (
        tables.activity.lookup(bid_auction_ids.union(updated_auction_ids))
        .union(new_activity)
        .select("bidder")
    )
    auction_versions = tables.auctions.lookup(updated_auction_ids).union(new_auctions)
    affected_bidders = materialize(
        bidders.union(auction_versions.select("winner")).dropna().distinct()
    )

    activity = _replace_auction_rows(
        tables.activity.read(), bid_auction_ids, new_activity
    )
    auctions = _replace_auction_rows(
        tables.auctions.read(), updated_auction_ids, new_auctions
    )
    affected_activity = attach(activity, affected_bidders, ["bidder"], "left_semi")
    tables.users.upsert(
        user_summary(affected_activity, auctions, bid_cost), affected_bidders
    )
    # Write these last so a rerun after a failure can still find the bidders in the old versions.
    tables.activity.upsert(new_activity, bid_auction_ids)
    tables.auctions.upsert(new_auctions, updated_auction_ids)
