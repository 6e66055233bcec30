"""Data quality jobs that clean the stored tables and audit missing or duplicate records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import audits, cleaning
from bidlens.plans.inputs import read_auctions, read_raw_bids
from bidlens.plans.outputs import publish_table
from bidlens.schemas import BID_KEY, INPUT_SCHEMAS
from bidlens.sources.tables import publish_view, read_table

_OPTIONAL_COLUMNS = {"voucher", "bidomatic_on", "seconds_remaining"}
TABLE_KEYS = {"auction": ["auction_id"], "bid_history": BID_KEY}
REQUIRED_COLUMNS = {
    table: [
        name for name in INPUT_SCHEMAS[table].names if name not in _OPTIONAL_COLUMNS
    ]
    for table in TABLE_KEYS
}


def clean_bids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate bids by auction and price, renumber them and publish the result."""
    cleaned_bids = cleaning.clean_bids(read_raw_bids(spark, data_dir))
    return publish_table(cleaned_bids, output, "clean_bids")


def clean_auctions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate auctions, keeping the most complete row of each, and publish the result."""
    return publish_table(read_auctions(spark, data_dir), output, "clean_auctions")


def audit_missing_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bids implied by each auction's winning price that no collector captured."""
    audit = audits.audit_missing_bids(
        read_auctions(spark, data_dir), read_raw_bids(spark, data_dir)
    )
    return publish_view(audit, "audit_missing_bids")


def missing_bid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the bid sequence at the start, middle or end of each auction."""
    return audits.missing_bid_ranges(
        read_auctions(spark, data_dir), read_raw_bids(spark, data_dir)
    )


def duplicate_bid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in each auction's raw bids and measure how much they conflict."""
    return audits.duplicate_bid_audit(read_raw_bids(spark, data_dir))


def key_audit(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = TABLE_KEYS,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count duplicate keys, missing values and unmatched auctions in the two raw tables."""

    def audit_table(table: str, other_table: str) -> DataFrame:
        df, other_df = (
            read_table(spark, data_dir, name) for name in (table, other_table)
        )
        return audits.key_audit(df, table, keys[table], required[table], other_df)

    return audit_table("auction", "bid_history").union(
        audit_table("bid_history", "auction")
    )
