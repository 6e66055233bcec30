"""Full and incremental refresh jobs for the published analytics tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import archive_records, merging
from bidlens.operators.auctions import auction_summary, price_histogram
from bidlens.operators.audits import audit_missing_bids, require_unique
from bidlens.operators.bidders import bid_activity, user_summary
from bidlens.operators.calendar import date_dimension
from bidlens.operators.cleaning import clean_bids
from bidlens.operators.cohorts import cohort_features, user_z_scores
from bidlens.operators.items import ITEM_KEY, item_summary
from bidlens.plans import outputs
from bidlens.plans.inputs import read_auctions, read_archive_objects, read_raw_bids
from bidlens.rules import BID_COST
from bidlens.schemas import AUCTION_SCHEMA, BID_KEY
from bidlens.session import run_concurrently
from bidlens.sources.partitions import BY_BIDDER
from bidlens.sources.store import VersionedTable, Table
from bidlens.sources.tables import (
    fingerprint,
    publish_in_catalog,
    publish_view,
    validate_table,
)

# Unique key columns of each published relation.
RELATION_KEYS = {
    "clean_bids": BID_KEY,
    "clean_auctions": ["auction_id"],
    "auction_summary": ["auction_id"],
    "audit_missing_bids": ["auction_id"],
    "item_summary": ITEM_KEY,
    "price_histogram": ["small_bucket"],
    "user_summary": ["bidder"],
    "user_z_scores": ["bidder"],
    "cohort_features": ["bidder"],
    "date_dimension": ["date_dim_id"],
}


@dataclass(frozen=True)
class _Publisher:
    """Publishes relations under ``output``, reusing those already written for the same ``run``."""

    spark: SparkSession
    output: str
    run: str
    database: str | None

    def __call__(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        table = VersionedTable(self.spark, f"{self.output}/{name}")
        if table.is_at(self.run):
            df = table.read()
        else:
            df = table.replace(
                build_df(), self.run, partial(require_unique, key=RELATION_KEYS[name])
            )
        if self.database:
            publish_in_catalog(self.spark, table.folder(), self.database, name)
        return publish_view(df, name)


def _publish_item_reports(
    publish: _Publisher, auctions: DataFrame, bids: DataFrame
) -> None:
    summary = publish("auction_summary", lambda: auction_summary(auctions, bids))
    publish("item_summary", lambda: item_summary(summary))


def _publish_bidder_reports(
    publish: _Publisher,
    auctions: DataFrame,
    bids: DataFrame,
    raw_bids: DataFrame,
    bid_cost: Decimal,
) -> None:
    summary = publish(
        "user_summary", lambda: user_summary(bid_activity(bids), auctions, bid_cost)
    )
    publish("user_z_scores", lambda: user_z_scores(summary))
    publish("cohort_features", lambda: cohort_features(summary, raw_bids))


def _get_relation_stats(spark: SparkSession, name: str) -> DataFrame:
    relation = spark.table(name)
    return relation.select(
        F.lit(name).alias("relation_name"),
        F.count("*").alias("row_count"),
        F.lit(len(relation.columns)).alias("column_count"),
    )


def refresh_analytics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    bid_cost: Decimal = BID_COST,
) -> DataFrame:
    """Clean the stored tables, republish all derived tables and report row and column counts.

    Each table becomes visible only after it is fully written and passes a key uniqueness check.
    A rerun with the same input files and settings builds only the tables that are still missing.
    Tables are registered as session views and, if ``database`` is set, in the catalog as well.
    """
    input_tables = ("auction", "bid_history")
    for name in input_tables:
        validate_table(spark, data_dir, name)
    run_id = f"{fingerprint(spark, data_dir, *input_tables)} {bid_cost}"
    publish = _Publisher(
        spark, outputs.resolve_output_folder(spark, output), run_id, database
    )

    raw_bids = read_raw_bids(spark, data_dir)
    bids, auctions, _ = run_concurrently(
        spark,
        lambda: publish("clean_bids", lambda: clean_bids(raw_bids)),
        lambda: publish("clean_auctions", lambda: read_auctions(spark, data_dir)),
        lambda: publish("date_dimension", lambda: date_dimension(spark)),
    )
    run_concurrently(
        spark,
        lambda: _publish_bidder_reports(publish, auctions, bids, raw_bids, bid_cost),
        lambda: _publish_item_reports(publish, auctions, bids),
        lambda: publish(
            "audit_missing_bids", lambda: audit_missing_bids(auctions, bids)
        ),
        lambda: publish("price_histogram", lambda: price_histogram(auctions)),
    )
    return reduce(
        DataFrame.union, [_get_relation_stats(spark, name) for name in RELATION_KEYS]
    )


def refresh_user_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_dir: str | None = None,
    bid_cost: Decimal = BID_COST,
) -> DataFrame:
    """Merge the archive into the stored tables and refresh the summary for affected bidders only.

    Other bidders are not recomputed, so all runs on one ``output`` must use the same ``bid_cost``.
    """
    output = outputs.resolve_output_folder(spark, output)
    objects = read_archive_objects(spark, data_dir, archive_dir)
    # Use a private table: another job could update the shared one and mask the summary's baseline.
    summarised_auctions = Table(spark, f"{output}/summarised_auctions", AUCTION_SCHEMA)
    bids_table, auctions_table, new_bids, archived_auctions = run_concurrently(
        spark,
        lambda: outputs.open_merged_bids_table(spark, data_dir, output),
        lambda: summarised_auctions.or_create(lambda: read_auctions(spark, data_dir)),
        lambda: outputs.validate_archive_bids(objects, output),
        lambda: outputs.validate_archive_auctions(objects, output),
    )
    activity_table = Table(spark, f"{output}/merged_activity")
    activity_table.or_create(lambda: bid_activity(bids_table.read()))
    summary_table = Table(
        spark, f"{output}/merged_user_summary", None, ["bidder"], BY_BIDDER
    )
    summary_table.or_create(
        lambda: user_summary(activity_table.read(), auctions_table.read(), bid_cost)
    )
    initial_bidders = VersionedTable(spark, f"{output}/first_bidders")
    if not initial_bidders.exists():
        initial_bidders.replace(summary_table.read().select("bidder"))

    new_auctions = archive_records.get_latest_versions(archived_auctions)
    tables = merging.BidderTables(
        bids_table, auctions_table, activity_table, summary_table
    )
    merging.merge_into_user_summary(tables, new_bids, new_auctions, bid_cost)

    known_bidders = initial_bidders.read().select(
        "bidder", F.lit(False).alias("is_new")
    )
    return (
        summary_table.read()
        .join(known_bidders, "bidder", "left")
        .fillna({"is_new": True})
    )
