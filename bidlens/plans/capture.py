"""Jobs that parse captured auction pages into bids and outcomes and store the results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import captures, cleaning, coverage, merging, pages, polling
from bidlens.operators.skew import attach
from bidlens.plans.outputs import resolve_output_folder
from bidlens.schemas import (
    BID_HISTORY_SCHEMA,
    BID_KEY,
    CAPTURE_KEY,
    INPUT_SCHEMAS,
    INT,
    REJECTED_PAGES_SCHEMA,
    TEXT,
    build_schema,
)
from bidlens.session import run_concurrently
from bidlens.sources.archive import Sinks, SinkSettings
from bidlens.sources.partitions import BY_LINK, SINGLE_PARTITION
from bidlens.sources.scratch import materialize
from bidlens.sources.store import Table
from bidlens.sources.tables import read_table

_LOADED_FILES_SCHEMA = build_schema(file=TEXT, load_no=INT)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auction_pages")


def _quarantine_pages(validated_pages: DataFrame, output: str) -> DataFrame:
    path = f"{output}/page_quarantine"
    table = Table(
        validated_pages.sparkSession, path, REJECTED_PAGES_SCHEMA, CAPTURE_KEY, BY_LINK
    )
    table.upsert(captures.get_rejected_pages(validated_pages), keys=validated_pages)
    return table.read()


def auction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured or queued link into auction ID, item ID and item name."""
    captured_links, queued_links = (
        read_table(spark, data_dir, name).select("auction_link")
        for name in ("auction_pages", "link_events")
    )
    return pages.auction_keys(captured_links.union(queued_links))


def snapshot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each polled page as live, pending, ended or unreadable."""
    return pages.snapshot_states(
        pages.parse_auction_pages(_read_pages(spark, data_dir), visible_rows=0)
    )


def visible_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bids in the top rows of each live page."""
    return pages.visible_bids(pages.parse_auction_pages(_read_pages(spark, data_dir)))


def capture_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each capture's bid history from the first observation of each price."""
    return captures.extract_capture_bids(
        materialize(pages.parse_auction_pages(_read_pages(spark, data_dir)))
    )


def auction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the winner, prices and badges from the closing page of each capture."""
    candidates = pages.filter_possibly_ended_pages(_read_pages(spark, data_dir))
    return captures.auction_outcomes(
        pages.parse_auction_pages(candidates, visible_rows=0)
    )


def page_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid pages with their HTML and rejection reason to avoid silent failures."""
    parsed_pages = pages.parse_auction_pages(
        _read_pages(spark, data_dir), visible_rows=0, keep_html=True
    )
    validated_pages = materialize(captures.with_rejection_reason(parsed_pages))
    return _quarantine_pages(
        validated_pages, resolve_output_folder(spark, output)
    ).drop("html")


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages, duplicate pages and slow polls for each capture."""
    return polling.capture_health(_read_pages(spark, data_dir))


def capture_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping captures of the same auction, which waste worker capacity."""
    return polling.capture_overlaps(_read_pages(spark, data_dir))


def missed_bid_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each capture's missed bids by cause: late start, burst, outage or close."""
    return coverage.missed_bid_causes(
        materialize(pages.parse_auction_pages(_read_pages(spark, data_dir)))
    )


def backfill_missed_bids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill bids that appeared only below the top rows, or on pending or closing pages.

    The bids are inserted into ``repaired_bids`` under ``output``, which is initialized from the
    cleaned stored and captured bids. Bids in the affected auctions are then renumbered. Returns
    the backfilled bids as stored.
    """
    parsed_pages = materialize(
        pages.parse_auction_pages(_read_pages(spark, data_dir), None, closing_bids=True)
    )
    top_row_bids = F.filter("bids", lambda bid: bid.row_pos < pages.VISIBLE_ROWS)
    captured_bids = materialize(
        captures.extract_capture_bids(parsed_pages.withColumn("bids", top_row_bids))
    )
    stored_bids = read_table(spark, data_dir, "bid_history")
    known_bids = stored_bids.union(captured_bids.select(BID_HISTORY_SCHEMA.names))
    target = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/repaired_bids",
        BID_HISTORY_SCHEMA,
    )

    def find_missed_bids() -> DataFrame:
        uncaptured_bids = materialize(
            captures.get_observed_bids(parsed_pages).join(
                captured_bids, BID_KEY, "left_anti"
            )
        )
        existing_bids = merging.filter_by_auction_ids(
            stored_bids, merging.materialize_auction_ids(uncaptured_bids)
        )
        return materialize(
            uncaptured_bids.join(
                existing_bids.select(BID_KEY).distinct(), BID_KEY, "left_anti"
            )
        )

    _, missed_bids = run_concurrently(
        spark,
        lambda: target.or_create(lambda: cleaning.clean_bids(known_bids)),
        find_missed_bids,
    )
    merging.insert_bids(target, missed_bids)
    return target.lookup(missed_bids.select(BID_KEY))


def collect_auctions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_active: bool = True,
    csv_path: str | None = None,
    archive_active: bool = True,
    archive_path: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Write finished auctions to the active sinks and report the sinks' contents.

    Sink paths default to folders under ``output``, where invalid pages are also quarantined.
    Writes to these sinks are idempotent: a rerun replaces auctions without duplicating them. If a
    JDBC ``database_url`` is set, every run also appends its auctions and bids to that database.
    """
    output = resolve_output_folder(spark, output)
    sink_paths = csv_path or f"{output}/csv", archive_path or f"{output}/archive"
    settings = SinkSettings(*sink_paths, csv_active, archive_active, database_url)
    parsed_pages = pages.parse_auction_pages(
        _read_pages(spark, data_dir), keep_html=True
    )
    parsed_pages = materialize(captures.with_rejection_reason(parsed_pages))
    _quarantine_pages(parsed_pages, output)
    outcomes = materialize(
        captures.get_latest_outcomes(captures.auction_outcomes(parsed_pages))
    )
    bids = materialize(captures.get_completed_capture_bids(parsed_pages, outcomes))
    sinks = Sinks(spark, settings)
    sinks.store(outcomes, bids)
    return sinks.contents()


def _get_finished_captures(
    raw_pages: DataFrame, loaded_files: DataFrame, number: int
) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes and bids of captures whose first closing page is in load ``number``."""
    loaded_pages = raw_pages.join(
        loaded_files.where(F.col("load_no") <= number), "file"
    )
    is_current_load = F.col("load_no") == number
    parsed_pages = materialize(
        pages.parse_auction_pages(loaded_pages.where(is_current_load))
    )
    if number > 1:
        ended_keys = (
            parsed_pages.where(F.col("phase") == "ended").select(CAPTURE_KEY).distinct()
        )
        prior_pages = attach(
            loaded_pages.where(~is_current_load),
            materialize(ended_keys),
            CAPTURE_KEY,
            "left_semi",
        )
        prior_parsed_pages = materialize(pages.parse_auction_pages(prior_pages))
        prior_ended_keys = (
            prior_parsed_pages.where(F.col("phase") == "ended")
            .select(CAPTURE_KEY)
            .distinct()
        )
        parsed_pages = attach(
            parsed_pages.union(prior_parsed_pages),
            prior_ended_keys,
            CAPTURE_KEY,
            "left_anti",
        )
    outcomes = materialize(captures.auction_outcomes(parsed_pages))
    return outcomes, materialize(
        captures.get_completed_capture_bids(parsed_pages, outcomes)
    )


def table_append_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly finished captures to the raw bid and auction tables and count rows per auction.

    The tables under ``output`` are initialized as copies of the input tables. Each page file is
    assigned to exactly one numbered load, so neither a restart nor a late-arriving file appends a
    capture twice. The added row counts refer to the latest load.
    """
    output = resolve_output_folder(spark, output)

    def open_target_table(name: str) -> Table:
        table = Table(spark, f"{output}/{name}", INPUT_SCHEMAS[name])
        return table.or_create(lambda: read_table(spark, data_dir, name))

    bids_table = open_target_table("bid_history")
    auctions_table = open_target_table("auction")
    loaded_files = Table(
        spark,
        f"{output}/loaded_files",
        _LOADED_FILES_SCHEMA,
        ["file"],
        SINGLE_PARTITION,
    )
    raw_pages = _read_pages(spark, data_dir).withColumn(
        "file", F.col("_metadata.file_path")
    )

    def apply_load(number: int) -> tuple[DataFrame, DataFrame]:
        outcomes, bids = _get_finished_captures(raw_pages, loaded_files.read(), number)
        # Write bids first, so an auction row implies that its capture is fully loaded.
        bids_table.append(bids, f"load {number}")
        auctions_table.append(outcomes, f"load {number}")
        return outcomes, bids

    latest_load = loaded_files.read().agg(F.max("load_no")).first()[0] or 0
    new_files = materialize(
        raw_pages.select("file").distinct().join(loaded_files.read(), "file", "anti")
    )
    if not new_files.isEmpty():
        if latest_load and not auctions_table.has_load(f"load {latest_load}"):
            apply_load(latest_load)
        latest_load += 1
        loaded_files.append(new_files.withColumn("load_no", F.lit(latest_load)))
    added_auctions, added_bids = apply_load(latest_load)

    dfs_by_metric = {
        "auction_rows": auctions_table.read(),
        "bid_rows": bids_table.read(),
        "added_auction_rows": added_auctions,
        "added_bid_rows": added_bids,
    }
    tagged_dfs = [
        df.select("auction_id", F.lit(name).alias("tag"))
        for name, df in dfs_by_metric.items()
    ]
    count_exprs = [
        F.count_if(F.col("tag") == name).alias(name) for name in dfs_by_metric
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("auction_id").agg(*count_exprs)
