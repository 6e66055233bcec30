"""Streaming jobs over archive writes: bid ingestion, mirroring and freshness monitoring."""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import archive_records
from bidlens.operators.archive_records import (
    parse_bid_records,
    get_rejected_records,
    get_valid_records,
)
from bidlens.operators.merging import merge_bids
from bidlens.operators.monitoring import (
    HOURLY_THRESHOLDS,
    Thresholds,
    freshness_check,
    adjust_write_times,
)
from bidlens.operators.skew import first_row_per_key
from bidlens.schemas import (
    AUCTION_SCHEMA,
    BID_HISTORY_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MONITOR_CHECKS_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bidlens.sources.folders import list_objects, read_objects
from bidlens.sources.partitions import BY_AUCTION, BY_OBJECT, by_week
from bidlens.sources.scratch import materialize, scratch_scope
from bidlens.sources.store import VersionedTable
from bidlens.streaming.job import StreamJob
from bidlens.streaming.memory import time_literal

_OBJECT_KEY = ["object_key"]
_WRITES_SCHEMA = build_schema(object_key=TEXT, last_modified=TIMESTAMP)
_VERDICTS_SCHEMA = build_schema(
    MONITOR_CHECKS_SCHEMA,
    newest_modified=TIMESTAMP,
    age_seconds=LONG,
    seconds_threshold=INT,
    is_stale=BOOLEAN,
    needs_capacity=BOOLEAN,
)


class ObjectJob(StreamJob):
    """Base class for jobs that read archive objects from a stream or a directory."""

    def follow(
        self, archive_dir: str, files_per_batch: int, poll_interval: str | None = None
    ) -> DataFrame:
        """Process changes in ``archive_dir`` once, or every ``poll_interval``, and return the result.

        Spark's file source reads each path only once and skips empty files, so this diffs the
        listing against the previous one instead. Any change in modification time or size is a write.
        """
        if poll_interval:
            ticks = self.spark.readStream.format("rate").load()
            writer = ticks.writeStream.foreachBatch(
                lambda *_: self.follow(archive_dir, files_per_batch)
            )
            writer = writer.option("checkpointLocation", f"{self.root}/ticks")
            writer.trigger(processingTime=poll_interval).start().awaitTermination()
            return self.result()
        listing_state = self.state(
            "listed",
            build_schema(_WRITES_SCHEMA, size_bytes=LONG),
            _OBJECT_KEY,
            BY_OBJECT,
        )
        with scratch_scope(self.spark):
            changed_objects = materialize(
                list_objects(self.spark, archive_dir).subtract(listing_state.read())
            )
            num_batches = ceil(changed_objects.count() / files_per_batch)
            for batch_index in range(num_batches):
                batch = changed_objects.where(
                    F.pmod(F.xxhash64("object_key"), num_batches) == batch_index
                )
                if not batch.isEmpty():
                    self.process(read_objects(self.spark, archive_dir, batch))
                    listing_state.upsert(batch)
        return self.result()


class ArchiveIngest(ObjectJob):
    """Merges the bids of many small archive objects into one cleaned, date-partitioned table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitioning = replace(BY_AUCTION, then_by=("bid_date",))
        self.bids = self.table(
            "bids",
            build_schema(BID_HISTORY_SCHEMA, bid_date=DATE),
            ["auction_id"],
            partitioning,
        )
        self.quarantine = self.table(
            "quarantine", REJECTED_RECORDS_SCHEMA, _OBJECT_KEY, BY_OBJECT
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return parse_bid_records(batch)

    def absorb(self, reduced: DataFrame) -> None:
        self.quarantine.upsert(get_rejected_records(reduced), keys=reduced)
        merge_bids(self.bids, get_valid_records(reduced))

    def result(self) -> DataFrame:
        return self.bids.read()


class ArchiveMirror(ObjectJob):
    """Syncs the auction and bid tables with the archive; an overwritten object's rows are replaced.

    For each object key, the write with the latest modification time wins regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.auctions = self.table(
            "auctions",
            build_schema(AUCTION_SCHEMA, object_key=TEXT),
            _OBJECT_KEY,
            BY_OBJECT,
        )
        self.bids = self.table(
            "bids",
            build_schema(BID_HISTORY_SCHEMA, object_key=TEXT),
            _OBJECT_KEY,
            BY_OBJECT,
        )
        self.quarantine = self.table(
            "quarantine", REJECTED_RECORDS_SCHEMA, _OBJECT_KEY, BY_OBJECT
        )
        self.applied = self.state("applied", _WRITES_SCHEMA, _OBJECT_KEY, BY_OBJECT)

    def start_from(self, auctions: DataFrame, bids: DataFrame) -> None:
        """Bootstrap the tables from an earlier load, using its archive object keys."""
        manifest = materialize(archive_records.archive_manifest(auctions).dropna())
        self.bids.replace(
            bids.join(manifest, "auction_id").withColumnRenamed(
                "bids_key", "object_key"
            )
        )
        keyed_auctions = auctions.join(manifest, "auction_id").withColumnRenamed(
            "auction_key", "object_key"
        )
        self.auctions.replace(keyed_auctions)

    def reduce(self, batch: DataFrame) -> DataFrame:
        latest_first = [F.desc("last_modified"), F.xxhash64("csv_text")]
        return first_row_per_key(
            archive_records.with_record_offset(batch),
            [*_OBJECT_KEY, "first_record"],
            latest_first,
        )

    def absorb(self, reduced: DataFrame) -> None:
        applied_writes = self.applied.lookup(reduced.select(_OBJECT_KEY)).toDF(
            "object_key", "applied_at"
        )
        is_outdated = (F.col("last_modified") < F.col("applied_at")).eqNullSafe(True)
        objects = reduced.join(applied_writes, _OBJECT_KEY, "left").where(~is_outdated)
        writes = materialize(objects.select(_WRITES_SCHEMA.names).distinct())
        bids = materialize(parse_bid_records(objects))
        auctions = materialize(archive_records.parse_auction_records(objects))
        self.quarantine.upsert(
            get_rejected_records(bids).union(get_rejected_records(auctions)), writes
        )
        self.bids.upsert(get_valid_records(bids), writes)
        self.auctions.upsert(get_valid_records(auctions), writes)
        self.applied.upsert(writes)

    def result(self) -> DataFrame:
        records = self.auctions.read().unionByName(
            self.bids.read(), allowMissingColumns=True
        )
        return records.groupBy("auction_id").agg(
            F.count("auction_link").alias("auction_rows"),
            F.count("price").alias("bid_rows"),
            F.count_distinct("bidder").alias("count_bidders"),
            F.max("actual_price").alias("max_actual_price"),
            F.sum("price").alias("sum_price"),
            F.max("retrieval_time").alias("last_retrieval_time"),
        )


class FreshnessMonitor(StreamJob):
    """Evaluates freshness at each scheduled check, updating the result if an earlier write arrives late.

    Checks are a separate stream, because an idle archive would never trigger a batch. Only distinct
    write times are stored, so state grows with elapsed time rather than archive size. If given,
    ``archive_dir`` is listed on every batch. Published thresholds are also reloaded on every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: Thresholds | VersionedTable = HOURLY_THRESHOLDS,
        clock_offset: int = 0,
        archive_dir: str | None = None,
    ):
        super().__init__(spark, root)
        self.thresholds = thresholds
        self.clock_offset = clock_offset
        self.folder = archive_dir
        self.writes = self.state(
            "writes", _WRITES_SCHEMA[1:], ["last_modified"], by_week("last_modified")
        )
        self.verdicts = self.table(
            "verdicts", _VERDICTS_SCHEMA, ["as_of"], by_week("as_of")
        )

    @staticmethod
    def combine(objects: DataFrame, checks: DataFrame) -> DataFrame:
        """Union object write times and checks into the job's input stream."""
        return objects.select("last_modified").unionByName(
            checks, allowMissingColumns=True
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        if self.folder:
            batch = self.combine(list_objects(self.spark, self.folder), batch)
        return batch.distinct()

    def absorb(self, reduced: DataFrame) -> None:
        write_times = adjust_write_times(reduced, self.clock_offset).dropna()
        new_writes = materialize(write_times.subtract(self.writes.lookup(write_times)))
        earliest_write_time = time_literal(new_writes, F.min("last_modified"))
        outdated_verdicts = self.verdicts.read().where(
            F.col("as_of") >= earliest_write_time
        )
        new_checks = reduced.where(F.isnotnull("as_of")).select(
            MONITOR_CHECKS_SCHEMA.names
        )
        checks = new_checks.union(
            outdated_verdicts.select(MONITOR_CHECKS_SCHEMA.names)
        ).distinct()
        thresholds = self.thresholds
        thresholds = (
            thresholds.read() if isinstance(thresholds, VersionedTable) else thresholds
        )
        self.verdicts.upsert(
            freshness_check(checks, self.writes.read().union(new_writes), thresholds)
        )
        # Update state last, so a replayed batch can still find the verdicts these writes affect.
        self.writes.append(new_writes)

    def result(self) -> DataFrame:
        return self.verdicts.read()
