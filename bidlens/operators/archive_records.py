"""Parse archived CSV objects into typed rows and audit the archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.functions import text
from bidlens.functions.csv_text import split_fields, split_records
from bidlens.operators.skew import attach, first_row_per_key, spread
from bidlens.schemas import (
    AUCTION_SCHEMA,
    BID_HISTORY_SCHEMA,
    BOOLEAN,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
)
from bidlens.sources import folders
from bidlens.sources.archive import AUCTIONS_PREFIX, BIDS_PREFIX, object_size

_RECORDS_PER_CHUNK = 4_096

_FIELD_PARSERS = {
    TEXT: text.null_if_empty,
    INT: text.unsigned_int,
    MONEY: text.plain_money,
    TIMESTAMP: text.clock_time,
    BOOLEAN: text.true_or_false,
}


def with_record_offset(objects: DataFrame) -> DataFrame:
    """Add ``first_record`` if it is missing, defaulting to 0 as each row is then a whole object."""
    has_offset = "first_record" in objects.columns
    return objects if has_offset else objects.withColumn("first_record", F.lit(0))


def _explode_records(objects: DataFrame) -> DataFrame:
    """Explode objects into non-empty records, repartitioning large objects across tasks."""
    exploded = F.posexplode(split_records(F.col("csv_text"))).alias("place", "record")
    record_no = (F.col("first_record") + F.col("place")).alias("record_no")
    is_large = object_size(objects) > folders.LARGE_OBJECT_BYTES
    small_object_records, large_object_records = (
        with_record_offset(subset)
        .select("*", exploded)
        .select("object_key", "last_modified", record_no, "record")
        .where(F.col("record") != "")
        for subset in (spread(objects.where(~is_large)), objects.where(is_large))
    )
    chunk_id = F.floor(F.col("record_no") / _RECORDS_PER_CHUNK)
    return small_object_records.union(
        large_object_records.repartition("object_key", chunk_id)
    )


def _parse_records(
    objects: DataFrame,
    prefix: str,
    schema: StructType,
    nullable_cols: set[str],
    widths: list[int],
) -> DataFrame:
    """Parse records under ``prefix`` into typed columns plus ``problem``, which is null if valid."""
    records = _explode_records(objects.where(F.col("object_key").startswith(prefix)))
    # Use a generator to stop the optimizer from inlining the split into every downstream filter.
    with_fields = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
    raw_cols = {name: F.get("fields", index) for index, name in enumerate(schema.names)}
    parsed = with_fields.withColumns(
        {
            field.name: _FIELD_PARSERS[field.dataType](raw_cols[field.name])
            for field in schema
        }
    )
    reject_reason = F.when(~F.size("fields").isin(widths), "field_count")
    reject_reason = reject_reason.when(
        ~text.is_digits(raw_cols["auction_id"]), "auction_id"
    )
    for name in schema.names:
        null_allowed = (
            raw_cols[name].isNull() | (raw_cols[name] == "")
            if name in nullable_cols
            else F.lit(False)
        )
        reject_reason = reject_reason.when(F.isnull(name) & ~null_allowed, name)
    validated = parsed.withColumn("problem", reject_reason).drop("fields")
    return validated.withColumn(
        "record", F.when(F.isnotnull("problem"), F.col("record"))
    )


def parse_bid_records(objects: DataFrame) -> DataFrame:
    """Parse bid objects using the ``bid_history`` schema, reporting errors in ``problem``."""
    nullable_cols = {"bidder", "bid_method", "seconds_remaining"}
    return _parse_records(
        objects, BIDS_PREFIX, BID_HISTORY_SCHEMA, nullable_cols, widths=[8]
    )


def parse_auction_records(objects: DataFrame) -> DataFrame:
    """Parse auction objects using the ``auction`` schema, reporting errors in ``problem``.

    Legacy records have only seven fields, so ``voucher`` and ``bidomatic_on`` are null.
    """
    nullable_cols = {"item_name", "winner", "voucher", "bidomatic_on"}
    return _parse_records(
        objects, AUCTIONS_PREFIX, AUCTION_SCHEMA, nullable_cols, widths=[7, 9]
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.where(F.isnull("problem")).drop("record", "problem")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw rejected records with their source location and rejection reason."""
    rejected = records.where(F.isnotnull("problem"))
    return rejected.select("object_key", "record_no", "record", "problem")


def get_latest_versions(auctions: DataFrame) -> DataFrame:
    """Deduplicate valid auction records, keeping the most recently archived one per auction."""
    sort_cols = [F.desc(name) for name in ("last_modified", "object_key", "record_no")]
    return first_row_per_key(auctions, ["auction_id"], sort_cols).select(
        AUCTION_SCHEMA.names
    )


def _replace_prefix(key: Column, old: str, new: str) -> Column:
    return F.when(
        key.startswith(old), F.concat(F.lit(new), F.substr(key, F.lit(len(old) + 1)))
    )


def archive_audit(objects: DataFrame) -> DataFrame:
    """Count each object's valid and invalid records and check for its bid/auction counterpart."""
    key = F.col("object_key")
    validation_results = [
        df.select(key, "problem")
        for df in (parse_bid_records(objects), parse_auction_records(objects))
    ]
    counts = (
        reduce(DataFrame.union, validation_results)
        .groupBy(key)
        .agg(
            F.count_if(F.isnull("problem")).alias("valid"),
            F.count("problem").alias("bad"),
        )
    )
    partner_key = F.coalesce(
        _replace_prefix(key, BIDS_PREFIX, AUCTIONS_PREFIX),
        _replace_prefix(key, AUCTIONS_PREFIX, BIDS_PREFIX),
    )
    object_keys = (
        with_record_offset(objects).where(F.col("first_record") == 0).select(key)
    )
    partner_keys = object_keys.select(
        partner_key.alias("object_key"), F.lit(True).alias("paired")
    ).dropna()
    object_type = F.when(key.startswith(BIDS_PREFIX), "bids").when(
        key.startswith(AUCTIONS_PREFIX), "auction"
    )
    return (
        object_keys.join(counts, "object_key", "left")
        .join(partner_keys, "object_key", "left")
        .select(
            key,
            object_type.otherwise("other").alias("kind"),
            F.when(object_type.isNotNull(), F.zeroifnull("valid")).alias(
                "valid_records"
            ),
            F.when(object_type.isNotNull(), F.zeroifnull("bad")).alias("bad_records"),
            F.when(object_type.isNotNull(), F.isnotnull("paired")).alias("has_partner"),
        )
    )


def archive_manifest(auctions: DataFrame) -> DataFrame:
    """Build the object keys for a one-object-per-auction archive and flag key collisions.

    Keys contain the auction ID with its digits reversed. This distributes writes across the object
    store, but causes IDs such as 12 and 1200 to overwrite each other.
    """
    stems = (
        auctions.select("auction_id")
        .distinct()
        .withColumn("stem", text.reversed_number(F.col("auction_id")))
    )
    collisions = stems.dropna().groupBy("stem").count().where(F.col("count") > 1)
    return attach(stems, collisions, ["stem"], "left").select(
        "auction_id",
        F.concat(F.lit(BIDS_PREFIX), "stem", F.lit(".csv")).alias("bids_key"),
        F.concat(F.lit(AUCTIONS_PREFIX), "stem", F.lit(".csv")).alias("auction_key"),
        F.isnotnull("count").alias("collides"),
    )
