"""Append-only JDBC sink for closed auctions. The database must be reachable from the executors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bidlens.schemas import AUCTION_SCHEMA, BID_HISTORY_SCHEMA

# Spark config prefix for JDBC options, such as ``user`` and ``password``.
SETTING_PREFIX = "spark.bidlens.database."


def connection_properties(spark: SparkSession) -> dict[str, str]:
    """Read JDBC options from the session config, which keeps credentials off the command line."""
    return {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }


def append_to_database(
    auctions: DataFrame,
    bids: DataFrame,
    url: str,
    schema: str = "auctions",
    max_connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append to ``<schema>.bid_history`` and then ``<schema>.auction`` over JDBC.

    Bids are written first, so an auction row indicates a complete load. Task retries may insert
    duplicates; like those from overlapping collectors, they are removed when the tables are cleaned.
    ``properties`` holds the credentials and any additional JDBC options.
    """
    options = {"numPartitions": str(max_connections), **(properties or {})}
    tables = {
        "bid_history": bids.select(BID_HISTORY_SCHEMA.names),
        "auction": auctions.select(AUCTION_SCHEMA.names),
    }
    for table_name, df in tables.items():
        df.write.jdbc(url, f"{schema}.{table_name}", mode="append", properties=options)
