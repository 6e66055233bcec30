"""Table partitioning schemes that minimize the data read and rewritten by each update."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.text import link_pieces
from bidlens.functions.times import WEEK, period_index

# Auction IDs increase over time, so recent auctions fall into a few range partitions of this size.
IDS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitions, subpartitioned by the table columns in ``then_by``."""

    name: str
    value: Callable[[], Column]
    then_by: tuple[str, ...] = ()

    def number(self) -> Column:
        """Return each row's partition number, or -1 if the partition value is null."""
        return F.coalesce(self.value(), F.lit(-1)).cast("long")

    @property
    def folders(self) -> list[str]:
        """Partition column names, outermost first."""
        return [self.name, *self.then_by]

    @property
    def null_folder(self) -> str:
        """Partition directory for all-null rows."""
        subpartitions = (f"{name}=__HIVE_DEFAULT_PARTITION__" for name in self.then_by)
        return "/".join([f"{self.name}=-1", *subpartitions])


def _id_range(auction_id: Column) -> Column:
    return F.floor(auction_id.try_cast("long") / IDS_PER_RANGE)


BY_AUCTION = Partitioning("auction_range", lambda: _id_range(F.col("auction_id")))
BY_LINK = Partitioning(
    "auction_range", lambda: _id_range(link_pieces(F.col("auction_link"))["auction_id"])
)
# Object keys contain the auction ID with its digits reversed.
BY_OBJECT = Partitioning(
    "auction_range",
    lambda: _id_range(F.reverse(F.regexp_extract("object_key", "[0-9]+", 0))),
)
BY_BIDDER = Partitioning("bidder_bucket", lambda: F.pmod(F.xxhash64("bidder"), 16))
SINGLE_PARTITION = Partitioning("part", lambda: F.lit(None))


def by_week(timestamp_col: str) -> Partitioning:
    """Partition by seven-day periods of ``timestamp_col``."""
    return Partitioning("week", lambda: period_index(timestamp_col, WEEK))
