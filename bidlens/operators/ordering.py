"""Skew-tolerant window operations: running aggregates, row numbers and lags.

An operator defines its logic once against an :class:`Ordering`, and :func:`in_order` runs it with
plain windows for ordinary keys and block by block for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidlens.operators.skew import attach, first_row_per_key, apply_per_key
from bidlens.sources.scratch import materialize

# Block width for rows ordered by an integer counter, such as cents or a sequence number.
BLOCK_WIDTH = 16_384


def counter_block(counter: Column) -> Column:
    """Return the block index for an integer counter."""
    return F.floor(counter / BLOCK_WIDTH)


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Build a mergeable sum of the non-null values; the result is null if there are none."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_of(value: Column) -> MergeableAggregate:
    """Build a mergeable maximum of the non-null values."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column) -> MergeableAggregate:
    """Build a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class Ordering:
    """Windows partitioned by ``keys`` and sorted by ``order``, for keys that fit in one task."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def window(self) -> WindowSpec:
        """Return the window spec for this ordering."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def then_by(self, *columns: Column | str) -> Self:
        """Return a copy of this ordering with ``columns`` appended as tie-breakers."""
        return replace(self, order=[*self.order, *columns])

    def without_ties(self, rows: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Deduplicate each key on its single sort column, keeping the first by ``tie_breakers``."""
        (order_col,) = self.order
        previous_value = F.lag(order_col).over(self.then_by(*tie_breakers).window())
        is_first = ~F.col("_before").eqNullSafe(F.col(order_col))
        return (
            rows.withColumn("_before", previous_value).where(is_first).drop("_before")
        )

    def running(
        self, rows: DataFrame, inclusive: bool = True, **aggs: MergeableAggregate
    ) -> DataFrame:
        """Add running aggregates over the preceding rows and, if ``inclusive``, the current row."""
        frame = self.window().rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        return rows.withColumns(
            {name: agg.fold(agg.value).over(frame) for name, agg in aggs.items()}
        )

    def numbered(self, rows: DataFrame, name: str, start: int) -> DataFrame:
        """Number the rows of each key from ``start`` in the integer column ``name``."""
        counted = self.running(rows, **{name: sum_of(F.lit(1))})
        return counted.withColumn(name, (F.col(name) + (start - 1)).cast("int"))

    def lagged(self, rows: DataFrame, **lags: tuple[str, int]) -> DataFrame:
        """Add a lag column for each ``name=(column, offset)`` argument."""
        return rows.withColumns(
            {name: F.lag(*lag).over(self.window()) for name, lag in lags.items()}
        )

    def overall(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add aggregates computed over all rows with the same key."""
        key_window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.fold(agg.value).over(key_window) for name, agg in aggs.items()}
        )

    def joined(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, which must have one row per key."""
        return rows.join(lookup, list(self.keys), how)


@dataclass(frozen=True)
class BlockedOrdering(Ordering):
    """An ordering that splits each key into blocks, so no task holds all of a key's rows.

    ``block`` must be non-decreasing along ``order``. Each block is its own window partition, and
    only a few summary rows per block are shuffled to one task per key. Keys must not be null; wrap
    nullable columns in a struct. With no keys, running aggregates, row numbers and lags are global.
    """

    block: Column

    def _within_block(self) -> Ordering:
        return Ordering([*self.keys, "_block"], self.order)

    def without_ties(self, rows: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Deduplicate map-side before the shuffle, since most rows may share one sort value."""
        return first_row_per_key(
            rows, [*self.keys, *self.order], tie_breakers or self.order
        )

    def running(
        self, rows: DataFrame, inclusive: bool = True, **aggs: MergeableAggregate
    ) -> DataFrame:
        """Compute running aggregates per block, then merge in those of the preceding blocks."""
        block_ordering = self._within_block()
        blocked = materialize(rows.withColumn("_block", self.block))
        block_totals = blocked.groupBy(*block_ordering.keys).agg(
            *[agg.fold(agg.value).alias(f"_{name}") for name, agg in aggs.items()]
        )
        prefix_aggs = {
            f"_{name}": agg._replace(value=F.col(f"_{name}"))
            for name, agg in aggs.items()
        }
        prefix_totals = Ordering(self.keys, ["_block"]).running(
            block_totals, inclusive=False, **prefix_aggs
        )
        combined_cols = {
            name: agg.combine(F.col(f"_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        local_totals = block_ordering.running(blocked, inclusive, **aggs)
        return (
            block_ordering.joined(local_totals, prefix_totals)
            .withColumns(combined_cols)
            .drop("_block", *prefix_aggs)
        )

    def lagged(self, rows: DataFrame, **lags: tuple[str, int]) -> DataFrame:
        """Compute lags per block, then recompute each block's first rows from the boundary rows."""
        block_ordering = self._within_block()
        max_offset = max(offset for _, offset in lags.values())
        flagged = materialize(
            block_ordering.lagged(rows.withColumn("_block", self.block), **lags)
            .withColumn(
                "_is_head", F.row_number().over(block_ordering.window()) <= max_offset
            )
            .withColumn(
                "_is_tail",
                F.lead("_block", max_offset).over(block_ordering.window()).isNull(),
            )
        )
        boundary_rows = flagged.where(F.col("_is_head") | F.col("_is_tail"))
        head_rows = super().lagged(boundary_rows, **lags).where("_is_head")
        return (
            flagged.where(~F.col("_is_head"))
            .union(head_rows)
            .select(*rows.columns, *lags)
        )

    def overall(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Aggregate per key and join the result back."""
        materialized = materialize(rows)
        agg_exprs = [agg.fold(agg.value).alias(name) for name, agg in aggs.items()]
        return self.joined(
            materialized, materialized.groupBy(*self.keys).agg(*agg_exprs)
        )

    def joined(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to ``lookup`` in a way that lets adaptive query execution split skewed keys."""
        return attach(rows, lookup, self.keys, how)


OrderedStep = Callable[[DataFrame, Ordering], DataFrame]


def in_order(
    rows: DataFrame, ordering: BlockedOrdering, work: OrderedStep
) -> DataFrame:
    """Apply ``work`` to materialized ``rows``, using blocks only for hot keys."""
    plain_ordering = Ordering(ordering.keys, ordering.order)
    return apply_per_key(
        rows,
        ordering.keys,
        lambda df: work(df, plain_ordering),
        lambda df: work(df, ordering),
    )
