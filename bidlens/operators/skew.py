"""Helpers that preserve parallelism under data skew.

One auction, bidder, item or capture can dominate a table. A window or join on that key alone would
send all its rows to one task, so the operators use these helpers instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# A key with more rows than this is hot, and its rows are never shuffled into a single task.
HOT_KEY_ROWS = 50_000
# Maximum number of hot keys to broadcast. Larger sets use a shuffle join.
BROADCAST_KEYS = 100_000

_SHUFFLE_PLAN_MARKER = "AdaptiveSparkPlan"

Step = Callable[[DataFrame], DataFrame]


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key
    regardless of how many duplicates it holds.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregated lookup normally does not. Null-safe equality forces its own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Step,
    hot_key_transform: Step | None = None,
) -> DataFrame:
    """Apply a per-key ``transform``, using a single shuffle for all but the hot keys.

    Regular keys are repartitioned once, and every window, aggregation and join in ``transform``
    that includes the key reuses that partitioning. Hot keys are processed separately by
    ``hot_key_transform`` (default: ``transform``), which must not send a whole key to one task.

    Rows are counted per key first, so ``rows`` should be materialized if costly to compute.
    """
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = key_counts.where(F.col("_rows") > HOT_KEY_ROWS).select(*keys)
    collected_keys = hot_keys.take(BROADCAST_KEYS + 1)
    if not collected_keys:
        return transform(rows.repartition(*keys))
    log.info(
        "Setting %d or more hot values of %s apart",
        len(collected_keys),
        ", ".join(keys),
    )
    if len(collected_keys) <= BROADCAST_KEYS:
        arrow_table = pa.table(
            [*map(list, zip(*collected_keys))], schema=to_arrow_schema(hot_keys.schema)
        )
        hot_keys = F.broadcast(
            rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        )
    else:
        hot_keys = materialize(hot_keys)
    regular_rows = attach(rows, hot_keys, keys, "left_anti").repartition(*keys)
    hot_rows = attach(rows, hot_keys, keys, "left_semi")
    return transform(regular_rows).unionByName(
        (hot_key_transform or transform)(hot_rows)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Inputs with more partitions than half the core count are unchanged, so large inputs are not
    shuffled. So are inputs that come from a shuffle, since checking their partition count would
    run that shuffle an extra time.
    """
    if (
        rows.isStreaming
        or rows._jdf.queryExecution().executedPlan().nodeName() == _SHUFFLE_PLAN_MARKER
    ):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > num_cores
        else rows.repartition(num_cores)
    )
