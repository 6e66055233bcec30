"""Check that single-window and blocked ordered operations match a plain Python reference."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from bidlens.operators import skew
from bidlens.operators.ordering import BlockedOrdering, in_order, max_of, min_of, sum_of
from bidlens.schemas import LONG, TEXT, build_schema
from tests.support import small_limits, create_df_from_tuples, values


def generate_sparse_series():
    """Generate series with wide position gaps, so that blocks hold many rows, one row or none."""
    rng = random.Random(3)
    positions_by_key = {
        "hot": [*range(-9, 30), 55, 81, 82, 140],
        "small": [4, 9, 70],
        "single": [0],
    }
    return {
        key: [(position, rng.choice([None, *range(-5, 6)])) for position in positions]
        for key, positions in positions_by_key.items()
    }


def brute_force(key, rows):
    numbers = [number for _, number in rows]
    for index, (position, _) in enumerate(rows):
        exclusive_prefix = [number for number in numbers[:index] if number is not None]
        inclusive_prefix = [
            number for number in numbers[: index + 1] if number is not None
        ]
        yield (
            key,
            position,
            sum(inclusive_prefix) if inclusive_prefix else None,
            min(inclusive_prefix, default=None),
            max(exclusive_prefix, default=None),
            numbers[index - 1] if index >= 1 else None,
            numbers[index - 2] if index >= 2 else None,
            index,
            len(rows),
        )


def all_steps(rows, order):
    number = F.col("number")
    rows = order.running(rows, total=sum_of(number), least=min_of(number))
    rows = order.running(rows, inclusive=False, greatest_before=max_of(number))
    rows = order.lagged(rows, one_before=("number", 1), two_before=("number", 2))
    rows = order.numbered(rows, "index", start=0)
    return order.overall(rows, size=sum_of(F.lit(1))).drop("number")


@pytest.fixture
def rows(spark):
    records = [
        (key, *row)
        for key, series in generate_sparse_series().items()
        for row in series
    ]
    return create_df_from_tuples(
        spark, records[::-1], build_schema(key=TEXT, position=LONG, number=LONG)
    )


def order_by_position(*keys):
    return BlockedOrdering(keys, ["position"], F.floor(F.col("position") / 10))


@pytest.mark.parametrize("hot_key_rows, broadcast_keys", [(999, 9), (5, 9), (0, 0)])
def test_window_operations_match_brute_force(rows, hot_key_rows, broadcast_keys):
    with small_limits(hot_key_rows), patch.object(
        skew, "BROADCAST_KEYS", broadcast_keys
    ):
        result = in_order(rows, order_by_position("key"), all_steps)
    expected = [
        row
        for entry in sorted(generate_sparse_series().items())
        for row in brute_force(*entry)
    ]
    assert values(result.orderBy("key", "position")) == expected


def test_ordering_without_partition_keys_is_global(rows):
    order = order_by_position().then_by("key")
    result = order.lagged(
        order.numbered(rows, "index", start=0), index_before=("index", 1)
    )
    actual = values(result.orderBy("position", "key"), "index", "index_before")
    assert actual == [(0, None)] + [
        (index, index - 1) for index in range(1, rows.count())
    ]


def test_hot_key_is_split_across_partitions(spark, rows):
    def get_partition_ids(df, order):
        grouped_df = df.groupBy("key", "position").count()
        return grouped_df.select("key", F.spark_partition_id().alias("task"))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with small_limits(hot_key_rows=5):
            partition_ids_df = in_order(
                rows, order_by_position("key"), get_partition_ids
            )
        partition_counts = dict(
            values(partition_ids_df.groupBy("key").agg(F.count_distinct("task")))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_counts["hot"] > 4 and partition_counts["small"] == 1


def test_attach_matches_null_join_keys(spark):
    rows = create_df_from_tuples(
        spark, [(None,), ("a",), ("b",)], build_schema(key=TEXT)
    )
    lookup = create_df_from_tuples(
        spark, [(None, 1), ("a", 2)], build_schema(key=TEXT, number=LONG)
    )
    assert dict(values(skew.attach(rows, lookup, ["key"], "left"))) == {
        None: 1,
        "a": 2,
        "b": None,
    }
