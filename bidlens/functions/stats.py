"""Aggregates whose edge cases do not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(name: str) -> Column:
    """Return the unrounded mean. ``avg`` would round a decimal column to six places."""
    return F.try_divide(F.sum(name).cast("double"), F.count(name))


def all_equal(name: str) -> Column:
    """Check whether all non-null values are equal; true if there are none."""
    return F.min(name).eqNullSafe(F.max(name))


def sample_stddev(name: str) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if all equal."""
    stddev = F.when(all_equal(name), 0.0).otherwise(F.stddev_samp(name))
    return F.when(F.count(name) > 1, stddev)


def summary_stats(name: str, with_deviation: bool = True) -> list[Column]:
    """Return the ``min_``, ``max_``, ``avg_`` and optional ``stddev_`` aggregates of a column."""
    columns = [
        F.min(name).alias(f"min_{name}"),
        F.max(name).alias(f"max_{name}"),
        mean(name).alias(f"avg_{name}"),
    ]
    return (
        [*columns, sample_stddev(name).alias(f"stddev_{name}")]
        if with_deviation
        else columns
    )


def flag_ratio(name: str) -> Column:
    """Return the fraction of all rows that are true, as a decimal rounded half up to 3 places."""
    return F.round(F.count_if(name).cast("decimal(19,0)") / F.count("*"), 3).cast(
        "decimal(4,3)"
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
