"""Tests for Spark local property inheritance and error propagation in concurrent steps."""

from unittest.mock import Mock

import pytest

from bidlens.session import run_concurrently


def test_concurrent_steps_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty("owner"), lambda: 2
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == ["nightly", 2]


def test_step_exception_propagates_after_other_steps_run(spark):
    other_step = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: other_step())
    other_step.assert_called_once()
