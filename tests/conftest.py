"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from bidlens.session import build_session
from tests import awkward
from tests.support import small_limits, write_tables

# Property tests share the machine with Spark, so run them deterministically and without deadlines.
settings.register_profile(
    "shared",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.hadoop.fs.viewfs.mounttable.store.link./tests": spark_dir.parent.as_uri(),
            # Use a zone with DST to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def mounted(tmp_path):
    """Return ``tmp_path`` as a ViewFS URI, accessible only through the Hadoop FileSystem API."""
    return f"viewfs://store/tests/{tmp_path.name}"


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request):
    """Run a test with default limits, then with limits that make every repeated key a hot key."""
    if request.param == "hot keys":
        with small_limits(hot_key_rows=1):
            yield
    else:
        yield
