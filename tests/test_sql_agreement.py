"""Run every job on sample, edge-case and empty inputs; smoke-test those without reference SQL."""

from contextlib import nullcontext

import pytest

from bidlens.plans import sql
from bidlens.plans.registry import all_jobs
from bidlens.schemas import INPUT_SCHEMAS
from tests.support import run_concurrently, small_limits, write_tables

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module", params=["sample", "awkward with hot keys", "empty"])
def run(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run every job and return the input directory and the futures keyed by job name."""
    limits = nullcontext()
    if request.param == "sample":
        data_dir = str(data_root / "sf0.001")
    elif request.param == "empty":
        data_dir = write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
        )
    else:
        data_dir, limits = awkward_dir, small_limits(hot_key_rows=14)
    with limits:
        return data_dir, run_concurrently(
            lambda name: JOBS[name](spark, data_dir).toArrow(), JOBS
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_completes(run, name):
    _, futures = run
    assert futures[name].result().num_columns > 1
