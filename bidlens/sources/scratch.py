"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That cuts lineage, survives the loss of any
executor, and gives the optimizer true sizes and column pruning for what follows. Each result gets a
new folder, which is removed when its :func:`scratch_scope`, or else the application, ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources import files

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/bidlens/{prefix}-{uuid.uuid4().hex}"


def _write_scratch(df: DataFrame, spark: SparkSession) -> tuple[DataFrame, str]:
    scratch_dir = new_scratch_path(spark, "scratch")
    df.write.parquet(scratch_dir)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    else:
        fs, path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir), scratch_dir


def _delete_scratch(spark: SparkSession, scratch_dir: str) -> None:
    fs, path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.delete(path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given."""
    return _write_scratch(df, spark or df.sparkSession)[0]


def iterate(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and deleting the previous one."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        df, scratch_dir = _write_scratch(step(df), spark)
        if previous_dir:
            _delete_scratch(spark, previous_dir)
        previous_dir = scratch_dir
    return df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that :func:`materialize` created within the block."""
    scoped_dirs: list[str] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            _delete_scratch(spark, scratch_dir)
