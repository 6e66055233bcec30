"""Corpus tables, stored as ``<data_dir>/<name>.parquet``, and their holdout split.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and ``toxic`` for a subset of documents; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Return the predicate ``crc32(string(doc_id)) % folds == fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
