"""Output tables stay consistent across interrupted writes, retries and many small writes."""

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidlens.schemas import INT, TEXT, build_schema
from bidlens.sources import files, scratch
from bidlens.sources.partitions import Partitioning
from bidlens.sources.store import VersionedTable, Table
from tests.support import (
    stopped_among_moves,
    stopped_before_commit,
    create_df_from_tuples,
    values,
)

SCHEMA = build_schema(key=TEXT, number=INT)
PARTITION_BY_INITIAL = Partitioning("initial", lambda: F.ascii("key"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df_from_tuples(spark, pairs, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["key"], PARTITION_BY_INITIAL)


def read_stored_rows(table_dir):
    columns = pq.read_table(table_dir).to_pydict()
    return sorted(zip(columns["key"], columns["number"]), key=repr)


def test_list_names_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a b,c"
    names = ["one", "t,wo}", "ž 3"]
    assert files.list_names(spark, str(directory)) == []
    directory.mkdir()
    assert files.list_names(spark, str(directory)) == []
    for name in names:
        (directory / name).touch()
    assert sorted(files.list_names(spark, f"{directory}/")) == names


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA and table.read().isEmpty()


def test_write_interrupted_before_commit_preserves_existing_data(table, rows):
    table.replace(rows(("a", 1)))
    for write in (table.replace, table.append, table.upsert):
        with stopped_before_commit("table"):
            write(rows(("a", 2)))
    assert values(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 3)))
    assert values(table.read()) == [("a", 3)]


def test_retry_after_interrupted_file_moves_appends_exactly_once(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    with stopped_among_moves("table"):
        table.append(rows(("a", 3), ("b", 4)), "monday")
    table.append(rows(("a", 3), ("b", 4)), "monday")
    assert read_stored_rows(table.root) == [("a", 1), ("a", 3), ("b", 2), ("b", 4)]


def test_version_is_published_only_after_validation_and_commit(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path / "report"))
    with pytest.raises(ValueError):
        versioned_table.replace(rows(("a", 1)), check=Mock(side_effect=ValueError))
    assert not versioned_table.exists()
    first_df = versioned_table.replace(rows(("a", 2)), "monday")
    with stopped_before_commit("report"):
        versioned_table.replace(rows(("a", 3)), "tuesday")
    assert versioned_table.is_at("monday") and not versioned_table.is_at("tuesday")
    versioned_table.replace(rows(("a", 4)))
    assert (values(first_df), values(versioned_table.read())) == (
        [("a", 2)],
        [("a", 4)],
    )


def test_append_is_idempotent_per_label(table, rows):
    for label in ("monday", "tuesday", "monday"):
        table.append(rows((label, 1)), label)
    assert read_stored_rows(table.root) == [("monday", 1), ("tuesday", 1)]


def test_upsert_replaces_or_deletes_all_rows_for_given_keys(spark, table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("ab", 8), ("b", 3), ("c", 4), (None, 5)))
    before_df = table.lookup(rows(("a", 0), ("b", 0)).select("key"))
    table.upsert(rows(("a", 6), (None, 7)), keys=rows(("a", 0), ("b", 0), (None, 0)))

    assert read_stored_rows(table.root) == [("a", 6), ("ab", 8), ("c", 4), (None, 7)]
    assert values(table.lookup(rows(("a", 0), ("b", 0)).select("key"))) == [("a", 6)]
    assert sorted(values(before_df, "number")) == [1, 2, 3]
    assert set(values(Table(spark, table.root).read(), "number")) == {4, 6, 7, 8}


def test_unaffected_partitions_are_not_read_or_rewritten(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    (unaffected_file,) = Path(table.root).glob("initial=98/*")
    # Deliberately corrupt the file so that any attempt to read it as Parquet fails.
    unaffected_file.write_text("not Parquet")
    table.upsert(rows(("a", 3)))
    assert values(table.lookup(rows(("a", 0)).select("key"))) == [("a", 3)]
    assert unaffected_file.read_text() == "not Parquet"


def test_many_small_writes_preserve_rows_with_bounded_file_count(table, rows):
    rng, expected = random.Random(5), []
    for number in range(13):
        key, deleted_key = rng.choice("abcde"), rng.choice("abcde")
        if rng.random() < 0.3:
            table.append(rows((key, number)))
        else:
            table.upsert(rows((key, number)), keys=rows((key, 0), (deleted_key, 0)))
            expected = [row for row in expected if row[0] not in (key, deleted_key)]
        expected.append((key, number))
        assert read_stored_rows(table.root) == sorted(expected, key=repr)
    table.delete(F.col("number") < 12)
    assert values(table.read(), "number") == [12]
    assert sum(path.is_file() for path in Path(table.root).parent.rglob("*")) <= 5


def test_table_supports_hadoop_only_filesystem(spark, mounted, tmp_path, rows):
    table = Table(spark, f"{mounted}/table", SCHEMA, ["key"], PARTITION_BY_INITIAL)
    table.replace(rows(("a", 1), ("ab", 2)))
    table.upsert(rows(("a", 3)))
    assert sorted(values(table.read())) == [("a", 3), ("ab", 2)]
    assert read_stored_rows(tmp_path / "table") == [("a", 3), ("ab", 2)]


def test_iterate_deletes_intermediate_files(spark):
    input_files = []

    def double_ids(df):
        input_files.extend(df.inputFiles())
        return df.select((2 * F.col("id")).alias("id"))

    assert values(scratch.iterate(spark.range(1, 2), [double_ids] * 3), "id") == [8]
    assert input_files and not any(
        Path(file.removeprefix("file://")).exists() for file in input_files
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "scratch")
