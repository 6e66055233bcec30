"""Test helpers for building input tables and comparing results."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.operators import ordering, skew
from bidlens.plans import sql
from bidlens.schemas import INPUT_SCHEMAS
from bidlens.sources import files


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of input table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_df_from_tuples(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers to read them."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table under ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(statement, data_dir):
    """Run DuckDB SQL over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def values(df, *columns):
    """Collect rows in order as tuples, or as scalars when a single column is requested."""
    rows = df.select(*columns or "*").collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _sorted_rows(table):
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [repr(row[name]) for name in non_float_columns],
    )


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same rows in any order, with a 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if isinstance(value, float):
                value = pytest.approx(value, rel=1e-9, abs=1e-9)
            assert (
                actual_row[name] == value
            ), f"{name} differs: {actual_row} != {expected_row}"


def assert_matches_sql(df, query_name, data_dir):
    assert_same_rows(
        df.toArrow(), run_duckdb_query(sql.build_statement(query_name), data_dir)
    )


def run_concurrently(func, names):
    """Return completed ``func(name)`` futures by name. Threaded, as small jobs leave cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def small_limits(hot_key_rows):
    """Lower the hot-key threshold and block width so small inputs trigger skew handling."""
    with patch.object(skew, "HOT_KEY_ROWS", hot_key_rows), patch.object(
        ordering, "BLOCK_WIDTH", 4
    ):
        yield


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stopped_before_commit(table):
    """Inject and expect a crash after ``table``'s files are written but before the commit."""
    create_marker = files.create_marker

    def failing_create_marker(spark, path):
        if f"/_staging/{table}/" in path or f"/{table}/_published/" in path:
            raise Stopped(table)
        create_marker(spark, path)

    with patch.object(files, "create_marker", failing_create_marker), pytest.raises(
        Stopped
    ):
        yield


@contextmanager
def stopped_among_moves(table):
    """Inject and expect a crash after only the first of ``table``'s staged files is moved."""
    move_over, moved = files.move_over, []

    def failing_move_over(spark, source, target):
        if f"/_staging/{table}/" in source:
            if moved:
                raise Stopped(table)
            moved.append(source)
        move_over(spark, source, target)

    with patch.object(files, "move_over", failing_move_over), pytest.raises(Stopped):
        yield


def write_file(path, text, modified_at):
    """Write ``text`` and set the mtime to ``modified_at`` in the test session's time zone."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    timestamp = modified_at.replace(tzinfo=ZoneInfo("America/New_York")).timestamp()
    os.utime(path, (timestamp, timestamp))
