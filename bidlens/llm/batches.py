"""Apply vectorized functions to text columns map-side, in Arrow slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlens.llm.ragged import split_by_size
from bidlens.operators.skew import spread

# Target bytes of text per slice. Texts are never split, so a longer one produces a larger slice.
SLICE_BYTES = 2 << 20


def quoted(name: str) -> Column:
    """Return the column ``name``, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    docs: DataFrame, keep: Sequence[str] | None, new_cols: Iterable[str]
) -> list[str]:
    """Return ``keep`` (default: all columns), excluding ``new_cols`` case-insensitively."""
    reserved = {name.lower() for name in new_cols}
    return [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in reserved
    ]


def numbered(names: Sequence[str]) -> list[Column]:
    """Alias the columns as ``c0``, ``c1``, etc. to avoid collisions with intermediate columns."""
    return [quoted(name).alias(f"c{index}") for index, name in enumerate(names)]


def map_slices(
    docs: DataFrame,
    text: str | Sequence[str],
    passthrough_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each slice of ``text`` and ``passthrough_cols`` and return its columns.

    Null texts are passed as empty values, and invalid UTF-8 in strings is replaced with U+FFFD.
    """
    names = [text] if isinstance(text, str) else text
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [column.fill_null("") for column in batch.columns[: len(names)]]
            sizes = sum(pc.binary_length(column).to_numpy() for column in texts)
            for start, end in split_by_size(sizes, SLICE_BYTES):
                outputs = func(
                    *(col[start:end] for col in texts + batch.columns[len(names) :])
                )
                columns = [
                    col if isinstance(col, pa.Array) else pa.array(col)
                    for col in outputs
                ]
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    text_cols = [
        quoted(name) if dtype == "binary" else F.make_valid_utf8(quoted(name))
        for name, dtype in docs.select(*map(quoted, names)).dtypes
    ]
    text_cols = [col.alias(f"text{index}") for index, col in enumerate(text_cols)]
    return spread(docs.select(*text_cols, *numbered(passthrough_cols))).mapInArrow(
        process_batches, schema
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    fields: str,
    text: str | Sequence[str] = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``fields`` computed by ``func(texts)`` to every row, including duplicates.

    ``keep`` lists the columns to pass through (default: all). A new field replaces any existing
    column with the same name, ignoring case.
    """
    new_fields = StructType.fromDDL(fields)
    num_inputs = 1 if isinstance(text, str) else len(text)
    passthrough_cols = get_passthrough_columns(docs, keep, new_fields.names)
    schema = StructType([*docs.select(numbered(passthrough_cols)).schema, *new_fields])

    def annotate_slice(*columns: pa.Array) -> list:
        return [*columns[num_inputs:], *func(*columns[:num_inputs])]

    return map_slices(docs, text, passthrough_cols, annotate_slice, schema).toDF(
        *passthrough_cols, *new_fields.names
    )


def build_struct_list_array(
    offsets: np.ndarray, fields: Mapping[str, np.ndarray | pa.Array]
) -> pa.Array:
    """Build an array-of-struct column whose row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
