"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is inserted into three cells of a small sketch. Subtracting the sketches of
two versions cancels their shared paragraphs, regardless of document length, and peeling the pure
cells (those holding a single digest) recovers the rest (Eppstein, Goodrich, Uyeda and Varghese,
2011). No shuffle is required.

A paragraph is a line stripped of surrounding whitespace. Blank lines and order are ignored, but
duplicates count. A paragraph's digest is its XXH64, seeded with its number of prior occurrences.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from bidlens.llm.batches import annotate
from bidlens.llm.ragged import RaggedArray, mix64

# Cells per stored fingerprint; enough to decode about half as many differing paragraphs.
NUM_CELLS = 24

_NUM_SUBTABLES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"


def paragraph_digests(texts: pa.Array) -> RaggedArray:
    """Return the paragraph digests of each text."""
    digests, paragraph_counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        seen: dict[bytes, int] = {}
        paragraphs = list(filter(None, map(bytes.strip, text.splitlines())))
        for paragraph in paragraphs:
            seen[paragraph] = occurrence = seen.get(paragraph, -1) + 1
            digests.append(xxh64_intdigest(paragraph, occurrence))
        paragraph_counts.append(len(paragraphs))
    return RaggedArray.of_lengths(np.array(digests, np.uint64), paragraph_counts)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _insert_digests(
    sketches: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs
) -> None:
    """Insert each digest into one cell per subtable of its row, seeding the hash by sketch size."""
    subtable_size = sketches.shape[1] // _NUM_SUBTABLES
    checksums = _checksum(digests)
    for subtable in range(_NUM_SUBTABLES):
        buckets = mix64(digests + np.uint64(sketches.shape[1] + subtable)) % np.uint64(
            subtable_size
        )
        cells = rows, subtable * subtable_size + buckets.astype(np.int64)
        np.add.at(sketches["count"], cells, signs)
        np.bitwise_xor.at(sketches["digests"], cells, digests)
        np.bitwise_xor.at(sketches["checks"], cells, checksums)


def _build_sketches(digests: RaggedArray, cells: int) -> np.ndarray:
    sketches = np.zeros((len(digests), cells), _CELL_DTYPE)
    _insert_digests(sketches, digests.owners(), digests.values, 1)
    return sketches


def _decode_differences(
    old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a mask of fully decoded rows, and their diffs as row indices, digests and signs."""
    diff = old.copy()
    diff["count"] -= new["count"]
    diff["digests"] ^= new["digests"]
    diff["checks"] ^= new["checks"]
    peeled = []
    # Each pass permanently empties a cell of every unfinished row, which bounds the pass count.
    for _ in range(diff.shape[1]):
        rows, cells = np.nonzero(np.abs(diff["count"]) == 1)
        candidates = diff[rows, cells]
        pure = np.flatnonzero(candidates["checks"] == _checksum(candidates["digests"]))
        # A digest may appear in several pure cells, so deduplicate to remove it only once.
        dedup_keys = mix64(candidates["digests"][pure]) + rows[pure].astype(np.uint64)
        pure = pure[np.unique(dedup_keys, return_index=True)[1]]
        peeled.append(
            (rows[pure], candidates["digests"][pure], candidates["count"][pure])
        )
        if not len(pure):
            break
        _insert_digests(
            diff, rows[pure], candidates["digests"][pure], -candidates["count"][pure]
        )
    is_decoded = ~diff.view(np.uint8).any(axis=1)
    rows, digests, signs = map(np.concatenate, zip(*peeled))
    return is_decoded, [array[is_decoded[rows]] for array in (rows, digests, signs)]


def _summarize_differences(
    old_sizes: np.ndarray, rows, digests, signs
) -> list[pa.Array]:
    """Return the Jaccard similarity of each row's versions, and the removed and added digests."""
    order = np.lexsort((digests.view(np.int64), rows))
    changes = RaggedArray.of_lengths(
        digests[order], np.bincount(rows, minlength=len(old_sizes))
    )
    removed = changes.where(signs[order] > 0)
    added = changes.where(signs[order] < 0)
    similarity = 1 - changes.lengths / np.maximum(old_sizes + added.lengths, 1)
    list_buffers = (
        (diff.offsets, diff.values.view(np.int64)) for diff in (removed, added)
    )
    return [
        pa.array(similarity),
        *(pa.ListArray.from_arrays(*buffers) for buffers in list_buffers),
    ]


def _reconcile(old: RaggedArray, new: RaggedArray, cells: int) -> list[pa.Array]:
    """Return :func:`_summarize_differences` for every row, plus the number of cells it needed.

    Rows that fail to decode are retried with twice as many cells.
    """
    pending, cells_used, peeled = np.arange(len(old)), np.zeros(len(old), np.int32), []
    while len(pending):
        is_decoded, (rows, *changes) = _decode_differences(
            *(_build_sketches(version.take(pending), cells) for version in (old, new))
        )
        peeled.append((pending[rows], *changes))
        cells_used[pending] = cells
        pending, cells = pending[~is_decoded], 2 * cells
    return [
        *_summarize_differences(old.lengths, *map(np.concatenate, zip(*peeled))),
        pa.array(cells_used),
    ]


def _serialize_sketches(sketches: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(row) for row in sketches.view(np.uint8)], pa.string()
    )


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_SUBTABLES}")


def fingerprint(
    docs: DataFrame,
    versions: Sequence[str] = (),
    cells: int = NUM_CELLS,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` (base64 sketch) of each full text and diff against other ``versions``.

    Each text column in ``versions`` becomes a struct of its own ``fingerprint``, its ``likeness``
    (Jaccard similarity of the paragraphs, 1 if neither has any), the digests ``removed`` from and
    ``added`` to ``text``, and the number of ``cells`` needed to decode them. Decoding is retried
    with larger sketches until it succeeds.

    Null text is treated as empty. Every row, including duplicates, is returned with its ``keep``
    columns (all by default). Existing columns with the same name as an output column are replaced.
    Empty input produces an empty result.
    """
    _validate_cell_count(cells)
    field_names = ["fingerprint", "likeness", "removed", "added", "cells"]

    def fingerprint_batch(*columns: pa.Array) -> list[pa.Array]:
        old, *other_versions = map(paragraph_digests, columns)
        diffs = (
            [
                _serialize_sketches(_build_sketches(new, cells)),
                *_reconcile(old, new, cells),
            ]
            for new in other_versions
        )
        structs = [pa.StructArray.from_arrays(arrays, field_names) for arrays in diffs]
        return [_serialize_sketches(_build_sketches(old, cells)), *structs]

    struct_type = f"struct<fingerprint string, {_DIFF_SCHEMA}, cells int>"
    fields = ["fingerprint string", *(f"`{name}` {struct_type}" for name in versions)]
    return annotate(docs, fingerprint_batch, ", ".join(fields), [text, *versions], keep)


def diff_sketches(
    df: DataFrame,
    old_col: str,
    new_col: str,
    cells: int = NUM_CELLS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``likeness``, ``removed`` and ``added`` from two stored fingerprints, without the texts.

    The outputs are null if either fingerprint is null, corrupt or does not have ``cells`` cells,
    or if the diff is too large to decode. Rows and columns are preserved as in :func:`fingerprint`.
    """
    _validate_cell_count(cells)

    def diff_batch(*columns: pa.Array) -> list[pa.Array]:
        sketches = np.zeros((2, len(columns[0]), cells), _CELL_DTYPE)
        is_valid = np.ones(len(columns[0]), bool)
        for version_sketches, column in zip(sketches, columns):
            is_valid &= np.asarray(pc.match_substring_regex(column, "^[0-9A-Za-z+/]*$"))
            is_valid &= (
                3 * np.asarray(pc.binary_length(column))
                == 4 * cells * _CELL_DTYPE.itemsize
            )
            sketch_bytes = base64.b64decode(
                "".join(column.filter(is_valid).to_pylist())
            )
            version_sketches[is_valid] = np.frombuffer(
                sketch_bytes, _CELL_DTYPE
            ).reshape(-1, cells)
        is_decoded, peeled = _decode_differences(*sketches)
        result_indices = pa.array(
            np.arange(len(is_decoded)), mask=~(is_decoded & is_valid)
        )
        old_sizes = sketches[0]["count"].sum(axis=1) // _NUM_SUBTABLES
        return [
            column.take(result_indices)
            for column in _summarize_differences(old_sizes, *peeled)
        ]

    return annotate(df, diff_batch, _DIFF_SCHEMA, [old_col, new_col], keep)
