"""Variable-length rows stored as flat values and offsets, used by tasks for words and tokens."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def of_binary(cls, strings: pa.Array, dtype=np.uint8) -> RaggedArray:
        """Read the bytes of an Arrow string or binary array as ``dtype``. Nulls are unsupported."""
        strings = strings.cast(pa.large_binary())
        if not len(strings):
            return cls.of_lengths(np.empty(0, dtype), [])
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        arrays = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row lengths and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row to one value with ``operation``; empty rows yield zero."""
        is_nonempty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][is_nonempty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        value_indices = RaggedArray.of_ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving all rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def spell(self, row_indices: RaggedArray) -> RaggedArray:
        """Gather and concatenate the rows referenced by each row of ``row_indices``."""
        gathered = self.take(row_indices.values)
        return RaggedArray(gathered.values, gathered.offsets[row_indices.offsets])

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.of_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that total under ``limit``, excluding their last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
