"""Byte-level BPE encoding and decoding from a rank file, compatible with tiktoken.

The distinct pre-tokens of a slice are split at boundaries no merge can cross, then bucketed by
length into padded matrices. Each pass merges the leftmost lowest-rank pair in every row, compacts
the rows and drops those that are finished. No shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidlens.llm.batches import annotate
from bidlens.llm.ragged import RaggedArray
from bidlens.llm.vocabulary import (
    NO_MERGE,
    MergeRankTable,
    PreTokenizer,
    MergeBoundaries,
)

# Matrix widths. The cost per row is quadratic in its width, so longer segments use a heap.
_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
_PADDING = -1


class ByteBpe:
    """BPE tokenizer loaded from a rank file.

    Each line holds a base64-encoded token and its rank, which is also its token id.
    """

    def __init__(self, ranks_path: str) -> None:
        lines = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        tokens_by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens_by_id[rank] = token
        self._tokens = RaggedArray.of_binary(pa.array(tokens_by_id))
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Any two symbols that concatenate to a token can merge, so consider every split point.
        splits = [
            (ranks[token[:pos]], ranks[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        ]
        self._pair_ranks = MergeRankTable(*np.array(splits, np.int32).reshape(-1, 3).T)
        self._seams = MergeBoundaries(chain.from_iterable(map(pairwise, ranks)))
        self._pre_tokenizer = PreTokenizer()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        pre_tokens, indices = self._pre_tokenizer.split(texts)
        vocab_ids = (
            pc.index_in(pre_tokens.to_binary(), self._tokens.to_binary())
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = vocab_ids >= 0
        segments, segment_offsets = self._seams.cut(
            pre_tokens.where(np.repeat(~in_vocab, pre_tokens.lengths))
        )
        merged = self._merge(segments)
        id_offsets = merged.offsets[segment_offsets]
        ids = np.insert(
            merged.values, id_offsets[:-1][in_vocab], vocab_ids[in_vocab]
        ).astype("<u4")
        return RaggedArray.of_lengths(ids, np.diff(id_offsets) + in_vocab).spell(
            indices
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        return self._tokens.spell(ids.where(ids.values < len(self._tokens)))

    def _merge(self, segments: RaggedArray) -> RaggedArray:
        symbols = segments.holding(self._byte_ids[segments.values])
        buckets = np.searchsorted(_WIDTHS, segments.lengths)
        # Write each segment's ids starting at its byte offset; unused slots remain padding.
        merged = np.full(len(symbols.values), _PADDING, np.int32)
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            if bucket < len(_WIDTHS):
                ids = self._merge_in_matrix(symbols.take(rows), _WIDTHS[bucket])
            else:
                id_rows = [
                    self._merge_by_heap(row.tobytes()) for row in segments.take(rows)
                ]
                ids = RaggedArray.of_lengths(
                    np.concatenate(id_rows), [len(row) for row in id_rows]
                )
            merged[
                RaggedArray.of_ranges(segments.offsets[rows], ids.lengths).values
            ] = ids.values
        return segments.holding(merged).where(merged != _PADDING)

    def _merge_in_matrix(self, segments: RaggedArray, width: int) -> RaggedArray:
        # A column of padding on either side gives every symbol two neighbours.
        symbols = np.full((len(segments), width + 2), _PADDING, np.int32)
        symbols[segments.owners(), segments.places() + 1] = segments.values
        ranks = self._pair_ranks(symbols[:, :-1], symbols[:, 1:])
        finished = np.full_like(symbols, _PADDING)
        active_rows = np.arange(len(segments))
        while len(active_rows):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != NO_MERGE
            finished[active_rows[~can_merge], : symbols.shape[1]] = symbols[~can_merge]
            active_rows, symbols, ranks, pos, min_ranks = (
                array[can_merge]
                for array in (active_rows, symbols, ranks, pos, min_ranks)
            )
            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            symbols = np.where(shift_mask, symbols[:, 1:], symbols[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(pos))
            symbols[rows, pos] = min_ranks
            ranks[rows, pos - 1] = self._pair_ranks(symbols[rows, pos - 1], min_ranks)
            ranks[rows, pos] = self._pair_ranks(min_ranks, symbols[rows, pos + 1])
        token_mask = finished != _PADDING
        return RaggedArray.of_lengths(finished[token_mask], token_mask.sum(axis=1))

    def _merge_by_heap(self, segment: bytes) -> list[int]:
        """Apply the same merges in the same order as :meth:`_merge_in_matrix`, in O(n log n)."""
        size = len(segment)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                rank = self._ranks.get(segment[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[segment[start:end]] for start, end in enumerate(ends) if end
        ]


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``token_ids``: the ids of each full text, packed as little-endian uint32 values.

    No special tokens are used. Null or empty text produces no ids, and rank ties merge leftmost
    first. All rows, including duplicates, are returned with their ``keep`` columns (default: all).
    New columns replace existing ones of the same name. Empty input returns an empty DataFrame.
    """
    tokenizer = ByteBpe(ranks_path)
    return annotate(
        docs,
        lambda texts: [tokenizer.encode(texts).to_binary()],
        "token_ids binary",
        text,
        keep,
    )


def decode(
    df: DataFrame,
    ranks_path: str,
    ids_col: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``decoded``: the bytes decoded from token ids packed as in :func:`encode`.

    Null ids decode to empty bytes, and out-of-vocabulary ids are skipped. Rows and columns are
    preserved as in :func:`encode`.
    """
    tokenizer = ByteBpe(ranks_path)

    def decode_slice(packed_ids: pa.Array) -> list[pa.Array]:
        return [tokenizer.decode(RaggedArray.of_binary(packed_ids, "<u4")).to_binary()]

    return annotate(df, decode_slice, "decoded binary", ids_col, keep)


def round_trip(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode` in one pass and one worker process."""
    tokenizer = ByteBpe(ranks_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids.to_binary(), tokenizer.decode(ids).to_binary()]

    return annotate(
        docs, encode_and_decode, "token_ids binary, decoded binary", text, keep
    )
