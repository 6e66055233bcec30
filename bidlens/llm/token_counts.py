"""Exact token counts for a ``tokenizers`` byte-level BPE file, without materializing token ids.

The distinct pre-tokens of a batch are stored in one ragged array. Each pass applies every
pre-token's lowest-ranked merge at all matching positions at once; when no merges remain, its
symbols are counted. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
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


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 onward."""
    fallback = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE without a normalizer can be counted"
        )


class TokenCounter:
    """Counts tokens using the merges and added tokens of a ``tokenizer.json``."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_bytes())
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        merge_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        left, right, self._merged = merge_ids.reshape(-1, 3).T
        self._pair_ranks = MergeRankTable(left, right, np.arange(len(merges)))
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        self._byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
        self._seams = MergeBoundaries(
            (char_to_byte[a[-1]], char_to_byte[b[0]]) for a, b in pairs
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = "|".join(map(re.escape, reversed(added_tokens)))
        self._pre_tokenizer = PreTokenizer()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Each occurrence of an added token counts as one."""
        if not self._added:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._added)
        parts_per_text = pc.list_value_length(parts).to_numpy()
        ordinary_counts = RaggedArray.of_lengths(
            self._count_ordinary(parts.flatten()), parts_per_text
        )
        return ordinary_counts.reduce() + parts_per_text - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, pre_token_ids = self._pre_tokenizer.split(texts)
        segments, segment_offsets = self._seams.cut(pre_tokens)
        symbols = segments.holding(self._byte_ids[segments.values])
        counts = RaggedArray(self._surviving_symbols(symbols), segment_offsets).reduce()
        return pre_token_ids.holding(counts[pre_token_ids.values]).reduce()

    def _surviving_symbols(self, segments: RaggedArray) -> np.ndarray:
        symbols, lengths = segments.values, segments.lengths
        counts = lengths.copy()
        active = np.arange(len(segments))
        is_last = np.roll(segments.firsts(), -1)
        # Merge rank of each symbol paired with the next symbol in its segment.
        ranks = np.where(
            is_last, NO_MERGE, self._pair_ranks(symbols, np.roll(symbols, -1))
        )
        while len(active):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            keep_mask[merge_idx + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx] = True
            has_merge = min_ranks != NO_MERGE
            active = active[has_merge]
            lengths = np.add.reduceat(keep_mask, starts)[has_merge]
            counts[active] = lengths
            symbols, ranks, is_last, changed = (
                array[keep_mask] for array in (symbols, ranks, is_last, changed)
            )
            ranks[is_last] = NO_MERGE
            stale_idx = np.flatnonzero((changed | np.roll(changed, -1)) & ~is_last)
            ranks[stale_idx] = self._pair_ranks(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
        return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a consecutive run (as in ``aaaa``), starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without adding BOS or EOS tokens.

    Null and empty texts have zero bytes and tokens, and overlapping identical pairs merge left to
    right. All rows, including duplicates, are returned with their ``keep`` columns (default: all);
    existing columns with an output name are overwritten. Empty input produces empty output.
    """
    counter = TokenCounter(tokenizer_path)

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), counter.count(texts)]

    return annotate(docs, count_batch, "n_bytes long, n_tokens long", text, keep)
