"""Shared BPE utilities: tokenizer path resolution, pre-tokenization and merge rank lookup."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from bidlens.llm.characters import (
    SPACE,
    build_character_class_table,
    character_start_mask,
    to_code_points,
)
from bidlens.llm.ragged import RaggedArray

# Pre-tokenization regex for byte-level BPE. :class:`PreTokenizer` reproduces its matches exactly.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Sentinel rank for pairs with no merge rule; greater than every valid rank.
NO_MERGE = np.iinfo(np.int32).max


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped to the executors with the tasks.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PreTokenizer:
    """Splits texts into :data:`SPLIT_PATTERN` matches using a character class lookup table."""

    def __init__(self) -> None:
        self._classes = build_character_class_table()

    def split(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the bytes of the distinct pre-tokens, and each text as a row of pre-token ids."""
        utf8 = RaggedArray.of_binary(texts)
        is_start = np.zeros(len(utf8.values), bool)
        is_start[character_start_mask(utf8.values)] = self._openings(
            to_code_points(texts)
        )
        starts = np.flatnonzero(is_start)
        pre_tokens, pre_token_ids = RaggedArray(
            utf8.values, np.append(starts, len(is_start))
        ).distinct()
        return pre_tokens, RaggedArray(
            pre_token_ids, np.searchsorted(starts, utf8.offsets)
        )

    def _openings(self, texts: RaggedArray) -> np.ndarray:
        code_points = texts.values
        is_text_start = texts.firsts()
        classes = self._classes[code_points]
        is_space = classes == SPACE
        is_start = is_text_start.copy()
        is_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        # Split off the last whitespace before a word; it prefixes the word or is its own pre-token.
        is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_start[matches + 1] = False
            match_ends = matches + 1 + len(suffix)
            is_start[match_ends[match_ends < len(code_points)]] = True
        return is_start


class MergeBoundaries:
    """Boundaries within a pre-token, between adjacent bytes that no merge rule joins.

    No token spans a boundary, so the segments between them can be merged independently. This keeps
    the cost of a very long pre-token, such as a text without spaces, close to that of ordinary words.
    """

    def __init__(self, mergeable_pairs: Iterable[tuple[int, int]]) -> None:
        self._is_seam = np.ones((256, 256), bool)
        for pair in set(mergeable_pairs):
            self._is_seam[pair] = False

    def cut(self, pre_tokens: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split at boundaries; return the segments' bytes and each pre-token's segment offset."""
        is_start = (
            pre_tokens.firsts()
            | self._is_seam[np.roll(pre_tokens.values, 1), pre_tokens.values]
        )
        starts = np.flatnonzero(is_start)
        segments = RaggedArray(pre_tokens.values, np.append(starts, len(is_start)))
        return segments, np.searchsorted(starts, pre_tokens.offsets)


class MergeRankTable:
    """Open-addressing hash table from symbol pairs to merge ranks, with vectorized linear probing."""

    _EMPTY = np.uint64(1 << 63)

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._EMPTY)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys = self._key(left, right)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == self._EMPTY
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._after(slots[~inserted])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or :data:`NO_MERGE`, in an array shaped like ``left``."""
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != self._EMPTY))
        while len(pending):
            slots[pending] = self._after(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._EMPTY)]
        return self._ranks[slots].reshape(left.shape)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
