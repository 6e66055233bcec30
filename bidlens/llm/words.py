"""Tokenize texts into lowercase words and compute hashed character-level features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlens.llm.characters import to_code_points, build_lowercase_table
from bidlens.llm.ragged import RaggedArray, mix64

_HASH_BASE = np.uint64(0x100000001B3)
_BOUNDARY = 1


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    ``spellings`` holds the code points of each distinct word, and ``texts`` holds one row of word
    IDs per text. ``starts`` and ``ends`` are each token's code point offsets within its text.
    """

    spellings: RaggedArray
    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def runs(self, tags: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return the first (grouped by text) and last token indices of each run of equal tags."""
        run_starts = np.flatnonzero(self.texts.firsts() | (tags != np.roll(tags, 1)))
        run_ends = np.append(run_starts, len(tags))[1:] - 1
        return (
            RaggedArray(run_starts, np.searchsorted(run_starts, self.texts.offsets)),
            run_ends,
        )


class WordSplitter:
    """Tokenizer that treats each run of letters and combining marks as a word."""

    def __init__(self) -> None:
        self._folded = build_lowercase_table()

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        code_points = to_code_points(texts)
        lowercased = self._folded[code_points.values]
        is_text_start = code_points.firsts()
        in_word = lowercased != 0
        starts = np.flatnonzero(in_word & (is_text_start | ~np.roll(in_word, 1)))
        ends = np.flatnonzero(in_word & np.roll(is_text_start | ~in_word, -1)) + 1
        spellings, word_ids = RaggedArray.of_lengths(
            lowercased[in_word], ends - starts
        ).distinct()
        tokens = RaggedArray(word_ids, np.searchsorted(starts, code_points.offsets))
        text_offsets = np.repeat(code_points.offsets[:-1], tokens.lengths)
        return TokenizedTexts(
            spellings, tokens, starts - text_offsets, ends - text_offsets
        )


def hash_words(spellings: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    indexed_chars = (
        spellings.places().astype(np.uint64) << np.uint64(32) | spellings.values
    )
    return spellings.holding(mix64(indexed_chars)).reduce()


def spelling_features(
    spellings: RaggedArray, gram_sizes: range, affix_sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word IDs, feature hashes) for words, character n-grams, prefixes and suffixes."""
    yield np.arange(len(spellings)), hash_words(spellings)
    lengths = spellings.lengths
    code_points = np.full(
        len(spellings.values) + 2 * len(spellings), _BOUNDARY, np.uint64
    )
    padded = RaggedArray.of_lengths(code_points, lengths + 2)
    code_points[RaggedArray.of_ranges(padded.offsets[:-1] + 1, lengths).values] = (
        spellings.values
    )
    char_word_ids = padded.owners()
    ngram_hashes = code_points
    # An affix is an n-gram that includes the boundary marker, so it is one character longer.
    for size in range(1, max(gram_sizes.stop, affix_sizes.stop + 1)):
        if size in gram_sizes:
            starts = np.flatnonzero(
                char_word_ids[: len(ngram_hashes)] == char_word_ids[size - 1 :]
            )
            yield char_word_ids[starts], ngram_hashes[starts]
        if size - 1 in affix_sizes:
            word_ids = np.flatnonzero(lengths >= size - 1)
            yield word_ids, ngram_hashes[padded.offsets[word_ids]]
            yield word_ids, ngram_hashes[padded.offsets[word_ids + 1] - size]
        ngram_hashes = ngram_hashes[:-1] * _HASH_BASE + code_points[size:]


def split_on_whitespace(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning tokens and per-text token offsets.

    Each token's bytes end with a single space, so consecutive tokens form a phrase.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = RaggedArray.of_binary(token_lists.flatten())
    token_lengths = RaggedArray.of_lengths(
        tokens.lengths, pc.list_value_length(token_lists)
    ).where(tokens.lengths > 0)
    delimited_bytes = np.insert(
        tokens.values, np.cumsum(token_lengths.values), ord(" ")
    )
    return (
        RaggedArray.of_lengths(delimited_bytes, token_lengths.values + 1),
        token_lengths.offsets,
    )
