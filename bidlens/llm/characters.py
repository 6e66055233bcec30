"""Conversion of text to code point arrays, and Unicode lookup tables indexed by code point.

The tables are built with Arrow, whose Unicode version matches that of the tokenizer libraries.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlens.llm.ragged import RaggedArray

OTHER, LETTER, NUMBER, SPACE = range(4)


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert each text to its Unicode code points."""
    joined = RaggedArray.of_binary(texts).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(code_points, pc.utf8_length(texts).to_numpy())


def character_start_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (utf8 & 0xC0) != 0x80


def _all_unicode_characters() -> pa.Array:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(character_start_mask(utf8)), len(utf8))
    return RaggedArray(utf8, offsets).to_binary().cast(pa.string())


def build_character_class_table() -> np.ndarray:
    """Map each code point to its regex class: ``\\p{L}``, ``\\p{N}``, ``\\s`` or other."""
    characters = _all_unicode_characters()
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[np.asarray(predicate(characters))] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = OTHER
    return classes


def build_lowercase_table() -> np.ndarray:
    """Map letters and combining marks to their lowercase code points, and all others to zero."""
    characters = _all_unicode_characters()
    word_mask = pc.or_(
        pc.utf8_is_alpha(characters), pc.match_substring_regex(characters, r"\pM")
    )
    return to_code_points(pc.utf8_lower(characters)).values * np.asarray(word_mask)
