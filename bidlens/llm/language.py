"""Word-level language identification with a conditional random field.

Each document has a single language label, so the CRF is trained on synthetic passages spliced from
several documents. From these it learns each language's words and how rarely the language switches.
Inference is a single map-side pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.batches import annotate, build_struct_list_array
from bidlens.llm.crf import ChainCrf
from bidlens.llm.ragged import RaggedArray, split_by_size, mix64
from bidlens.llm.sampling import sample_by_label
from bidlens.llm.words import (
    TokenizedTexts,
    WordSplitter,
    spelling_features,
    hash_words,
)

UNDETERMINED = "und"

_LEXICON_WORDS = 1000
_STEPS = 60
_PASSAGES_PER_STEP = 64
_RUNS_PER_PASSAGE = 3
_LONGEST_RUN = 80
# Limit on words times languages tagged per batch, which bounds memory with many languages.
_MAX_MATRIX_CELLS = 2_000_000


@dataclass(frozen=True)
class _FeatureExtractor:
    """Extracts affixes, character n-grams and the set of languages whose lexicon contains the word."""

    listed: np.ndarray
    language_sets: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: RaggedArray, words_by_language: RaggedArray
    ) -> _FeatureExtractor:
        hashes = hash_words(vocabulary)
        set_hashes = np.zeros(len(vocabulary), np.uint64)
        language_hashes = mix64(
            np.arange(1, len(words_by_language) + 1, dtype=np.uint64)
        )
        for language_hash, language_words in zip(language_hashes, words_by_language):
            word_ids, counts = np.unique(language_words, return_counts=True)
            set_hashes[
                word_ids[np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]]
            ] ^= language_hash
        lexicon_hashes, first_indices = np.unique(
            hashes[set_hashes != 0], return_index=True
        )
        return cls(lexicon_hashes, set_hashes[set_hashes != 0][first_indices])

    def __call__(
        self, vocabulary: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from spelling_features(
            vocabulary, gram_sizes=range(1, 4), affix_sizes=range(3, 5)
        )
        hashes = hash_words(vocabulary)
        lexicon_indices = np.searchsorted(self.listed, hashes) % len(self.listed)
        word_ids = np.flatnonzero(self.listed[lexicon_indices] == hashes)
        yield word_ids, self.language_sets[lexicon_indices[word_ids]]


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted model; see :func:`fit`. ``languages`` is empty if there was no training text."""

    languages: list[str]
    splitter: WordSplitter
    crf: ChainCrf

    def tag(self, texts: pa.Array) -> list:
        """Return the predicted language, score and segments for each text."""
        words = self.splitter(texts)
        tags, expected_counts = self._label_words(words)
        labels = pa.array(self.languages or [UNDETERMINED])
        run_starts, run_ends = words.runs(tags)
        segments = {
            "lang": labels.take(tags[run_starts.values]),
            "start": words.starts[run_starts.values],
            "end": words.ends[run_ends],
        }
        is_identifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        scores = expected_counts.max(axis=1) / np.maximum(words.texts.lengths, 1)
        return [
            pc.if_else(
                is_identifiable,
                labels.take(expected_counts.argmax(axis=1)),
                UNDETERMINED,
            ),
            np.minimum(scores, 1.0) * is_identifiable,
            build_struct_list_array(run_starts.offsets, segments),
        ]

    def _label_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's most likely language and each text's expected word count per language."""
        tags, expected_counts = [], []
        for start, end in split_by_size(
            words.texts.lengths * len(self.languages), _MAX_MATRIX_CELLS
        ):
            texts = words.texts.take(np.arange(start, end))
            marginals = self.crf.marginals(words.spellings, texts)
            tags.append(marginals.argmax(axis=0))
            expected_counts.append(
                np.column_stack([texts.holding(row).reduce() for row in marginals])
            )
        return np.concatenate(tags), np.concatenate(expected_counts)


def identify(
    docs: DataFrame,
    tagger: LanguageTagger,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and monolingual ``segments``, computed over each full text.

    ``lang_pred`` is the language with the largest expected fraction of the words and ``score`` is
    that fraction; ties go to the first language in sort order. Segment offsets are in code points,
    with ``start`` inclusive and ``end`` exclusive.

    Texts that are null, empty or have no letters get ``und`` with score 0. All rows are returned,
    including duplicates, with their ``keep`` columns (all by default). An input column with the
    same name as an output column is replaced. Empty input returns an empty DataFrame.
    """
    segments_field = "segments array<struct<lang: string, start: int, end: int>>"
    return annotate(
        docs,
        tagger.tag,
        f"lang_pred string, score double, {segments_field}",
        text,
        keep,
    )


def fit(
    docs: DataFrame, max_bytes: int = 4 << 20, max_languages: int = 128
) -> LanguageTagger:
    """Fit a tagger on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Training uses a sample of at most ``max_bytes`` of text, split equally among the
    ``max_languages`` most frequent languages. If the sample has no words, the tagger predicts
    ``und`` for every text.
    """
    examples = docs.select(F.col("lang").alias("label"), "text")
    sample = sample_by_label(examples, max_bytes, max_languages)
    splitter = WordSplitter()
    words = splitter(sample["text"].combine_chunks())
    has_words = words.texts.lengths > 0
    labels = np.array(sample["label"].to_pylist(), object)[has_words]
    # The sample is sorted by language, so each language's words are contiguous.
    languages, first_indices = np.unique(labels, return_index=True)
    if not len(languages):
        return LanguageTagger([], splitter, ChainCrf(1, lambda vocabulary: ()))
    offsets = np.append(
        words.texts.offsets[:-1][has_words][first_indices], len(words.starts)
    )
    words_by_language = RaggedArray(words.texts.values, offsets)
    crf = ChainCrf(
        len(languages),
        _FeatureExtractor.of(words.spellings, words_by_language),
        hash_bits=17,
    )
    crf.fit(
        words.spellings,
        _generate_code_switched_batches(words_by_language),
        learning_rate=0.3,
    )
    return LanguageTagger(list(languages), splitter, crf)


def _generate_code_switched_batches(
    words_by_language: RaggedArray,
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield batches of code-switched passages built from runs of consecutive words in random languages."""
    rng = np.random.default_rng(0)
    num_runs = _PASSAGES_PER_STEP * _RUNS_PER_PASSAGE
    for _ in range(_STEPS):
        languages = rng.integers(len(words_by_language), size=num_runs)
        word_counts = words_by_language.lengths[languages]
        lengths = np.minimum(rng.integers(_LONGEST_RUN, size=num_runs) + 1, word_counts)
        starts = words_by_language.offsets[languages] + rng.integers(
            word_counts - lengths + 1
        )
        indices = RaggedArray.of_ranges(starts, lengths)
        passages = RaggedArray(
            words_by_language.values[indices.values],
            indices.offsets[::_RUNS_PER_PASSAGE],
        )
        yield passages, np.repeat(languages, lengths)
