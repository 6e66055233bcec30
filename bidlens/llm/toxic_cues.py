"""Derive weak word labels from document labels by selecting words and stems that predict toxicity."""

from __future__ import annotations

import numpy as np

from bidlens.llm.ragged import RaggedArray, mix64

_STEM_LENGTHS = (7, 6, 5, 4, 3)
# Minimum fraction of a cue's occurrences that must be in toxic texts.
_MIN_CUE_PRECISION = 0.8


def is_original(texts: RaggedArray, is_toxic: np.ndarray) -> np.ndarray:
    """Return whether most of each text's word trigrams are absent from earlier texts of its class.

    Without this filter, near duplicates of one toxic text would make all its words look toxic.
    """
    text_ids = texts.owners()
    trigram_hashes = is_toxic[text_ids].astype(np.uint64)
    for shift in range(3):
        trigram_hashes = mix64(trigram_hashes) + np.roll(texts.values, shift).astype(
            np.uint64
        )
    _, first_idx, inverse = np.unique(
        trigram_hashes, return_index=True, return_inverse=True
    )
    return (
        2 * texts.holding(text_ids[first_idx][inverse] == text_ids).reduce()
        > texts.lengths
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each cue's log-likelihood ratio against ``base_rate``, or 0 for low-precision cues."""
    precision = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(precision / base_rate)
    llr += clean_counts * np.log(np.maximum(1 - precision, 1e-12) / (1 - base_rate))
    return np.where(precision >= max(_MIN_CUE_PRECISION, base_rate), llr, 0.0)


def _match_cue_words(
    cues: np.ndarray,
    selected_cues: np.ndarray,
    toxic_word_ids: np.ndarray,
    clean_word_ids: np.ndarray,
) -> np.ndarray:
    """Flag words matching ``selected_cues``, trying whole words, then progressively shorter stems.

    A stem must meet the precision threshold on the words not yet matched, so that one toxic word
    does not flag every word sharing its stem.
    """
    vocab_size = cues.shape[1]
    toxic_counts, clean_counts = (
        np.bincount(ids, minlength=vocab_size)
        for ids in (toxic_word_ids, clean_word_ids)
    )
    matched = np.zeros(vocab_size, bool)
    for cue_ids in cues:
        remaining_toxic, remaining_clean = (
            np.bincount(cue_ids, counts * ~matched)
            for counts in (toxic_counts, clean_counts)
        )
        is_precise = (
            remaining_toxic / np.maximum(remaining_toxic + remaining_clean, 1)
            >= _MIN_CUE_PRECISION
        )
        matched |= np.isin(cue_ids, selected_cues) & is_precise[cue_ids]
    return matched


def label_words(
    vocab: RaggedArray, texts: RaggedArray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return whether each word of ``texts`` is in a toxic text and matches a cue.

    A cue is a word or stem that is more concentrated in toxic texts than expected by chance. All
    highly significant cues are selected at once. Further cues are then selected greedily, best
    first, from the toxic texts not yet covered.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(len(texts.values), bool)
    vocab_size, positions = len(vocab), vocab.places()
    stems = [vocab.where(positions < length).distinct()[1] for length in _STEM_LENGTHS]
    cues = (
        np.array([np.arange(vocab_size), *stems])
        + vocab_size * np.arange(len(stems) + 1)[:, None]
    )

    def count_by_cue(ids: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(ids, minlength=vocab_size)
        return np.bincount(cues.ravel(), np.tile(word_counts, len(cues)), cues.size)

    # Count each word once per text (document frequency).
    text_ids, word_ids = np.divmod(
        np.unique_counts(texts.owners() * vocab_size + texts.values).values, vocab_size
    )
    clean_word_ids = word_ids[~is_toxic[text_ids]]
    clean_counts = count_by_cue(clean_word_ids)
    is_toxic_word = np.zeros(vocab_size, bool)
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    while len(word_ids):
        toxic_counts = count_by_cue(word_ids)
        candidates = np.flatnonzero(toxic_counts)
        llr = _log_likelihood_ratio(
            toxic_counts[candidates],
            clean_counts[candidates],
            len(word_ids) / (len(word_ids) + len(clean_word_ids)),
        )
        llr_threshold = np.log(len(candidates))
        if llr.max() <= llr_threshold:
            break
        selected_cues = candidates[llr >= min(2 * llr_threshold, llr.max())]
        is_toxic_word |= _match_cue_words(cues, selected_cues, word_ids, clean_word_ids)
        uncovered = ~np.isin(text_ids, text_ids[is_toxic_word[word_ids]])
        text_ids = text_ids[uncovered]
        word_ids = word_ids[uncovered]
    return is_toxic_word[texts.values] & np.repeat(is_toxic, texts.lengths)
