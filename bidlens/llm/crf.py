"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001).

Score and probability arrays have one row per tag and one column per word, with all texts in a
batch concatenated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from bidlens.llm.ragged import RaggedArray

FeatureExtractor = Callable[[RaggedArray], Iterable[tuple[np.ndarray, np.ndarray]]]

_CHUNK_LENGTH = 64
# Scores are clipped to within this range of the maximum so that products do not underflow.
_SCORE_RANGE = 50.0


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the scaled forward message into each word, excluding the word's own potential.

    Words are split into short chunks that are processed together, so one very long text costs no
    more than many short ones. Each chunk is recomputed until its incoming message converges.
    """
    num_tags, num_words = potentials.shape
    padding = -num_words % _CHUNK_LENGTH
    by_step = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1.0)
    by_step = np.ascontiguousarray(
        by_step.reshape(num_tags, -1, _CHUNK_LENGTH).transpose(2, 0, 1)
    )
    resets = (
        np.pad(is_start, (0, padding + _CHUNK_LENGTH), constant_values=True)
        .reshape(-1, _CHUNK_LENGTH)
        .T
    )
    messages = np.empty_like(by_step)
    incoming = np.ones((num_tags, resets.shape[1]))
    active_chunks = np.arange(by_step.shape[2])
    while len(active_chunks):
        message = incoming.take(active_chunks, 1)
        buffer = by_step.take(active_chunks, 2)
        reset = resets.take(active_chunks, 1)
        for step in range(_CHUNK_LENGTH):
            np.copyto(message, 1.0, where=reset[step])
            belief = message * buffer[step]
            buffer[step] = message
            message = transitions.T @ (belief / belief.sum(axis=0))
        messages[:, :, active_chunks] = buffer
        next_chunks = active_chunks + 1
        changed = (np.abs(message - incoming[:, next_chunks]) > 1e-12 * message).any(
            axis=0
        )
        incoming[:, next_chunks] = message
        active_chunks = next_chunks[changed & ~resets[0, next_chunks]]
    return messages.transpose(1, 2, 0).reshape(num_tags, -1)[:, :num_words]


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal tag probabilities and the expected count of each transition.

    ``is_start`` marks the first word of every text.
    """
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE))
    transitions = np.exp(
        np.maximum(transition_scores - transition_scores.max(), -_SCORE_RANGE)
    )
    is_end = np.roll(is_start, -1)
    incoming = _forward_messages(potentials, is_start, transitions)
    backward = _forward_messages(potentials[:, ::-1], is_end[::-1], transitions.T)[
        :, ::-1
    ]
    forward = incoming * potentials
    forward /= forward.sum(axis=0)
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)
    next_factors = (marginals / incoming * ~is_start)[:, 1:]
    return marginals, transitions * (forward[:, :-1] @ next_factors.T)


def _compact_vocabulary(
    vocabulary: RaggedArray, texts: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the vocabulary entries used by ``texts`` and the word IDs remapped to that subset."""
    used = np.bincount(texts.values, minlength=len(vocabulary)) > 0
    return vocabulary.take(np.flatnonzero(used)), (np.cumsum(used) - 1)[texts.values]


class ChainCrf:
    """A linear-chain CRF with weights for hashed word features and tag transitions."""

    def __init__(
        self, num_tags: int, features: FeatureExtractor, hash_bits: int = 18
    ) -> None:
        self._features = features
        self._hash_bits = hash_bits
        self.weights = np.zeros((num_tags, 1 << hash_bits), np.float32)
        self.biases = np.zeros(num_tags)
        self.transitions = np.zeros((num_tags, num_tags))

    def marginals(self, vocabulary: RaggedArray, texts: RaggedArray) -> np.ndarray:
        """Return the tag probabilities of each word in ``texts``, conditioned on its full text."""
        vocabulary, word_ids = _compact_vocabulary(vocabulary, texts)
        scores = self._scores(self._slots(vocabulary), len(vocabulary))
        return forward_backward(
            scores.take(word_ids, 1), texts.firsts(), self.transitions
        )[0]

    def fit(
        self,
        vocabulary: RaggedArray,
        batches: Iterable[tuple[RaggedArray, np.ndarray]],
        learning_rate: float = 0.5,
    ) -> ChainCrf:
        """Maximise the conditional likelihood, taking one AdaGrad step per batch of tagged texts."""
        parameters = (self.weights, self.biases, self.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for texts, tags in batches:
            gradients = self._gradients(vocabulary, texts, tags)
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient * gradient
                parameter += learning_rate * gradient / np.sqrt(accumulator)
        return self

    def _gradients(
        self, vocabulary: RaggedArray, texts: RaggedArray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the weight, bias and transition gradients as observed minus expected counts."""
        vocabulary, word_ids = _compact_vocabulary(vocabulary, texts)
        vocab_ids, buckets = map(np.concatenate, zip(*self._slots(vocabulary)))
        scores = self._scores([(vocab_ids, buckets)], len(vocabulary))
        is_start = texts.firsts()
        marginals, expected = forward_backward(
            scores.take(word_ids, 1), is_start, self.transitions
        )
        errors = (tags == np.arange(len(self.biases))[:, None]) - marginals
        by_word = (np.bincount(word_ids, row) for row in errors)
        by_bucket = [
            np.bincount(buckets, row[vocab_ids], self.weights.shape[1])
            for row in by_word
        ]
        observed = np.zeros_like(expected)
        np.add.at(observed, (tags[:-1], tags[1:]), ~is_start[1:])
        return [
            np.array(by_bucket, np.float32),
            errors.sum(axis=1),
            observed - expected,
        ]

    def _slots(
        self, vocabulary: RaggedArray
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        shift = np.uint64(64 - self._hash_bits)
        for vocab_ids, hashes in self._features(vocabulary):
            yield vocab_ids, (hashes * multiplier >> shift).view(np.int64)

    def _scores(
        self, feature_buckets: Iterable[tuple[np.ndarray, np.ndarray]], vocab_size: int
    ) -> np.ndarray:
        scores = np.repeat(self.biases[:, None], vocab_size, axis=1)
        for vocab_ids, buckets in feature_buckets:
            for row, weights in zip(scores, self.weights):
                row += np.bincount(vocab_ids, weights[buckets], vocab_size)
        return scores
