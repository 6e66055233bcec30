"""Toxic span detection and document scoring with a two-tag conditional random field (CRF).

The CRF is trained on word labels: annotated spans if available, and otherwise weak labels that
:mod:`bidlens.llm.toxic_cues` derives from document labels. Spans come from the CRF marginals, and
the document score is a logistic function of their maximum and sum. Scoring is a single map-side
pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm import toxic_cues
from bidlens.llm.batches import annotate, build_struct_list_array
from bidlens.llm.crf import ChainCrf
from bidlens.llm.ragged import RaggedArray, split_by_size
from bidlens.llm.sampling import sample_by_label
from bidlens.llm.words import WordSplitter, spelling_features

THRESHOLD = 0.3

_FEATURES = partial(spelling_features, gram_sizes=range(4, 5), affix_sizes=range(3, 8))
_STEPS = 100
_WINDOWS_PER_STEP = 512
_WINDOW_WORDS = 32
_WORDS_PER_BATCH = 200_000


def _pool_marginals(marginals: RaggedArray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, expected toxic word count and density."""
    expected_count = marginals.reduce()
    density = 100 * expected_count / (marginals.lengths + 100)
    features = [
        marginals.reduce(np.maximum),
        np.log1p(expected_count),
        np.log1p(density),
    ]
    return np.column_stack([np.ones(len(marginals)), *features])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted toxicity model; see :func:`fit` and :func:`fit_on_spans`."""

    splitter: WordSplitter
    crf: ChainCrf
    summary_weights: np.ndarray

    def tag(self, texts: pa.Array, threshold: float) -> list:
        """Return the score, prediction and toxic spans for each text."""
        words = self.splitter(texts)
        toxic_probs = self.crf.marginals(words.spellings, words.texts)[1]
        first_words, last_words = words.runs(toxic_probs >= threshold)
        max_probs = np.maximum.reduceat(toxic_probs, first_words.values)
        is_toxic_run = max_probs >= threshold
        first_words = first_words.where(is_toxic_run)
        spans = {
            "start": words.starts[first_words.values],
            "end": words.ends[last_words[is_toxic_run]],
            "probability": max_probs[is_toxic_run],
        }
        scores = _sigmoid(
            _pool_marginals(words.texts.holding(toxic_probs)) @ self.summary_weights
        )
        scores *= words.texts.lengths > 0
        return [
            scores,
            scores >= threshold,
            build_struct_list_array(first_words.offsets, spans),
        ]


def score(
    docs: DataFrame,
    tagger: ToxicityTagger,
    threshold: float = THRESHOLD,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and toxic ``spans`` for each full text.

    Scores at or above ``threshold`` predict 1. A span is a run of words whose marginals meet the
    threshold, given as a half-open ``[start, end)`` range in code points.

    Texts that are null, empty or have no letters score 0. All rows, including duplicates, are
    returned with their ``keep`` columns (default: all); existing columns with an output name are
    overwritten. Empty input produces empty output.
    """
    spans_schema = "spans array<struct<start: int, end: int, probability: double>>"
    batch_fn = partial(tagger.tag, threshold=threshold)
    return annotate(
        docs, batch_fn, f"score double, predicted int, {spans_schema}", text, keep
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 6 << 20,
) -> ToxicityTagger:
    """Fit on ``docs`` (``doc_id``, ``text``) joined with ``labels`` (``doc_id``, ``toxic``).

    Trains on a sample of at most ``max_documents`` ids and ``max_bytes`` of text, with half of each
    budget per class. Null ids, labels and texts are skipped, and an id with conflicting labels
    counts as toxic. If either class has no examples, the model predicts nothing as toxic.
    """
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
    )
    clean, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        for label in (False, True)
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    sample = sample_by_label(examples, max_bytes, max_labels=2)
    splitter = WordSplitter()
    words = splitter(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy()
    original_idx = np.flatnonzero(toxic_cues.is_original(words.texts, is_toxic))
    texts = words.texts.take(original_idx)
    is_toxic = is_toxic[original_idx]
    tags = texts.holding(toxic_cues.label_words(words.spellings, texts, is_toxic))
    # Skip toxic texts with no tagged words; they would train the model to treat their words as clean.
    train_idx = np.flatnonzero((tags.reduce() > 0) == is_toxic)
    fitted = _train(
        words.spellings,
        texts.take(train_idx),
        tags.take(train_idx),
        _estimate_toxic_prior(doc_labels),
    )
    return ToxicityTagger(splitter, *fitted)


def fit_on_spans(examples: DataFrame, max_bytes: int = 6 << 20) -> ToxicityTagger:
    """Fit on rows of ``text`` and annotated ``spans``, in the format returned by :func:`score`.

    Trains on at most ``max_bytes`` of text. Null spans mean the text is clean. If a text has several
    annotations, the last in sort order is used.
    """
    labelled = examples.select(
        (F.array_size("spans") > 0).eqNullSafe(True).alias("label"),
        "text",
        F.transform("spans", lambda span: F.array(span["start"], span["end"])).alias(
            "ranges"
        ),
    )
    sampled_texts = examples.sparkSession.createDataFrame(
        sample_by_label(labelled, max_bytes, max_labels=2)
    )
    sample = (
        labelled.join(F.broadcast(sampled_texts), "text", "semi")
        .groupBy("text")
        .agg(F.max("ranges").alias("ranges"))
        .toArrow()
        .sort_by("text")
    )
    splitter = WordSplitter()
    words = splitter(sample["text"].combine_chunks())
    tags = words.texts.holding(np.zeros(len(words.starts), bool))
    rows = zip(
        tags, tags.holding(words.starts), tags.holding(words.ends), sample["ranges"]
    )
    for row_tags, starts, ends, ranges in rows:
        for start, end in ranges.as_py() or ():
            row_tags |= (starts < end) & (ends > start)
    fitted = _train(words.spellings, words.texts, tags, _estimate_toxic_prior(labelled))
    return ToxicityTagger(splitter, *fitted)


def _estimate_toxic_prior(labelled: DataFrame) -> float:
    toxic_count, total_count = labelled.agg(
        F.count_if("label"), F.count("label")
    ).first()
    return (toxic_count + 1) / (total_count + 2)


def _train(
    vocab: RaggedArray, texts: RaggedArray, tags: RaggedArray, toxic_prior: float
) -> tuple[ChainCrf, np.ndarray]:
    """Train the CRF and the logistic regression weights for its pooled marginals.

    The weights are fitted on out-of-fold marginals, so they account for the CRF's false positives
    on unseen clean texts.
    """
    features, is_toxic = [], []
    folds = [np.arange(fold, len(texts), 2) for fold in (0, 1)]
    for train_idx, holdout_idx in (folds, folds[::-1]):
        crf = _train_crf(
            vocab, texts.take(train_idx), tags.take(train_idx).values, _STEPS // 2
        )
        for start, end in split_by_size(texts.lengths[holdout_idx], _WORDS_PER_BATCH):
            batch = texts.take(holdout_idx[start:end])
            features.extend(
                _pool_marginals(batch.holding(crf.marginals(vocab, batch)[1]))
            )
        is_toxic.extend(tags.take(holdout_idx).reduce() > 0)
    crf = _train_crf(vocab, texts, tags.values, _STEPS)
    if not tags.values.any():
        return crf, np.array([crf.biases[1], 0, 0, 0])
    return crf, _fit_logistic_regression(
        np.array(features), np.array(is_toxic), toxic_prior
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit ridge logistic regression with Newton's method, reweighting classes to ``toxic_prior``."""
    observed_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    sample_weights = np.where(
        is_toxic, toxic_prior / observed_rate, (1 - toxic_prior) / (1 - observed_rate)
    )
    # With few examples the weights stay near this prior, under which one high-confidence toxic word
    # is enough to flag a short text.
    prior_weights = np.array([-4.0, 2.0, 2.0, 2.0])
    l2_penalty = 0.5
    weights = np.zeros(len(prior_weights))
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (is_toxic - probs)) - l2_penalty * (
            weights - prior_weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(prior_weights)), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights


def _train_crf(
    vocab: RaggedArray, texts: RaggedArray, tags: np.ndarray, steps: int
) -> ChainCrf:
    crf = ChainCrf(2, _FEATURES)
    # Initialize the bias from the base rate so that out-of-vocabulary words default to non-toxic.
    crf.biases[1] = np.log(max(tags.sum() / max(len(tags), 1), 1e-9))
    return crf.fit(
        vocab, _sample_window_batches(texts, tags, steps if tags.any() else 0)
    )


def _sample_window_batches(
    texts: RaggedArray, tags: np.ndarray, steps: int
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield mini-batches of short, randomly sampled word windows with their tags."""
    rng = np.random.default_rng(0)
    batch_size = min(_WINDOWS_PER_STEP, len(texts) + len(tags) // _WINDOW_WORDS)
    for _ in range(steps):
        positions = rng.integers(len(tags), size=batch_size)
        text_ids = np.searchsorted(texts.offsets, positions, "right") - 1
        starts = positions - (positions - texts.offsets[text_ids]) % _WINDOW_WORDS
        lengths = np.minimum(texts.offsets[text_ids + 1] - starts, _WINDOW_WORDS)
        windows = RaggedArray.of_ranges(starts, lengths)
        yield windows.holding(texts.values[windows.values]), tags[
            windows.values
        ].astype(int)
