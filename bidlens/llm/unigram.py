"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

from __future__ import annotations

from collections.abc import Sequence
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.batches import get_passthrough_columns
from bidlens.llm.key_counts import KeyCounts
from bidlens.llm.ragged import RaggedArray
from bidlens.llm.words import split_on_whitespace


def _tokens(texts: pa.Array) -> pa.Array:
    """Split each text into words and append an empty string as the end-of-text token."""
    words, text_offsets = split_on_whitespace(texts)
    tokens = RaggedArray.of_lengths(
        words.values, np.insert(words.lengths, text_offsets[1:], 0)
    )
    offsets = text_offsets + np.arange(len(text_offsets))
    return pa.LargeListArray.from_arrays(offsets, tokens.to_binary().cast(pa.binary()))


def fit(docs: DataFrame, text: str = "text") -> KeyCounts:
    """Count words (split on ASCII whitespace, A-Z lowercased) plus one end token per text."""
    return KeyCounts.of(docs, text, _tokens, "binary")


def score(
    docs: DataFrame,
    model: KeyCounts,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep`` columns plus ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over all tokens in a text, where c is the
    token's training count, N the total number of training tokens and V the vocabulary size. Null and
    empty texts have only the end-of-text token. All rows, including duplicates, are returned, and
    empty input produces empty output.
    """
    counts = model.counts
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()
    token_scores = counts.select(
        "key", F.log10(F.col("n") + 1).alias("gain"), F.lit(1).alias("known")
    )
    output_cols = {
        "n_tokens": F.col("n_keys"),
        "n_known": F.col("known").cast("long"),
        "train_tokens": F.lit(total_tokens).cast("long"),
        "base_score": F.col("gain")
        - F.col("n_keys") * log10(total_tokens + vocab_size + 1),
    }
    passthrough_cols = get_passthrough_columns(docs, keep, output_cols)
    sums = model.sum_over_texts(
        docs,
        text,
        passthrough_cols,
        lambda keys: token_scores.join(keys, "key", "semi"),
    )
    return sums.select(
        *sums.columns[: len(passthrough_cols)], *output_cols.values()
    ).toDF(*passthrough_cols, *output_cols)
