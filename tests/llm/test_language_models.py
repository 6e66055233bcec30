"""Tests for the context tree and unigram models against reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import patch

import pytest

from bidlens.llm import context_tree, key_counts, unigram
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    generate_text,
)
from tests.support import values


def split_words(text):
    return (text or "").encode().lower().split()


def reference_base_scores(train_texts, texts):
    counts = Counter(
        word for text in train_texts for word in [*split_words(text), None]
    )
    total, rows = counts.total(), []
    for text in texts:
        frequencies = [counts[word] for word in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        rows.append(
            (len(frequencies), sum(map(bool, frequencies)), total, pytest.approx(score))
        )
    return rows


def bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    stream = (
        b"\xff" * depth + b"".join(word + b" " for word in split_words(text)) + b"\xff"
    )
    for byte_idx in range(depth, len(stream)):
        bits = f"{stream[byte_idx]:08b}"
        for bit_idx in range(8):
            yield bits[:bit_idx], stream[byte_idx - depth : byte_idx][::-1], bits[
                bit_idx
            ]


def weighted(events):
    """Return the exact context tree weighting (CTW) probability of (remaining context, bit) pairs."""
    estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


def reference_tree_scores(train_texts, texts, depth):
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, *event in bit_contexts(text, depth):
            trees[prefix].append(event)
    return [
        sum(
            math.log10(weighted([*trees[prefix], event]) / weighted(trees[prefix]))
            for prefix, *event in bit_contexts(text, depth)
        )
        for text in texts
    ]


@pytest.mark.parametrize("depth, head_keys", [(2, 1000), (4, 12), (6, 0)])
def test_context_tree_scores_match_reference(spark, depth, head_keys):
    train_texts = [
        "abra cadabra abra",
        "Abra  cadabra\n",
        "abra",
        "abra",
        None,
        "é\x00b",
    ]
    texts = [*train_texts, "", "cadabra zed 😀"]
    with patch.object(key_counts, "HEAD_KEYS", head_keys):
        model = context_tree.fit(make_documents(spark, train_texts), depth)
        scores = collect_column(
            context_tree.score(make_documents(spark, texts), model), "score"
        )
    assert scores == pytest.approx(
        reference_tree_scores(train_texts, texts, depth), rel=1e-9
    )


def test_unseen_in_distribution_text_has_low_bits_per_byte(spark):
    model = context_tree.fit(make_documents(spark, EDGE_CASE_TEXTS))
    texts = [
        generate_text(200_000, 1),
        generate_text(300, 1)[::-1],
        generate_text(300, 1, "st"),
    ]
    in_dist, *out_of_dist = collect_column(
        context_tree.score(make_documents(spark, texts), model), "bits_per_byte"
    )
    # Entropy sets the lower bound: an average word carries 2 + 2.5 * log2(10) bits in 6 bytes.
    assert 1.71 < in_dist < 1.9 and min(out_of_dist) > 5


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    model = context_tree.fit(make_documents(spark, []))
    scored_df = context_tree.score(make_documents(spark, ["some text", None]), model)
    assert collect_column(scored_df, "bits_per_byte") == pytest.approx([8, 8])


@pytest.mark.parametrize("head_keys", [20, 100_000])
def test_unigram_counts_and_scores_match_reference(spark, head_keys):
    train_texts = EDGE_CASE_TEXTS[1::2]
    texts = [*EDGE_CASE_TEXTS, generate_text(500, 9)]
    with patch.object(key_counts, "HEAD_KEYS", head_keys):
        scored_df = unigram.score(
            make_documents(spark, texts),
            unigram.fit(make_documents(spark, train_texts)),
        )
    assert values(scored_df.orderBy("doc_id").drop("doc_id")) == reference_base_scores(
        train_texts, texts
    )
