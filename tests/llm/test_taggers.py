"""Tests for CRF inference against brute force, and toxicity and language tagging on unseen text."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidlens.llm import language, toxic_cues, toxicity
from bidlens.llm.crf import forward_backward
from bidlens.llm.sampling import sample_by_label
from bidlens.llm.words import WordSplitter
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    collect_column,
    make_documents,
    insulting,
    generate_text,
    table,
)
from tests.support import values


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(1, 6, 50)])
    scores = rng.normal(size=(3, offsets[-1]))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        tag_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            scores[paths, positions].sum(axis=1) + transitions[tag_pairs].sum(axis=1)
        )
        np.add.at(marginals, (paths, positions), weights[:, None] / weights.sum())
        np.add.at(transition_counts, tag_pairs, weights[:, None] / weights.sum())
    actual = forward_backward(
        scores, np.isin(np.arange(offsets[-1]), offsets), transitions
    )
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_evidence_propagates_in_both_directions_on_long_sequences():
    scores = np.zeros((2, 1001))
    self_transition_prob = 0.999
    scores[1, 500] = 40
    transitions = np.log(
        [
            [self_transition_prob, 1 - self_transition_prob],
            [1 - self_transition_prob, self_transition_prob],
        ]
    )
    marginals, _ = forward_backward(scores, np.arange(1001) == 0, transitions)
    assert marginals[1] == pytest.approx(
        0.5 + 0.5 * (2 * self_transition_prob - 1) ** abs(np.arange(1001) - 500)
    )


def test_classifies_unseen_toxic_and_clean_texts(spark, toxicity_tagger):
    clean = [
        generate_text(30 * size, -size, lang)
        for size in (1, 4, 50)
        for lang in SYLLABLES
    ]
    texts = [
        *clean,
        LONG_TEXT,
        *map(insulting, clean),
        f"{LONG_TEXT} {insulting(generate_text(900))}",
    ]
    scored_df = toxicity.score(make_documents(spark, texts), toxicity_tagger)
    assert collect_column(scored_df, "predicted") == [0] * 10 + [1] * 10


def test_toxic_spans_use_code_point_offsets(spark, toxicity_tagger):
    text = "😀 kaki Grubwart, tana kimo ro SNARFLE!"
    (spans,) = collect_column(
        toxicity.score(make_documents(spark, [text]), toxicity_tagger), "spans"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Grubwart",
        "SNARFLE",
    ]


def test_texts_without_words_score_zero_and_threshold_is_inclusive(
    spark, toxicity_tagger
):
    scored_df = toxicity.score(
        make_documents(spark, [None, "", "12 !"]), toxicity_tagger, threshold=0.0
    )
    assert values(scored_df, "score", "predicted", "spans") == [(0.0, 1, [])] * 3


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, labelled):
    rare_words = " ".join(
        f"zy{consonant}{vowel}x" for consonant in "bcdfg" for vowel in "aeiou"
    )
    near_duplicates = [
        (1000 + n, f"{rare_words} grubwart snarfle {generate_text(3, n)}", None, 1)
        for n in range(150)
    ]
    edge_cases = [
        (None, "grubwart", None, 0),
        (2000, None, None, 1),
        (2001, "kaki", None, None),
    ]
    train_df = labelled.union(
        table(spark, near_duplicates + edge_cases, labelled.schema.toDDL())
    )
    scored_df = toxicity.score(
        make_documents(spark, [rare_words, insulting(rare_words)]),
        toxicity.fit(train_df, train_df),
    )
    assert collect_column(scored_df, "predicted") == [0, 1]


def test_benign_word_sharing_prefix_with_toxic_word_is_not_flagged():
    is_toxic = np.arange(400) % 2 == 0
    texts = [
        generate_text(20, n) + " grubwart" * int(toxic) + " grumble" * (n % 25 == 0)
        for n, toxic in enumerate(is_toxic)
    ]
    words = WordSplitter()(pa.array(texts))
    tags = toxic_cues.label_words(words.spellings, words.texts, is_toxic)
    assert words.texts.holding(tags).reduce().tolist() == is_toxic.tolist()


def test_fit_on_spans_learns_annotated_phrases(spark):
    rows = [(generate_text(20, seed), None) for seed in range(60)]
    for seed in range(60, 90):
        prefix = generate_text(8, seed) + " "
        span = {"start": len(prefix), "end": len(prefix) + len("vile blightox")}
        rows.append((f"{prefix}vile blightox {generate_text(8, -seed)}", [span]))
    train_df = table(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    test_df = make_documents(spark, ["kaki vile blightox tana"])
    (spans,) = collect_column(
        toxicity.score(test_df, toxicity.fit_on_spans(train_df)), "spans"
    )
    assert [(span["start"], span["end"]) for span in spans] == [(5, 18)]


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(labelled, condition):
    scored_df = toxicity.score(
        labelled, toxicity.fit(labelled, labelled.where(condition))
    )
    assert set(collect_column(scored_df, "predicted")) == {0}


def test_identifies_language_of_unseen_texts(spark, language_tagger):
    texts = [
        *(generate_text(6, -1, lang) for lang in SYLLABLES),
        LONG_TEXT,
        None,
        "",
        "12 ́!",
    ]
    predictions_df = language.identify(
        make_documents(spark, texts), language_tagger
    ).orderBy("doc_id")
    high_confidence = pytest.approx(1, abs=0.05)
    assert values(predictions_df, "lang_pred", "score") == [
        *((lang, high_confidence) for lang in [*SYLLABLES, "ka"]),
        *[("und", 0.0)] * 3,
    ]


def test_segments_code_switched_text_at_language_boundaries(spark, language_tagger):
    segments = [
        (lang, generate_text(size, -2, lang))
        for lang, size in (("ka", 20), ("st", 60), ("ру", 20))
    ]
    text = ". ".join(segment_text for _, segment_text in segments)
    prediction = language.identify(
        make_documents(spark, [text]), language_tagger
    ).first()
    assert [
        (segment.lang, text[segment.start : segment.end])
        for segment in prediction.segments
    ] == segments
    assert (prediction.lang_pred, prediction.score) == (
        "st",
        pytest.approx(0.6, abs=0.02),
    )


def test_language_is_undetermined_without_labelled_words(labelled):
    unlabelled_df = labelled.withColumn("lang", F.lit(None).cast("string"))
    digits_only_df = labelled.withColumn("text", F.lit("123"))
    for train_df in (unlabelled_df, digits_only_df):
        assert set(
            collect_column(
                language.identify(labelled, language.fit(train_df)), "lang_pred"
            )
        ) == {"und"}


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    examples_df = labelled.select(F.col("toxic").alias("label"), "text")
    sample = sample_by_label(examples_df, 20_000, max_labels=2)
    assert (
        10_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 20_000
    )
    assert 0.3 < np.mean(sample["label"].to_numpy()) < 0.7
    assert sample.equals(
        sample_by_label(examples_df.repartition(5), 20_000, max_labels=2)
    )
