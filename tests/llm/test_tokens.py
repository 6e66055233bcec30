"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import base64
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidlens.llm import byte_bpe, token_counts
from bidlens.llm.vocabulary import (
    NO_MERGE,
    SPLIT_PATTERN,
    MergeRankTable,
    get_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents, table

TEXT_LISTS = st.lists(st.text(" '\nstrevmld1!é ", max_size=14) | st.text(), min_size=1)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    path = get_tokenizer_path(request.param)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return path, byte_bpe.ByteBpe(path), reference.encode_ordinary


@pytest.fixture(scope="module")
def counters():
    path = get_tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    return (
        path,
        token_counts.TokenCounter(path),
        lambda text: len(reference.encode(text).ids),
    )


@pytest.fixture(
    params=[ascii_letters, digits, punctuation, "ACGT", "中文字のはé"], ids=range(5)
)
def unspaced(request):
    """Return random texts drawn from a single character class, with no whitespace."""
    text = "".join(np.random.default_rng(0).choice(list(request.param), 100_000))
    return [text, "", text[:99]]


@given(texts=TEXT_LISTS)
def test_encoding_matches_tiktoken_on_arbitrary_texts(encoders, texts):
    _, tokenizer, reference_encode = encoders
    ids = tokenizer.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [reference_encode(text) for text in texts]
    assert [row.tobytes().decode() for row in tokenizer.decode(ids)] == texts


def test_encoding_matches_tiktoken_on_long_pre_tokens(encoders, unspaced):
    _, tokenizer, reference_encode = encoders
    ids = tokenizer.encode(pa.array(unspaced))
    assert [row.tolist() for row in ids] == list(map(reference_encode, unspaced))


def test_edge_case_texts_round_trip(spark, encoders):
    path, _, reference_encode = encoders
    round_trip_df = byte_bpe.decode(
        byte_bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), path), path
    )
    for row in round_trip_df.collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference_encode(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, np.array([64, 999_999, 65], "<u4").tobytes())]
    encoded_df = table(spark, rows, "doc_id long, token_ids binary")
    decoded_df = byte_bpe.decode(
        encoded_df, get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    assert collect_column(decoded_df, "decoded") == [b"", b"ab"]


@given(texts=TEXT_LISTS)
def test_counts_match_reference_on_arbitrary_texts(counters, texts):
    _, counter, reference_count = counters
    assert counter.count(pa.array(texts)).tolist() == [
        reference_count(text) for text in texts
    ]


def test_counts_match_reference_on_edge_case_texts(spark, counters):
    path, _, reference_count = counters
    for row in token_counts.count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS), path
    ).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            reference_count(text),
        )


def test_counts_match_reference_on_long_pre_tokens(counters, unspaced):
    _, counter, reference_count = counters
    assert counter.count(pa.array(unspaced)).tolist() == list(
        map(reference_count, unspaced)
    )


def test_invalid_utf8_counts_as_replacement_character(spark, counters):
    path, _, reference_count = counters
    # Synthetic text that deliberately contains invalid UTF-8.
    malformed_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS string) AS text")
    counts_df = token_counts.count_tokens(malformed_df, path, keep=["doc_id"])
    assert collect_column(counts_df, "n_tokens") == [reference_count("a�b")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(get_tokenizer_path("word_bpe_49k.json"))


@given(st.sets(st.tuples(st.integers(0, 15), st.integers(0, 15))))
def test_merge_rank_table_matches_dict_lookup(pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    lookup = MergeRankTable(
        *np.array(list(ranks), int).reshape(-1, 2).T, np.arange(len(ranks))
    )
    left, right = np.mgrid[-1:16, -1:16].reshape(2, -1)
    assert lookup(left, right).tolist() == [
        ranks.get(pair, NO_MERGE) for pair in zip(left, right)
    ]
