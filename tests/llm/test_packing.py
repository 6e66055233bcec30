"""Tests that chunks match the reference tokenizer and sequences are contiguous and maximally filled."""

import random
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidlens.llm import packing
from bidlens.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table
from tests.support import values


def sequence_sizes(packed_df):
    sizes = []
    placements = sorted(values(packed_df, "sequence_id", "offset", "length"))
    for _, chunks in groupby(placements, lambda placement: placement[0]):
        sizes.append(0)
        for _, offset, length in chunks:
            assert offset == sizes[-1]
            sizes[-1] += length
    return sizes


def make_pieces(spark, lengths):
    rows = [(i // 2, 0, length) for i, length in enumerate(lengths)]
    return table(spark, rows, "doc_id long, piece int, length long")


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_reference_token_ids_plus_eos(spark, by_word):
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, "a " * 511]
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), 512)):
            chunk = ids[start : start + 512]
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk.tobytes(),
                )
            )
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, texts), path, 1, 512, by_word, with_ids=True
    )
    assert sorted(values(chunks_df)) == expected


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(0)
    fragments = [*" \n.,!'~sSJIa1é中\u030c\u0307\x01\xa0", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    docs_df = make_documents(spark, texts)
    path = get_tokenizer_path("word_bpe_49k.json")
    full_text_df, by_word_df = (
        packing.tokenize_and_chunk(docs_df, path, 1, by_word=flag)
        for flag in (False, True)
    )
    assert sorted(values(by_word_df)) == sorted(values(full_text_df))
    with pytest.raises(ValueError, match="word by word"):
        packing.tokenize_and_chunk(
            docs_df, get_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True
        )


@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_includes_longest_remaining_chunk_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, num_sequences in packing.plan_sequences(dict(remaining), 20):
        for _ in range(num_sequences):
            *others, longest = sorted(remaining.elements())
            subsets = (
                subset
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            max_fill = max(
                total for subset in subsets if (total := longest + sum(subset)) <= 20
            )
            assert (
                pattern <= remaining
                and pattern[longest]
                and sum(pattern.elements()) == max_fill
            )
            remaining -= pattern
    assert not remaining


def test_packs_optimally_where_first_fit_decreasing_does_not(spark):
    assert sequence_sizes(
        packing.pack_chunks(make_pieces(spark, [5, 4, 3, 3, 3, 2]), 10)
    ) == [10, 10]


def test_packing_is_near_optimal_with_duplicate_rows_and_skewed_lengths(spark):
    lengths = [7] * 3000 + [100] * 50 + random.Random(1).choices(range(1, 70), k=2000)
    sizes = sequence_sizes(packing.pack_chunks(make_pieces(spark, lengths), 100))
    assert max(sizes) == 100 and sum(sizes) == sum(lengths)
    assert len(sizes) <= 1.01 * sum(lengths) / 100


def test_assembled_sequences_preserve_every_chunk(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    docs_df = table(spark, rows, "doc_id long, text string")
    path = get_tokenizer_path("word_bpe_49k.json")
    chunks_df = packing.tokenize_and_chunk(docs_df, path, 1, 512, with_ids=True)
    packed_df = packing.pack_chunks(chunks_df.selectExpr("*", "0 AS pieces"), 512)
    recovered_chunks = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) == sequence.length <= 512 and sequence.pieces[0].offset == 0
        for offset, length, doc_id, chunk_idx in sequence.pieces:
            recovered_chunks[
                doc_id, chunk_idx, ids[offset : offset + length].tobytes()
            ] += 1
    assert recovered_chunks == Counter(
        values(chunks_df, "doc_id", "piece", "token_ids")
    )
    assert packing.assemble_sequences(packed_df.limit(0)).isEmpty()


def test_rejects_chunk_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_chunks(make_pieces(spark, [11]), 10)
