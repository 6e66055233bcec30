"""Tests for the queries on sample data, checked against brute force or held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bidlens.llm import queries
from bidlens.llm.vocabulary import get_tokenizer_path
from tests.llm.test_language_models import reference_base_scores
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_simhash import reference_fingerprint, brute_force_groups
from tests.support import values


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity_on_held_out_labels(spark, data_root):
    scored_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    rows = scored_df.join(
        spark.read.parquet(str(data_root / "sf0.1/labels.parquet")), "doc_id"
    )
    rows = rows.collect()
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows = queries.document_languages(spark, folder).join(docs_df, "doc_id").collect()
    assert all(row.held_out == (get_fold(row.doc_id, 3) == 1) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_surrogate_texts_changes_only_texts_with_pii_spans(spark, folder, texts):
    rows = queries.surrogate_texts(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        assert (row.text != texts[row.doc_id]) == bool(row.spans)
        assert not [
            word
            for word in texts[row.doc_id].split()
            if "@" in word and word in row.text
        ]


def test_near_duplicate_groups(spark, folder, texts):
    ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    groups = [ids[index] for index in brute_force_groups(fingerprints)]
    expected = list(zip(ids, (f"{value:016x}" for value in fingerprints), groups))
    assert sorted(values(queries.near_duplicate_groups(spark, folder))) == expected


def test_nearest_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    neighbours_df = queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    recall, num_queries = compute_recall(
        neighbours_df, embeddings["vec_id"], np.array(embeddings["embedding"]), 20
    )
    assert recall >= 0.9 and num_queries == sum(
        vec_id % 20 == 0 for vec_id in embeddings["vec_id"]
    )


def test_token_digests_and_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    digests, counts = [], []
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text).ids, "<u4")
        content = text.encode()
        digests.append(
            (doc_id, len(ids), sha256(ids).hexdigest(), sha256(content).hexdigest())
        )
        counts.append((doc_id, len(content), len(ids), len(ids) > 1024))
    assert sorted(values(queries.bpe_round_trip(spark, folder))) == digests
    assert sorted(values(queries.document_token_counts(spark, folder))) == counts


def test_packing_wastes_at_most_one_sequence(spark, folder):
    sizes = sequence_sizes(queries.packed_sequences(spark, folder))
    assert max(sizes) == 4096 and len(sizes) < sum(sizes) / 4096 + 2


def test_language_model_scores(spark, folder, texts):
    scored = sorted(queries.language_model_scores(spark, folder).collect())
    train_texts = [text for doc_id, text in texts.items() if get_fold(doc_id, 7) != 2]
    assert [row[:2] for row in scored] == [
        (doc_id, get_fold(doc_id, 7) == 2) for doc_id in texts
    ]
    assert [row[2:6] for row in scored] == reference_base_scores(
        train_texts, texts.values()
    )
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 3
