"""Tests for Hilbert curve properties and nearest neighbour recall against brute-force search."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from bidlens.llm import neighbours
from bidlens.llm.hilbert import HilbertCurves, hilbert_index
from tests.llm.corpus import table
from tests.support import values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, ids, vectors, k):
    """Validate scores and ranking, then return the mean recall@k and the number of queries."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    results_by_query = {}
    recalls = []
    for query_id, rank, vec_id, score in sorted(values(result_df)):
        assert score == pytest.approx(
            vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]], abs=1e-12
        )
        results_by_query.setdefault(query_id, []).append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    for query_id, top_k in results_by_query.items():
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        exact_ids = [
            vec_id for _, vec_id in sorted(zip(-scores, ids)) if vec_id != query_id
        ][:k]
        assert top_k == sorted(top_k) and len(top_k) == k
        recalls.append(len({vec_id for _, vec_id in top_k} & set(exact_ids)) / k)
    return np.mean(recalls), len(results_by_query)


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(2 ** (axes * bits)))
    assert set(
        np.abs(np.diff(cells[:, np.argsort(index)].astype(int))).sum(axis=0)
    ) == {1}


def test_probes_start_at_own_key_and_cover_distinct_curve_segments():
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    curves = HilbertCurves.fit(vectors, count=3, seed=0)
    (own_keys,), probe_keys = curves.keys(vectors), np.array(
        list(curves.keys(vectors, probes=16))
    )
    assert probe_keys.shape == (16, 3, 50) and np.array_equal(probe_keys[0], own_keys)
    assert np.diff(np.sort(probe_keys >> 51, axis=0), axis=0).all()


def evaluate_search(spark, vectors, **options):
    """Query every tenth vector and return the recall and the selected probe count and window."""
    df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    with patch.object(neighbours, "_search", wraps=neighbours._search) as search_spy:
        result_df = neighbours.nearest_neighbours(
            df, df.where("vec_id % 10 = 0"), k=5, **options
        )
    return (
        compute_recall(result_df, range(len(vectors)), vectors, 5)[0],
        search_spy.call_args.args[-1],
    )


def test_multi_probe_scans_fewer_rows_at_target_recall_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    single_probe_recall, single_probe_params = evaluate_search(
        spark, vectors, curves=4, max_probes=1
    )
    multi_probe_recall, multi_probe_params = evaluate_search(spark, vectors, curves=4)
    assert min(multi_probe_recall, single_probe_recall) >= 0.9
    assert (
        multi_probe_params.probes * multi_probe_params.window
        < 0.75 * single_probe_params.window
    )


def test_tight_clusters_need_single_probe_and_small_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 24)).repeat(8, axis=0) + rng.normal(
        0, 0.02, (1600, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    recall, search_params = evaluate_search(spark, vectors, curves=4)
    assert recall >= 0.9 and search_params.probes == 1 and search_params.window <= 8


def test_smaller_blocks_give_same_results_with_bounded_candidate_overhead(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 24))
    df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    original_search = neighbours._search
    candidate_counts = []

    def search_and_count(*args):
        candidate_counts.append((scored_df := original_search(*args)).count())
        return scored_df

    def run_search(block_rows):
        with patch.multiple(
            neighbours, BLOCK_ROWS=block_rows, _search=search_and_count
        ):
            return sorted(
                values(neighbours.nearest_neighbours(df, df.where("vec_id < 100")))
            )

    assert run_search(1000) == run_search(50)
    assert candidate_counts[1] < 2.5 * candidate_counts[0]


def test_recall_holds_beyond_sample_with_unequal_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    vectors = (vectors + 0.4 * rng.normal(size=(3000, 24))) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    with patch.object(neighbours, "BLOCK_ROWS", 256):
        queries_df = df.where("vec_id % 5 = 0")
        result_df = neighbours.nearest_neighbours(
            df, queries_df, k=10, curves=8, sample_queries=100
        )
    recall, num_queries = compute_recall(result_df, range(3000), vectors, 10)
    assert recall >= 0.9 and num_queries == 600


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    df = table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    df = df.selectExpr("*", "'x' AS id", "0 AS vector", "1 AS score", "2 AS rank")
    result_df = neighbours.nearest_neighbours(
        df, df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(values(result_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = neighbours.nearest_neighbours(
        *[table(spark, rows, EMBEDDING_SCHEMA)] * 2
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not result_df.collect()
    )
