"""Tests for SimHash fingerprints and groups against a brute-force all-pairs comparison."""

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bidlens.llm import hamming, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    generate_text,
    table,
)
from tests.support import values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(num_nodes, edges):
    labels = np.arange(num_nodes)
    for left, right in edges:
        labels[labels == max(labels[left], labels[right])] = min(
            labels[left], labels[right]
        )
    return labels.tolist()


def brute_force_groups(fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return reference_component_ids(len(bits), np.argwhere(np.triu(adjacency, 1)))


def test_components_match_reference_on_edge_cases_and_near_duplicates(spark):
    base_text = generate_text(1500, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        base_text.upper(),
        *(f"{base_text} {generate_text(n, n)}" for n in range(30)),
    ]
    components = (
        simhash.components(make_documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = [reference_fingerprint(text) for text in texts]
    assert [value % 2**64 for value in components["fingerprint"]] == expected
    assert components["component_id"] == brute_force_groups(expected)
    assert len(set(components["component_id"])) < len(set(expected))


@pytest.mark.parametrize(
    "max_distance, partitions", [(3, None), (3, 2), (3, 3), (5, 4), (0, None)]
)
def test_links_preserve_components_with_skewed_buckets(spark, max_distance, partitions):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0] * 20 + [2**64 - 1] * 20
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(1500))
    fingerprints = sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(signed), "fingerprint long")
    with patch.object(hamming, "TILE_SIZE", 32), patch.object(hamming, "PROBE_COST", 1):
        edges = values(hamming.links(fingerprints_df, max_distance, partitions))
    node_index = {value: i for i, value in enumerate(signed)}
    actual = reference_component_ids(
        len(fingerprints), ((node_index[a], node_index[b]) for a, b in edges)
    )
    assert actual == brute_force_groups(fingerprints, max_distance)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    feasible = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row, chosen in enumerate(thresholds.T):
        assert tuple(chosen + 1) == min(
            feasible, key=lambda x: costs[range(3), x, row].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    groups = hamming.group_correlated_bits(bits.T.astype(float) @ bits, 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [hamming.choose_partition_count(10**power, 3) for power in (5, 8, 10)] == [
        4,
        3,
        2,
    ]


def test_texts_are_shuffled_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    simhash.drop_near_duplicates(make_documents(session, EDGE_CASE_TEXTS)).explain()
    plan_above_window, _ = capsys.readouterr().out.split("Window [")
    assert "SortMergeJoin" in plan_above_window and "Exchange" not in plan_above_window


def test_deduplication_keeps_one_row_per_group(spark):
    base_text = generate_text(3000, 1)
    other_text = generate_text(50, 2)
    rows = [
        (None, base_text, "a"),
        (5, base_text + " ka", "b"),
        (4, base_text, "d"),
        (4, base_text, "c"),
    ]
    rows += [
        (4, other_text, "e"),
        (7, None, "f"),
        (6, "", "g"),
        *[(None, generate_text(50, 3), "h")] * 2,
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, key string")
    )
    assert sorted(collect_column(deduplicated_df, "key")) == ["c", "e", "g", "h"]
