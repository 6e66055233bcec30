"""Check duels, co-bidding and ratings against hand-computed and brute-force results."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest

from bidlens.operators import company, ratings, rivalry, suspicion
from bidlens.schemas import LONG, build_schema
from tests.rows import auction, bid, money
from tests.support import create_input_df, create_df_from_tuples, values


def create_bid_sequence(spark, sequence):
    """Create bids from one-letter bidder names; ``-`` is a missing bid and ``?`` a null bidder."""
    captured = [
        (cents, name) for cents, name in enumerate(sequence, start=1) if name != "-"
    ]
    bids = [bid(cents, None if name == "?" else name) for cents, name in captured]
    return create_input_df(spark, "bid_history", bids)


def test_duels_can_share_a_bid_and_end_when_alternation_breaks(spark, either_path):
    duels = rivalry.bidding_duels(
        create_bid_sequence(spark, "ababacaca-cac?aca" + "abab"), min_bids=4
    )
    assert sorted(values(duels.drop("auction_id"))) == [
        (money(1), money(5), 5, "a", "b", "a", 4),
        (money(5), money(9), 5, "a", "c", "a", 4),
        (money(18), money(21), 4, "a", "b", "b", 3),
    ]


@pytest.mark.parametrize("min_jaccard", [0.0, 0.3])
def test_co_bidding_pairs_match_brute_force_for_large_auctions(spark, min_jaccard):
    rng = random.Random(2)
    names = [f"u{i:02d}" for i in range(40)]
    bidders_by_auction = [
        sorted(rng.sample(names, size)) for size in [40, 35, 30, 20, 12, 9] + [4] * 60
    ]
    bids = [
        bid(cents, name, auction_id=str(auction_id))
        for auction_id, bidders in enumerate(bidders_by_auction)
        for cents, name in enumerate(bidders + [None, bidders[0]])
    ]
    pairs = company.co_bidding_pairs(
        create_input_df(spark, "bid_history", bids), 5, min_jaccard, tile_size=6
    )

    auction_counts = Counter(name for bidders in bidders_by_auction for name in bidders)
    pair_counts = Counter(
        pair for bidders in bidders_by_auction for pair in combinations(bidders, 2)
    )
    scored = [
        (a, b, n, n / (auction_counts[a] + auction_counts[b] - n))
        for (a, b), n in pair_counts.items()
    ]
    expected = {row for row in scored if row[2] >= 5 and row[3] >= min_jaccard}
    actual = values(pairs, "bidder_a", "bidder_b", "shared_auctions", "jaccard")
    assert expected and sorted(actual) == sorted(expected)


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(4).sample(range(200), 200)
    star = [(300, leaf) for leaf in range(250, 260)]
    edges = create_df_from_tuples(
        spark, [*zip(chain, chain[1:]), *star], build_schema(a=LONG, b=LONG)
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([300, *range(250, 260)], 250)
    assert dict(values(company.connected_components(edges))) == expected


def test_pagerank_redistributes_dangling_node_scores(spark):
    ranks = ratings.bidder_rank(
        create_bid_sequence(spark, "ab-c"), iterations=1
    ).orderBy("bidder")
    base_score = 0.15 / 3 + 0.85 * 2 / 9
    assert values(ranks, "score") == pytest.approx(
        [base_score, base_score + 0.85 / 3, base_score]
    )


def test_pagerank_iteration_joins_one_row_per_bidder(spark):
    bids = create_bid_sequence(
        spark, "".join(a + b for a, b in combinations("abcdefgh", 2))
    )
    with patch.object(ratings, "attach", wraps=ratings.attach) as attach_spy:
        ratings.bidder_rank(bids, iterations=1)
    assert attach_spy.call_args.args[0].count() == 8 + 1


def test_pagerank_is_exact_when_adjacency_list_spans_multiple_rows(spark):
    sequence = "abacadaeafabcbx-ay-z"
    nodes = set(sequence) - {"-"}
    edges = [edge for edge in zip(sequence, sequence[1:]) if "-" not in edge]
    successors = {
        node: [b for a, b in edges if a == node] or list(nodes) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        contributions = [
            (b, scores[a] / len(successors[a])) for a in nodes for b in successors[a]
        ]
        incoming = {
            node: sum(share for b, share in contributions if b == node)
            for node in nodes
        }
        scores = {node: 0.15 / len(nodes) + 0.85 * incoming[node] for node in nodes}
    with patch.object(ratings, "EDGES_PER_ROW", 2):
        ranks = ratings.bidder_rank(create_bid_sequence(spark, sequence), iterations=3)
    assert dict(values(ranks, "bidder", "score")) == pytest.approx(scores, rel=1e-12)


def test_winner_without_captured_bids_is_rated(spark):
    auctions = create_input_df(spark, "auction", [auction(winner="w")])
    strength_df = ratings.bidder_strength(
        auctions, create_bid_sequence(spark, "aba?"), iterations=1
    )
    assert sorted(values(strength_df)) == [
        ("a", 0, 1, 2 / 3),
        ("b", 0, 1, 2 / 3),
        ("w", 2, 0, 3 / 2),
    ]


def test_synthetic_bots_and_shills_get_highest_suspicion_scores(spark):
    rng = random.Random(6)
    normal_bidders = [f"person{i}" for i in range(150)]
    auctions, bids = [], []
    for auction_id in range(240):
        bidders = rng.sample(normal_bidders, 5)
        bidders += ["metronome"] * (auction_id % 5 == 0) + ["twin1", "twin2"] * (
            auction_id % 7 == 0
        )
        bidders += ["sleepless"] * (auction_id < 70) + ["lucky"] * (auction_id % 9 == 0)
        bidders += ["hourly"] * (auction_id % 3 == 0)
        seconds = auction_id * 1_000
        for cents, name in enumerate(
            rng.sample(bidders * 6, len(bidders) * 6), start=1
        ):
            seconds += 2 if name == "metronome" else rng.randint(1, 9)
            bids.append(bid(cents, name, seconds, auction_id=str(auction_id)))
        auctions.append(
            auction(auction_id, winner="lucky" if "lucky" in bidders else name)
        )
    scores = suspicion.suspicious_bidder_scores(
        create_input_df(spark, "auction", auctions),
        create_input_df(spark, "bid_history", bids),
    )
    scores = scores.toPandas().set_index("bidder")
    expected_signals = {
        "metronome": "timing",
        "sleepless": "stamina",
        "hourly": "stamina",
        "lucky": "winnings",
        "twin1": "company",
        "twin2": "company",
    }
    top = scores.nlargest(len(expected_signals), "suspicion_score")
    signal_cols = [f"{signal}_score" for signal in suspicion.SIGNALS]
    assert set(top.index) == set(expected_signals)
    assert all(
        top.at[name, f"{signal}_score"] > 0.5
        for name, signal in expected_signals.items()
    )
    assert list(top.main_signal + "_score") == list(top[signal_cols].idxmax(axis=1))
    assert scores.loc[normal_bidders, signal_cols].max(axis=None) < 0.5
