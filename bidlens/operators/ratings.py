"""Iterative bidder ratings: PageRank on the outbid graph and Bradley-Terry on the win/loss graph.

Edges are materialized once, with numeric node IDs in place of names. Ratings are materialized every
few iterations to limit recomputation after an executor failure. Adaptive query execution (AQE)
broadcasts the rating table if it is small, and otherwise splits the skewed partitions of
high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.auctions import filter_won_auctions
from bidlens.operators.bidders import filter_known_bidders
from bidlens.operators.rivalry import get_outbid_events
from bidlens.operators.skew import attach
from bidlens.sources.scratch import iterate, materialize

# Approximate maximum number of edges per adjacency list row. High-degree nodes span several rows.
EDGES_PER_ROW = 2_048

_RANK_ITERATIONS_PER_WRITE = 5
# The lumped node representing all dangling nodes (bidders who were never outbid).
_DANGLING_NODE_ID = -1
_SIDES = ("winner", "loser")


def _build_nodes(edges: DataFrame, **totals: str) -> DataFrame:
    """Assign each known bidder a ``node`` ID and a weighted degree for each ``name=endpoint``."""
    left_degrees, right_degrees = (
        edges.groupBy(F.col(endpoint).alias("bidder")).agg(F.sum("weight").alias(name))
        for name, endpoint in totals.items()
    )
    nodes = filter_known_bidders(
        left_degrees.join(right_degrees, "bidder", "full")
    ).fillna(0)
    # Materialize the nondeterministic IDs so they stay stable in later steps.
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Build ``targets`` and ``weights`` arrays for each ``source``, with its ``total`` weight."""
    sources = nodes.select("bidder", F.col("node").alias("source"), "times_outbid")
    targets = nodes.select(F.col("bidder").alias("rival"), "node")
    outbid_edges = attach(
        attach(edges, targets, ["rival"]), sources, ["bidder"]
    ).select("source", F.col("times_outbid").alias("total"), "node", "weight")
    dangling_edges = targets.select(
        F.lit(_DANGLING_NODE_ID), F.lit(size), "node", F.lit(1)
    )
    num_buckets = F.ceil(F.least("total", F.lit(size)) / EDGES_PER_ROW)
    return (
        outbid_edges.union(dangling_edges)
        .withColumn("part", F.pmod(F.xxhash64("node"), num_buckets))
        # Shuffle first: map-side partial aggregation would mostly produce single-edge lists.
        .repartition("source", "part")
        .groupBy("source", "part", "total")
        .agg(F.collect_list(F.struct("node", "weight")).alias("edges"))
        .select("source", "total", "edges.node", "edges.weight")
        .toDF("source", "total", "targets", "weights")
    )


def bidder_rank(
    raw_bids: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, with edges from each bidder to the rivals who outbid them.

    Dangling nodes (bidders who were never outbid) distribute their score uniformly. Until the last
    iteration they are lumped into one node (Ipsen and Selee, 2007), so each iteration is one join
    and one sum. Adjacency lists keep the join to about one row per bidder rather than one per edge.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    # A bid that outbids nobody has zero weight, but still adds its bidder as a node.
    edges = materialize(
        get_outbid_events(raw_bids)
        .groupBy("bidder", "rival")
        .agg(F.count("bidder").alias("weight"))
    )
    # Dangling node IDs count down from the lumped node's ID, so the ID alone identifies them.
    node = F.col("node")
    nodes = _build_nodes(edges, outbids="rival", times_outbid="bidder").withColumn(
        "node",
        F.when(F.col("times_outbid") > 0, node).otherwise(_DANGLING_NODE_ID - node),
    )
    lumped_node = F.greatest(node, F.lit(_DANGLING_NODE_ID)).alias("node")
    num_nodes = max(nodes.count(), 1)
    adjacency = materialize(
        _build_adjacency_lists(filter_known_bidders(edges), nodes, num_nodes)
    )
    scores = nodes.groupBy(lumped_node).agg((F.count("*") / num_nodes).alias("score"))
    teleport = F.when(F.col("source") == _DANGLING_NODE_ID, 1 - damping).otherwise(0.0)
    score_per_weight = (damping * F.zeroifnull("score") + teleport) / F.col("total")
    incoming_score = F.sum(F.col("per_weight") * F.get("weights", "place"))
    for iteration in range(1, iterations + 1):
        scores = (
            attach(adjacency, scores.toDF("source", "score"), ["source"], "left")
            .withColumn("per_weight", score_per_weight)
            .select(
                "per_weight", "weights", F.posexplode("targets").alias("place", "node")
            )
            .groupBy(node if iteration == iterations else lumped_node)
            .agg(incoming_score.alias("score"))
        )
        if iteration % _RANK_ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select(
        "bidder", "score", "outbids", "times_outbid"
    )


def _update_strengths(comparisons: DataFrame, ratings: DataFrame) -> DataFrame:
    # Both inputs are materialized, so AQE can broadcast or split skewed partitions in a plain join.
    for side in _SIDES:
        comparisons = comparisons.join(ratings.toDF(side, f"{side}_strength"), side)
    denominator_term = F.col("weight") / (
        F.col("winner_strength") + F.col("loser_strength")
    )
    terms = [
        F.struct(
            F.col(side).alias("node"),
            F.col(f"{side}_strength").alias("strength"),
            (F.col("weight") * int(side == "winner")).alias("wins"),
            denominator_term.alias("pressure"),
        )
        for side in _SIDES
    ]
    strength = (F.sum("wins") + 1) / (2 / (F.max("strength") + 1) + F.sum("pressure"))
    node_terms = comparisons.select(F.inline(F.array(*terms)))
    return node_terms.groupBy("node").agg(strength.alias("strength"))


def bidder_strength(
    auctions: DataFrame, bids: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit Bradley-Terry strengths, treating each auction's winner as beating its other bidders.

    Each bidder also gets one virtual win and loss against an opponent of strength 1, which keeps
    estimates bounded for bidders with no losses or no wins. Uses the MM update of Hunter (2004).
    """
    participants = (
        filter_known_bidders(bids)
        .select("auction_id", F.col("bidder").alias("loser"))
        .distinct()
    )
    comparisons = materialize(
        attach(
            participants,
            filter_won_auctions(auctions).select("auction_id", "winner"),
            ["auction_id"],
        )
        .where(F.col("winner") != F.col("loser"))
        .groupBy(*_SIDES)
        .agg(F.count("*").alias("weight"))
    )
    nodes = _build_nodes(comparisons, wins="winner", losses="loser")
    for side in _SIDES:
        indexed = attach(
            comparisons, nodes.select(F.col("bidder").alias(side), "node"), [side]
        )
        comparisons = indexed.drop(side).withColumnRenamed("node", side)
    comparisons = materialize(comparisons)
    ratings = nodes.select("node", F.lit(1.0).alias("strength"))
    ratings = iterate(
        ratings, [lambda df: _update_strengths(comparisons, df)] * iterations
    )
    return nodes.join(ratings, "node").drop("node")
