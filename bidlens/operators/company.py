"""Find bidders who frequently co-occur in auctions and group them into rings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.bidders import filter_known_bidders
from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

# An auction with more frequent bidders than this is large, and is split into tiles of this size.
TILE_SIZE = 256
# Approximate co-occurrences per task, and the most that are aggregated together for one bidder.
MEETINGS_PER_TASK = 1_000_000

_PAIR_KEY = ["bidder_a", "bidder_b"]


def _get_frequent_bidders(entries: DataFrame, min_auctions: int) -> DataFrame:
    """Return bidders in at least ``min_auctions`` auctions, with the surrogate key ``number``."""
    counts = entries.groupBy("bidder").agg(F.count("*").alias("auctions"))
    frequent_bidders = counts.where(F.col("auctions") >= min_auctions)
    # Materialize so the non-deterministic IDs stay stable in downstream steps.
    return materialize(
        frequent_bidders.withColumn("number", F.monotonically_increasing_id())
    )


def _get_frequent_bidder_entries(
    entries: DataFrame, frequent_bidders: DataFrame
) -> DataFrame:
    """Return the entries of ``frequent_bidders`` with per-bidder and per-auction counts."""
    frequent_entries = attach(entries, frequent_bidders, ["bidder"])
    auction_sizes = frequent_entries.groupBy("auction_id").agg(
        F.count("*").alias("crowd")
    )
    return materialize(attach(frequent_entries, auction_sizes, ["auction_id"]))


def _build_partner_lists(
    entries: DataFrame, tile_size: int, min_jaccard: Fraction
) -> DataFrame:
    """Add the IDs of each entry's more active co-bidders as ``partners``, one row per tile.

    A size filter drops partners with too many auctions for the pair to reach ``min_jaccard``.
    """
    num_tiles = F.ceil(F.col("crowd") / tile_size)
    join_keys = ["auction_id", "tile_a", "tile_b"]
    auction_count = F.col("auctions")
    bidder_id = F.col("number")

    def replicate_across_tiles(side: str, other_side: str) -> DataFrame:
        return entries.select(
            "*",
            F.pmod(F.xxhash64(bidder_id), num_tiles).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(f"tile_{other_side}"),
        )

    def is_partner(other: Column) -> Column:
        wins_tie = (other.auctions == auction_count) & (other.number > bidder_id)
        passes_size_filter = (
            auction_count * min_jaccard.denominator
            >= other.auctions * min_jaccard.numerator
        )
        return ((other.auctions > auction_count) | wins_tie) & passes_size_filter

    tile_bidders = F.collect_list(F.struct(auction_count, bidder_id)).alias("field")
    return (
        replicate_across_tiles("a", "b")
        .join(
            replicate_across_tiles("b", "a")
            .groupBy(join_keys)
            .agg(tile_bidders)
            .hint("merge"),
            join_keys,
        )
        .select(
            *entries.columns, F.filter("field", is_partner)["number"].alias("partners")
        )
    )


def _count_cooccurrences(
    partner_lists: DataFrame, min_shared: int, num_partitions: int
) -> DataFrame:
    """Count co-occurrences per ``number`` and ``partner`` for pairs that may reach ``min_shared``.

    Lists are repartitioned by bidder before exploding, so the many pairs that co-occur only once or
    twice are dropped locally and never shuffled as rows. Very active bidders are salted for skew.
    """
    group_keys = ["number", "partner", "held"]
    num_salts = F.ceil(F.col("auctions") * TILE_SIZE / MEETINGS_PER_TASK)
    may_qualify = F.col("shared_auctions") + F.col("held") >= min_shared
    return (
        partner_lists.withColumn(
            "part", F.when(num_salts > 1, F.pmod(F.xxhash64("auction_id"), num_salts))
        )
        .repartition(num_partitions, "number", "part")
        .withColumn("partner", F.explode("partners"))
        .groupBy(*group_keys, "part")
        .agg(F.count("*").alias("shared_auctions"))
        .where(may_qualify | F.isnotnull("part"))
        .groupBy(group_keys)
        .agg(F.sum("shared_auctions").alias("shared_auctions"))
        .where(may_qualify)
    )


def _estimate_partition_count(entries: DataFrame) -> int:
    """Estimate partitions from the pair count, as aggregated pairs are far larger than the lists."""
    num_pairs = (entries.select(F.sum("crowd")).first()[0] or 0) // 2
    return max(
        num_pairs // MEETINGS_PER_TASK,
        entries.sparkSession.sparkContext.defaultParallelism,
    )


def _resolve_pair_names(
    pair_counts: DataFrame, frequent_bidders: DataFrame
) -> DataFrame:
    """Join both bidders' names and auction counts to ``pair_counts``, the smaller name first.

    ``unseen`` is an upper bound on the pair's uncounted co-occurrences. All suffixes use the same
    order, so those auctions lie in both one bidder's suffix and the other's large auctions.
    """
    bidder_lookup = frequent_bidders.select(
        "number", F.struct("bidder", "auctions", "held")
    )
    for id_col in ("number", "partner"):
        pair_counts = attach(
            pair_counts, bidder_lookup.toDF(id_col, f"of_{id_col}"), [id_col]
        )
    first = F.least("of_number", "of_partner")
    second = F.greatest("of_number", "of_partner")
    return pair_counts.select(
        first.bidder.alias("bidder_a"),
        second.bidder.alias("bidder_b"),
        first.auctions.alias("auctions_a"),
        second.auctions.alias("auctions_b"),
        F.least(first.held, second.held).alias("unseen"),
        "shared_auctions",
    )


def _count_suffix_cooccurrences(
    candidates: DataFrame, suffixes: DataFrame, large_auction_entries: DataFrame
) -> DataFrame:
    """Count each candidate pair's shared auctions that are in either bidder's suffix."""
    pairs = candidates.where(F.col("unseen") > 0)
    pair_members = pairs.select(
        *_PAIR_KEY, F.explode(F.array(*_PAIR_KEY)).alias("bidder")
    )
    is_first = F.col("bidder") == F.col("bidder_a")
    partner = F.when(is_first, F.col("bidder_b")).otherwise(F.col("bidder_a"))
    probes = attach(pair_members, suffixes, ["bidder"]).select(
        *_PAIR_KEY,
        partner.alias("bidder"),
        F.explode("held_auctions").alias("auction_id"),
    )
    join_keys = ["bidder", "auction_id"]
    matches = attach(
        probes, large_auction_entries.select(join_keys), join_keys, "left_semi"
    )
    return matches.groupBy(_PAIR_KEY).agg(
        F.count_distinct("auction_id").alias("held_shared")
    )


def co_bidding_pairs(
    bids: DataFrame,
    min_shared: int = 5,
    min_jaccard: float = 0.0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return exactly the pairs reaching ``min_shared`` auctions and ``min_jaccard`` similarity.

    Prefix filtering (Chaudhuri et al., 2006) limits pair generation: up to ``min_shared - 1`` of a
    bidder's large auctions, largest first, form a suffix that is skipped, since a qualifying pair
    must also co-occur elsewhere. Suffixes are then checked only for the few candidate pairs.
    The remaining self-join is tiled, so no task processes more than one pair of tiles per key.
    """
    threshold = Fraction(str(min_jaccard))
    all_entries = materialize(
        filter_known_bidders(bids).select("auction_id", "bidder").distinct()
    )
    frequent_bidders = _get_frequent_bidders(all_entries, min_shared)
    entries = _get_frequent_bidder_entries(all_entries, frequent_bidders)
    large_auction_entries = entries.where(F.col("crowd") > tile_size)
    size_window = Window.partitionBy("bidder").orderBy(F.desc("crowd"), "auction_id")
    suffixes = materialize(
        large_auction_entries.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") < min_shared)
        .groupBy("bidder")
        .agg(F.collect_list("auction_id").alias("held_auctions"))
    )
    is_in_suffix = F.array_contains("held_auctions", F.col("auction_id")).eqNullSafe(
        True
    )

    def with_suffix(df: DataFrame) -> DataFrame:
        suffix_size = F.zeroifnull(F.array_size("held_auctions"))
        return attach(df, suffixes, ["bidder"], "left").withColumn("held", suffix_size)

    partner_lists = _build_partner_lists(
        with_suffix(entries).where(~is_in_suffix), tile_size, threshold
    )
    pair_counts = _count_cooccurrences(
        partner_lists, min_shared, _estimate_partition_count(entries)
    )
    overlap = F.col("shared_auctions")
    candidates = materialize(
        _resolve_pair_names(pair_counts, with_suffix(frequent_bidders)).where(
            overlap + F.col("unseen") >= min_shared
        )
    )
    union_size = F.col("auctions_a") + F.col("auctions_b") - overlap
    return (
        candidates.join(
            _count_suffix_cooccurrences(candidates, suffixes, large_auction_entries),
            _PAIR_KEY,
            "left",
        )
        .withColumn("shared_auctions", overlap + F.zeroifnull("held_shared"))
        .where(overlap >= min_shared)
        .where(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            *_PAIR_KEY,
            overlap,
            "auctions_a",
            "auctions_b",
            (overlap / union_size).alias("jaccard"),
        )
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the distinct two-column ``links`` with its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every node points
    directly to that smallest node. Even a long chain converges in logarithmically many iterations.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("least")
    oriented_edges = links.select(F.greatest(*links.columns), F.least(*links.columns))
    links = materialize(oriented_edges.toDF("node", "other"))
    while True:
        nodes = materialize(
            _symmetrize_edges(links)
            .groupBy("node")
            .agg(
                F.least(node, F.min(neighbour)).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if nodes.where((min_node < node) & (F.col("degree") > 1)).isEmpty():
            return nodes.select("node", min_node.alias("component"))
        min_node_lookup = nodes.select(node.alias("other"), min_node)
        large_star_edges = attach(links, min_node_lookup, ["other"]).select(
            node, min_node.alias("other")
        )
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min(neighbour).alias("least")
        )
        small_star_edges = attach(large_star_edges, min_neighbours, ["node"]).select(
            neighbour, min_node
        )
        links = materialize(
            min_neighbours.union(small_star_edges)
            .toDF("node", "other")
            .where(node != neighbour)
            .distinct()
        )


def bidder_rings(
    bids: DataFrame, min_shared: int = 5, min_jaccard: float = 0.3
) -> DataFrame:
    """Find the co-bidding graph's connected components, each identified by its smallest member."""
    links = materialize(
        co_bidding_pairs(bids, min_shared, min_jaccard).select(_PAIR_KEY)
    )
    members = connected_components(links).toDF("bidder", "ring_id")
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    degrees = (
        links.select(F.explode(F.array(*_PAIR_KEY)).alias("bidder"))
        .groupBy("bidder")
        .agg(F.count("*").alias("count_links"))
    )
    return attach(members, sizes, ["ring_id"]).join(degrees, "bidder")
