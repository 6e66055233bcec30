"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, each with its own context tree of preceding bytes.
Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
probabilities. The mixture depends only on counts, so the corpus can be aggregated into n-gram
counts in any order. Subtrees rooted at the last two context bytes are computed in separate tasks;
only the two levels above them, at most 257 x 255 nodes, are collected to the driver.

An n-gram is packed into a long, from high to low: context bytes (latest first), then target byte.
A node id packs its depth in the top byte, then its context, then a 1 and the bits decided so far.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bidlens.llm.batches import get_passthrough_columns
from bidlens.llm.key_counts import KeyCounts
from bidlens.llm.ragged import RaggedArray
from bidlens.llm.words import split_on_whitespace
from bidlens.sources.scratch import materialize

DEPTH = 4

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
_BOUNDARY_BYTE = 0xFF
_BRANCH_DEPTH = 2
_NGRAMS_PER_SHARD = 50_000
_NODE_SCHEMA = (
    "node long, zeros long, ones long, weight double, log_mixed double, shard int"
)


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.Array:
    """Extract one n-gram per byte of each normalized text, plus one for its end marker."""
    words, word_offsets = split_on_whitespace(texts)
    normalized = RaggedArray(words.values, words.offsets[word_offsets])
    stream = np.insert(
        normalized.values, normalized.offsets.repeat(depth), _BOUNDARY_BYTE
    ).astype(np.int64)
    ngrams = stream[depth:].copy()
    for lag in range(1, depth + 1):
        ngrams |= stream[depth - lag : len(stream) - lag] << 8 * (depth + 1 - lag)
    starts = normalized.offsets[:-1] + depth * np.arange(len(normalized))
    positions = RaggedArray.of_ranges(starts, normalized.lengths + 1)
    return pa.LargeListArray.from_arrays(positions.offsets, ngrams[positions.values])


def _target_bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the bits of each target byte, most significant first."""
    return ngrams[:, None] >> np.arange(7, -1, -1) & 1


def _context_node_ids(ngrams: np.ndarray, level: int, depth: int) -> np.ndarray:
    """Return the node ids at depth ``level`` for each n-gram's eight binary decisions."""
    contexts = ngrams >> 8 * (depth + 1 - level)
    bit_prefixes = (ngrams & 0xFF | 0x100)[:, None] >> np.arange(8, 0, -1)
    return (level << 56 | contexts << 8)[:, None] | bit_prefixes


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


def _compute_node_weights(nodes, zeros, ones, log_children=None) -> pa.Table:
    """Compute one level of nodes by aggregating their children's counts and log probabilities.

    ``weight`` is the fraction of a node's mixed probability contributed by its own KT estimate.
    """
    nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_mixed = log_kt = log_kt - math.log(math.pi)
    if log_children is not None:
        log_kt = log_kt - math.log(2)
        log_mixed = np.logaddexp(
            log_kt, np.bincount(inverse, log_children) - math.log(2)
        )
    return pa.table(
        {
            "node": nodes,
            "zeros": zeros.astype(np.int64),
            "ones": ones.astype(np.int64),
            "weight": np.exp(log_kt - log_mixed),
            "log_mixed": log_mixed,
        }
    )


def _with_ancestors(nodes: pa.Table, level: int, top_level: int) -> pa.Table:
    """Return the ``nodes`` at ``level`` and their ancestors up to ``top_level``, sorted by id."""
    levels = [nodes]
    for parent_level in range(level - 1, top_level - 1, -1):
        node, zeros, ones, _, log_mixed = (
            column.to_numpy() for column in levels[0].columns
        )
        parents = parent_level << 56 | (node & (1 << 56) - 1) >> 16 << 8 | node & 0xFF
        levels.insert(0, _compute_node_weights(parents, zeros, ones, log_mixed))
    return pa.concat_tables(levels)


def _build_subtrees(counts: pa.Table, depth: int) -> pa.Table:
    ngrams = counts["key"].to_numpy()
    frequencies = counts["n"].to_numpy()[:, None]
    ones = _target_bits(ngrams) * frequencies
    leaves = _compute_node_weights(
        _context_node_ids(ngrams, depth, depth).ravel(),
        (frequencies - ones).ravel(),
        ones.ravel(),
    )
    nodes = _with_ancestors(leaves, depth, _BRANCH_DEPTH)
    return nodes.append_column("shard", pa.repeat(counts["shard"][0], len(nodes)))


def _log_probabilities(ngrams: np.ndarray, nodes: pa.Table, depth: int) -> np.ndarray:
    """Return log10 P(target byte | context) for each n-gram. ``nodes`` must be sorted by id."""
    # Unseen contexts map to a zero-weight sentinel node appended at the end.
    node_ids, zeros, ones, weights = (
        np.append(nodes[name].to_numpy(), 0)
        for name in ("node", "zeros", "ones", "weight")
    )
    bits = _target_bits(ngrams)
    mixed_probs = np.full(bits.shape, 0.5)
    for level in range(depth, -1, -1):
        query_ids = _context_node_ids(ngrams, level, depth)
        pos = np.searchsorted(node_ids[:-1], query_ids)
        pos[node_ids[pos] != query_ids] = -1
        kt_probs = (np.where(bits, ones[pos], zeros[pos]) + 0.5) / (
            zeros[pos] + ones[pos] + 1
        )
        mixed_probs += weights[pos] * (kt_probs - mixed_probs)
    return np.log10(mixed_probs).sum(axis=1)


def _shard_id(depth: int, num_shards: int) -> Column:
    subtree_key = F.shiftright("key", 8 * (depth + 1 - _BRANCH_DEPTH))
    return F.pmod(F.xxhash64(subtree_key), F.lit(num_shards)).cast("int")


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by shard with one partition each. Rehashing could put large shards in the same task."""
    return df.repartitionById(num_shards, "shard").groupBy("shard")


@dataclass(frozen=True)
class ContextTree:
    """A fitted model: n-gram counts, stored subtrees (``branches``) and top levels (``crown``)."""

    grams: KeyCounts
    branches: DataFrame
    crown: pa.Table
    depth: int
    shards: int

    def log_probabilities(self, keys_df: DataFrame) -> DataFrame:
        """Return each n-gram ``key`` with its base-10 ``log_probability``, even if unseen."""
        top_nodes, depth = self.crown, self.depth

        def score_shard(query_keys: pa.Table, subtrees: pa.Table) -> pa.Table:
            nodes = (
                subtrees.select(top_nodes.column_names)
                .sort_by("node")
                .cast(top_nodes.schema)
            )
            ngrams = np.sort(query_keys["key"].to_numpy())
            log_probs = _log_probabilities(
                ngrams, pa.concat_tables([top_nodes, nodes]), depth
            )
            return pa.table({"key": ngrams, "log_probability": log_probs})

        return (
            _group_by_shard(
                keys_df.withColumn("shard", _shard_id(depth, self.shards)), self.shards
            )
            .cogroup(_group_by_shard(self.branches.drop("log_mixed"), self.shards))
            .applyInArrow(score_shard, "key long, log_probability double")
        )


def fit(docs: DataFrame, depth: int = DEPTH, text: str = "text") -> ContextTree:
    """Fit the model on every byte of every text, with contexts of up to ``depth`` bytes (2 to 6).

    Texts are normalized by lowercasing A-Z, following each word with one space and appending an
    end marker. Duplicate rows are each counted. With empty input, every byte has probability 1/256.
    """
    if not _BRANCH_DEPTH <= depth <= 6:
        raise ValueError("depth must lie between 2 and 6")
    ngrams = KeyCounts.of(docs, text, partial(_extract_ngrams, depth=depth), "long")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(shuffle_partitions, ngrams.counts.count() // _NGRAMS_PER_SHARD)
    sharded = _group_by_shard(
        ngrams.counts.withColumn("shard", _shard_id(depth, num_shards)), num_shards
    )
    subtrees_df = materialize(
        sharded.applyInArrow(
            lambda counts: _build_subtrees(counts, depth), _NODE_SCHEMA
        )
    )
    node = F.col("node")
    parent = (
        (1 << 56) + F.shiftright(node, 8).bitwiseAND(0xFF00) + node.bitwiseAND(0xFF)
    )
    parent_totals = (
        subtrees_df.where(node < (_BRANCH_DEPTH + 1) << 56)
        .groupBy(parent)
        .sum("zeros", "ones", "log_mixed")
        .toArrow()
    )
    first_level = _compute_node_weights(
        *(column.to_numpy() for column in parent_totals.columns)
    )
    top_nodes = _with_ancestors(first_level, 1, 0).drop_columns("log_mixed")
    return ContextTree(ngrams, subtrees_df, top_nodes, depth, num_shards)


def score(
    docs: DataFrame,
    model: ContextTree,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each text's ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the full text. The model is not updated during scoring,
    so identical texts get the same score. Null or empty text is scored as just the end marker.
    All rows are returned, including duplicates, and new columns replace existing ones of the same
    name. Empty input returns an empty DataFrame.
    """
    score_cols = {
        "score": F.col("log_probability"),
        "bits_per_byte": F.col("log_probability") / F.col("n_keys") / -math.log10(2),
    }
    passthrough_cols = get_passthrough_columns(docs, keep, score_cols)
    sums_df = model.grams.sum_over_texts(
        docs, text, passthrough_cols, model.log_probabilities
    )
    return sums_df.select(
        *sums_df.columns[: len(passthrough_cols)], *score_cols.values()
    ).toDF(*passthrough_cols, *score_cols)
