"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to
d - m + 1, two fingerprints within distance d are within the threshold on some partition (Qin et
al., 2018). Thresholds are chosen per fingerprint, skipping partitions where it has many candidates
and widening the search radius in the others. The choice affects only the cost, not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.ragged import RaggedArray, split_by_size
from bidlens.sources.scratch import materialize

# Buckets with more entries or probes than this are split into tiles and spread across tasks.
TILE_SIZE = 1024
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

_HISTOGRAM_BITS = 16


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bitmask(positions) -> np.uint64:
    return np.uint64(sum(1 << position for position in positions))


def _split_into_segments(partition: list[int]) -> list[list[int]]:
    starts = range(0, len(partition), _HISTOGRAM_BITS)
    return [partition[start : start + _HISTOGRAM_BITS] for start in starts]


def _segment_values(bits: np.ndarray, segment: list[int]) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _probe_count(width: int, threshold: int) -> int:
    return sum(comb(width, flips) for flips in range(threshold + 1))


def _aggregate_bit_counts(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``count(bits)`` over all rows. ``count`` must return an array of fixed shape."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(sum(count(_bits(batch[0].to_numpy())) for batch in batches))
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": indices, "n": counts[indices].astype(np.int64)})

    sums = (
        fingerprints.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    total = count(np.zeros((0, 64), np.uint8)).astype(float)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def choose_partition_count(rows: int, max_distance: int) -> int:
    """Return the bit partition count with the lowest cost per row; larger corpora need wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = 64 // num_partitions
        budgets = map(len, np.array_split(range(max_distance + 1), num_partitions))
        num_probes = sum(_probe_count(width, budget - 1) for budget in budgets)
        return num_probes * (PROBE_COST + rows / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, rows: int, num_partitions: int
) -> list[list[int]]:
    """Build equal-width partitions, greedily adding the bit most correlated with each one's members.

    ``cooccurrence[i, j]`` counts the rows with both bits set. Grouping correlated bits concentrates
    skew in a few partitions, which the affected fingerprints can skip.
    """
    means = cooccurrence.diagonal() / max(rows, 1)
    covariance = cooccurrence / max(rows, 1) - np.outer(means, means)
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddevs, stddevs)
    unused, groups = list(range(64)), []
    for width in map(len, np.array_split(range(64), num_partitions)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unused.pop(
                    correlation[np.ix_(group or unused, unused)].sum(axis=0).argmax()
                )
            )
        groups.append(group)
    return groups


def _counts_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return a table where ``[d, v]`` counts the rows at Hamming distance exactly ``d`` from ``v``."""
    counts = np.zeros((max_distance + 1, 1 << width), np.float32)
    counts[0] = histogram[: 1 << width]
    for bit in range(width):
        counts[1:] += counts[:-1, np.arange(1 << width) ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds ``[partition, row]`` with full recall by dynamic programming.

    ``costs[partition, budget, row]`` is the cost of the threshold ``budget - 1``. Each row's budgets
    must sum to the largest budget, which is the maximum distance plus one.
    """
    num_partitions, num_budgets, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = np.full((num_budgets, num_budgets, num_rows), np.inf)
        for budget in range(num_budgets):
            options[budget:, budget] = min_costs[: num_budgets - budget] + cost[budget]
        min_costs = options.min(axis=1)
        backpointers.append(options.argmin(axis=1))
    budgets = np.empty((num_partitions, num_rows), int)
    remaining = np.full(num_rows, num_budgets - 1)
    for partition in range(num_partitions - 1, 0, -1):
        budgets[partition] = backpointers[partition - 1][remaining, np.arange(num_rows)]
        remaining = remaining - budgets[partition]
    budgets[0] = remaining
    return budgets - 1


@dataclass(frozen=True)
class _PartitionScheme:
    """The bit partitions, with a :func:`_counts_by_distance` table for each of their segments."""

    partitions: list[list[int]]
    tables: list[list[np.ndarray]]
    rows: int

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, max_distance: int, num_partitions: int | None
    ) -> _PartitionScheme:
        num_rows = fingerprints.count()
        cooccurrence = _aggregate_bit_counts(
            fingerprints, lambda bits: bits.T.astype(float) @ bits
        )
        groups = group_correlated_bits(
            cooccurrence,
            num_rows,
            num_partitions or choose_partition_count(num_rows, max_distance),
        )

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            columns = (
                _segment_values(bits, seg)
                for group in groups
                for seg in _split_into_segments(group)
            )
            return np.array(
                [
                    np.bincount(values, minlength=1 << _HISTOGRAM_BITS)
                    for values in columns
                ]
            )

        histograms = iter(_aggregate_bit_counts(fingerprints, build_histograms))
        tables = [
            [
                _counts_by_distance(next(histograms), len(seg), max_distance)
                for seg in segments
            ]
            for segments in map(_split_into_segments, groups)
        ]
        return cls(groups, tables, num_rows)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus the probe cost, assuming segments are independent."""
        costs = []
        for partition, tables in zip(self.partitions, self.tables):
            segments = zip(_split_into_segments(partition), tables)
            counts, *rest = (
                table[:, _segment_values(bits, seg)] for seg, table in segments
            )
            for segment_counts in rest:
                probs = segment_counts / self.rows
                counts = np.array(
                    [
                        (counts[: d + 1] * probs[d::-1]).sum(0)
                        for d in range(len(counts))
                    ]
                )
            num_probes = np.array(
                [[_probe_count(len(partition), d)] for d in range(len(counts))], float
            )
            costs.append(
                np.pad(
                    counts.cumsum(axis=0) + PROBE_COST * num_probes, ((1, 0), (0, 0))
                )
            )
        return np.array(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the index entry and probes for every fingerprint in each bit partition."""
        for batch in batches:
            fingerprints = batch[0].to_numpy().view(np.uint64)
            thresholds = allocate_thresholds(self.costs(_bits(fingerprints)))
            for partition_id, partition in enumerate(self.partitions):
                mask = _bitmask(partition)
                yield _build_entry_batch(
                    partition_id, fingerprints & mask, False, fingerprints
                )
                for distance in range(thresholds[partition_id].max(initial=-1) + 1):
                    queries = fingerprints[thresholds[partition_id] >= distance]
                    flips = np.array(
                        [_bitmask(bits) for bits in combinations(partition, distance)]
                    )
                    keys = (queries & mask)[:, None] ^ flips
                    yield _build_entry_batch(
                        partition_id, keys.ravel(), True, queries.repeat(len(flips))
                    )


def _build_entry_batch(
    part: int, keys: np.ndarray, is_probe: bool, fingerprints: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": np.full(len(keys), part, np.int32),
            "key": keys.view(np.int64),
            "is_probe": np.full(len(keys), is_probe),
            "fingerprint": fingerprints.view(np.int64),
        }
    )


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign rows to tiles so that each probe-entry pair in a bucket shares exactly one ``tile``."""
    is_probe = F.col("is_probe")
    skewed_buckets = (
        entries.groupBy("part", "key")
        .agg(
            F.ceil(F.count_if(is_probe) / TILE_SIZE).alias("across"),
            F.ceil(F.count_if(~is_probe) / TILE_SIZE).alias("down"),
        )
        .where(F.greatest("across", "down") > 1)
    )
    width, height = (F.greatest(side, F.lit(1)) for side in ("across", "down"))
    salt = F.pmod(F.xxhash64("fingerprint"), F.when(is_probe, width).otherwise(height))
    other_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_probe, height).otherwise(width) - 1)
    )
    tile_index = F.when(is_probe, salt * height + F.col("other")).otherwise(
        F.col("other") * height + salt
    )
    return (
        entries.join(materialize(skewed_buckets), ["part", "key"], "left")
        .withColumn("other", other_salt)
        .select(
            F.xxhash64("part", "key", tile_index).alias("tile"),
            "is_probe",
            "fingerprint",
        )
    )


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest linking each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.array([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        {"fingerprint": nodes[is_child], "other": nodes[roots[is_child]]}
    )


def _verify_candidates(
    rows: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    tiles, is_probe, fingerprints = map(np.asarray, rows.columns)
    entry_tiles = tiles[~is_probe]
    entries = fingerprints[~is_probe]
    probes = fingerprints[is_probe]
    starts, ends = (
        np.searchsorted(entry_tiles, tiles[is_probe], side)
        for side in ("left", "right")
    )
    for first, last in split_by_size(ends - starts, 1 << 21):
        candidates = RaggedArray.of_ranges(
            starts[first:last], (ends - starts)[first:last]
        )
        left = probes[first:last].repeat(candidates.lengths)
        right = entries[candidates.values]
        # Each pair is found from both endpoints, so keep only one direction.
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left > right)
        yield _spanning_edges(left[is_match], right[is_match])


def _find_edges_by_tile(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify rows sorted by tile, buffering the last tile of each batch until it is complete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield from _verify_candidates(rows[:last_tile_start], max_distance)
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield from _verify_candidates(rows, max_distance)


def links(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized DataFrame with one column of distinct longs. Every
    candidate is verified, but each task emits only a spanning forest of its matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    scheme = _PartitionScheme.fit(fingerprints, max_distance, num_partitions)
    entry_schema = "part int, key long, is_probe boolean, fingerprint long"
    # Verification costs more than a tile's byte size suggests, so prevent AQE partition coalescing.
    num_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _assign_tiles(fingerprints.mapInArrow(scheme.entries, entry_schema))
        .repartition(num_tasks, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_edges_by_tile, max_distance=max_distance),
            "fingerprint long, other long",
        )
        .distinct()
    )
