"""Approximate maximum inner product search using shifted Hilbert curves (Liao et al., 2001).

Adding one coordinate turns inner products into distances on a sphere (Neyshabur and Srebro, 2015).
Every vector then gets a key on each curve, and Spark range-partitions the keys to sort each curve
globally. A query is scored against a window of rows around each of its probes: its own key and the
keys of the nearest other cells. The top rows from all windows are merged and ranked exactly.

The probe count and window size are tuned to the cheapest combination that meets the target recall
against brute force on a sample of queries. One small window is enough for clustered vectors, while
uniformly distributed high-dimensional vectors require scanning a fraction of all rows that
decreases only slowly as the table grows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.hilbert import HilbertCurves
from bidlens.llm.ragged import RaggedArray, split_by_size
from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# A task scores at most this many queries against this many consecutive rows.
BLOCK_ROWS = 16384

_CANDIDATES_AT_ONCE = 1 << 20
_WINDOWS_AT_ONCE = 64
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SCORED_SCHEMA = "asker long, id long, score double"


class _SearchParams(NamedTuple):
    """On each curve, a query scans ``window`` rows on both sides of its first ``probes`` keys."""

    probes: int
    window: int


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy().astype(float).reshape(len(vectors), -1)


def _map_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray | bool, max_norm: float
) -> np.ndarray:
    """Map vectors to the unit sphere so that distance from a query ranks them by inner product."""
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _approximate_scores(
    queries: np.ndarray, vectors: np.ndarray, starts: RaggedArray, sizes: np.ndarray
) -> RaggedArray:
    """Score the rows in each window, batching nearby windows into one matrix multiplication."""
    query_indices = starts.owners()
    sort_order = np.argsort(starts.values)
    scores = RaggedArray.of_lengths(np.empty(sizes.sum()), sizes)
    for batch_start in range(0, len(sort_order), _WINDOWS_AT_ONCE):
        batch = sort_order[batch_start : batch_start + _WINDOWS_AT_ONCE]
        low = starts.values[batch[0]]
        high = (starts.values[batch] + sizes[batch]).max()
        products = queries[query_indices[batch]] @ vectors[low:high].T
        slices = np.column_stack(
            [scores.offsets[batch], starts.values[batch] - low, sizes[batch]]
        )
        for product, (offset, start, size) in zip(products, slices.tolist()):
            scores.values[offset : offset + size] = product[start : start + size]
    return scores


def _select_candidates(
    window_scores: RaggedArray,
    starts: RaggedArray,
    score_floors: np.ndarray,
    slack: np.ndarray,
    k: int,
) -> RaggedArray:
    """Select each query's rows that reach its score floor and top ``k``, within ``slack``."""
    query_scores = RaggedArray(
        window_scores.values, window_scores.offsets[starts.offsets]
    )
    kth_scores = [
        np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        for scores in query_scores
    ]
    thresholds = np.maximum(kth_scores, score_floors) - slack
    score_indices = np.flatnonzero(
        window_scores.values >= thresholds.repeat(query_scores.lengths)
    )
    window_indices = np.searchsorted(window_scores.offsets, score_indices, "right") - 1
    row_indices = (
        starts.values[window_indices]
        + score_indices
        - window_scores.offsets[window_indices]
    )
    return RaggedArray(
        row_indices, np.searchsorted(score_indices, query_scores.offsets)
    )


def _top_k_in_windows(
    query_rows: pa.Table, rows: pa.Table, starts: RaggedArray, ends: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` ``rows`` in each query's windows that reach its score ``floor``.

    The windows of one query must not overlap.
    """
    queries = _to_matrix(query_rows["vector"])
    vectors = _to_matrix(rows["vector"])
    ids = rows["id"].to_numpy()
    sizes = starts.holding(ends - starts.values)
    results = []
    score_floors = query_rows["floor"].fill_null(-np.inf).to_numpy()
    # Matrix multiplication rounding varies by position, so all near ties are rescored.
    slack = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    dimensions = list(zip(queries.T.copy(), vectors.T.copy()))
    for batch_start, batch_end in split_by_size(sizes.reduce(), _CANDIDATES_AT_ONCE):
        batch = np.arange(batch_start, batch_end)
        approx_scores = _approximate_scores(
            queries[batch], vectors, starts.take(batch), sizes.take(batch).values
        )
        candidates = _select_candidates(
            approx_scores, starts.take(batch), score_floors[batch], slack[batch], k
        )
        query_indices, row_indices = (
            batch_start + candidates.owners(),
            candidates.values,
        )
        scores = sum(
            query_dim[query_indices] * row_dim[row_indices]
            for query_dim, row_dim in dimensions
        )
        top_k = np.lexsort((ids[row_indices], -scores, query_indices))[
            candidates.places() < k
        ]
        columns = [
            query_rows["id"].take(query_indices[top_k]),
            ids[row_indices[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, ["asker", "id", "score"]))
    return pa.concat_tables(results)


def _top_k_per_group(scored: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per group; each task prunes locally before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(group_col).orderBy(F.desc("score"), "id")
    )
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).distinct()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, nonzero vector."""
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.where(F.col("vec_id").isNotNull() & finite & nonzero).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )


def _build_index_points(rows: DataFrame, query_rows: DataFrame, k: int) -> DataFrame:
    """Union the data rows and queries to index on the curves.

    Queries are deduplicated by vector. Data rows are capped at ``k`` per vector, since further
    duplicates can never rank in the top ``k``.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = (
        rows.withColumn("copy", duplicate_rank).where(F.col("copy") <= k).drop("copy")
    )
    distinct_queries = query_rows.groupBy("vector").agg(F.min("id").alias("id"))
    return indexed.withColumn("is_query", F.lit(False)).unionByName(
        distinct_queries.withColumn("is_query", F.lit(True))
    )


def _with_null_score_floor(points: DataFrame) -> DataFrame:
    return points.withColumn("floor", F.lit(None).cast("double"))


def _keys(
    points: DataFrame, count: int, probes: int, sample_rows: int, seed: int
) -> DataFrame:
    """Compute Hilbert keys on each curve: one per data row and ``probes`` per query."""
    rows = points.where(~F.col("is_query"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    max_norm = rows.agg(F.sqrt(F.max(squared_norm))).first()[0]
    sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    curves = HilbertCurves.fit(
        _map_to_unit_sphere(_to_matrix(sample["vector"]), False, max_norm), count, seed
    )

    def compute_keys(batch: pa.RecordBatch, is_query: bool) -> Iterator[pa.RecordBatch]:
        unit_vectors = _map_to_unit_sphere(
            _to_matrix(batch["vector"]), is_query, max_norm
        )
        for probe, keys in enumerate(
            curves.keys(unit_vectors, probes if is_query else 1)
        ):
            yield pa.record_batch(
                {
                    "curve": np.arange(count).repeat(len(batch)),
                    "key": keys.ravel(),
                    "is_query": np.full(keys.size, is_query),
                    "id": np.tile(batch["id"], count),
                    "probe": np.full(keys.size, probe),
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_query in batch["is_query"].unique().to_pylist():
                yield from compute_keys(
                    batch.filter(pc.equal(batch["is_query"], is_query)), is_query
                )

    return points.mapInArrow(
        process_partition, "curve long, key long, is_query boolean, id long, probe long"
    )


def _keys_to_positions(keys: DataFrame) -> DataFrame:
    """Replace each key with its position: the number of data rows preceding it on the curve."""
    sort_cols = ["curve", "key", "is_query", "id"]
    partitioned = materialize(
        keys.repartitionByRange(*sort_cols).withColumn("part", F.spark_partition_id())
    )
    is_data_row = (~F.col("is_query")).cast("int")
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(
        value: Column | str, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        return F.zeroifnull(
            F.sum(value).over(
                preceding_rows.partitionBy(*partition_cols).orderBy(*order_cols)
            )
        )

    partition_sizes = partitioned.groupBy("curve", "part").agg(
        F.sum(is_data_row).alias("rows")
    )
    partition_offsets = partition_sizes.withColumn(
        "rows", sum_preceding("rows", ["curve"], ["part"])
    )
    position = F.col("rows") + sum_preceding(is_data_row, ["curve", "part"], sort_cols)
    return partitioned.join(partition_offsets, ["curve", "part"]).select(
        "curve", "is_query", "id", "probe", position.alias("place")
    )


def _tune_search_params(
    points: DataFrame,
    places: DataFrame,
    k: int,
    recall: float,
    max_probes: int,
    sample_queries: int,
) -> _SearchParams:
    """Find the parameters that scan the fewest rows while meeting ``recall`` on a query sample."""
    is_query = F.col("is_query")
    sample = (
        _with_null_score_floor(points)
        .where(is_query)
        .orderBy(F.xxhash64("id"))
        .limit(sample_queries)
        .toArrow()
    )
    full_scan_starts = RaggedArray.of_lengths(
        np.zeros(len(sample), int), np.ones(len(sample), int)
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.full(len(sample), len(batch))
            yield from _top_k_in_windows(
                sample, pa.table(batch), full_scan_starts, ends, k
            ).to_batches()

    exact_top_k = _top_k_per_group(
        points.where(~is_query).mapInArrow(search_brute_force, _SCORED_SCHEMA),
        "asker",
        k,
    )
    probe_positions = places.where(
        is_query & F.col("id").isin(sample["id"].to_pylist())
    ).select(
        F.col("id").alias("asker"), "curve", "probe", F.col("place").alias("origin")
    )
    offset = F.col("place") - F.col("origin")
    distance = F.greatest(offset + 1, -offset)
    probe_counts = sorted(
        max_probes >> shift for shift in range(max_probes.bit_length())
    )
    # Safe to broadcast: both tables have a fixed number of rows per sampled query.
    window_sizes = (
        places.where(~is_query)
        .drop("probe")
        .join(F.broadcast(exact_top_k), "id")
        .join(F.broadcast(probe_positions), ["asker", "curve"])
        .groupBy("asker", "id")
        .agg(
            *(
                F.min(F.when(F.col("probe") < n, distance)).alias(f"with_{n}")
                for n in probe_counts
            )
        )
        .agg(*(F.ceil(F.percentile(f"with_{n}", recall)) for n in probe_counts))
        .first()
    )
    candidate_params = (
        _SearchParams(probes, max(k, window))
        for probes, window in zip(probe_counts, window_sizes)
    )
    best_params = min(
        candidate_params, key=lambda params: params.probes * params.window
    )
    log.info(
        "%d probes of %d rows each way give a recall of %s in the sample",
        *best_params,
        recall,
    )
    return best_params


def _score_block(block: pa.Table, k: int, window: int) -> pa.Table:
    """Return the top ``k`` rows of one block for each query assigned to it.

    A query's ``origins`` are its probe positions in or near the block, and must be sorted.
    """
    query_rows = block.filter(pc.field("is_query"))
    rows = block.filter(~pc.field("is_query"))
    if not len(query_rows) or not len(rows):
        return pa.table({})
    rows = rows.sort_by("place")
    probe_positions = query_rows["origins"].combine_chunks()
    centres = probe_positions.flatten().to_numpy() - rows["place"][0].as_py()
    centres_by_query = RaggedArray.of_lengths(
        centres, pc.list_value_length(probe_positions)
    )
    starts, ends = np.clip([centres - window, centres + window], 0, len(rows))
    # Remove overlaps so that each window starts no earlier than the end of the previous one.
    starts = np.where(
        centres_by_query.firsts(), starts, np.maximum(starts, np.roll(ends, 1))
    )
    return _top_k_in_windows(
        query_rows, rows, centres_by_query.holding(starts), ends, k
    )


def _assign_blocks(places: DataFrame, reach: _SearchParams) -> DataFrame:
    """Assign consecutive rows to a ``block``, and each query to every block its windows overlap.

    Blocks with too many queries are salted: their rows are replicated once per salt (``party``).
    """
    position = F.col("place")
    block_keys = ["curve", "block"]
    num_salts = F.col("parties")
    window_bounds = (
        F.greatest(position - reach.window, F.lit(0)),
        position + reach.window - 1,
    )
    query_blocks = materialize(
        places.where(F.col("is_query") & (F.col("probe") < reach.probes))
        .withColumn(
            "block",
            F.explode(
                F.sequence(*(F.floor(bound / BLOCK_ROWS) for bound in window_bounds))
            ),
        )
        .groupBy(*block_keys, "is_query", "id")
        .agg(F.sort_array(F.collect_list(position)).alias("origins"))
    )
    salt_counts = materialize(
        query_blocks.groupBy(block_keys).agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("parties")
        )
    )
    salted_queries = attach(query_blocks, salt_counts, block_keys).withColumn(
        "party", F.pmod(F.xxhash64("id"), num_salts)
    )
    replicated_rows = (
        places.where(~F.col("is_query"))
        .withColumn("block", F.floor(position / BLOCK_ROWS))
        .join(salt_counts, block_keys)
        .withColumn("party", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return salted_queries.unionByName(replicated_rows, allowMissingColumns=True).drop(
        "parties", "probe"
    )


def _search(
    points: DataFrame, places: DataFrame, k: int, reach: _SearchParams
) -> DataFrame:
    """Return scored candidates that include each query's top ``k`` across all its windows.

    The ``k``-th best score on the first curve is a lower bound for the final top ``k``. Pruning by
    that floor leaves about ``k`` rows per remaining curve, however many blocks the windows overlap.
    """
    blocks = _assign_blocks(places, reach)
    join_keys = ["is_query", "id"]

    def score_curves(curves: Column, points_with_floor: DataFrame) -> DataFrame:
        groups = (
            blocks.where(curves)
            .join(points_with_floor, join_keys)
            .groupBy("curve", "block", "party")
        )
        return groups.applyInArrow(
            lambda block: _score_block(block, k, reach.window), _SCORED_SCHEMA
        )

    is_first_curve = F.col("curve") == 0
    initial_top_k = materialize(
        _top_k_per_group(
            score_curves(is_first_curve, _with_null_score_floor(points)), "asker", k
        )
    )
    score_floors = initial_top_k.where(F.col("rank") == k).select(
        F.lit(True), "asker", "score"
    )
    other_scores = score_curves(
        ~is_first_curve,
        points.join(score_floors.toDF(*join_keys, "floor"), join_keys, "left"),
    )
    return initial_top_k.drop("rank").union(other_scores)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 16,
    max_probes: int = 16,
    recall: float = 0.96,
    sample_rows: int = 2000,
    sample_queries: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` rows of ``vectors`` by inner product with each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank``, ``vec_id`` and the exact ``score`` in double precision. A query never matches its own
    id, ties go to the smaller id, and if there are fewer than ``k`` candidates all are returned.
    The grids are fitted on ``sample_rows`` rows. The window size and probe count (at most
    ``max_probes`` per curve) are tuned on ``sample_queries`` queries. Every row is indexed on
    every curve.

    Rows are dropped if their id is null, or if their vector is null, is zero, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids are reduced to one
    row with the greatest vector. Empty input produces an empty result.
    """
    spark, rows, query_rows = (
        vectors.sparkSession,
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    has_expected_dim = F.size("vector") == F.lit(
        rows.agg(F.mode(F.size("vector"), True)).first()[0]
    )
    rows, query_rows = (
        df.where(has_expected_dim).groupBy("id").agg(F.max("vector").alias("vector"))
        for df in (rows, query_rows)
    )
    query_rows = materialize(query_rows)
    if query_rows.isEmpty():
        return spark.createDataFrame([], _RESULT_SCHEMA)
    # Search for k + 1 neighbours because a query may match itself.
    points = materialize(_build_index_points(rows, query_rows, k + 1))
    positions = materialize(
        _keys_to_positions(_keys(points, curves, max_probes, sample_rows, seed))
    )
    search_params = _tune_search_params(
        points, positions, k + 1, recall, max_probes, sample_queries
    )
    candidates = _top_k_per_group(
        _search(points, positions, k + 1, search_params), "asker", k + 1
    )
    distinct_queries = points.where(F.col("is_query")).select(
        "vector", F.col("id").alias("asker")
    )
    matches = (
        attach(query_rows, distinct_queries, ["vector"])
        .select(F.col("id").alias("query_id"), "asker")
        .join(candidates, "asker")
        .where(F.col("id") != F.col("query_id"))
    )
    top_k = _top_k_per_group(matches, "query_id", k)
    return top_k.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
