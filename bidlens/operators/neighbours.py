"""K-nearest-neighbour search over bidders, without an all-pairs comparison.

Points are split into cells of bounded size along their highest-variance axes, as in a k-d tree.
Each point searches its own cell to get a search radius, then probes only the cells that could hold
a point closer by more than the approximation factor ``slack``. Each returned neighbour is at most
``slack`` times as far as the true neighbour of the same rank (Arya et al., 1998), so ``slack=1``
gives exact results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

CELL_SIZE = 1_024
# Points rarely lie at the edge of a bounding box, so nearly all neighbours are still exact.
APPROXIMATION_FACTOR = 2.0
_PROBES_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-9
# A tree level has at most 2**depth cells, so levels up to this depth are small enough to broadcast.
_MAX_BROADCAST_DEPTH = 15


def _broadcast_if_shallow(cells: DataFrame, depth: int) -> DataFrame:
    return F.broadcast(cells) if depth <= _MAX_BROADCAST_DEPTH else cells


def _axis_split_stats(axis: int) -> Column:
    """Aggregate the variance along ``axis`` and a pivot with points on both sides, else null."""
    value = F.col("point")[axis]
    low = F.min(value)
    mean = F.avg(value)
    high = F.max(value)
    pivot = F.when((low <= mean) & (mean < high), mean).otherwise(low)
    split = F.struct(
        F.var_pop(value).alias("width"), F.lit(axis).alias("axis"), pivot.alias("at")
    )
    return F.when(low < high, split)


def _compute_bounding_boxes(
    points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Compute each cell's bounding box, plus its highest-variance split if over ``cell_size``."""
    coordinates = [F.col("point")[axis] for axis in range(dimensions)]
    best_split = F.array_max(F.array(*map(_axis_split_stats, range(dimensions))))
    return points.groupBy("cell").agg(
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        F.when(F.count("*") > cell_size, best_split).alias("cut"),
    )


def _split_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell`` (a binary path) and the bounding boxes by depth."""
    points = points.withColumn("cell", F.lit(""))
    boxes_by_depth = []
    while True:
        points = materialize(points)
        boxes_by_depth.append(
            materialize(_compute_bounding_boxes(points, dimensions, cell_size))
        )
        splits = boxes_by_depth[-1].select("cell", "cut").dropna()
        if splits.isEmpty():
            return points, boxes_by_depth
        branch = F.when(
            F.get("point", F.col("cut.axis")) > F.col("cut.at"), "1"
        ).otherwise("0")
        points = attach(
            points, _broadcast_if_shallow(splits, len(boxes_by_depth)), ["cell"], "left"
        )
        points = points.withColumn("cell", F.concat("cell", branch)).drop("cut")


def _group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
    """Group by cell with a fixed partition count.

    The search is CPU-heavy even on small inputs, so partitions should not be coalesced by size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguity.
    aliased = df.select([F.col(name).alias(name) for name in ("cell", *columns)])
    return aliased.repartition(num_partitions, "cell").groupBy("cell")


def _search_cells(probes: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Find each probe's ``count`` nearest candidates in its cell and within its search radius."""

    def search_cell(
        probes_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probes_pdf.empty:
            return pd.DataFrame()
        candidate_points = np.stack(candidates_pdf["point"])
        matches = []
        for start in range(0, len(probes_pdf), _PROBES_PER_BATCH):
            batch = probes_pdf.iloc[start : start + _PROBES_PER_BATCH]
            axis_pairs = zip(np.stack(batch["point"]).T, candidate_points.T)
            distances = np.sqrt(
                sum(np.subtract.outer(x, y) ** 2 for x, y in axis_pairs)
            )
            kth = min(count, len(candidate_points)) - 1
            max_distances = np.minimum(
                np.partition(distances, kth)[:, kth], batch["radius"].to_numpy()
            )
            probe_idx, candidate_idx = np.nonzero(distances <= max_distances[:, None])
            columns = {
                "site": batch["site"].to_numpy()[probe_idx],
                "neighbour": candidates_pdf["bidder"].to_numpy()[candidate_idx],
                "distance": distances[probe_idx, candidate_idx],
            }
            matches.append(pd.DataFrame(columns))
        return pd.concat(matches)

    return (
        _group_by_cell(probes, "site", "point", "radius")
        .cogroup(_group_by_cell(candidates, "bidder", "point"))
        .applyInPandas(search_cell, "site string, neighbour string, distance double")
    )


def _distance_to_box() -> Column:
    axis_distances = F.transform(
        F.arrays_zip("point", "low", "high"),
        lambda axis: F.greatest(
            axis.low - axis.point, axis.point - axis.high, F.lit(0.0)
        ),
    )
    return F.sqrt(F.aggregate(axis_distances, F.lit(0.0), lambda acc, x: acc + x * x))


def _find_candidate_cells(
    probes: DataFrame, boxes_by_depth: list[DataFrame], slack: float
) -> DataFrame:
    """Find the leaf cells within ``radius / slack`` of each probe, excluding its own cell."""
    is_within_radius = (
        slack * _distance_to_box() <= F.col("radius") + _ROUNDING_TOLERANCE
    )
    parent = F.left(F.col("cell"), F.length("cell") - 1)
    # Derive the root's empty path from a column; a literal would make the first join a nested loop.
    root = F.left("home", F.lit(0))
    frontier = probes.withColumnRenamed("cell", "home").withColumn("cell", root)
    for depth, boxes in enumerate(boxes_by_depth[1:], start=1):
        children = _broadcast_if_shallow(
            boxes.select(parent.alias("parent"), "cell", "low", "high"), depth
        )
        frontier = frontier.withColumnRenamed("cell", "parent").join(children, "parent")
        frontier = frontier.where(is_within_radius).drop("parent", "low", "high")
    return frontier.where(F.col("cell") != F.col("home"))


def _top_n_per_key(df: DataFrame, count: int, key: str, *order_cols: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(F.col("place") <= count)


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    count: int = 5,
    cell_size: int = CELL_SIZE,
    slack: float = 1.0,
) -> DataFrame:
    """Find the ``count`` nearest other bidders for each ``(bidder, point)``, breaking ties by name.

    Bidders at the same point share one search, and only the first ``count + 1`` of them can be
    returned as neighbours, so further duplicates add no search cost.
    """
    points = materialize(points)
    count_with_self = count + 1
    capped_points = _top_n_per_key(points, count_with_self, "point", "bidder")
    candidates, boxes_by_depth = _split_into_cells(capped_points, dimensions, cell_size)
    query_points = candidates.where(F.col("place") == 1).select(
        "bidder", "point", "cell"
    )
    query_points = query_points.withColumnRenamed("bidder", "site")

    matches = materialize(
        _search_cells(
            query_points.withColumn("radius", F.lit(np.inf)),
            candidates,
            count_with_self,
        )
    )
    if len(boxes_by_depth) > 1:
        radius = F.when(F.count("*") >= count_with_self, F.max("distance")).otherwise(
            np.inf
        )
        probes = query_points.join(
            matches.groupBy("site").agg(radius.alias("radius")), "site"
        )
        matches = matches.union(
            _search_cells(
                _find_candidate_cells(probes, boxes_by_depth, slack),
                candidates,
                count_with_self,
            )
        )

    nearest = (
        _top_n_per_key(matches, count_with_self, "site", "distance", "neighbour")
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry.neighbour != F.col("bidder")), 1, count
    )
    rank = (F.col("place") + 1).alias("neighbour_rank")
    return (
        attach(points, query_points.join(nearest, "site"), ["point"])
        .select("bidder", F.posexplode(neighbours).alias("place", "near"))
        .select("bidder", rank, "near.neighbour", "near.distance")
    )
