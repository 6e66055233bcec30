"""K-means clustering and PCA of bidder behaviour, from ``(bidder, point)`` rows."""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

_POINTS_PER_TASK = 100_000


def bidder_segments(
    points: DataFrame, dimensions: int, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Assign each bidder a k-means segment and centroid distance, using the lowest-cost run.

    K-means initialization samples per partition, so the points are first repartitioned and sorted
    by bidder name. This makes the clustering deterministic for a given input.
    """
    points = materialize(points)
    num_points = points.count()
    if num_points < 2:
        labelled = points.withColumn("segment", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        training_data = vectors.repartition(
            ceil(num_points / _POINTS_PER_TASK), "bidder"
        )
        training_data = training_data.sortWithinPartitions("bidder")
        # The default block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments, maxIter=30, tol=0.01, solver="row", predictionCol="segment"
        )
        models = [
            kmeans.fit(training_data, {kmeans.seed: seed}) for seed in range(num_runs)
        ]
        labelled = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    features = [F.col("point")[i] for i in range(dimensions)]
    centroids = labelled.groupBy("segment").agg(
        F.array(*map(F.avg, features)).alias("centre")
    )
    distance = F.sqrt(
        sum((value - F.col("centre")[i]) ** 2 for i, value in enumerate(features))
    )
    # Safe to broadcast: there is only one centroid per segment.
    with_centroids = attach(labelled, F.broadcast(centroids), ["segment"])
    return with_centroids.select("bidder", "segment", distance.alias("distance"))


def _compute_mean_and_covariance(
    points: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    features = [F.col("point")[i] for i in range(dimensions)]
    covar_exprs = [
        F.covar_pop(*pair) for pair in combinations_with_replacement(features, 2)
    ]
    mean, upper_triangle = points.select(
        F.array(*map(F.avg, features)), F.array(*covar_exprs)
    ).first()
    covariance = np.zeros((dimensions, dimensions))
    covariance[np.triu_indices(dimensions)] = upper_triangle
    return np.array(mean), covariance + np.triu(covariance, 1).T


def bidder_components(points: DataFrame, dimensions: int) -> DataFrame:
    """Project bidders onto the first two principal components, with explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Returns no
    rows for fewer than three distinct points, which cannot span a plane.
    """
    points = materialize(points)
    if points.select("point").distinct().count() < 3:
        output_cols = ("pc1", "pc2", "pc1_share", "pc2_share")
        return points.select(
            "bidder", *[F.lit(0.0).alias(name) for name in output_cols]
        ).limit(0)
    mean, covariance = _compute_mean_and_covariance(points, dimensions)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    centred = [F.col("point")[i] - float(mean[i]) for i in range(dimensions)]
    projections, variance_ratios = [], []
    for pc in (1, 2):
        component = eigenvectors[:, -pc]
        component = component * np.sign(component[np.abs(component).argmax()])
        projection = sum(
            value * float(loading) for value, loading in zip(centred, component)
        )
        projections.append(projection.alias(f"pc{pc}"))
        variance_ratios.append(
            F.lit(float(eigenvalues[-pc] / eigenvalues.sum())).alias(f"pc{pc}_share")
        )
    return points.select("bidder", *projections, *variance_ratios)
