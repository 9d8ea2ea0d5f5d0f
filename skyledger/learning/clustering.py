"""Deterministic k-means, independent of input order and partitioning.

No sampling is used. Starting from one centroid, the cluster with the largest sum of squared errors
(SSE) along any axis is split until there are enough clusters. Each iteration is a single
aggregation, in exact decimal arithmetic, that returns one row per centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.005


def nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the 1-based index of each row's nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[axis]) ** 2 for axis, name in enumerate(columns)
        )

    distances = F.transform(F.lit(centroids.tolist()), squared_distance)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_centroids(points: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, returning fewer if there are not enough distinct points."""
    centroids = np.zeros((1, len(columns)))
    loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = points.groupBy(nearest_centroid(columns, centroids)).agg(
            F.count("*"), _power_sums(columns, power=1), _power_sums(columns, power=2)
        )
        rows = sorted(cluster_stats.collect())
        if not rows:
            break
        _, sizes, sums, sums_of_squares = map(np.array, zip(*rows))
        centroids = sums / sizes[:, None]
        sse = np.round(sums_of_squares - sums * centroids, 6)
        if len(centroids) < k and sse.max() > 0:
            cluster, axis = np.unravel_index(sse.argmax(), sse.shape)
            offset = np.eye(len(columns))[axis] * np.sqrt(
                sse[cluster, axis] / sizes[cluster]
            )
            centroids = np.vstack([centroids, centroids[cluster] + offset])
            centroids[cluster] -= offset
        elif sse.sum() >= (1 - _CONVERGENCE_TOLERANCE) * loss:
            break
        loss = sse.sum()
    return centroids


def _power_sums(columns: Sequence[str], power: int) -> Column:
    sums = [F.sum((F.col(name) ** power).cast("decimal(28, 10)")) for name in columns]
    return F.array(*sums).cast("array<double>")
