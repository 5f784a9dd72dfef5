"""K-means clustering that is deterministic across runs and partitionings."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Coordinates are summed in fixed point at this resolution, so sums do not depend on row order.
_RESOLUTION = 2.0**-40


def cluster_kmeans(
    points: DataFrame, keys: Sequence[str], vector_col: str, k: int, tolerance: float
) -> DataFrame:
    """Add ``cluster_no`` and the squared ``distance`` from each point to its cluster's centroid.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer. Converges once
    no point is closer to another centroid by more than ``tolerance``. ``keys`` identify a point.
    Each iteration scans the points, so materialize them first. Only the ``k`` centroids are collected.
    """
    point = F.col(vector_col)
    centroids = _init_centroids(points, keys, point, [], k)
    if not centroids:
        return points.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    prev_centroids = None
    while True:
        new_centroids, max_gain = _step(points, point, centroids, prev_centroids)
        if prev_centroids and max_gain <= tolerance:
            assigned = points.withColumn(
                "cluster_no", _nearest_centroid_index(_distances(point, prev_centroids))
            )
            return assigned.withColumn(
                "distance", _distances(point, centroids)[F.col("cluster_no")]
            )
        if len(new_centroids) < len(centroids):
            prev_centroids = None
            centroids = _init_centroids(points, keys, point, new_centroids, k)
        else:
            prev_centroids = centroids
            centroids = new_centroids


def _init_centroids(
    points: DataFrame, keys: Sequence[str], point: Column, centroids: Centroids, k: int
) -> Centroids:
    """Extend ``centroids`` up to ``k`` with k-means++, sampling deterministically by key hash."""
    centroids = list(centroids)
    while len(centroids) < k:
        weight = F.array_min(_distances(point, centroids)) if centroids else F.lit(1.0)
        uniform_draw = (
            F.pmod(F.xxhash64(F.lit(len(centroids)), *keys), 2**30) + 0.5
        ) / 2**30
        candidates = points.filter(weight > 0).orderBy(
            -F.log(uniform_draw) / weight, point
        )
        sampled_row = candidates.select(point).first()
        if sampled_row is None:
            break
        centroids.append(sampled_row[0])
    return centroids


def _step(
    points: DataFrame,
    point: Column,
    centroids: Centroids,
    prev_centroids: Centroids | None,
) -> tuple[Centroids, float]:
    """Run one Lloyd iteration and return the updated centroids and the largest reassignment gain.

    The gain is a point's drop in squared distance on leaving its cluster under ``prev_centroids``.
    """
    distances = F.col("_distances")
    assigned_distance = (
        distances[_nearest_centroid_index(_distances(point, prev_centroids))]
        if prev_centroids
        else F.array_min(distances)
    )
    fixed_point = F.rint(F.col("coordinate") / _RESOLUTION).cast("decimal(28, 0)")
    axis_stats = (
        points.withColumn("_distances", _distances(point, centroids))
        .withColumns(
            {
                "number": _nearest_centroid_index(distances),
                "regret": assigned_distance - F.array_min(distances),
            }
        )
        .select("number", "regret", F.posexplode(point).alias("axis", "coordinate"))
        .groupBy("number", "axis")
        .agg(
            F.sum(fixed_point).cast("double") * _RESOLUTION / F.count("*"),
            F.max("regret"),
        )
        .collect()
    )
    by_cluster = groupby(sorted(axis_stats), key=lambda row: row["number"])
    new_centroids = [[mean for _, _, mean, _ in rows] for _, rows in by_cluster]
    return new_centroids, max(gain for *_, gain in axis_stats)


def _distances(point: Column, centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.transform(centroid_array, squared_distance)


def _nearest_centroid_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
