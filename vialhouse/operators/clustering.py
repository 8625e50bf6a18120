"""K-means clustering of coordinates, with k-means++ initialization and no empty clusters.

A single run can converge to a poor local optimum, and each restart would cost dozens of passes.
Instead, several runs share one aggregation over all points per iteration, and only the best one
continues to convergence. Only per-cluster aggregates are collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialhouse.sources.scratch import temporary

Point = tuple[float, float]

_COORDINATE_COLUMNS = ("latitude", "longitude")
_NUM_INITS = 12
_WARMUP_ITERATIONS = 4
_MAX_ITERATIONS = 300


class _IterationResult(NamedTuple):
    """The sum of squared distances before an iteration, the updated centroids and their maximum shift."""

    cost: float
    hubs: list[Point]
    shift: float


def fit_centroids(
    points: DataFrame, k: int, tolerance: float = 0.01, seed: int = 0
) -> list[Point]:
    """Fit ``k`` centroids to ``latitude`` and ``longitude``, or one per distinct point if there are fewer.

    Each centroid has a non-empty cluster and lies within ``tolerance`` degrees of that cluster's mean.
    """
    with temporary(
        points.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))
    ) as weighted_points:
        centroids_by_run = _init_centroids(weighted_points, k, seed)
        if not centroids_by_run[0]:
            return []
        for iteration in range(_MAX_ITERATIONS):
            results = _update_centroids(weighted_points, centroids_by_run)
            if len(centroids_by_run) == 1 and results[0].shift <= tolerance:
                return centroids_by_run[0]
            centroids_by_run = [
                result.hubs
                for result in (
                    results if iteration < _WARMUP_ITERATIONS else [min(results)]
                )
            ]
    raise RuntimeError(f"The hubs did not settle in {_MAX_ITERATIONS} steps")


def with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the index (``area``) and coordinates of each point's nearest centroid."""
    centroid = F.get("_hubs", "area")
    assigned_points = _assign_clusters(points, [centroids]).withColumns(
        {"hub_latitude": centroid[0], "hub_longitude": centroid[1]}
    )
    return assigned_points.drop("_start", "_hubs", "_distance")


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[list[Point]]:
    """Initialize centroids with k-means++, sampling one per run in each pass.

    Taking the smallest exponential random key samples points in proportion to weight times squared distance.
    """
    centroids_by_run = [[] for _ in range(_NUM_INITS)]
    for centroid_index in range(k):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(
                    *_COORDINATE_COLUMNS, "_start", F.lit(centroid_index), F.lit(seed)
                ),
                12,
            )
            + 0.5
        ) / 2**52
        sampling_key = F.try_divide(
            -F.log(uniform), F.col("weight") * F.coalesce("_distance", F.lit(1.0))
        )
        for run_index, sample in (
            _assign_clusters(points, centroids_by_run)
            .groupBy("_start")
            .agg(F.min_by(F.struct(*_COORDINATE_COLUMNS), sampling_key))
            .collect()
        ):
            centroids_by_run[run_index] += [tuple(sample)] if sample else []
    return centroids_by_run


def _update_centroids(
    points: DataFrame, centroids_by_run: Sequence[list[Point]]
) -> list[_IterationResult]:
    """Move each run's centroids to their cluster means, reseeding empty clusters from outliers."""
    cost = F.sum(F.col("weight") * F.col("_distance")).alias("cost")
    farthest = F.max(F.struct("_distance", *_COORDINATE_COLUMNS)).alias("farthest")
    cluster_stats = (
        _assign_clusters(points, centroids_by_run)
        .groupBy("_start", "area")
        .agg(*map(_clamped_mean, _COORDINATE_COLUMNS), cost, farthest)
        .collect()
    )
    results = []
    for run_index, centroids in enumerate(centroids_by_run):
        clusters = sorted(row for row in cluster_stats if row["_start"] == run_index)
        outliers = sorted(
            (tuple(row.farthest) for row in clusters if row.farthest[0] > 0),
            reverse=True,
        )
        new_centroids = [(row.latitude, row.longitude) for row in clusters]
        new_centroids += [
            outlier[1:] for outlier in outliers[: len(centroids) - len(clusters)]
        ]
        max_shift = (
            max(map(math.dist, centroids, new_centroids))
            if len(clusters) == len(centroids)
            else math.inf
        )
        results.append(
            _IterationResult(
                sum(row.cost for row in clusters), new_centroids, max_shift
            )
        )
    return results


def _assign_clusters(
    points: DataFrame, centroids_by_run: Sequence[list[Point]]
) -> DataFrame:
    """Return one row per point and run (``_start``), with the nearest centroid (``area``) and squared ``_distance``."""
    all_centroids = F.from_json(
        F.lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )
    squared_distances = F.expr(
        "transform(_hubs, hub -> pow(latitude - hub[0], 2) + pow(longitude - hub[1], 2))"
    )
    return (
        points.select("*", F.posexplode(all_centroids).alias("_start", "_hubs"))
        .withColumn("_squared", squared_distances)
        .withColumn("_distance", F.array_min("_squared"))
        .withColumn(
            "area", (F.array_position("_squared", F.col("_distance")) - 1).cast("int")
        )
        .drop("_squared")
    )


def _clamped_mean(axis: str) -> Column:
    """Compute the weighted mean, clamped so that rounding cannot shift a single-point cluster's centroid."""
    mean = F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
    return F.greatest(F.least(mean, F.max(axis)), F.min(axis)).alias(axis)
