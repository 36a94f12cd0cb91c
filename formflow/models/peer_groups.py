"""Cluster operators into peer groups by the seasonal profile of their deliveries.

With random initialization, k-means often merges two distinct patterns into one cluster. A first pass therefore
splits the profiles into micro-clusters, Ward linkage merges these into the initial centroids, and Lloyd's
algorithm refines them. Each iteration is one aggregation over all profiles; only centroids are collected to the driver.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.figures import LINE_KEY, count_months_sql, sum_months_sql
from formflow.reports.balance import read_balance_lines
from formflow.schemas import ELECTRICITY_DELIVERY_KEY, GAS_DELIVERY_KEY
from formflow.storage.scratch import materialize

NUM_CLUSTERS = 4
# A month above this share of the annual total indicates a data entry error rather than seasonality.
MAX_PEAK_SHARE = 0.5

_NUM_MICRO_CLUSTERS = 64
_CONVERGENCE_THRESHOLD = 0.999
_MONTH_INDICES = range(12)


class ClusterAssignment(NamedTuple):
    """Result of one iteration: each cluster's mean and size, and the number of profiles whose assignment is unchanged."""

    means: np.ndarray
    sizes: np.ndarray
    stayed: int


def build_seasonal_profiles(lines: DataFrame) -> DataFrame:
    """Normalize lines with twelve positive figures to monthly ``shares`` of the annual total."""
    return (
        lines.filter(f"{count_months_sql()} = 12 AND array_min(figures) > 0")
        .selectExpr("*", f"{sum_months_sql()} AS total")
        .selectExpr(
            *LINE_KEY,
            "transform(figures, figure -> figure / total) AS shares",
            "try_divide(array_max(figures), total) AS peak_share",
        )
        .filter(f"peak_share <= {MAX_PEAK_SHARE}")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a 1-based ``cluster_no`` and ``centre_distance``, the squared distance to that cluster's mean."""
    profiles = materialize(profiles)
    seeds = _pick_initial_centroids(profiles, max(_NUM_MICRO_CLUSTERS, num_clusters))
    if not len(seeds):
        return profiles.selectExpr("*", "1 AS cluster_no", "0D AS centre_distance")
    centroids, means = _run_kmeans(
        profiles,
        _merge_closest_clusters(_assign_clusters(profiles, seeds), num_clusters),
    )
    assigned = profiles.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS cluster_no"
    )
    return assigned.selectExpr(
        "*",
        f"element_at({_squared_distances_sql(means)}, cluster_no) AS centre_distance",
    )


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each operator's annual delivery profile to one of four peer groups."""
    deliveries = read_balance_lines(spark, data_dir).filter(
        F.col("key_data").isin(GAS_DELIVERY_KEY, ELECTRICITY_DELIVERY_KEY)
    )
    return cluster_profiles(build_seasonal_profiles(deliveries)).select(
        "operator_code",
        "key_data",
        "jahr",
        "peak_share",
        "cluster_no",
        "centre_distance",
    )


def _pick_initial_centroids(profiles: DataFrame, num_centroids: int) -> np.ndarray:
    """Sample distinct profiles as initial centroids, ordered by a hash of the line key for determinism."""
    by_shape = profiles.groupBy(
        F.expr("transform(shares, share -> rint(share * 1e12) / 1e12) AS shape")
    )
    sampled_rows = (
        by_shape.agg(F.min(F.xxhash64(*LINE_KEY)).alias("lot"))
        .orderBy("lot")
        .take(num_centroids)
    )
    return np.array([row.shape for row in sampled_rows])


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build SQL for the squared distance from ``shares`` to each centroid."""
    centroids_sql = (
        f"from_json('{json.dumps(centroids.tolist())}', 'array<array<double>>')"
    )
    distance_sql = " + ".join(
        f"pow(shares[{i}] - centre[{i}], 2)" for i in _MONTH_INDICES
    )
    return f"transform({centroids_sql}, centre -> {distance_sql})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    """Build SQL for the 1-based index of the nearest centroid."""
    return f"array_min(transform({_squared_distances_sql(centroids)}, (distance, place) -> struct(distance, place + 1 AS no))).no"


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None = None
) -> ClusterAssignment:
    unchanged_sql = (
        "false"
        if prev_centroids is None
        else f"cluster_no = {_nearest_centroid_sql(prev_centroids)}"
    )
    clusters = (
        profiles.selectExpr(
            "shares", f"{_nearest_centroid_sql(centroids)} AS cluster_no"
        )
        .groupBy("cluster_no")
        .agg(
            F.expr(
                f"array({', '.join(f'avg(shares[{i}])' for i in _MONTH_INDICES)}) AS mean"
            ),
            F.expr("count(*) AS size"),
            F.expr(f"count_if({unchanged_sql}) AS stayed"),
        )
        .collect()
    )
    means = centroids.copy()
    sizes = np.zeros(len(centroids))
    for cluster in clusters:
        means[cluster.cluster_no - 1], sizes[cluster.cluster_no - 1] = (
            cluster.mean,
            cluster.size,
        )
    return ClusterAssignment(means, sizes, sum(cluster.stayed for cluster in clusters))


def _merge_closest_clusters(
    micro_clusters: ClusterAssignment, num_clusters: int
) -> np.ndarray:
    """Repeatedly merge the pair of clusters that least increases the sum of squared distances (Ward linkage)."""
    non_empty = micro_clusters.sizes > 0
    means = micro_clusters.means[non_empty]
    sizes = micro_clusters.sizes[non_empty]
    while len(means) > num_clusters:
        cost = (
            ((means[:, None] - means) ** 2).sum(axis=2)
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        )
        np.fill_diagonal(cost, np.inf)
        pair = list(np.unravel_index(cost.argmin(), cost.shape))
        means = np.vstack(
            [
                np.delete(means, pair, axis=0),
                np.average(means[pair], axis=0, weights=sizes[pair]),
            ]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return means[np.argsort(-means[:, 0])]


def _run_kmeans(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until assignments converge. Return the centroids and the means of their assigned profiles."""
    prev_centroids = None
    while True:
        means, sizes, num_unchanged = _assign_clusters(
            profiles, centroids, prev_centroids
        )
        if num_unchanged >= _CONVERGENCE_THRESHOLD * sizes.sum():
            return prev_centroids, centroids
        prev_centroids, centroids = centroids, means
        if not sizes.all():
            # Reseed an empty cluster with the profile farthest from its nearest centroid.
            centroids[sizes.argmin()] = profiles.selectExpr(
                f"max_by(shares, array_min({_squared_distances_sql(means)}))"
            ).first()[0]
            prev_centroids = None
