"""Cluster aircraft by their weekly and seasonal usage patterns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    weekday,
)

from tachbook.operators.fleet import get_registered_ids, filter_valid_flights
from tachbook.workspace import materialize

FEATURES = ("weekend_share", "summer_share", "active_month_share")

# Every feature is in [0, 1], so the grid has at most 21 ** 3 cells regardless of fleet size.
_GRID_STEPS = 20
_NUM_STARTS = 40
_MAX_ITERATIONS = 20
# Convergence threshold for centroid movement between iterations.
_TOLERANCE = 0.005

Centroid = list[float]


def usage_features(
    aircraft: DataFrame, flights: DataFrame, min_flights: int = 20
) -> DataFrame:
    """Compute ``FEATURES`` for each registered aircraft with at least ``min_flights`` flights."""
    month = F.month("flown_on")
    flight_count = count("*")
    active_months = bit_count(bit_or(call_function("shiftleft", lit(1), month)))
    return (
        filter_valid_flights(flights)
        .groupBy("aircraft_id")
        .agg(
            flight_count.alias("flights"),
            (count_if(weekday("flown_on") >= 5) / flight_count).alias("weekend_share"),
            (count_if(month.between(6, 8)) / flight_count).alias("summer_share"),
            (active_months / 12).alias("active_month_share"),
        )
        .filter(col("flights") >= min_flights)
        .join(get_registered_ids(aircraft), "aircraft_id")
        .drop("flights")
    )


def cluster_usage(
    features: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id``. No cluster is empty given at least ``num_clusters`` distinct points.

    A single initialization often misses small clusters, and MLlib's k-means does not accept initial centroids.
    Instead, run many random restarts on a coarse feature histogram and refine the best on all aircraft.
    """
    features = materialize(features, "usage-features")
    cells = _get_group_means(
        features, array(*(floor(col(name) * _GRID_STEPS) for name in FEATURES))
    )
    if not len(cells):
        return features.withColumn("cluster_id", lit(0))
    centroids = _select_initial_centroids(cells[:, 1:], cells[:, 0], num_clusters, seed)
    centroids = _reseed_empty_clusters(
        features, _refine_centroids(features, centroids), num_clusters
    )
    return features.withColumn("cluster_id", _nearest_centroid(centroids)["label"])


def _get_group_means(features: DataFrame, group_key: Column) -> np.ndarray:
    """Collect each group's aircraft count and mean ``FEATURES``, sorted by the low-cardinality ``group_key``."""
    groups = features.groupBy(group_key).agg(count("*"), *map(avg, FEATURES)).collect()
    return np.array([row[1:] for row in sorted(groups)])


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> list[Centroid]:
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (run_kmeans() for _ in range(_NUM_STARTS))
    return sorted(
        min(
            candidates,
            key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
        ).tolist()
    )


def _refine_centroids(features: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Run Lloyd's algorithm until the centroids converge or ``_MAX_ITERATIONS`` is reached."""
    for _ in range(_MAX_ITERATIONS):
        previous = centroids
        centroids = _get_group_means(features, _nearest_centroid(centroids)["label"])[
            :, 1:
        ].tolist()
        if len(previous) == len(centroids) and np.allclose(
            previous, centroids, atol=_TOLERANCE
        ):
            break
    return centroids


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``label``."""
    distances = (
        struct(
            sum(
                (col(name) - value) ** 2 for name, value in zip(FEATURES, centroid)
            ).alias("distance"),
            lit(label).alias("label"),
        )
        for label, centroid in enumerate(centroids)
    )
    return array_min(array(*distances))


def _reseed_empty_clusters(
    features: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed empty or missing clusters with the points farthest from their nearest centroid."""
    while True:
        farthest = (
            features.select(
                array(*FEATURES).alias("point"),
                _nearest_centroid(centroids).alias("nearest"),
            )
            .groupBy("nearest.label")
            .agg(F.max(struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [
            centroids[label] for label in sorted(row["label"] for row in farthest)
        ]
        distance, point = max(row["worst"] for row in farthest)
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids.append(point)
