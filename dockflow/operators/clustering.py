"""K-means clustering of each city's stations by location. Results are deterministic regardless of partitioning."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.groups import apply_per_group, split_by_size
from dockflow.operators.ranking import (
    first_per_group,
    collect_ordered_arrays,
    with_row_numbers,
)
from dockflow.runtime import materialize

# Each run is initialised with equal-count bins along one (east, north) direction. The first is the longitude axis.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_MAX_ITERATIONS = 10_000
# Squared distances to a centroid up to this value are treated as floating-point error.
_CENTROID_TOLERANCE = 1e-24


def cluster_stations(stations: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Assign each station with coordinates to one of ``k`` regions, numbered from 1 by minimum station id.

    Coordinates use an equirectangular projection so that both axes have the same scale. K-means runs to convergence
    from several initialisations, each with ``k`` equal-count bins along a different direction, and the run with the
    lowest inertia is selected. Groups too large for a single task use an equivalent join-based implementation.
    """
    small, large = split_by_size(
        stations.select(*by, "longitude", "station_id", "latitude"), by
    )
    regions = apply_per_group(
        small, by, partial(_cluster_group, k=k), "station_id bigint, region int"
    )
    return (
        regions
        if large is None
        else regions.unionByName(_cluster_distributed(large, by, k))
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per centroid."""
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster. Labels must be contiguous from 0."""
    return (
        np.column_stack([np.bincount(labels, axis) for axis in points.T])
        / np.bincount(labels)[:, None]
    )


def relabel_by_min_id(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Renumber the labels from 1, ordered by each cluster's minimum id."""
    min_ids = [ids[labels == label].min() for label in range(labels.max() + 1)]
    return np.argsort(np.argsort(min_ids))[labels] + 1


def _cluster_group(
    longitude: np.ndarray, station_id: np.ndarray, latitude: np.ndarray, *, k: int
) -> tuple:
    """Cluster one group in memory. Inertia is compared as float32 so that summation order cannot break ties."""
    points = np.column_stack(
        [longitude * np.cos(np.radians(latitude.mean())), latitude]
    )
    rankings = (
        (points * direction).sum(axis=1).argsort(kind="stable").argsort()
        for direction in _DIRECTIONS
    )
    runs = (_run_kmeans(points, k * ranks // len(points), k) for ranks in rankings)
    labels, _ = min(runs, key=lambda run: np.float32(run[1]))
    return station_id, relabel_by_min_id(station_id, labels)


def _run_kmeans(
    points: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm and return the labels and inertia. Empty clusters are reseeded with the farthest point."""
    min_distances = np.zeros(len(points))
    for _ in range(_MAX_ITERATIONS):
        centroids = compute_centroids(points, np.unique(labels, return_inverse=True)[1])
        if len(centroids) < k and min_distances.max() > _CENTROID_TOLERANCE:
            centroids = np.vstack([centroids, points[min_distances.argmax()]])
        distances = squared_distances(points, centroids)
        prev_labels = labels
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        if np.array_equal(prev_labels, labels) and (
            labels.max() == k - 1 or min_distances.max() <= _CENTROID_TOLERANCE
        ):
            return labels, min_distances.sum()
    raise RuntimeError("the regions did not settle")


def _cluster_distributed(stations: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Cluster large groups, running all initialisations in parallel by adding ``run`` to the grouping keys."""
    run_keys = [*by, "run"]
    group_stats = stations.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(f"{_deterministic_mean_sql('latitude')} AS middle"),
    )
    projections_sql = ", ".join(
        f"x * {east} + y * {north}" for east, north in _DIRECTIONS
    )
    points = (
        stations.join(group_stats, list(by))
        .selectExpr("*", "longitude * cos(radians(middle)) AS x", "latitude AS y")
        .selectExpr("*", f"posexplode(array({projections_sql})) AS (run, along)")
    )
    initial_state = with_row_numbers(
        points, run_keys, place=["along", "longitude", "station_id"]
    ).selectExpr(
        *run_keys,
        "station_id",
        "x",
        "y",
        f"{k} * place div n + 1 AS label",
        "0D AS gap",
    )
    state = _run_kmeans_distributed(materialize(initial_state), run_keys, k)
    best_runs = first_per_group(
        state.groupBy(*run_keys).agg(F.expr("float(sum(gap)) AS spread")),
        by,
        ["spread", "run"],
    )
    region_mapping = (
        state.join(best_runs, run_keys)
        .groupBy(*run_keys, "label")
        .agg(F.min("station_id").alias("smallest"))
        .withColumn(
            "region", F.row_number().over(Window.partitionBy(*by).orderBy("smallest"))
        )
    )
    return state.join(region_mapping, [*run_keys, "label"]).select(
        *by, "station_id", "region"
    )


def _run_kmeans_distributed(state: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Run Lloyd's algorithm. Each iteration aggregates ``k`` centroids per group and joins them to the points."""
    distances_sql = "zip_with(centre_x, centre_y, (cx, cy) -> (x - cx) * (x - cx) + (y - cy) * (y - cy)) AS gaps"
    not_converged_sql = f"bool_or(before != label) OR (max(label) < {k} AND max(gap) > {_CENTROID_TOLERANCE}) AS unfinished"
    for _ in range(_MAX_ITERATIONS):
        state = materialize(
            state.join(_centres(state, by, k), list(by))
            .selectExpr(*by, "station_id", "x", "y", "label AS before", distances_sql)
            .selectExpr(
                "*",
                "array_min(gaps) AS gap",
                "array_position(gaps, array_min(gaps)) AS label",
            )
        )
        if (
            state.groupBy(*by)
            .agg(F.expr(not_converged_sql))
            .filter("unfinished")
            .isEmpty()
        ):
            return state
    raise RuntimeError("the regions did not settle")


def _centres(state: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's centroids as arrays. If there are fewer than ``k``, add the point farthest from its centroid."""
    centroids = state.groupBy(*by, "label").agg(
        *(F.expr(f"{_deterministic_mean_sql(axis)} AS {axis}") for axis in "xy")
    )
    farthest_points = first_per_group(
        state, by, [F.desc("gap"), "x", "station_id"]
    ).filter(F.col("gap") > _CENTROID_TOLERANCE)
    centroids = centroids.unionByName(
        farthest_points.selectExpr(*by, f"{k + 1} AS label", "x", "y")
    )
    centroid_arrays = collect_ordered_arrays(centroids, by, ["label"], ["x", "y"])
    return centroid_arrays.selectExpr(
        *by, *(f"slice({axis}, 1, {k}) AS centre_{axis}" for axis in "xy")
    )


def _deterministic_mean_sql(column: str) -> str:
    """Return SQL for a deterministic mean. It sums decimals because a sum of doubles depends on row order."""
    return f"double(sum(CAST({column} AS decimal(24, 18)))) / count(*)"
