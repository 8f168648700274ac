"""Service region assignment for bike-share schemes without an external optimisation model.

Spark aggregates trips to one row per station, then each city-week is size-checked and clustered in a single task.
Each task receives the same data that one exported document provides to an external model.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from dockflow.defaults import REGIONS_PER_CITY
from dockflow.functions.geodesy import EARTH_RADIUS_KM
from dockflow.operators import CITY_WEEK_KEYS
from dockflow.operators.clustering import (
    compute_centroids,
    relabel_by_min_id,
    squared_distances,
)
from dockflow.operators.flow import total_flow
from dockflow.operators.groups import enforce_whole_group_limit, apply_per_group
from dockflow.operators.stations import most_common_valid_positions
from dockflow.operators.transport import min_cost_max_flow

_COST_SCALE = 10**9


def aggregate_station_flows(
    flows: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> DataFrame:
    """Aggregate per-position flows to one row per station, with its busiest valid position or null if it has none."""
    station_keys = [*by, "station_id"]
    return total_flow(flows, station_keys).join(
        most_common_valid_positions(flows, by), station_keys, "left"
    )


def assign_balanced_regions(
    stations: DataFrame,
    by: Sequence[str] = CITY_WEEK_KEYS,
    regions: int = REGIONS_PER_CITY,
    slack: float = 0.2,
) -> DataFrame:
    """Assign each station with coordinates to one of ``regions`` compact regions with balanced workloads.

    A van can only restock a deficit station from a surplus station in the same region. Each region is therefore
    capped at an equal share, plus ``slack``, of each category: surplus, deficit and balanced. Subject to those
    capacities, the sum of squared distances to the region centroids is locally minimised.
    """
    if regions < 1 or slack < 0:
        raise ValueError(
            "a division needs at least one region and a slack that isn't negative"
        )
    geolocated = enforce_whole_group_limit(stations.filter("latitude IS NOT NULL"), by)
    assignments = apply_per_group(
        geolocated,
        by,
        partial(_run_constrained_kmeans, regions=regions, slack=slack),
        "station_id bigint, region int, centre_km double",
    )
    return stations.join(assignments, [*by, "station_id"], "left")


def _run_constrained_kmeans(
    station_id: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    net_add: np.ndarray,
    *,
    regions: int,
    slack: float,
) -> tuple:
    """Run constrained k-means (Bradley, Bennett and Demiriz, 2000), seeded with quantile bins on the principal axis."""
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    points = np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    points = EARTH_RADIUS_KM * (points - points.mean(axis=0))
    n = len(points)
    k = min(regions, len(points))
    category = np.sign(net_add) + 1
    capacity = np.ceil(
        np.bincount(category, minlength=3) * (1 + slack) / k - 1e-9
    ).astype(np.int64)
    principal_axis = np.linalg.eigh(points.T @ points).eigenvectors[:, -1]
    labels = k * np.argsort(np.argsort(points @ principal_axis, kind="stable")) // n

    # Flow network: each (category, region) node supplies its capacity, and each station demands one unit.
    supply = np.concatenate([np.full(n, -1), np.repeat(capacity, k)])
    src_idx = (n + category[:, None] * k + np.arange(k)).ravel()
    dst_idx = np.repeat(np.arange(n), k)
    # Equal-cost assignments could cycle forever, so stop as soon as an assignment repeats.
    seen = set()
    while labels.tobytes() not in seen:
        seen.add(labels.tobytes())
        sq_distances = squared_distances(points, compute_centroids(points, labels))
        cost = np.rint(
            sq_distances * (_COST_SCALE / max(sq_distances.max(), 1e-12))
        ).astype(np.int64)
        labels = (
            min_cost_max_flow(supply, src_idx, dst_idx, cost.ravel())[0]
            .reshape(n, k)
            .argmax(axis=1)
        )
        for empty_region in np.setdiff1d(np.arange(k), labels):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[
                np.where(can_reassign, sq_distances[:, empty_region], np.inf).argmin()
            ] = empty_region
    centre_km = np.linalg.norm(
        points - compute_centroids(points, labels)[labels], axis=1
    )
    return station_id, relabel_by_min_id(station_id, labels), centre_km
