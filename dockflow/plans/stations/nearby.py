"""Nearest-neighbour and proximity jobs for stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import CITY_KEYS, CITY_WEEK_KEYS, spatial
from dockflow.operators.components import connected_components, with_component_sizes
from dockflow.operators.flow import station_net_flow
from dockflow.operators.ranking import first_per_group
from dockflow.operators.regions import get_primary_regions
from dockflow.operators.stations import (
    most_common_observed_positions,
    get_station_entries,
)
from dockflow.operators.trips import filter_not_null, explode_trip_ends, with_week
from dockflow.runtime import materialize
from dockflow.sources.tables import DataSource, load

_POSITION_COLUMNS = ("latitude", "longitude")


def _load_station_positions(spark: SparkSession, data: DataSource) -> DataFrame:
    return get_station_entries(load(spark, data, "stations")).select(
        "station_id", *_POSITION_COLUMNS
    )


def nearest_surplus_stations(
    spark: SparkSession, data: DataSource, k: int = 3
) -> DataFrame:
    """For each station with a weekly bike deficit, find the ``k`` nearest stations with a surplus.

    Donors are in the same city and ranked by straight-line distance, with no distance limit. Coordinates come from
    the station dictionary; stations without coordinates there are excluded.
    """
    net_flow = station_net_flow(with_week(load(spark, data, "trips")))
    net_flow = materialize(
        net_flow.join(_load_station_positions(spark, data), "station_id")
    )
    deficits = net_flow.filter("net_add < 0").selectExpr(
        *CITY_WEEK_KEYS, "station_id", *_POSITION_COLUMNS, "-net_add AS deficit"
    )
    surpluses = net_flow.filter("net_add > 0").selectExpr(
        *CITY_WEEK_KEYS,
        "station_id AS donor_id",
        *_POSITION_COLUMNS,
        "net_add AS surplus"
    )
    donors = spatial.find_nearest_places(
        deficits, surpluses, CITY_WEEK_KEYS, "station_id", "donor_id", k
    )
    return donors.select(
        *CITY_WEEK_KEYS,
        "station_id",
        "position",
        "donor_id",
        "km",
        "deficit",
        "surplus"
    )


def assign_missing_regions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Impute missing regions from the nearest station that has one, so the demand export keeps those stations.

    Each station is located at its most frequent position in the trip data. If no station in the city has a region,
    the row is kept with nulls.
    """
    primary_regions = get_primary_regions(load(spark, data, "station_regions"))
    stations = materialize(
        most_common_observed_positions(load(spark, data, "trips")).join(
            primary_regions, "station_id", "left"
        )
    )
    unassigned = stations.filter("region IS NULL").drop("region")
    neighbours = filter_not_null(stations, "region").withColumnRenamed(
        "station_id", "neighbour_id"
    )
    nearest = spatial.find_nearest_places(
        unassigned, neighbours, CITY_KEYS, "station_id", "neighbour_id", 1
    )
    join_keys = ["city_id", "station_id"]
    return unassigned.join(nearest, join_keys, "left").select(
        *join_keys, "neighbour_id", "km", "region"
    )


def match_undocked_ends(
    spark: SparkSession, data: DataSource, radius_m: float = 250.0
) -> DataFrame:
    """Match trip endpoints that have coordinates but no station id to the nearest station within ``radius_m``.

    Returns one row per delivered record and side. Stations in any city can match. Unmatched endpoints are kept
    with nulls.
    """
    endpoint_keys = ["trip_id", "received_at", "side"]
    endpoints = filter_not_null(
        explode_trip_ends(load(spark, data, "trips")), *_POSITION_COLUMNS
    )
    undocked = spatial.with_radius(
        endpoints.filter("station_id IS NULL").select(
            *endpoint_keys, *_POSITION_COLUMNS
        ),
        radius_m,
    )
    stations = spatial.top_k_per_location(
        _load_station_positions(spark, data), "station_id"
    )
    candidates = spatial.join_within_radius(
        undocked, spatial.with_radius(stations, radius_m), how="left"
    )
    return first_per_group(candidates, endpoint_keys, ["km", "station_id"]).selectExpr(
        *endpoint_keys, "station_id", "km * 1000 AS distance_m"
    )


def colocated_station_sites(
    spark: SparkSession, data: DataSource, radius_m: float = 50.0
) -> DataFrame:
    """Cluster nearby stations into sites that a van can serve with one stop.

    Sites are connected components of stations at most ``radius_m`` apart, so a site can span more than that radius.
    The site id is its smallest station id, and an isolated station forms a site of size one.
    """
    stations = materialize(_load_station_positions(spark, data))
    sites = with_component_sizes(
        connected_components(spatial.build_neighbour_edges(stations, radius_m)), by=()
    )
    return stations.join(sites, F.expr("station_id = node"), "left").selectExpr(
        "station_id",
        "coalesce(component, station_id) AS site_id",
        "coalesce(size, 1) AS site_size",
    )
