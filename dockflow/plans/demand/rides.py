"""Jobs for trip-level enrichment, filtering and duration estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockflow.functions.clock import in_hour, in_week, on_day
from dockflow.operators import sketches, trips
from dockflow.runtime import repartition_if_small
from dockflow.sources.schemas import RIDE_COLUMNS
from dockflow.sources.tables import DataSource, load


def prepare_trips(spark: SparkSession, data: DataSource) -> DataFrame:
    """Enrich trips with rounded coordinates, coordinate strings and calendar features.

    Coordinates are rounded to five decimal places (about a metre), and missing ones are formatted as ``nan``.
    Weekdays start at 0 for Monday, and weeks are ISO weeks.
    """
    prepared = trips.with_calendar_features(
        trips.with_coordinate_keys(trips.round_coordinates(load(spark, data, "trips")))
    )
    short_names = {name: name.replace("_station", "") for name in trips.COORDINATES}
    return prepared.withColumnsRenamed(short_names).drop("city_id", *RIDE_COLUMNS)


def select_trips(
    spark: SparkSession,
    data: DataSource,
    week: int,
    week_of: date,
    day: int,
    on_date: date,
    hour: int,
) -> DataFrame:
    """Filter trips by week, day and hour in one scan, labelling each row with the selection it matches.

    ``week`` and ``day`` match in any year or month, while ``week_of`` and ``on_date`` match a specific week and date.
    ``hour`` is applied separately to pickups and drop-offs.
    """
    iso_date = week_of.isocalendar()
    selections = {
        "week": in_week("started_at", week),
        "year_week": in_week("started_at", iso_date.week, iso_date.year),
        "day": on_day("started_at", day),
        "date": on_day("started_at", on_date.day, on_date.month, on_date.year),
        "pickup_hour": in_hour("started_at", hour),
        "dropoff_hour": in_hour("ended_at", hour),
    }
    selected = trips.label_selections(load(spark, data, "trips"), selections)
    return selected.drop(
        "received_at", "start_station_name", "end_station_name", *trips.COORDINATES
    )


def ride_geodesic_distances(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each trip's geodesic distance on the WGS-84 ellipsoid and on a sphere.

    Both distances are in kilometres, use unrounded coordinates and are null if any coordinate is null. The spherical
    approximation is cheaper to compute but can be off by 0.5%.
    """
    trips_df = repartition_if_small(load(spark, data, "trips"), "started_at")
    return trips.with_geodesic_distances(trips_df).drop("city_id", *RIDE_COLUMNS)


def approx_ride_time_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip duration per start station.

    Only trips with a positive duration are included. Durations are in seconds, and the ``rides`` count is exact.
    """
    return sketches.ride_time_quantiles(load(spark, data, "trips"))
