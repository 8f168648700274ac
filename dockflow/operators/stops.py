"""Operators to validate, enrich and sequence van schedule stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY
from dockflow.functions.clock import week_start
from dockflow.functions.coordinates import format_coordinate_pair
from dockflow.functions.router import waypoints
from dockflow.operators import CITY_WEEK_KEYS, SCHEDULE_KEYS, SCHEDULE_HOUR_KEYS
from dockflow.operators.costs import LEG_KEYS
from dockflow.operators.ranking import collect_ordered_arrays, with_row_numbers
from dockflow.operators.regions import join_all_regions
from dockflow.operators.trips import filter_not_null
from dockflow.runtime import materialize

_VALID_HOUR = f"t BETWEEN 0 AND {HOURS_PER_DAY - 1}"


def filter_hour_range(
    stops: DataFrame, start_hour: int = 0, end_hour: int = HOURS_PER_DAY - 1
) -> DataFrame:
    """Keep stops that have a station ID and fall in the inclusive hour range (the whole day by default)."""
    return filter_not_null(stops, "station_id").filter(
        F.col("t").between(start_hour, end_hour)
    )


def filter_valid_stops(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep stops with a valid hour and a matching station in the dictionary."""
    return filter_hour_range(stops).join(stations, "station_id", "left_semi")


def validate_stops(
    stops: DataFrame, stations: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add the city's ``depot_id`` and a rejection ``reason``, which is null for routable stops."""
    reason_expr = f"""
        CASE WHEN t IS NULL OR NOT {_VALID_HOUR} THEN 'bad_hour'
             WHEN known IS NULL THEN 'unknown_station'
             WHEN depot_id IS NULL THEN 'unknown_city' END
    """
    return (
        stops.join(
            stations.selectExpr("station_id", "true AS known").distinct(),
            "station_id",
            "left",
        )
        .join(cities.select("city_id", "depot_id"), "city_id", "left")
        .selectExpr(*stops.columns, "depot_id", f"{reason_expr} AS reason")
    )


def join_station_locations(stops: DataFrame, station_entries: DataFrame) -> DataFrame:
    """Add the station's name and position, dropping stops without a matching station entry."""
    return stops.join(station_entries.drop("city_id"), "station_id")


def count_stops_per_hour(
    stops: DataFrame, by: Sequence[str] = SCHEDULE_HOUR_KEYS, name: str = "stops"
) -> DataFrame:
    return stops.groupBy(*by).agg(F.count("*").alias(name))


def with_stop_sequence(
    stops: DataFrame, by: Sequence[str] = SCHEDULE_HOUR_KEYS
) -> DataFrame:
    """Add ``stop_seq``, a 1-based sequence number within each schedule hour, ordered by ``stop_id``."""
    return with_row_numbers(stops, by, stop_seq=["stop_id"]).withColumn(
        "stop_seq", F.expr("int(stop_seq + 1)")
    )


def build_waypoint_lists(
    stops: DataFrame, cities: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build each group's router waypoints: the depot, then the stop coordinates sorted by ``order_by``."""
    routes = collect_ordered_arrays(stops, by, order_by, ["coordinates"]).join(
        cities, "city_id"
    )
    depot = format_coordinate_pair("depot_longitude", "depot_latitude")
    stop_count = F.expr("bigint(size(coordinates)) AS stops")
    return routes.select(
        *by, stop_count, waypoints(depot, "coordinates").alias("waypoints")
    )


def cost_routes_in_listed_order(
    stops: DataFrame, cities: DataFrame, legs: DataFrame, max_duration_s: float
) -> DataFrame:
    """Sum distance and duration for each hour's depot round trip in listed stop order, and flag overruns.

    Stop ``n`` ends leg ``n`` and starts leg ``n + 1``. Grouping by leg pairs consecutive stops without
    a window over the hour. The first origin and last destination default to the depot.
    """
    leg_endpoints = "stack(2, stop_seq, NULL, station_id, stop_seq + 1, station_id, NULL) AS (drive, a, b)"
    route_legs = (
        with_stop_sequence(stops)
        .selectExpr(*SCHEDULE_HOUR_KEYS, leg_endpoints)
        .groupBy(*SCHEDULE_HOUR_KEYS, "drive")
        .agg(F.max("a").alias("a"), F.max("b").alias("b"))
        .join(cities, "city_id")
        .selectExpr(
            *SCHEDULE_HOUR_KEYS,
            "coalesce(a, depot_id) AS from_id",
            "coalesce(b, depot_id) AS to_id",
        )
    )
    totals = (
        route_legs.join(legs.filter("from_id != to_id"), list(LEG_KEYS), "left")
        .groupBy(*SCHEDULE_HOUR_KEYS)
        .agg(
            F.expr("count(*) AS legs"),
            F.expr(
                "count_if(deciseconds IS NULL AND from_id != to_id) AS missing_legs"
            ),
            F.expr("coalesce(sum(decimetres), 0) / 10 AS distance_m"),
            F.expr("coalesce(sum(deciseconds), 0) / 10 AS duration_s"),
        )
    )
    overruns = F.when(F.col("duration_s") > max_duration_s, True).when(
        F.col("missing_legs") == 0, False
    )
    return totals.withColumn("overruns", overruns)


def compute_schedule_coverage(
    stops: DataFrame, hourly_flow: DataFrame, regions: DataFrame, threshold: int
) -> DataFrame:
    """Count the imbalanced station-hours that each schedule covers and misses in its week.

    Imbalances are aggregated once per region and week. Missed counts are that total minus the covered counts,
    which avoids replicating the imbalance rows for every schedule.
    """
    station_hours = hourly_flow.selectExpr(
        *CITY_WEEK_KEYS, "station_id", "hour AS t", "abs(net_add) AS bikes"
    )
    imbalances = materialize(
        join_all_regions(station_hours.filter(F.col("bikes") >= threshold), regions)
    )
    region_week_keys = [*CITY_WEEK_KEYS, "region"]
    totals = imbalances.groupBy(*region_week_keys).agg(
        F.expr("count(*) AS needs"), F.expr("sum(bikes) AS needed_bikes")
    )
    return (
        stops.select(*SCHEDULE_KEYS, "station_id", "t")
        .distinct()
        .withColumn("week_start", week_start("plan_date"))
        .join(imbalances, [*region_week_keys, "station_id", "t"], "left")
        .groupBy(*SCHEDULE_KEYS, "week_start")
        .agg(
            F.expr(f"count_if(station_id IS NOT NULL AND {_VALID_HOUR}) AS visits"),
            F.expr("count(bikes) AS covered"),
            F.expr("coalesce(sum(bikes), 0) AS covered_bikes"),
        )
        .join(totals, region_week_keys, "left")
        .selectExpr(
            *SCHEDULE_KEYS,
            "covered",
            "coalesce(needs, 0) - covered AS missed",
            "visits - covered AS needless",
            "coalesce(needed_bikes, 0) - covered_bikes AS missed_bikes",
        )
    )
