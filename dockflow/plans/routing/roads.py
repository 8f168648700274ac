"""Road distances and drive times between stations."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import DETOUR_FACTOR, VAN_SPEED_KMH
from dockflow.operators import CITY_WEEK_KEYS, costs, drive_times
from dockflow.operators.pairs import directed_pairs, self_pairs
from dockflow.operators.periods import Period
from dockflow.operators.popularity import od_counts, path_counts
from dockflow.operators.stations import get_station_entries
from dockflow.operators.stops import filter_hour_range
from dockflow.operators.trips import round_coordinates, with_week
from dockflow.runtime import materialize
from dockflow.sources.sinks import RunOutput, Scope
from dockflow.sources.tables import DataSource, load, load_all, load_period


def path_distances(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    week: int | None = None,
    year: int | None = None,
    day: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Compute the trip count and road distance per path and week, and write them with their key columns.

    ``day`` filters to trips starting on that day of ``month``, or of every month if omitted. Output is partitioned by day
    (``day=N``, ``day=MONTH-N`` or ``day=all``) and then by week, so a filtered run overwrites only its own partitions.
    """
    trips = with_week(load_period(spark, data, "trips", Period(week, year, day, month)))
    paths = path_counts(round_coordinates(trips), CITY_WEEK_KEYS)
    distances = materialize(
        costs.with_road_distance(paths, load(spark, data, "road_legs"))
    )
    scope = Scope(
        week, year, {"day": f"{month}-{day}" if month else day or "all"}, day, month
    )
    run = RunOutput.at(spark, output).narrowed(scope, "day", "week_start")
    run.csv("path_distances", distances)
    return distances


def travel_cost_matrix(
    spark: SparkSession,
    data: DataSource,
    detour: float = DETOUR_FACTOR,
    speed_kmh: float = VAN_SPEED_KMH,
) -> DataFrame:
    """Build a complete directed cost matrix per city, using road data where available and flagged estimates otherwise.

    The matrix covers the depot and all stations with coordinates. Estimates use the straight-line distance multiplied by
    ``detour``, driven at ``speed_kmh``. The distance from a location to itself is zero.
    """
    stations, cities, road_legs = load_all(
        spark, data, "stations", "cities", "road_legs"
    )
    depots = costs.get_depot_locations(cities)
    station_entries = get_station_entries(stations).join(depots, "city_id", "left_semi")
    locations = station_entries.select(*depots.columns).union(depots)
    legs = directed_pairs(locations).union(self_pairs(locations))
    return costs.with_travel_costs(legs, road_legs, detour, speed_kmh)


def road_detours(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the station pairs that have trips by detour ratio, highest first.

    ``detour`` is road distance divided by straight-line distance. Pairs less than 100 metres apart are excluded because
    the ratio is not meaningful at that range.
    """
    trips, stations, road_legs = load_all(spark, data, "trips", "stations", "road_legs")
    return costs.rank_detours(
        od_counts(trips), get_station_entries(stations), road_legs
    )


def depot_site_ranking(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank each city's depot and stations as candidate depot sites by drive time to and from its scheduled stops.

    Sites are ordered by the number of stops unreachable by road (``unreached``), then by total time, both ascending.
    """
    van_stops, stations, cities, road_legs = load_all(
        spark, data, "van_stops", "stations", "cities", "road_legs"
    )
    return costs.rank_depot_sites(
        filter_hour_range(van_stops), stations, cities, road_legs
    )


def learn_drive_times(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit a drive time model on the measured legs, and predict every pair in a city with its own legs held out.

    ``actual_s`` is the measured time, if any. ``baseline_s`` is the straight-line heuristic that
    ``predicted_s`` is meant to replace.
    """
    return drive_times.fit_drive_times(
        get_station_entries(load(spark, data, "stations")),
        load(spark, data, "road_legs"),
    )
