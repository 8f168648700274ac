"""Closed tours from the depot through station pairs, the busiest stations or all stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import HOTSPOTS
from dockflow.operators import CITY_KEYS, pairs, routes, stations
from dockflow.operators.costs import get_drivable_legs, build_two_way_roads
from dockflow.operators.groups import all_groups_fit, enforce_whole_group_limit
from dockflow.operators.periods import Period
from dockflow.operators.popularity import count_trips, top_hotspots
from dockflow.operators.trips import timed_ends
from dockflow.plans.popularity.counts import HOTSPOT_KEYS
from dockflow.plans.stations.dictionary import write_dictionary
from dockflow.runtime import materialize, run_together
from dockflow.sources.sinks import RunOutput
from dockflow.sources.tables import DataSource, load_all, load_period

_PAIR_KEYS = ("city_id", "pair_id")
_TOUR_COLUMNS = (
    *_PAIR_KEYS,
    "a_id",
    "b_id",
    "km",
    "minutes",
    "a_position",
    "b_position",
)


def station_pair_tours(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Find the best closed tour from the depot through each pair of stations in a city.

    Writes the station dictionary, pair ids, pair coordinates and tours under the run date. A rerun or restart
    overwrites that date's output, so pairs are never duplicated.
    """
    trips, cities, road_legs = load_all(spark, data, "trips", "cities", "road_legs")
    location_counts, roads = run_together(
        spark,
        lambda: materialize(stations.count_departures_by_location(trips)),
        lambda: materialize(build_two_way_roads(road_legs)),
    )
    # A city has at least as many location rows as stations or dictionary rows, so one group size check covers both.
    groups_fit = all_groups_fit(location_counts, CITY_KEYS)
    stations_with_legs = pairs.with_depot_legs(
        stations.most_common_coordinates(location_counts), cities, roads
    )
    station_pairs = pairs.station_pairs(
        stations_with_legs,
        CITY_KEYS,
        ["coordinates", "station_id"],
        groups_fit=groups_fit,
    )
    dictionary = stations.number_dictionary_rows(
        stations.dictionary_rows(location_counts), groups_fit=groups_fit
    )
    coordinate_exprs = (
        "a.coordinates AS a_coordinates",
        "b.coordinates AS b_coordinates",
    )
    tours = materialize(
        pairs.pair_tours(station_pairs, roads)
        .selectExpr(*_TOUR_COLUMNS, *coordinate_exprs)
        .repartitionByRange(*_PAIR_KEYS)
    )
    run = RunOutput.at(spark, output, run_date)
    result = tours.select(*_TOUR_COLUMNS)
    coordinates = tours.select(*_PAIR_KEYS, "a_coordinates", "b_coordinates")
    run_together(
        spark,
        lambda: write_dictionary(run, dictionary),
        lambda: run.csv(
            "pair_ids",
            tours.select(*_PAIR_KEYS, "a_id", "b_id"),
            _PAIR_KEYS,
            header=False,
        ),
        lambda: run.csv("pair_coordinates", coordinates, _PAIR_KEYS, header=False),
        lambda: run.csv("pair_tours", result, _PAIR_KEYS),
    )
    return result


def pair_tour_savings(spark: SparkSession, data: DataSource, k: int = 3) -> DataFrame:
    """Find each station's top ``k`` partner stations by the time saved on a shared tour from the depot.

    ``saving_s`` is the duration of two separate round trips minus that of the shared tour in its faster direction.
    It can be negative.
    """
    dictionary, cities, road_legs = load_all(
        spark, data, "stations", "cities", "road_legs"
    )
    distinct_stations = dictionary.select("city_id", "station_id").distinct()
    stations_with_legs = materialize(
        pairs.with_depot_legs(distinct_stations, cities, build_two_way_roads(road_legs))
    )
    return pairs.find_best_partners(stations_with_legs, get_drivable_legs(road_legs), k)


def hotspot_tours(
    spark: SparkSession,
    data: DataSource,
    k: int = HOTSPOTS,
    hour: int | None = None,
    week: int | None = None,
    year: int | None = None,
    day: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Plan the fastest tour through each hour's busiest stations, separately for pickups and drop-offs.

    Trips can be filtered to an ISO week or a day, and tours to one hour. ``day`` matches that day in every
    month unless ``month`` is given.
    """
    cities, road_legs = load_all(spark, data, "cities", "road_legs")
    trips = load_period(spark, data, "trips", Period(week, year, day, month))
    counts = count_trips(timed_ends(trips, hour), [*HOTSPOT_KEYS, "station_id"])
    tours = routes.closed_tours(
        top_hotspots(counts, HOTSPOT_KEYS, k=k).join(cities, "city_id"), HOTSPOT_KEYS
    )
    return routes.plan_routes(tours, get_drivable_legs(road_legs), HOTSPOT_KEYS).drop(
        "is_exact"
    )


def station_inspection_tours(spark: SparkSession, data: DataSource) -> DataFrame:
    """Plan one tour from each city's depot through all of its stations, for dock inspection or maintenance.

    Stations missing a drivable leg to or from the depot are excluded because their road data isn't available yet.
    """
    dictionary, cities, road_legs = load_all(
        spark, data, "stations", "cities", "road_legs"
    )
    legs = materialize(get_drivable_legs(road_legs))
    stops = (
        dictionary.select("city_id", "station_id").distinct().join(cities, "city_id")
    )
    for join_keys in (["depot_id", "station_id"], ["station_id", "depot_id"]):
        stops = stops.join(
            legs.select("from_id", "to_id").toDF(*join_keys), join_keys, "semi"
        )
    return routes.plan_routes(
        routes.closed_tours(enforce_whole_group_limit(stops, CITY_KEYS), CITY_KEYS),
        legs,
        CITY_KEYS,
    )
