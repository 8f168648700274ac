"""Build requests for an external road router and parse its saved responses. This module never calls the router."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import HOTSPOTS, SINGLE_CITY_ID
from dockflow.functions.coordinates import format_coordinate_pair
from dockflow.functions.router import build_route_url, waypoints
from dockflow.operators import CITY_KEYS, SCHEDULE_HOUR_KEYS, answers
from dockflow.operators.flow import station_flow
from dockflow.operators.pairs import station_pairs
from dockflow.operators.periods import ALL_TIME, Period
from dockflow.operators.popularity import count_trips, top_hotspots
from dockflow.operators.stations import (
    get_station_entries,
    get_station_names,
    most_common_valid_positions,
)
from dockflow.operators.stops import (
    filter_hour_range,
    join_station_locations,
    build_waypoint_lists,
)
from dockflow.operators.trips import (
    COORDINATES,
    SIDE_TIME_COLUMNS,
    filter_not_null,
    round_coordinates,
    timed_ends,
)
from dockflow.plans.popularity.counts import HOTSPOT_KEYS
from dockflow.runtime import materialize, repartition_if_small
from dockflow.sources.router_files import read_router_files
from dockflow.sources.sinks import RunOutput
from dockflow.sources.stop_files import read_stops
from dockflow.sources.tables import DataSource, load, load_all, load_period


def load_responses(
    spark: SparkSession, data: DataSource, period: Period = ALL_TIME
) -> DataFrame:
    """Load the saved responses, repartitioning small inputs because parsing is far more expensive than reading."""
    return repartition_if_small(
        load_period(spark, data, "router_responses", period, "plan_date"), "response_id"
    )


def _publish_requests(
    table_name: str, requests: DataFrame, output: str | None, **filters: int | None
) -> DataFrame:
    requests, run = materialize(requests), RunOutput.at(requests.sparkSession, output)
    (run.selected(**filters) if filters else run).csv(table_name, requests)
    return requests


def hourly_route_requests(
    spark: SparkSession, data: DataSource, output: str | None = None, base_url: str = ""
) -> DataFrame:
    """Write an open-route request for each scheduled hour, from the depot to the last listed stop.

    Waypoints are in listed order, including duplicates. Stops with no coordinates in the station dictionary are dropped.
    """
    van_stops, stations, cities = load_all(
        spark, data, "van_stops", "stations", "cities"
    )
    stops = join_station_locations(
        filter_hour_range(van_stops), get_station_entries(stations)
    )
    waypoint_lists = build_waypoint_lists(
        stops, cities, SCHEDULE_HOUR_KEYS, ["stop_id"]
    )
    requests = waypoint_lists.withColumn(
        "request", build_route_url("open_route", "waypoints", base_url)
    )
    return _publish_requests("hourly_requests", requests, output)


def request_stop_folder(
    spark: SparkSession,
    data: DataSource,
    folder: str,
    output: str | None = None,
    base_url: str = "",
    city_id: int = SINGLE_CITY_ID,
    region: int | None = None,
    plan_date: date | None = None,
) -> DataFrame:
    """Write a router request for each hour in a ``station_id,t`` file, or in a folder with one file per shift.

    Path labels such as ``region=2`` identify the schedule. Missing labels fall back to the arguments, and the date defaults
    to today. An invalid line fails the job before anything is written, so no request is generated with a missing stop.
    """
    tables = {name: load(spark, data, name) for name in ("stations", "cities")}
    van_stops = read_stops(spark, folder, region, plan_date or date.today(), city_id)
    return hourly_route_requests(
        spark, {**tables, "van_stops": van_stops}, output, base_url
    )


def hotspot_tour_requests(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    base_url: str = "",
    k: int = HOTSPOTS,
    hour: int | None = None,
    week: int | None = None,
    year: int | None = None,
    day: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Write a closed-tour request through the top ``k`` stations per city, side and hour, busiest first.

    Trips are counted by station id regardless of name variants, and each station uses its most common coordinates.
    A station whose coordinates are always missing or 0,0 is replaced by the next busiest. Trips can be filtered to an
    ISO week or a day of the month, and requests to one hour.
    """
    trips = load_period(spark, data, "trips", Period(week, year, day, month))
    station_keys = [*CITY_KEYS, "station_id"]
    counts = count_trips(timed_ends(trips, hour), [*HOTSPOT_KEYS, "station_id"])
    hotspots = top_hotspots(
        counts.join(
            most_common_valid_positions(station_flow(trips, CITY_KEYS)), station_keys
        ),
        HOTSPOT_KEYS,
        k=k,
    )
    stops = hotspots.withColumn(
        "coordinates", format_coordinate_pair("longitude", "latitude")
    )
    waypoint_lists = build_waypoint_lists(
        stops, load(spark, data, "cities"), HOTSPOT_KEYS, ["position"]
    )
    requests = waypoint_lists.withColumn(
        "request", build_route_url("closed_tour", "waypoints", base_url)
    )
    return _publish_requests(
        "hotspot_requests",
        requests,
        output,
        year=year,
        week=week,
        month=month,
        day=day,
        hour=hour,
    )


def path_route_requests(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    base_url: str = "",
    week: int | None = None,
    year: int | None = None,
    day: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Write one single-leg request per distinct pair of trip start and end coordinates, to avoid duplicate requests.

    Coordinates are rounded to five decimal places. Each direction is a separate request, and ``trips`` is the number of
    trips it covers. Trips can be filtered to an ISO week or a day of the month.
    """
    trips = load_period(spark, data, "trips", Period(week, year, day, month))
    paths = count_trips(
        round_coordinates(filter_not_null(trips, *COORDINATES)), COORDINATES
    )
    endpoints = (
        format_coordinate_pair(f"{side}_station_longitude", f"{side}_station_latitude")
        for side in SIDE_TIME_COLUMNS
    )
    request_url = build_route_url("single_leg", waypoints(*endpoints), base_url)
    requests = paths.select(request_url.alias("request"), "trips")
    return _publish_requests(
        "path_requests", requests, output, year=year, week=week, month=month, day=day
    )


def pending_pair_requests(
    spark: SparkSession, data: DataSource, output: str | None = None, base_url: str = ""
) -> DataFrame:
    """Write requests for the station pairs with no successful response yet, to resume a pair-tour run.

    Pairs are built per city from the dictionary stations that have coordinates. A successful response for either order
    of the two ids completes a pair. ``attempts`` is the number of failed attempts so far.
    """
    station_entries = get_station_entries(load(spark, data, "stations")).join(
        load(spark, data, "cities"), "city_id"
    )
    depot_coordinates = format_coordinate_pair("depot_longitude", "depot_latitude")
    pairs = station_pairs(
        station_entries.select(
            "city_id", "station_id", "coordinates", depot_coordinates.alias("depot")
        )
    )
    request_url = build_route_url(
        "closed_tour", waypoints("a.depot", "a.coordinates", "b.coordinates"), base_url
    )
    pending_requests = (
        pairs.selectExpr("*", "a.station_id AS a_id", "b.station_id AS b_id")
        .join(
            answers.summarize_pair_attempts(load_responses(spark, data)),
            ["a_id", "b_id"],
            "left",
        )
        .filter("done IS NOT TRUE")
        .select(
            "a_id",
            "b_id",
            "city_id",
            F.expr("coalesce(attempts, 0) AS attempts"),
            request_url.alias("request"),
        )
    )
    return _publish_requests("pair_requests", pending_requests, output)


def parse_router_responses(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Parse a table of saved responses into typed totals and visit positions, and quarantine the failures.

    ``status`` is ``no_body``, ``invalid`` (not a single complete JSON object), ``error`` (the code isn't ``Ok``),
    ``no_route`` or ``ok``. Distance, duration and visit positions are populated only for ``ok`` rows.
    """
    return _parse_and_quarantine(load_responses(spark, data), output)


def parse_router_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse a folder with one JSON file per response, and quarantine the failures."""
    return _parse_and_quarantine(read_router_files(spark, folder), output)


def _parse_and_quarantine(responses: DataFrame, output: str | None) -> DataFrame:
    parsed = materialize(
        answers.parse_responses(responses).selectExpr(
            "response_id",
            "status",
            "code",
            "if(status = 'ok', distance_m, NULL) AS distance_m",
            "if(status = 'ok', duration_s, NULL) AS duration_s",
            "if(status = 'ok', coalesce(array_compact(visit_positions), array()), NULL) AS visit_positions",
            "if(status = 'ok', NULL, body) AS body",
        )
    )
    failures = parsed.filter("status != 'ok'").select(
        "response_id", "status", "code", "body"
    )
    RunOutput.at(responses.sparkSession, output).json("failed_answers", failures)
    return parsed.drop("body")


def route_itineraries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the stops in each router response with their station name, visit order, leg distance and elapsed time.

    Uses the latest successful response for each hour. ``list_no`` is the stop's position in the request, and
    ``visit_no`` is its position in the returned route.
    """
    visits = answers.extract_visits(
        answers.get_latest_hourly_responses(load_responses(spark, data))
    )
    named_visits = visits.join(
        get_station_names(load(spark, data, "stations")), "station_id", "left"
    )
    visit_columns = ("visit_no", "station_id", "station_name", "leg_m", "elapsed_s")
    return named_visits.select(
        "response_id", "list_no", *SCHEDULE_HOUR_KEYS, *visit_columns
    )


def router_retry_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the requests per city that succeeded on the first attempt, succeeded after retries or never succeeded.

    All attempts at the same query count as one request, classified as ``first_try``, ``recovered`` or ``unanswered``.
    """
    return answers.build_retry_report(load_responses(spark, data))
