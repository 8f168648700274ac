"""Hourly van routes and shifts, planned from stored road legs or extracted from router responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import FUEL_PRICE, HOURLY_WAGE
from dockflow.functions.clock import week_start
from dockflow.operators import SCHEDULE_KEYS, SCHEDULE_HOUR_KEYS, routes, shifts, stops
from dockflow.operators.answers import extract_routes, get_latest_hourly_responses
from dockflow.operators.costs import get_drivable_legs
from dockflow.operators.documents import route_report_documents
from dockflow.operators.periods import Period
from dockflow.operators.regions import filter_region
from dockflow.operators.stations import get_station_entries, get_station_names
from dockflow.plans.demand.flow import hourly_net_flow, load_weekly_trips
from dockflow.plans.routing.router import load_responses
from dockflow.runtime import materialize, run_together
from dockflow.sources.documents import DocumentSet
from dockflow.sources.sinks import RunOutput, Scope
from dockflow.sources.tables import DataSource, load, load_all, load_period

ROUTE_REPORTS = DocumentSet("van_routes", ("plan_date", "city_id", "region"))


def located_stops(
    spark: SparkSession, data: DataSource, first_hour: int = 11, last_hour: int = 22
) -> DataFrame:
    """Enrich the scheduled stops in an hour range with station name, coordinates, and per-hour sequence number and count.

    Duplicate stops at a station are retained. Stops with no coordinates in the station dictionary are dropped before
    sequence numbers are assigned.
    """
    van_stops = stops.filter_hour_range(
        load(spark, data, "van_stops"), first_hour, last_hour
    )
    sequenced_stops = stops.with_stop_sequence(
        stops.join_station_locations(
            van_stops, get_station_entries(load(spark, data, "stations"))
        )
    )
    stops_with_counts = sequenced_stops.join(
        stops.count_stops_per_hour(sequenced_stops, name="stops_in_hour"),
        list(SCHEDULE_HOUR_KEYS),
    )
    location_columns = ("station_id", "station_name", "latitude", "longitude")
    return stops_with_counts.select(
        "stop_id", *SCHEDULE_HOUR_KEYS, *location_columns, "stop_seq", "stops_in_hour"
    )


def hourly_van_routes(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    fuel_price: float = FUEL_PRICE,
    wage: float = HOURLY_WAGE,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Plan and cost the van route for each scheduled hour using the stored road legs.

    A route starts at the depot, visits each station once and ends at the last listed stop. Writes the routes with
    station names, totals per shift, and the rejected stops with a reason for each. A run filtered by week
    or region writes to separate tables.
    """
    stations, cities, road_legs = load_all(
        spark, data, "stations", "cities", "road_legs"
    )
    van_stops = filter_region(
        load_period(spark, data, "van_stops", Period(week, year), "plan_date"), region
    )
    validated_stops = materialize(stops.validate_stops(van_stops, stations, cities))
    planned_routes = routes.plan_routes(
        routes.open_routes(validated_stops.filter("reason IS NULL")),
        get_drivable_legs(road_legs),
    )
    priced_routes = materialize(
        shifts.price_routes(planned_routes, fuel_price).drop("distance_m", "duration_s")
    )
    itineraries = routes.itineraries(
        routes.planned_visits(priced_routes), get_station_names(stations)
    )
    run = RunOutput.at(spark, output).selected(year=year, week=week, region=region)
    run_together(
        spark,
        lambda: run.csv(
            "set_aside_stops",
            validated_stops.filter("reason IS NOT NULL").drop("depot_id"),
        ),
        lambda: run.json(
            "routes", priced_routes.join(itineraries, list(SCHEDULE_HOUR_KEYS), "left")
        ),
        lambda: run.csv("shifts", shifts.shift_summary(priced_routes, wage)),
    )
    return shifts.cast_decimals_to_double(priced_routes)


def _load_scheduled_hours(spark: SparkSession, data: DataSource) -> DataFrame:
    return stops.count_stops_per_hour(
        stops.filter_valid_stops(*load_all(spark, data, "van_stops", "stations"))
    )


def _with_route_costs(
    scheduled_hours: DataFrame, responses: DataFrame, fuel_price: Column | float
) -> DataFrame:
    return shifts.price_routes(
        scheduled_hours.join(responses, list(SCHEDULE_HOUR_KEYS), "left"), fuel_price
    )


def load_hourly_routes(
    spark: SparkSession,
    data: DataSource,
    fuel_price: float,
    week: int | None,
    year: int | None,
    region: int | None,
) -> DataFrame:
    """Return each scheduled hour with the costs and itinerary from its router response, or nulls if it has none."""
    period = Period(week, year)
    stations = load(spark, data, "stations")
    van_stops = filter_region(
        load_period(spark, data, "van_stops", period, "plan_date"), region
    )
    responses = filter_region(load_responses(spark, data, period), region)
    scheduled_hours = stops.count_stops_per_hour(
        stops.filter_valid_stops(van_stops, stations)
    )
    response_routes = extract_routes(
        get_latest_hourly_responses(responses), get_station_names(stations)
    )
    priced_routes = _with_route_costs(scheduled_hours, response_routes, fuel_price)
    return priced_routes.select(
        *SCHEDULE_HOUR_KEYS, "stops", "km", "minutes", "fuel_cost", "itinerary"
    )


def van_route_report(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    fuel_price: float = FUEL_PRICE,
    wage: float = HOURLY_WAGE,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Write a crew report for each shift from the router responses, with one line per hour followed by the totals.

    Reports are written to ``van_routes/plan_date=DATE/city_id=ID/region=N``. Hours without a usable response are written
    to ``unanswered_hours``, partitioned by week and region, so their requests can be retried. A run filtered by week or
    region overwrites only the matching partitions.
    """
    report = materialize(
        load_hourly_routes(spark, data, fuel_price, week, year, region)
    )
    run = RunOutput.at(spark, output).narrowed(
        Scope(week, year, {"region": region}), "week_start", "region"
    )
    unanswered_hours = report.filter("itinerary IS NULL").select(
        *SCHEDULE_HOUR_KEYS, "stops"
    )
    run_together(
        spark,
        lambda: ROUTE_REPORTS.replace(
            route_report_documents(report, wage), run.folder, run.scope
        ),
        lambda: run.csv(
            "unanswered_hours",
            unanswered_hours.withColumn("week_start", week_start("plan_date")),
        ),
    )
    return shifts.cast_decimals_to_double(report)


def van_shift_summary(
    spark: SparkSession, data: DataSource, wage: float = HOURLY_WAGE
) -> DataFrame:
    """Aggregate hours, pay, distance and fuel cost per shift, using the fuel price effective on the shift date.

    Every scheduled hour is paid, but only hours with a successful router response contribute distance and fuel.
    A shift before the earliest known price has no fuel cost.
    """
    scheduled_hours = shifts.with_fuel_price(
        materialize(_load_scheduled_hours(spark, data)),
        load(spark, data, "fuel_prices"),
    )
    priced_routes = _with_route_costs(
        scheduled_hours,
        get_latest_hourly_responses(load_responses(spark, data)),
        F.col("price"),
    )
    summary = shifts.cast_decimals_to_double(
        shifts.shift_summary_at_price(priced_routes, wage)
    )
    hour_columns = ("first_hour", "last_hour", "working_hours", "unanswered_hours")
    return summary.select(
        *SCHEDULE_KEYS, *hour_columns, "pay", "price", "total_km", "total_fuel_cost"
    )


def rebalancing_cost_per_ride(
    spark: SparkSession,
    data: DataSource,
    fuel_price: float = FUEL_PRICE,
    wage: float = HOURLY_WAGE,
) -> DataFrame:
    """Compute the van crew and fuel cost per trip for each city and week.

    Weeks with trips but no van hours cost 0. Weeks with van hours but no trips have a null ``cost_per_ride``.
    """
    priced_routes = _with_route_costs(
        _load_scheduled_hours(spark, data),
        get_latest_hourly_responses(load_responses(spark, data)),
        fuel_price,
    )
    return shifts.cost_per_ride(load_weekly_trips(spark, data), priced_routes, wage)


def listed_route_overruns(
    spark: SparkSession, data: DataSource, limit_s: float = 3600.0
) -> DataFrame:
    """Cost each hourly route in listed stop order, including the return leg, and flag routes too long for one van.

    ``overruns`` is true if the known legs alone exceed ``limit_s``, and null if they don't but a leg is missing.
    """
    van_stops, cities, road_legs = load_all(
        spark, data, "van_stops", "cities", "road_legs"
    )
    return stops.cost_routes_in_listed_order(
        stops.filter_hour_range(van_stops),
        cities,
        get_drivable_legs(road_legs),
        limit_s,
    )


def schedule_coverage(
    spark: SparkSession, data: DataSource, min_bikes: int = 2
) -> DataFrame:
    """Compare each schedule with its week's net flow, reporting covered and missed rebalancing needs and unnecessary visits.

    A rebalancing need is a (station, hour) pair in the schedule's region whose absolute net flow over the week is at least
    ``min_bikes``. ``missed_bikes`` is the total imbalance of the needs with no scheduled visit.
    """
    van_stops, regions = load_all(spark, data, "van_stops", "station_regions")
    return stops.compute_schedule_coverage(
        van_stops, hourly_net_flow(spark, data), regions, min_bikes
    )
