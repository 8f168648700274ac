"""Build regions, stop schedules and costed routes from rides, without an external model or router."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import (
    HOURLY_WAGE,
    INITIAL_BIKES,
    REGIONS_PER_CITY,
    STATION_DOCKS,
    STOPS_PER_HOUR,
)
from dockflow.operators import (
    CITY_WEEK_KEYS,
    SCHEDULE_KEYS,
    costs,
    flow,
    planning,
    routes,
    shifts,
)
from dockflow.operators.racks import with_docks
from dockflow.operators.ranking import collect_ordered_arrays
from dockflow.operators.regions import with_primary_region
from dockflow.operators.scheduling import schedule_stops
from dockflow.operators.stations import get_station_entries, get_station_names
from dockflow.plans.demand.flow import load_weekly_trips
from dockflow.runtime import materialize, run_together
from dockflow.sources.sinks import RunOutput, Scope
from dockflow.sources.tables import DataSource, load, load_all, load_optional

_CITY_DAY_KEYS = (*CITY_WEEK_KEYS, "plan_date")
_VAN_DAY_KEYS = (*_CITY_DAY_KEYS, "region", "van")
_VAN_HOUR_KEYS = (*_VAN_DAY_KEYS, "t")
_INSTRUCTION_COLUMNS = ("stops", "path", "itinerary", "bikes", "load")
_COST_COLUMNS = (
    "estimated_legs",
    "km",
    "minutes",
    "overruns",
    "paid_hours",
    "price",
    "fuel_cost",
)
_POSITION_COLUMNS = ("latitude", "longitude")


def optimise_city_division(
    spark: SparkSession,
    data: DataSource,
    regions: int = REGIONS_PER_CITY,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Divide each city into compact weekly regions with balanced shares of net-inflow and net-outflow stations.

    ``centre_km`` is a station's distance from the centre of its region. Stations with no valid coordinates in that
    week's rides are returned with a null region.
    """
    stations = planning.aggregate_station_flows(
        materialize(flow.station_flow(load_weekly_trips(spark, data, week, year)))
    )
    assignments = flow.with_flow_flags(
        planning.assign_balanced_regions(materialize(stations), regions=regions)
    )
    return assignments.select(
        *CITY_WEEK_KEYS,
        "station_id",
        "region",
        *_POSITION_COLUMNS,
        "net_flow_in",
        "net_flow_out",
        "centre_km",
    )


def optimise_stop_schedule(
    spark: SparkSession,
    data: DataSource,
    opening_bikes: int = INITIAL_BIKES,
    docks: int = STATION_DOCKS,
    stops_per_hour: int = STOPS_PER_HOUR,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Schedule hourly station visits for each region's van, with the number of bikes to drop off or pick up.

    The schedule uses the full week's hourly net flow, as in the demand export for external models. Hourly demand
    beyond dock capacity is reported as ``unmet_bikes``; otherwise no station runs empty or full. ``docks`` is the
    default capacity if ``station_docks`` is missing or has no value. Unassigned stations are grouped as region 0.
    """
    profiles = flow.net_flow_profiles(
        flow.hourly_net_flow(load_weekly_trips(spark, data, week, year))
    )
    profiles_with_region = with_primary_region(
        profiles, load(spark, data, "station_regions")
    )
    profiles_with_docks = with_docks(
        profiles_with_region, load_optional(spark, data, "station_docks"), docks
    )
    return schedule_stops(
        profiles_with_docks, opening_bikes=opening_bikes, stops_per_hour=stops_per_hour
    )


def end_to_end_rebalancing_plan(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    wage: float = HOURLY_WAGE,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Plan the following week's regions, stops, van routes and costs from each week's rides.

    Regions are based on the full week's flow, and each day is planned from the rides that started seven days earlier.
    Returns one row per van and hour, representing a round trip from the depot. ``bikes`` is the number to drop off at
    each station in ``path`` (negative for pickups), and ``load`` is the van's required starting load.
    ``estimated_legs`` counts the legs without road data. If a tour ``overruns`` its hour, paid time is rounded up to
    whole hours. Fuel is priced as of the plan date.

    Region assignments, routes, shift totals, unmet demand and excluded stations (with the reason) are written
    partitioned by ride week. Running a single week overwrites only that week.
    """
    stations, cities, road_legs, fuel_prices = load_all(
        spark, data, "stations", "cities", "road_legs", "fuel_prices"
    )
    trips = load_weekly_trips(spark, data, week, year).withColumn(
        "plan_date", F.date_add("started_at", 7)
    )
    assignments, profiles = run_together(
        spark,
        lambda: _assign_regions(trips, stations),
        lambda: materialize(
            flow.net_flow_profiles(
                flow.hourly_net_flow(trips, _CITY_DAY_KEYS), _CITY_DAY_KEYS
            )
        ),
    )
    validated_stations = assignments.join(cities, "city_id", "left").selectExpr(
        *CITY_WEEK_KEYS,
        "station_id",
        "region",
        "CASE WHEN depot_id IS NULL THEN 'no_depot' WHEN region IS NULL THEN 'no_position' END AS reason",
    )
    eligible_profiles = profiles.join(
        validated_stations.filter("reason IS NULL"), [*CITY_WEEK_KEYS, "station_id"]
    )
    profiles_with_docks = with_docks(
        eligible_profiles, load_optional(spark, data, "station_docks")
    )
    schedule = materialize(
        schedule_stops(profiles_with_docks, [*_CITY_DAY_KEYS, "region"])
    )
    visits = schedule.filter("van IS NOT NULL")
    tours = _plan_tours(visits, assignments, cities, road_legs).selectExpr(
        "*",
        "duration_s > 3600 AS overruns",
        "greatest(ceil(duration_s / 3600), 1) AS paid_hours",
    )
    priced_tours = shifts.price_routes(
        shifts.with_fuel_price(tours, fuel_prices), F.col("price")
    )
    tours_with_instructions = priced_tours.join(
        _build_instructions(tours, visits, stations), list(_VAN_HOUR_KEYS)
    )
    plan = materialize(
        tours_with_instructions.select(
            "week_start",
            *SCHEDULE_KEYS,
            "van",
            "t",
            *_INSTRUCTION_COLUMNS,
            *_COST_COLUMNS,
        )
    )
    run = RunOutput.at(spark, output).narrowed(Scope(week, year), "week_start")
    run_together(
        spark,
        lambda: run.csv("city_division", assignments),
        lambda: run.json("planned_routes", plan),
        lambda: run.csv(
            "planned_shifts",
            shifts.shift_summary_at_price(plan, wage, _VAN_DAY_KEYS, "sum(paid_hours)"),
        ),
        lambda: run.csv(
            "unmet_demand",
            schedule.filter("unmet_bikes > 0").drop("van", "bikes", "stock_after"),
        ),
        lambda: run.csv(
            "set_aside_stations",
            validated_stations.filter("reason IS NOT NULL").drop("region"),
        ),
    )
    return shifts.cast_decimals_to_double(plan.drop("week_start"))


def _assign_regions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign stations to regions using coordinates from the week's rides, falling back to the station dictionary."""
    fallback_coordinates = get_station_entries(stations).select(
        "station_id", F.struct(*_POSITION_COLUMNS).alias("listed")
    )
    station_flows = planning.aggregate_station_flows(
        materialize(flow.station_flow(trips))
    )
    enriched_flows = station_flows.join(
        fallback_coordinates, "station_id", "left"
    ).withColumns(
        {axis: F.coalesce(axis, f"listed.{axis}") for axis in _POSITION_COLUMNS}
    )
    return materialize(
        planning.assign_balanced_regions(
            materialize(enriched_flows.select(*station_flows.columns))
        )
    )


def _plan_tours(
    visits: DataFrame, assignments: DataFrame, cities: DataFrame, road_legs: DataFrame
) -> DataFrame:
    """Find the fastest tour per van and hour. Travel costs are computed only for legs that a tour could use."""
    tour_requests = materialize(
        routes.closed_tours(visits.join(cities, "city_id"), _VAN_HOUR_KEYS)
    )
    depots = (
        tour_requests.select(*CITY_WEEK_KEYS)
        .distinct()
        .join(costs.get_depot_locations(cities), "city_id")
    )
    locations = materialize(assignments.select(*depots.columns).union(depots))
    candidate_legs = (
        routes.possible_drives(tour_requests, CITY_WEEK_KEYS)
        .select(*CITY_WEEK_KEYS, *costs.LEG_KEYS)
        .distinct()
    )
    legs = materialize(
        costs.with_travel_costs(
            costs.with_leg_coordinates(candidate_legs, locations, CITY_WEEK_KEYS),
            road_legs,
        )
    )
    tours = materialize(
        routes.plan_routes(
            tour_requests, costs.get_drivable_legs(legs, CITY_WEEK_KEYS), _VAN_HOUR_KEYS
        )
    )
    estimated_leg_counts = (
        routes.tour_drives(tours.join(cities, "city_id"), _VAN_HOUR_KEYS)
        .join(legs, [*CITY_WEEK_KEYS, *costs.LEG_KEYS])
        .groupBy(*_VAN_HOUR_KEYS)
        .agg(F.expr("count_if(is_estimated) AS estimated_legs"))
    )
    return materialize(tours.join(estimated_leg_counts, list(_VAN_HOUR_KEYS)))


def _build_instructions(
    tours: DataFrame, visits: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build each tour's bike loads and station names in visit order, using the id for stations not in the dictionary."""
    named_visits = (
        routes.planned_visits(tours, _VAN_HOUR_KEYS)
        .join(visits, [*_VAN_HOUR_KEYS, "station_id"])
        .join(get_station_names(stations), "station_id", "left")
        .withColumn(
            "station_name", F.expr("coalesce(station_name, string(station_id))")
        )
    )
    visit_arrays = collect_ordered_arrays(
        named_visits, _VAN_HOUR_KEYS, ["visit_no"], ["bikes", "station_name"]
    )
    starting_load_expr = "aggregate(reverse(bikes), 0L, (later, here) -> greatest(later + here, 0)) AS load"
    return visit_arrays.selectExpr(
        *_VAN_HOUR_KEYS,
        "bikes",
        starting_load_expr,
        "array_join(station_name, '|') AS itinerary",
    )
