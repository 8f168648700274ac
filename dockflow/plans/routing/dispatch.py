"""Hourly route planning constrained by each region's available vans and their shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import FUEL_PRICE, HOURLY_WAGE, LEEWAY_HOURS, STOPS_PER_HOUR
from dockflow.operators import fleet, routes, shifts
from dockflow.operators.costs import get_drivable_legs
from dockflow.operators.fleet import VAN_HOUR_KEYS, VAN_SHIFT_KEYS
from dockflow.operators.periods import Period
from dockflow.operators.regions import filter_region
from dockflow.operators.stations import get_station_entries, get_station_names
from dockflow.operators.stops import validate_stops
from dockflow.runtime import materialize, run_together
from dockflow.sources.sinks import RunOutput
from dockflow.sources.tables import DataSource, load_all, load_period


def fleet_van_routes(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    stops_per_hour: int = STOPS_PER_HOUR,
    leeway_hours: int = LEEWAY_HOURS,
    fuel_price: float = FUEL_PRICE,
    wage: float = HOURLY_WAGE,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Assign each hour's stops to the region's on-shift vans, then plan and cost each van's route.

    Input schedules assume a single van that is always available. This job moves a stop outside all shifts to the nearest
    staffed hour within ``leeway_hours`` and counts it in ``moved_stops``. Extra vans are dispatched in busy hours, largest
    first. A route starts at the depot and ends at the van's last listed stop. It exceeds ``stops_per_hour`` stops only if
    all on-shift vans are in use.

    Writes the routes with station names, daily totals per van, and the unserved stops with a reason for each.
    """
    stations, cities, road_legs, vans = load_all(
        spark, data, "stations", "cities", "road_legs", "vans"
    )
    van_stops = filter_region(
        load_period(spark, data, "van_stops", Period(week, year), "plan_date"), region
    )
    roster = fleet.build_duty_roster(filter_region(vans, region))
    adjusted_stops = materialize(
        fleet.assign_staffed_hours(
            validate_stops(van_stops, stations, cities), roster, leeway_hours
        )
    )
    served_stops = fleet.with_bearing(
        adjusted_stops.filter("reason IS NULL"), get_station_entries(stations), cities
    )
    assigned_stops = materialize(
        fleet.assign_stops_to_vans(served_stops, roster, stops_per_hour)
    )
    moved_counts = assigned_stops.groupBy(*VAN_HOUR_KEYS).agg(
        F.count_if("is_moved").alias("moved_stops")
    )
    planned_routes = routes.plan_routes(
        routes.open_routes(assigned_stops, VAN_HOUR_KEYS),
        get_drivable_legs(road_legs),
        VAN_HOUR_KEYS,
    )
    priced_routes = shifts.price_routes(planned_routes, fuel_price).drop(
        "distance_m", "duration_s"
    )
    fleet_routes = materialize(priced_routes.join(moved_counts, list(VAN_HOUR_KEYS)))
    itineraries = routes.itineraries(
        routes.planned_visits(fleet_routes, VAN_HOUR_KEYS),
        get_station_names(stations),
        VAN_HOUR_KEYS,
    )
    run = RunOutput.at(spark, output).selected(year=year, week=week, region=region)
    run_together(
        spark,
        lambda: run.csv(
            "unserved_stops",
            adjusted_stops.filter("reason IS NOT NULL").select(
                *van_stops.columns, "reason"
            ),
        ),
        lambda: run.json(
            "fleet_routes", fleet_routes.join(itineraries, list(VAN_HOUR_KEYS), "left")
        ),
        lambda: run.csv(
            "fleet_shifts", shifts.shift_summary(fleet_routes, wage, VAN_SHIFT_KEYS)
        ),
    )
    return shifts.cast_decimals_to_double(fleet_routes)
