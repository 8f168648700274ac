"""Faults in the inputs that would distort or silently shrink the results."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import month_start
from dockflow.operators.flow import station_net_flow
from dockflow.operators.trips import COORDINATES, filter_not_null

RIDE_QUALITY_CHECKS = {
    "missing_time": "started_at IS NULL OR ended_at IS NULL",
    "missing_station": "start_station_id IS NULL OR end_station_id IS NULL",
    "bad_position": " OR ".join(
        [
            *(f"{name} IS NULL" for name in COORDINATES),
            "(start_station_latitude = 0 AND start_station_longitude = 0)",
            "(end_station_latitude = 0 AND end_station_longitude = 0)",
        ]
    ),
    "not_forward": "ended_at <= started_at",
    "over_a_day": "ended_at - started_at > INTERVAL 24 HOURS",
    "late": "received_at - ended_at > INTERVAL 1 HOUR",
}

_STATION_COVERAGE_CHECKS = {
    "not_in_dictionary": "dictionary_rows = 0",
    "no_region": "regions = 0",
    "several_regions": "regions > 1",
    "arrival_only": "arrivals > 0 AND departures = 0",
    "idle": "arrivals = 0 AND departures = 0",
}


def count_ride_faults(trips: DataFrame) -> DataFrame:
    """Count repeated, superseded and faulty records per city and month of delivery.

    Faults are counted where the rows lie. Only ids and delivery times are shuffled, to find the repeats.
    """
    keys = ["city_id", "month"]
    trips = trips.withColumn("month", month_start("received_at"))
    faults = trips.groupBy(*keys).agg(
        F.expr("count(*) AS records"),
        *(
            F.expr(f"count_if({rule}) AS {name}")
            for name, rule in RIDE_QUALITY_CHECKS.items()
        ),
    )
    deliveries = (
        trips.groupBy(*keys, "trip_id", "received_at")
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*keys, "trip_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("max(received_at) AS last_at"),
            F.expr("max_by(copies, received_at) AS last_copies"),
        )
        .withColumn(
            "stands", F.expr("last_at = max(last_at) OVER (PARTITION BY trip_id)")
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("sum(if(stands, last_copies, 0)) AS standing"),
        )
    )
    return faults.join(deliveries, keys).selectExpr(
        *keys,
        "records",
        "records - versions AS exact_repeats",
        "records - standing AS superseded",
        *RIDE_QUALITY_CHECKS,
    )


def audit_station_coverage(
    trips: DataFrame, stations: DataFrame, regions: DataFrame, stops: DataFrame
) -> DataFrame:
    """How often each table mentions each station, and the ``findings`` that follow from the gaps."""
    counts = ["departures", "arrivals", "scheduled_stops", "dictionary_rows", "regions"]
    mentions = [
        station_net_flow(trips, by=()),
        filter_not_null(stops, "station_id").selectExpr(
            "station_id", "1L AS scheduled_stops"
        ),
        stations.selectExpr("station_id", "1L AS dictionary_rows"),
        regions.distinct().selectExpr("station_id", "1L AS regions"),
    ]
    findings = F.array_compact(
        F.array(
            *(
                F.when(F.expr(rule), name)
                for name, rule in _STATION_COVERAGE_CHECKS.items()
            )
        )
    )
    return (
        reduce(
            lambda some, more: some.unionByName(more, allowMissingColumns=True),
            mentions,
        )
        .groupBy("station_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts))
        .withColumn("findings", findings)
    )
