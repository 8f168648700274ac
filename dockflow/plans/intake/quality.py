"""Data quality and coverage reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import audits
from dockflow.sources.tables import DataSource, load, load_all


def trip_quality_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count data quality issues that would distort flow and popularity metrics, per city and delivery month.

    A record can have multiple issues. It is ``superseded`` if a later version of the ride exists, and ``late`` if it
    was received more than an hour after the ride ended. Coordinates of exactly 0,0 are treated as invalid.
    """
    return audits.count_ride_faults(load(spark, data, "trips"))


def station_coverage_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report stations that exports and routes would drop because they have no dictionary entry or region.

    Returns one row per station referenced by any table, with its count in each. ``findings`` is empty for a station
    that is in the dictionary, has exactly one region and has departures.
    """
    return audits.audit_station_coverage(
        *load_all(spark, data, "trips", "stations", "station_regions", "van_stops")
    )
