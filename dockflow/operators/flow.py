"""Bike arrivals, departures and net flow per station.

Each count is a single aggregation over both trip endpoints. Partial aggregation runs before the shuffle, so
busy stations don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY, INITIAL_BIKES
from dockflow.functions import ColumnOrName
from dockflow.operators import CITY_KEYS, CITY_WEEK_KEYS
from dockflow.operators.ranking import with_row_numbers
from dockflow.operators.trips import (
    get_docked_trip_ends,
    filter_not_null,
    round_coordinates,
    timed_ends,
)

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(HOURS_PER_DAY))
ACTIVITY_ORDER = ("departures", "arrivals", "station_id", "latitude", "longitude")


def aggregate_flow(trip_ends: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Aggregate trip endpoints by ``keys`` into ``departures``, ``arrivals`` and their difference, ``net_add``."""
    counts = trip_ends.groupBy(*keys).agg(
        F.expr("count_if(is_start) AS departures"),
        F.expr("count_if(NOT is_start) AS arrivals"),
    )
    return counts.selectExpr("*", "arrivals - departures AS net_add")


def total_flow(flows: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Roll up flow counts to the coarser grain given by ``keys``."""
    return flows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals", "net_add"))
    )


def hourly_net_flow(trips: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS) -> DataFrame:
    """Aggregate flow by station id and hour of day. Names are ignored, so a misspelling can't split a station."""
    return aggregate_flow(timed_ends(trips), [*by, "station_id", "hour"])


def station_net_flow(trips: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS) -> DataFrame:
    """Aggregate flow by station, including arrivals with no timestamp."""
    return aggregate_flow(get_docked_trip_ends(trips), [*by, "station_id"])


def station_flow(trips: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS) -> DataFrame:
    """Aggregate flow by station and rounded coordinates. A relocated station has one row per location."""
    return aggregate_flow(
        get_docked_trip_ends(round_coordinates(trips)),
        [*by, "station_id", "latitude", "longitude"],
    )


def with_flow_flags(flows: DataFrame) -> DataFrame:
    """Add the flags ``net_flow_in`` for positive net flow and ``net_flow_out`` for negative net flow."""
    return flows.selectExpr(
        "*", "int(net_add > 0) AS net_flow_in", "int(net_add < 0) AS net_flow_out"
    )


def rank_by_activity(flows: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS) -> DataFrame:
    """Rank station flows from least to most active, breaking ties by station id and coordinates."""
    return with_row_numbers(flows, by, position=ACTIVITY_ORDER)


def count_by_hour(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Count trip endpoints by side, station and hour of day, excluding null station names."""
    named_ends = filter_not_null(timed_ends(trips), "station_name")
    return named_ends.groupBy(*by, "side", "station_id", "station_name", "hour").agg(
        F.expr("count(*) AS trips")
    )


def count_by_location(
    trips: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> DataFrame:
    """Count trip endpoints by side, station and rounded coordinates, excluding null station names."""
    named_ends = filter_not_null(
        get_docked_trip_ends(round_coordinates(trips)), "station_name"
    )
    keys = [*by, "side", "station_id", "station_name", "latitude", "longitude"]
    return named_ends.groupBy(*keys).agg(F.expr("count(*) AS trips"))


def net_flow_matrix(
    hourly_flows: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> DataFrame:
    """Pivot hourly net flow into columns ``h00`` to ``h23``, filling missing hours with 0."""
    hour_aggs = (
        F.expr(f"sum(if(hour = {hour}, net_add, 0)) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    return hourly_flows.groupBy(*by, "station_id").agg(*hour_aggs)


def net_flow_profiles(
    hourly_flows: DataFrame, by: Sequence[str] = CITY_WEEK_KEYS
) -> DataFrame:
    """Return each station's hourly net flow as the 24-element array ``net_add``."""
    return net_flow_matrix(hourly_flows, by).selectExpr(
        *by, "station_id", f"array({', '.join(HOUR_COLUMNS)}) AS net_add"
    )


def with_initial_stock(
    stations: DataFrame, initial_bikes: float = INITIAL_BIKES
) -> DataFrame:
    """Add ``ini_bikes``, an array of the bikes placed at a station each hour: ``initial_bikes`` followed by zeros."""
    later_hours = F.array_repeat(F.lit(0.0), HOURS_PER_DAY - 1)
    return stations.withColumn(
        "ini_bikes", F.array_prepend(later_hours, float(initial_bikes))
    )
