"""Bike inventory requirements for stations and fleets."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import INITIAL_BIKES
from dockflow.operators import racks, stock
from dockflow.operators.flow import station_net_flow
from dockflow.operators.trips import with_week
from dockflow.sources.tables import DataSource, load, load_all


def station_stock_projection(
    spark: SparkSession, data: DataSource, opening_bikes: int = INITIAL_BIKES
) -> DataFrame:
    """Project shortage times and the required opening stock per station and day.

    Stock resets to ``opening_bikes`` each day, is updated hourly by the net flow and can go negative.
    ``short_hours`` includes hours with no activity while a shortage persists.
    """
    return stock.project_stock(load(spark, data, "trips"), opening_bikes)


def chronic_imbalance(
    spark: SparkSession, data: DataSource, min_weeks: int = 3
) -> DataFrame:
    """Find stations with a net inflow, or a net outflow, for several consecutive weeks.

    Returns one row per streak. A balanced week or a week without rides ends the streak. These stations need a
    long-term fix rather than another van visit.
    """
    return stock.find_imbalance_streaks(
        station_net_flow(with_week(load(spark, data, "trips"))), min_weeks
    )


def weekday_hour_demand(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute typical and peak departures per station, weekday and hour, for shift planning.

    The statistics cover every date with that weekday between the city's first and last ride, including dates on
    which the station had no departures in that hour.
    """
    return stock.weekday_hour_demand(load(spark, data, "trips"))


def peak_bikes_in_use(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the peak number of concurrent rides per city and day, for fleet sizing.

    Rides are deduplicated to their latest version and are active from start (inclusive) to end (exclusive), even if
    they started on an earlier day. ``peak_at`` is the earliest start time at which the peak is reached.
    """
    return stock.peak_concurrent_rides(load(spark, data, "trips"))


def rides_saved_by_visits(
    spark: SparkSession, data: DataSource, opening_bikes: int = INITIAL_BIKES
) -> DataFrame:
    """Count daily failed pickups and returns at empty or full stations, and the failures that van visits prevent.

    Rides are deduplicated and events are simulated in timestamp order, with ties ordered as visits, arrivals, then
    departures. A visit resets the station to its opening stock. ``saved`` is negative if visits increase failures.
    """
    return racks.simulate_failures_with_visits(
        *load_all(spark, data, "trips", "van_stops", "station_docks"), opening_bikes
    )


def optimise_opening_stock(
    spark: SparkSession, data: DataSource, bikes_each: int = INITIAL_BIKES
) -> DataFrame:
    """Allocate each city's bikes across its stations to minimise unmet demand.

    A station opens with the same stock every day. Ties are broken by fewest bikes, then in favour of smaller station
    ids. ``baseline_unmet`` is the unmet demand under a uniform allocation of ``bikes_each`` per station.
    """
    return racks.best_opening_stock(
        *load_all(spark, data, "trips", "station_docks"), bikes_each
    )
