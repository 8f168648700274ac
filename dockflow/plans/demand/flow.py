"""Departures, arrivals and net flow by station and region."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import INITIAL_BIKES
from dockflow.operators import CITY_WEEK_KEYS, flow, regions
from dockflow.operators.periods import Period
from dockflow.operators.popularity import od_counts
from dockflow.operators.trips import with_week
from dockflow.sources.tables import DataSource, load, load_all, load_period


def load_weekly_trips(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Load trips for one ISO week, or all weeks, and add ``week_start``."""
    return with_week(load_period(spark, data, "trips", Period(week, year)))


def hourly_net_flow(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Compute net bike flow per station, week and hour of the day.

    ``net_add`` is arrivals minus departures, summed over the week. Each trip end is assigned to the hour of its own
    timestamp. An end with a null station or timestamp is skipped, but the other end still counts.
    """
    return flow.hourly_net_flow(load_weekly_trips(spark, data, week, year))


def net_flow_matrix(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Pivot each week's net flow to one row per station with 24 hourly columns.

    Hours without trips are filled with 0. Stations with zero net flow in every hour are retained.
    """
    return flow.net_flow_matrix(hourly_net_flow(spark, data, week, year))


def regional_net_flow(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Return 24-hour net flow and initial stock profiles per region, station and week.

    This is the demand export in tabular form. A station assigned to multiple regions appears in each, and
    unassigned stations are excluded.
    """
    assignments = regions.filter_region(load(spark, data, "station_regions"), region)
    profiles = regions.join_all_regions(
        flow.net_flow_profiles(hourly_net_flow(spark, data, week, year)), assignments
    )
    return flow.with_initial_stock(
        profiles.select(*CITY_WEEK_KEYS, "region", "station_id", "net_add"),
        INITIAL_BIKES,
    )


def station_flow_flags(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Flag each station's weekly net inflow or outflow, and rank stations by ascending activity.

    A station has one row per distinct rounded position. Neither flag is set when net flow is zero.
    """
    ranked = flow.with_flow_flags(
        flow.rank_by_activity(
            flow.station_flow(load_weekly_trips(spark, data, week, year))
        )
    )
    metric_cols = ("departures", "arrivals", "net_flow_in", "net_flow_out")
    return ranked.select(
        *CITY_WEEK_KEYS, "position", "station_id", "latitude", "longitude", *metric_cols
    )


def hourly_station_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count pickups and drop-offs per named station and hour of the day, across all dates.

    ``side`` is ``start`` for pickups and ``end`` for drop-offs. Name variants are counted separately.
    """
    return flow.count_by_hour(load(spark, data, "trips"))


def located_station_counts(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Count weekly pickups and drop-offs for each distinct station name and position."""
    return flow.count_by_location(load_weekly_trips(spark, data, week, year))


def region_transfers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count weekly trips within and between service regions to show the net flow between them.

    Each station maps to its lowest-numbered region, or to region 0 if unassigned. ``net_trips`` is the trip count
    in one direction minus the count in the opposite direction.
    """
    trips, assignments = load_all(spark, data, "trips", "station_regions")
    return regions.region_transfers(
        od_counts(with_week(trips), CITY_WEEK_KEYS), assignments
    )


def weekly_imbalance_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Roll up weekly demand and bike imbalance to region, city and grand totals.

    ``surplus`` sums the stations' net gains and ``deficit`` sums their net losses. ``level`` identifies each
    row's aggregation level; rolled-up keys are null.
    """
    trips, assignments = load_all(spark, data, "trips", "station_regions")
    return regions.imbalance_rollup(
        flow.station_net_flow(with_week(trips)), assignments
    )
