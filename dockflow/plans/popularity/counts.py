"""Path and station counts and rankings. These jobs return DataFrames and write no output."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.defaults import HOTSPOTS
from dockflow.operators import CITY_WEEK_KEYS, popularity, sketches
from dockflow.operators.periods import Period
from dockflow.operators.trips import STATION_IDS
from dockflow.plans.demand.flow import load_weekly_trips
from dockflow.sources.tables import DataSource, load, load_period

HOTSPOT_KEYS = ("city_id", "side", "hour")


def od_counts(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Build a sparse origin-destination matrix per week, with rows numbered by key and ranked by count."""
    counts = popularity.od_counts(
        load_weekly_trips(spark, data, week, year), CITY_WEEK_KEYS
    )
    return popularity.rank_by_count(counts, STATION_IDS, CITY_WEEK_KEYS)


def departure_counts(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Count weekly departures from each named station."""
    return popularity.departure_counts(
        load_weekly_trips(spark, data, week, year), CITY_WEEK_KEYS
    )


def arrival_counts(
    spark: SparkSession,
    data: DataSource,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Count weekly arrivals at each named station."""
    return popularity.arrival_counts(
        load_weekly_trips(spark, data, week, year), CITY_WEEK_KEYS
    )


def top_hotspots(
    spark: SparkSession,
    data: DataSource,
    k: int = HOTSPOTS,
    hour: int | None = None,
    week: int | None = None,
    year: int | None = None,
    day: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the top ``k`` pickup and drop-off locations per city and hour of day.

    A location is a distinct combination of station id, name and rounded coordinates. ``position`` is the zero-based
    rank, with ties broken by ascending id. Trips can be filtered to an ISO week or a day, and results to one hour.
    ``day`` matches that day in every month unless ``month`` is given.
    """
    location_columns = ("station_id", "station_name", "coordinates")
    counts = popularity.hour_hotspots(
        load_period(spark, data, "trips", Period(week, year, day, month)), hour=hour
    )
    hotspots = popularity.top_hotspots(counts, HOTSPOT_KEYS, location_columns, k)
    return hotspots.select(*HOTSPOT_KEYS, "position", *location_columns, "trips")


def station_rank_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Track each station's departures and rank week over week.

    ``places_gained`` is positive if the station's rank improved, and null if it had no departures the previous week.
    """
    return popularity.weekly_rank_changes(load_weekly_trips(spark, data))


def one_way_paths(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank station pairs by traffic asymmetry, which causes station imbalance.

    Each pair appears once, with the smaller id as ``a_id``. ``one_way_share`` ranges from 0 (equal traffic in both
    directions) to 1.
    """
    return popularity.one_way_paths(popularity.od_counts(load(spark, data, "trips")))


def approx_distinct_paths(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the distinct path count by city, by week and overall, to size the routing workload.

    A path is a pair of start and end station ids. ``paths`` is typically accurate to within 1%, and ``trips`` is exact.
    """
    return sketches.distinct_paths(load_weekly_trips(spark, data))


def approx_popular_paths(
    spark: SparkSession, data: DataSource, share: float = 0.01
) -> DataFrame:
    """Find the paths that account for at least ``share`` of their city's trips.

    Counts are exact because partial aggregation already reduces the data as effectively as a sketch would.
    """
    return popularity.dominant_paths(
        popularity.od_counts(load(spark, data, "trips")), share
    )
