"""Operators to build, clean and query the station dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.coordinates import format_coordinate_pair, round_coordinate
from dockflow.functions.fields import parse_finite
from dockflow.operators import CITY_KEYS
from dockflow.operators.groups import enforce_whole_group_limit
from dockflow.operators.ranking import mode_per_group, first_per_group, number_rows
from dockflow.operators.trips import (
    get_docked_trip_ends,
    filter_not_null,
    round_coordinates,
    timed_ends,
)

DICTIONARY_KEYS = ("coordinates", "station_id", "station_name")


def count_departures_by_location(
    trips: DataFrame, by: Sequence[str] = CITY_KEYS, copies: str = "1"
) -> DataFrame:
    """Count departures by station ID, name and rounded coordinates, including null names and coordinates.

    ``copies`` is a SQL expression for the number of trips each row represents.
    """
    departures = filter_not_null(trips, "start_station_id").select(
        *by,
        *(
            F.col(f"start_{name}").alias(name)
            for name in ("station_id", "station_name")
        ),
        *(
            round_coordinate(f"start_station_{axis}").alias(axis)
            for axis in ("latitude", "longitude")
        ),
        F.expr(f"{copies} AS copies"),
    )
    # Group on numeric coordinates first so that only distinct values need formatting.
    counts = departures.groupBy(*departures.columns[:-1]).agg(
        F.sum("copies").alias("trip_count")
    )
    return counts.withColumn(
        "coordinates", format_coordinate_pair("longitude", "latitude")
    )


def dictionary_rows(
    location_counts: DataFrame, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Project departure counts to the station dictionary schema, dropping rows without a station name."""
    return filter_not_null(location_counts, "station_name").select(
        *by, *DICTIONARY_KEYS, "trip_count"
    )


def number_dictionary_rows(
    stations: DataFrame, by: Sequence[str] = CITY_KEYS, *, groups_fit: bool
) -> DataFrame:
    """Number dictionary rows ordered by coordinate string, station ID and name. See ``number_rows``."""
    numbered = number_rows(
        stations, by, {"position": DICTIONARY_KEYS}, groups_fit=groups_fit
    )
    return numbered.select(*by, "position", *DICTIONARY_KEYS, "trip_count")


def most_common_coordinates(
    location_counts: DataFrame, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return each station's ``lon,lat`` string with the most departures, ignoring null coordinates."""
    totals = (
        filter_not_null(location_counts, "latitude", "longitude")
        .groupBy(*by, "station_id", "coordinates")
        .sum("trip_count")
    )
    most_common = first_per_group(
        totals, [*by, "station_id"], [F.desc("sum(trip_count)"), "coordinates"]
    )
    return most_common.select(*by, "station_id", "coordinates")


def most_common_valid_positions(
    flows: DataFrame, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return each station's busiest valid position from per-position flows, omitting stations without one.

    Exactly (0, 0) indicates a failed GPS fix and is excluded to avoid routing vans there.
    """
    station_keys = [*by, "station_id"]
    valid_flows = filter_not_null(flows, "latitude", "longitude").filter(
        "latitude != 0 OR longitude != 0"
    )
    busiest = first_per_group(
        valid_flows,
        station_keys,
        [F.expr("-departures - arrivals"), "latitude", "longitude"],
    )
    return busiest.select(*station_keys, "latitude", "longitude")


def most_common_observed_positions(
    trips: DataFrame, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return each station's most frequent position across departures and arrivals."""
    located_ends = filter_not_null(get_docked_trip_ends(trips), "latitude", "longitude")
    return mode_per_group(located_ends, [*by, "station_id"], ["latitude", "longitude"])


def merge_name_variants(stations: DataFrame) -> DataFrame:
    """Merge rows by station ID and coordinates, keeping the most frequent name and summing trip counts."""
    name_variants = F.sort_array(
        F.collect_list(F.expr("struct(-trip_count AS rarity, station_name, city_id)"))
    )
    return (
        enforce_whole_group_limit(stations, ["station_id", "coordinates"])
        .groupBy("station_id", "coordinates")
        .agg(name_variants.alias("spellings"), F.sum("trip_count").alias("trip_count"))
        .selectExpr(
            "station_id",
            "coordinates",
            "spellings[0].station_name AS station_name",
            "spellings[0].city_id AS city_id",
            "trip_count",
            "sort_array(slice(spellings.station_name, 2, size(spellings))) AS other_names",
        )
    )


def upsert_season(existing: DataFrame, season: DataFrame) -> DataFrame:
    """Upsert a season's dictionary rows, summing trip counts and recording each row's outcome in ``change``."""
    join_keys = ["station_id", "coordinates", "station_name"]
    updates = season.groupBy(*join_keys).agg(
        F.min("city_id").alias("new_city_id"), F.sum("trip_count").alias("new_count")
    )
    return existing.join(updates, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(city_id, new_city_id) AS city_id",
        "coalesce(trip_count, 0) + coalesce(new_count, 0) AS trip_count",
        "CASE WHEN trip_count IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'kept' ELSE 'updated' END AS change",
    )


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Parse coordinates and keep one row per station, preferring valid coordinates, then the highest trip count."""
    parts = F.split("coordinates", ",")
    longitude, latitude = (
        parse_finite(F.trim(F.get(parts, index))) for index in range(2)
    )
    has_coordinates = (
        (F.size(parts) == 2) & F.isnotnull(longitude) & F.isnotnull(latitude)
    )
    parsed = stations.withColumns(
        {
            "latitude": F.when(has_coordinates, latitude),
            "longitude": F.when(has_coordinates, longitude),
        }
    )
    order_by = [
        F.isnull("latitude"),
        F.desc("trip_count"),
        "station_name",
        "coordinates",
    ]
    return first_per_group(parsed, ["station_id"], order_by).drop("trip_count")


def get_station_entries(stations: DataFrame) -> DataFrame:
    """Return each station's canonical name, city and position for planning, omitting stations without coordinates."""
    return filter_not_null(deduplicate_stations(stations), "latitude")


def get_station_names(stations: DataFrame) -> DataFrame:
    """Return each station's name from its dictionary row with the highest trip count."""
    busiest = first_per_group(
        stations, ["station_id"], [F.desc("trip_count"), "station_name"]
    )
    return busiest.select("station_id", "station_name")


def station_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position from the most frequent values per day.

    Trips are first aggregated to one row per station and day, so the number of days bounds each window partition.
    """
    tracked_cols = ["station_name", "latitude", "longitude"]
    daily = mode_per_group(
        filter_not_null(timed_ends(round_coordinates(trips)), *tracked_cols),
        ["station_id", "day"],
        tracked_cols,
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    has_changed = ~F.struct(*tracked_cols).eqNullSafe(
        F.lag(F.struct(*tracked_cols)).over(station_window)
    )
    versions = (
        daily.withColumn("changed", has_changed)
        .withColumn("version", F.count_if("changed").over(station_window).cast("int"))
        .groupBy("station_id", "version", *tracked_cols)
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("days_seen"))
    )
    valid_to = (
        "lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to"
    )
    return versions.selectExpr(
        "station_id", "version", *tracked_cols, "valid_from", valid_to, "days_seen"
    )
