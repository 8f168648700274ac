"""Row-level transformations and filters for trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import COORDINATE_DIGITS
from dockflow.functions import all_not_null, clock
from dockflow.functions.coordinates import format_coordinate_pair, round_coordinate
from dockflow.functions.geodesy import ellipsoid_km, sphere_km
from dockflow.operators.periods import Period
from dockflow.operators.ranking import first_per_group

# Timestamp column for each side of a trip.
SIDE_TIME_COLUMNS = {"start": "started_at", "end": "ended_at"}
COORDINATES = (
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
)
STATION_IDS = ("start_station_id", "end_station_id")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports predicate pushdown."""
    return df.filter(all_not_null(*columns))


def parse_timestamps(trips: DataFrame) -> DataFrame:
    """Parse the start and end time strings as local timestamps; invalid values become null."""
    return trips.withColumns(
        {
            time_col: clock.parse_local_timestamp(time_col)
            for time_col in SIDE_TIME_COLUMNS.values()
        }
    )


def round_coordinates(trips: DataFrame, digits: int = COORDINATE_DIGITS) -> DataFrame:
    """Round the four coordinate columns so that readings of the same position compare equal."""
    return trips.withColumns(
        {name: round_coordinate(name, digits) for name in COORDINATES}
    )


def with_coordinate_keys(trips: DataFrame) -> DataFrame:
    """Add start and end coordinate strings: ``lon,lat`` for the router and ``lat,lon`` for maps."""
    layouts = {
        "lon_lat": ("longitude", "latitude"),
        "lat_lon": ("latitude", "longitude"),
    }
    return trips.withColumns(
        {
            f"{side}_{layout}": format_coordinate_pair(
                f"{side}_station_{first}", f"{side}_station_{second}"
            )
            for layout, (first, second) in layouts.items()
            for side in SIDE_TIME_COLUMNS
        }
    )


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0), ISO week, day of month and hour of the start and end timestamps."""
    extractors = {
        "weekday": F.weekday,
        "week": F.weekofyear,
        "day": F.dayofmonth,
        "hour": F.hour,
    }
    return trips.withColumns(
        {
            f"{side}_{name}": extract(time_col)
            for side, time_col in SIDE_TIME_COLUMNS.items()
            for name, extract in extractors.items()
        }
    )


def with_geodesic_distances(trips: DataFrame) -> DataFrame:
    """Add each trip's geodesic distance as ``ellipsoid_km`` and ``sphere_km``."""
    return trips.withColumns(
        {
            "ellipsoid_km": ellipsoid_km(*COORDINATES),
            "sphere_km": sphere_km(*COORDINATES),
        }
    )


def with_week(trips: DataFrame) -> DataFrame:
    """Add ``week_start``, dropping trips without a start timestamp.

    Both trip ends are assigned to the start week, so each week's arrivals and departures net to zero.
    """
    return filter_not_null(trips, "started_at").withColumn(
        "week_start", clock.week_start("started_at")
    )


def filter_week(
    df: DataFrame,
    week: int | None,
    iso_year: int | None = None,
    time_col: str = "started_at",
) -> DataFrame:
    """Keep rows whose ``time_col`` falls in the given ISO week, or all rows if no week is given."""
    return Period(week, iso_year).select(df, time_col)


def filter_day(
    trips: DataFrame, day: int | None, month: int | None = None, year: int | None = None
) -> DataFrame:
    """Keep trips that start on the given day of the month, or all trips if no day is given."""
    return Period(None, year, day, month).select(trips)


def filter_hour(trips: DataFrame, hour: int, side: str) -> DataFrame:
    """Keep trips whose pickup (``start``) or drop-off (``end``) falls in the given hour of the day."""
    return trips.filter(clock.in_hour(SIDE_TIME_COLUMNS[side], hour))


def label_selections(trips: DataFrame, selections: Mapping[str, Column]) -> DataFrame:
    """Emit one row per trip and matching condition, labelled in ``selection``, in a single scan."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in selections.items())
    )
    return filter_not_null(
        trips.select(F.explode(labels).alias("selection"), "*"), "selection"
    )


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows, adding ``side`` and that side's timestamp, hour, station and position.

    This allows departures and arrivals to be counted in one scan and one shuffle, without a join. Unused
    columns are pruned from the scan.
    """
    column_mapping = {
        "seen_at": ("started_at", "ended_at"),
        "station_id": STATION_IDS,
        "station_name": ("start_station_name", "end_station_name"),
        "latitude": ("start_station_latitude", "end_station_latitude"),
        "longitude": ("start_station_longitude", "end_station_longitude"),
    }
    input_cols = set(trips.columns)
    side_exprs = (
        f"if(is_start, {start}, {end}) AS {name}"
        for name, (start, end) in column_mapping.items()
        if start in input_cols
    )
    return (
        trips.selectExpr("*", "explode(array(true, false)) AS is_start")
        .selectExpr("*", *side_exprs)
        .selectExpr(
            "*",
            "if(is_start, 'start', 'end') AS side",
            "hour(seen_at) AS hour",
            "date(seen_at) AS day",
        )
    )


def get_docked_trip_ends(trips: DataFrame) -> DataFrame:
    """Return trip ends with a non-null station ID."""
    return filter_not_null(explode_trip_ends(trips), "station_id")


def timed_ends(trips: DataFrame, hour: int | None = None) -> DataFrame:
    """Return trip ends with a non-null station ID and timestamp, optionally filtered to one hour of the day."""
    trip_ends = filter_not_null(explode_trip_ends(trips), "station_id", "seen_at")
    return (
        trip_ends if hour is None else trip_ends.filter(clock.in_hour("seen_at", hour))
    )


def get_latest_versions(trips: DataFrame) -> DataFrame:
    """Deduplicate by ``trip_id``, keeping the most recently received record."""
    return first_per_group(trips, ["trip_id"], [F.desc("received_at")])
