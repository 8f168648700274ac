"""Trip counts and popularity rankings for paths and stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.defaults import HOTSPOTS
from dockflow.functions.clock import week_start
from dockflow.functions.coordinates import format_coordinate_pair
from dockflow.operators import CITY_KEYS, CITY_WEEK_KEYS
from dockflow.operators.ranking import Order, top_k_per_group, with_row_numbers
from dockflow.operators.trips import (
    COORDINATES,
    STATION_IDS,
    filter_not_null,
    round_coordinates,
    timed_ends,
)
from dockflow.runtime import materialize

PATH_KEYS = (*STATION_IDS, "start_station_name", "end_station_name", *COORDINATES)
PERIOD_KEYS = ("period", "period_start")

# Grouping keys for each report, in sort order.
REPORT_KEYS = {
    "path": PATH_KEYS,
    "od": STATION_IDS,
    "start": ("start_station_id", "start_station_name"),
    "end": ("end_station_id", "end_station_name"),
}


def count_trips(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr("count(*) AS trips"))


def aggregate_report_counts(
    counts: DataFrame, report: str, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Sum ``trips`` by the report's keys. Rows with null ids or names are dropped, but coordinates may be null."""
    keys = REPORT_KEYS[report]
    valid_counts = filter_not_null(
        counts, *(key for key in keys if key not in COORDINATES)
    )
    return valid_counts.groupBy(*by, *keys).agg(F.sum("trips").alias("trips"))


def _count_trips_for_report(
    trips: DataFrame, report: str, by: Sequence[str]
) -> DataFrame:
    return aggregate_report_counts(trips.withColumn("trips", F.lit(1)), report, by)


def path_counts(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Count trips per directed path, keyed by the id, name and coordinates of both endpoints."""
    return _count_trips_for_report(trips, "path", by)


def od_counts(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Count trips per origin and destination id, producing a sparse origin-destination matrix."""
    return _count_trips_for_report(trips, "od", by)


def departure_counts(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    return _count_trips_for_report(trips, "start", by)


def arrival_counts(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    return _count_trips_for_report(trips, "end", by)


def report_orders(keys: Sequence[str]) -> dict[str, Order]:
    """Return the sort orders: ``key_position`` by key, and ``count_position`` by descending trips, then key."""
    return {"key_position": keys, "count_position": [F.desc("trips"), *keys]}


def rank_by_count(
    counts: DataFrame, keys: Sequence[str], by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Add row numbers within each group for both ``report_orders``."""
    return with_row_numbers(counts, by, **report_orders(keys))


def daily_path_counts(trips: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Count trips per path and start ``day``. Null keys are kept because coarser reports may not group by them."""
    with_day = filter_not_null(trips, "started_at").withColumn(
        "day", F.to_date("started_at")
    )
    return count_trips(with_day, [*by, "day", *PATH_KEYS])


def explode_periods(
    daily_df: DataFrame, periods: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Explode each daily row into one row per ``period`` granularity, with the corresponding ``period_start``."""
    period_starts = {"day": F.col("day"), "week": week_start("day")}
    exploded = F.explode(
        F.create_map(
            *(
                expr
                for period in periods
                for expr in (F.lit(period), period_starts[period])
            )
        )
    )
    return daily_df.select("*", exploded.alias(*PERIOD_KEYS))


def hour_hotspots(
    trips: DataFrame, by: Sequence[str] = CITY_KEYS, hour: int | None = None
) -> DataFrame:
    """Count pickups and drop-offs by hour of day and location (station id, name and ``lon,lat``)."""
    endpoints = filter_not_null(
        timed_ends(round_coordinates(trips), hour), "station_name"
    )
    counts = count_trips(
        endpoints,
        [*by, "side", "hour", "station_id", "station_name", "longitude", "latitude"],
    )
    return counts.withColumn(
        "coordinates", format_coordinate_pair("longitude", "latitude")
    ).drop("longitude", "latitude")


def top_hotspots(
    counts: DataFrame,
    by: Sequence[str],
    tiebreakers: Sequence[str] = ("station_id",),
    k: int = HOTSPOTS,
) -> DataFrame:
    """Return the top ``k`` rows per group by trip count."""
    return top_k_per_group(counts, by, [F.desc("trips"), *tiebreakers], k)


def weekly_rank_changes(trips: DataFrame) -> DataFrame:
    """Return each station's weekly departures and rank, alongside the values from exactly one week earlier."""
    weekly_counts = count_trips(
        filter_not_null(trips, "start_station_id"),
        [*CITY_WEEK_KEYS, "start_station_id"],
    )
    weekly_counts = weekly_counts.toDF(*CITY_WEEK_KEYS, "station_id", "departures")
    ranked = with_row_numbers(
        weekly_counts, CITY_WEEK_KEYS, position=[F.desc("departures"), "station_id"]
    )
    previous_week = (
        Window.partitionBy("city_id", "station_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return ranked.withColumns(
        {
            "previous_departures": F.coalesce(
                F.max("departures").over(previous_week), F.lit(0)
            ),
            "previous_position": F.max("position").over(previous_week),
        }
    ).selectExpr("*", "previous_position - position AS places_gained")


def one_way_paths(od_df: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Return trip counts in both directions for each station pair, ranked by descending absolute imbalance."""
    pairs = (
        od_df.filter("start_station_id != end_station_id")
        .groupBy(
            *by,
            F.least(*STATION_IDS).alias("a_id"),
            F.greatest(*STATION_IDS).alias("b_id")
        )
        .agg(
            F.expr("sum(if(start_station_id < end_station_id, trips, 0)) AS a_to_b"),
            F.expr("sum(if(start_station_id > end_station_id, trips, 0)) AS b_to_a"),
        )
        .selectExpr(
            "*",
            "a_to_b - b_to_a AS net_to_b",
            "abs(a_to_b - b_to_a) / (a_to_b + b_to_a) AS one_way_share",
        )
    )
    return with_row_numbers(
        pairs, by, position=[F.abs("net_to_b").desc(), "a_id", "b_id"]
    )


def dominant_paths(
    od_df: DataFrame, min_share: float, by: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return paths with at least ``min_share`` of their group's trips, adding the group total as ``city_trips``."""
    od_df = materialize(od_df)
    totals = od_df.groupBy(*by).agg(F.sum("trips").alias("city_trips"))
    threshold = F.col("city_trips") * F.lit(min_share).cast("decimal(10,9)")
    return od_df.join(totals, list(by)).filter(F.col("trips") >= threshold)
