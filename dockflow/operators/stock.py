"""Time-series operators for station stock, concurrent trips and rider demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.defaults import HOURS_PER_DAY, INITIAL_BIKES
from dockflow.functions.clock import minute_of_day
from dockflow.operators.flow import hourly_net_flow
from dockflow.operators.trips import (
    filter_not_null,
    get_latest_versions,
    explode_trip_ends,
)
from dockflow.runtime import materialize

STATION_KEYS = ("city_id", "station_id")
STATION_DAY_KEYS = (*STATION_KEYS, "day")


def project_stock(trips: DataFrame, initial_bikes: int = INITIAL_BIKES) -> DataFrame:
    """Project hourly stock without rebalancing and summarise it per station and day."""
    station_day_window = Window.partitionBy(*STATION_DAY_KEYS).orderBy("hour")
    hourly_stock = hourly_net_flow(trips, ["city_id", "day"]).withColumns(
        {
            "stock": F.sum("net_add").over(station_day_window) + initial_bikes,
            "until": F.lead("hour", 1, HOURS_PER_DAY).over(station_day_window),
        }
    )
    daily_stock = hourly_stock.groupBy(*STATION_DAY_KEYS).agg(
        F.least(F.min("stock"), F.lit(initial_bikes)).alias("lowest"),
        F.greatest(F.max("stock"), F.lit(initial_bikes)).alias("highest"),
        F.expr("max_by(stock, hour) AS closing"),
        F.expr("min(hour) FILTER (WHERE stock < 0) AS first_short_hour"),
        F.expr("int(sum(if(stock < 0, until - hour, 0))) AS short_hours"),
    )
    return daily_stock.withColumn("bikes_needed", initial_bikes - F.col("lowest"))


def find_imbalance_streaks(weekly_flow: DataFrame, min_weeks: int) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks of net gain, or of net loss, per station."""
    # Gaps and islands: the week minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*STATION_KEYS, "direction").orderBy("week_start")
    )
    return (
        weekly_flow.filter("net_add != 0")
        .withColumn("direction", F.expr("if(net_add > 0, 'gain', 'loss')"))
        .withColumn("run", F.unix_date("week_start") - 7 * row_number)
        .groupBy(*STATION_KEYS, "direction", "run")
        .agg(
            F.expr("min(week_start) AS first_week"),
            F.expr("max(week_start) AS last_week"),
            F.expr("count(*) AS weeks"),
            F.expr("sum(net_add) AS net_bikes"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .select(
            *STATION_KEYS, "first_week", "last_week", "direction", "weeks", "net_bikes"
        )
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and peak of departures per station, weekday and hour.

    Dates without departures in the city's date range count as zeros. They don't affect the sums, so they are
    included in the day count without generating rows.
    """
    demand_stats = materialize(
        filter_not_null(trips, "started_at", "start_station_id")
        .selectExpr(
            "city_id",
            "start_station_id AS station_id",
            "date(started_at) AS day",
            "hour(started_at) AS hour",
        )
        .groupBy(*STATION_DAY_KEYS, "hour")
        .agg(F.expr("count(*) AS n"))
        .groupBy(*STATION_KEYS, F.weekday("day").alias("weekday"), "hour")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("sum(CAST(n AS decimal(14)) * n) AS squares"),
            F.expr("max(n) AS peak_departures"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
    )
    date_ranges = demand_stats.groupBy("city_id").agg(
        F.expr("min(first_day) AS opens"), F.expr("max(last_day) AS closes")
    )
    return (
        demand_stats.join(date_ranges, "city_id")
        .withColumn(
            "days",
            F.expr(
                "datediff(first_day, opens) div 7 + datediff(closes, first_day) div 7 + 1"
            ),
        )
        .selectExpr(
            *STATION_KEYS,
            "weekday",
            "hour",
            "days",
            "total / days AS mean_departures",
            "sqrt(squares * days - CAST(total AS decimal(16)) * total) / days AS sd_departures",
            "peak_departures",
        )
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per city and day, and when it first occurs.

    The running count is computed within each minute, then offset by the total of earlier minutes. Each window
    partition therefore holds only one minute of a city's trips, or one row per minute.
    """
    valid_trips = get_latest_versions(trips).filter("ended_at > started_at")
    minute_keys = ["city_id", "day", "minute"]
    minute_stats = (
        explode_trip_ends(valid_trips)
        .groupBy("city_id", "seen_at")
        .agg(
            F.expr("count_if(is_start) AS starts"),
            F.expr("sum(if(is_start, 1, -1)) AS change"),
        )
        .withColumns({"day": F.to_date("seen_at"), "minute": minute_of_day("seen_at")})
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy(*minute_keys).orderBy("seen_at")),
        )
        .groupBy(*minute_keys)
        .agg(
            F.expr("sum(starts) AS starts"),
            F.expr("sum(change) AS change"),
            F.expr(
                "min(struct(-rise AS depth, seen_at)) FILTER (WHERE starts > 0) AS top"
            ),
        )
    )
    prior_total = F.sum("change").over(
        Window.partitionBy("city_id").orderBy("day", "minute")
    ) - F.col("change")
    return (
        minute_stats.withColumn("carried", prior_total)
        .filter("starts > 0")
        .groupBy("city_id", "day")
        .agg(
            F.expr("sum(starts) AS rides"),
            F.expr("min(struct(top.depth - carried AS depth, top.seen_at)) AS top"),
        )
        .selectExpr(
            "city_id",
            "day",
            "rides",
            "-top.depth AS peak_bikes",
            "top.seen_at AS peak_at",
        )
    )


def shortage_alerts(
    changes: DataFrame, initial_bikes: int = INITIAL_BIKES
) -> DataFrame:
    """Return the first timestamp with negative stock, and the minimum stock, per station and day.

    ``changes`` holds a ``net_add`` at each ``seen_at``; changes with the same timestamp apply together. Hourly
    sums give each hour's opening stock. Only hours whose pickups exceed it are evaluated at event level.
    """
    hour_keys = [*STATION_DAY_KEYS, "hour"]
    changes = changes.withColumn("hour", F.hour("seen_at"))
    prior_total = F.sum("change").over(
        Window.partitionBy(*STATION_DAY_KEYS).orderBy("hour")
    ) - F.col("change")
    at_risk_hours = (
        changes.groupBy(*hour_keys)
        .agg(
            F.expr("sum(net_add) AS change"), F.expr("-sum(least(net_add, 0)) AS taken")
        )
        .withColumn("opening", prior_total + initial_bikes)
        .filter("taken > opening")
    )
    return (
        changes.join(at_risk_hours, hour_keys)
        .groupBy(*hour_keys, "opening", "seen_at")
        .agg(F.sum("net_add").alias("net_add"))
        .withColumn(
            "stock",
            F.col("opening")
            + F.sum("net_add").over(Window.partitionBy(*hour_keys).orderBy("seen_at")),
        )
        .filter("stock < 0")
        .groupBy(*STATION_DAY_KEYS)
        .agg(F.expr("min(seen_at) AS alert_at"), F.expr("min(stock) AS lowest"))
    )


def bucket_pickups(trips: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate each station's pickups into ``gap_minutes`` buckets. A bucket always falls within one burst."""
    bucket = F.floor(minute_of_day("started_at") / gap_minutes)
    return (
        filter_not_null(trips, "started_at", "start_station_id")
        .groupBy(
            "city_id",
            F.col("start_station_id").alias("station_id"),
            F.to_date("started_at"),
            bucket,
        )
        .agg(
            F.expr("min(started_at) AS first_at"),
            F.expr("max(started_at) AS last_at"),
            F.expr("count(*) AS pickups"),
        )
        .select(*STATION_KEYS, "first_at", "last_at", "pickups")
    )


def explode_windows_by_day(buckets: DataFrame, gap_minutes: int) -> DataFrame:
    """Pad each bucket's time range by ``gap_minutes`` on both sides and emit one row per ``day`` it overlaps."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    windows = buckets.selectExpr(
        *STATION_KEYS, f"first_at - {gap} AS reach_from", f"last_at + {gap} AS reach_to"
    )
    return windows.withColumn(
        "day", F.expr("explode(sequence(date(reach_from), date(reach_to)))")
    )


def find_overlapping_bursts(bursts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return bursts that overlap a time window at the same station. Adding day to the join key limits fan-out."""
    daily_bursts = bursts.withColumn(
        "day", F.expr("explode(sequence(date(first_at), date(last_at)))")
    )
    overlapping = daily_bursts.join(windows, list(STATION_DAY_KEYS)).filter(
        "first_at <= reach_to AND reach_from <= last_at"
    )
    return overlapping.select(*bursts.columns).distinct()


def merge_bursts(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a station's pickup buckets or bursts that overlap or are at most ``gap_minutes`` apart."""
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "is_new",
            F.col("first_at")
            > max_prior_end + F.expr(f"INTERVAL {gap_minutes} MINUTES"),
        )
        .withColumn("burst", F.count_if("is_new").over(station_window))
        .groupBy(*STATION_KEYS, "burst")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(pickups) AS pickups"),
        )
        .drop("burst")
    )
