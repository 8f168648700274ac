"""Structured Streaming jobs over the trips table.

Output tables are partitioned by day, and a micro-batch rewrites only the affected partitions. All state lives in
these tables rather than in Spark's state store, so the cost of a batch does not grow with the age of the stream.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import HOTSPOTS, INITIAL_BIKES
from dockflow.functions.clock import hour_start, seconds_between
from dockflow.operators import stock
from dockflow.operators.audits import RIDE_QUALITY_CHECKS
from dockflow.operators.flow import aggregate_flow, total_flow
from dockflow.operators.popularity import count_trips, top_hotspots
from dockflow.operators.ranking import first_per_group
from dockflow.operators.regions import with_primary_region
from dockflow.operators.stock import STATION_KEYS, STATION_DAY_KEYS
from dockflow.operators.trips import timed_ends
from dockflow.runtime import materialize, run_together
from dockflow.sources.schemas import DELIVERY_COLUMNS, TABLE_SCHEMAS
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource, load
from dockflow.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_STATION_COLUMNS = {"city_id": "bigint", "station_id": "bigint"}
_FLOW_COLUMNS = {"departures": "bigint", "arrivals": "bigint", "net_add": "bigint"}
_RECORD_COLUMNS = {**TABLE_SCHEMAS["trips"], "status": "string", "duration_s": "double"}
_BURST_COLUMNS = {
    **_STATION_COLUMNS,
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "pickups": "bigint",
}

RIDES = Table("rides", _RECORD_COLUMNS, "date(received_at)")
QUARANTINE = Table("quarantine", _RECORD_COLUMNS, "date(received_at)")
STATION_FLOW = Table(
    "flow",
    {**_STATION_COLUMNS, "hour_start": "timestamp_ntz", **_FLOW_COLUMNS},
    "date(hour_start)",
)
REGION_BALANCE = Table(
    "balance",
    {
        "city_id": "bigint",
        "region": "int",
        "span_start": "timestamp_ntz",
        **_FLOW_COLUMNS,
    },
    "date(span_start)",
)
HOTSPOT_LISTS = Table(
    "lists",
    {
        "city_id": "bigint",
        "day": "date",
        "side": "string",
        "position": "int",
        "station_id": "bigint",
        "trips": "bigint",
    },
    "day",
)
DAILY_COUNTS = Table(
    "counts",
    {**_STATION_COLUMNS, "day": "date", "side": "string", "trips": "bigint"},
    "day",
)
STOCK_CHANGES = Table(
    "changes",
    {
        **_STATION_COLUMNS,
        "day": "date",
        "seen_at": "timestamp_ntz",
        "net_add": "bigint",
    },
    "day",
)
ALERTS = Table(
    "alerts",
    {
        **_STATION_COLUMNS,
        "day": "date",
        "alert_at": "timestamp_ntz",
        "lowest": "bigint",
    },
    "day",
)
# Partition by first and last day, so partitions that a pickup cannot affect can be pruned by name.
BURSTS = Table("bursts", _BURST_COLUMNS, "concat(date(first_at), '_', date(last_at))")

_STATUS_SQL = f"""
    CASE WHEN {RIDE_QUALITY_CHECKS["missing_time"]} THEN 'missing_time'
         WHEN {RIDE_QUALITY_CHECKS["missing_station"]} THEN 'missing_station'
         WHEN ended_at < started_at THEN 'ends_before_start'
         ELSE 'ok' END
"""


def stream_trip_intake(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming records, append valid ones to the rides table and quarantine the rest.

    A duplicate has the same ``received_at`` as its original, so only that day's partition needs to be checked.
    """
    dedup_keys = list(DELIVERY_COLUMNS)

    def append_new_records(store: Store, batch_df: DataFrame) -> None:
        days = RIDES.partitions_of(batch_df)
        existing_df = store.read(RIDES, days).union(store.read(QUARANTINE, days))
        new_df = materialize(
            first_per_group(batch_df, dedup_keys, ["trip_id"]).join(
                existing_df, dedup_keys, "left_anti"
            )
        )
        run_together(
            spark,
            lambda: store.append(RIDES, new_df.filter("status = 'ok'")),
            lambda: store.append(QUARANTINE, new_df.filter("status != 'ok'")),
        )

    records = pace.follow(spark, data, "trips").withColumns(
        {
            "status": F.expr(_STATUS_SQL),
            "duration_s": seconds_between("started_at", "ended_at"),
        }
    )
    store = run_stream("trip_intake", records, append_new_records, output, pace)
    return (
        store.read(RIDES)
        .union(store.read(QUARANTINE))
        .select(*dedup_keys, "city_id", "status", "duration_s")
    )


def stream_station_flow(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate departures, arrivals and net flow by station and hour.

    Unlike the weekly net flow, hourly buckets include the date, and each departure or arrival is dated by its own
    event time.
    """
    group_keys = [*STATION_KEYS, "hour_start"]

    def update_station_flow(store: Store, trips: DataFrame) -> None:
        trip_events = timed_ends(trips).withColumn("hour_start", hour_start("seen_at"))
        store.combine(
            STATION_FLOW,
            aggregate_flow(trip_events, group_keys),
            partial(total_flow, keys=group_keys),
        )

    return run_stream(
        "station_flow",
        pace.follow(spark, data, "trips"),
        update_station_flow,
        output,
        pace,
    ).read(STATION_FLOW)


def stream_region_balance(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    span_hours: int = 3,
) -> DataFrame:
    """Incrementally aggregate net flow by region over windows of ``span_hours`` that slide by one hour.

    Each batch is pre-aggregated by station and hour before it is joined to regions and exploded into windows.
    """
    regions = load(spark, data, "station_regions")
    window_starts = F.explode(
        F.array(
            *(
                F.expr(f"hour_start - INTERVAL {hours} HOURS")
                for hours in range(span_hours)
            )
        )
    )

    def update_region_balance(store: Store, trips: DataFrame) -> None:
        hourly_flow = aggregate_flow(
            timed_ends(trips),
            [*STATION_KEYS, hour_start("seen_at").alias("hour_start")],
        )
        regional_flow = total_flow(
            with_primary_region(hourly_flow, regions),
            ["city_id", "region", "hour_start"],
        )
        sum_by_window = partial(total_flow, keys=["city_id", "region", "span_start"])
        store.combine(
            REGION_BALANCE,
            regional_flow.withColumn("span_start", window_starts),
            sum_by_window,
        )

    store = run_stream(
        "region_balance",
        pace.follow(spark, data, "trips"),
        update_region_balance,
        output,
        pace,
    )
    return store.read(REGION_BALANCE)


def stream_daily_hotspots(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    k: int = HOTSPOTS,
) -> DataFrame:
    """Maintain the top ``k`` pickup and drop-off stations for each city and day.

    Counts for all stations are also stored, because a late-arriving ride can move any station into the top ``k``.
    """
    ranking_keys = ["city_id", "day", "side"]

    def sum_trip_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*ranking_keys, "station_id").agg(
            F.sum("trips").alias("trips")
        )

    def update_hotspots(store: Store, trips: DataFrame) -> None:
        days = store.combine(
            DAILY_COUNTS,
            count_trips(timed_ends(trips), [*ranking_keys, "station_id"]),
            sum_trip_counts,
        )
        store.replace(
            HOTSPOT_LISTS,
            top_hotspots(store.read(DAILY_COUNTS, days), ranking_keys, k=k),
            days,
        )

    store = run_stream(
        "daily_hotspots",
        pace.follow(spark, data, "trips"),
        update_hotspots,
        output,
        pace,
    )
    return store.read(HOTSPOT_LISTS)


def stream_shortage_alerts(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    opening_bikes: int = INITIAL_BIKES,
) -> DataFrame:
    """Emit an alert the first time a station's stock falls below zero each day.

    Every station-day in a batch is recomputed from its stored stock changes, so a late-arriving record can change
    an alert's timestamp or retract it.
    """

    def update_alerts(store: Store, trips: DataFrame) -> None:
        changes = materialize(
            timed_ends(trips).selectExpr(
                *STATION_DAY_KEYS, "seen_at", "if(is_start, -1, 1) AS net_add"
            )
        )
        days = STOCK_CHANGES.partitions_of(changes)
        affected_keys = changes.select(*STATION_DAY_KEYS).distinct()
        history = (
            store.read(STOCK_CHANGES, days)
            .join(affected_keys, list(STATION_DAY_KEYS), "left_semi")
            .unionByName(changes)
        )
        unchanged_alerts = store.read(ALERTS, days).join(
            affected_keys, list(STATION_DAY_KEYS), "left_anti"
        )
        run_together(
            spark,
            lambda: store.append(STOCK_CHANGES, changes),
            lambda: store.replace(
                ALERTS,
                unchanged_alerts.unionByName(
                    stock.shortage_alerts(history, opening_bikes)
                ),
                days,
            ),
        )

    return run_stream(
        "shortage_alerts",
        pace.follow(spark, data, "trips"),
        update_alerts,
        output,
        pace,
    ).read(ALERTS)


def stream_pickup_surges(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 10,
    min_pickups: int = INITIAL_BIKES,
) -> DataFrame:
    """Sessionize pickups into bursts and return those large enough to empty a station.

    Small bursts are also stored, because a late-arriving pickup may extend one or merge two. Each batch reads the
    partitions that its pickups could affect, and rewrites only those in which an existing burst changes.
    """

    def upsert_bursts(store: Store, trips: DataFrame) -> None:
        pickup_buckets = materialize(stock.bucket_pickups(trips, gap_minutes))
        daily_windows = stock.explode_windows_by_day(pickup_buckets, gap_minutes)
        days = [str(day) for (day,) in daily_windows.select("day").distinct().collect()]
        date_ranges = {name: name.split("_") for name in store.partitions(BURSTS)}
        candidate_partitions = {
            name
            for name, (start, end) in date_ranges.items()
            if any(start <= day <= end for day in days)
        }
        overlapping = materialize(
            stock.find_overlapping_bursts(
                store.read(BURSTS, candidate_partitions), daily_windows
            )
        )
        merged = stock.merge_bursts(
            overlapping.unionByName(pickup_buckets), gap_minutes
        )
        store.revise(
            BURSTS,
            merged,
            BURSTS.partitions_of(overlapping),
            overlapping.select(*STATION_KEYS, "first_at"),
        )

    store = run_stream(
        "pickup_surges", pace.follow(spark, data, "trips"), upsert_bursts, output, pace
    )
    return store.read(BURSTS).filter(F.col("pickups") >= min_pickups)
