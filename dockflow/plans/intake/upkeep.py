"""Idempotent, restart-safe incremental updates to stored tables."""

from calendar import monthrange
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import in_date_range, month_start
from dockflow.operators.answers import get_latest_successful, parse_responses_by_kind
from dockflow.operators.costs import upsert_legs
from dockflow.operators.flow import hourly_net_flow, total_flow
from dockflow.operators.stations import (
    upsert_season,
    count_departures_by_location,
    dictionary_rows,
)
from dockflow.operators.trips import filter_not_null, with_week
from dockflow.runtime import materialize, resolve_output_folder, repartition_if_small
from dockflow.sources.footers import FILE_HASH_SQL, build_file_filter
from dockflow.sources.listing import TaskFolder
from dockflow.sources.ride_table import RIDES_PER_BUCKET, RideTable, select_ride_ids
from dockflow.sources.schemas import RIDE_COLUMNS, TABLE_SCHEMAS
from dockflow.sources.sinks import RunOutput
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource, load, resolve_parquet_path

# (source, version, rows); the source and version identify the delivery in the store.
Delivery = tuple[str, str, DataFrame]

CURRENT_RIDES = Table(
    "current_rides", TABLE_SCHEMAS["trips"], "trunc(started_at, 'week')"
)
_MERGE_COUNTS = ("new_rides", "corrected_rides", "resent_rides")
MERGE_LOG = Table(
    "merge_log",
    {"month": "date", **dict.fromkeys(("city_id", *_MERGE_COUNTS), "bigint")},
)
NET_FLOW = Table(
    "net_flow",
    {
        "city_id": "bigint",
        "week_start": "date",
        "station_id": "bigint",
        "hour": "int",
        "departures": "bigint",
        "arrivals": "bigint",
        "net_add": "bigint",
    },
    "week_start",
)
# Each ride's latest version, limited to the columns needed to retract its counts.
COUNTED_RIDES = Table(
    "counted_rides",
    {
        name: data_type
        for name, data_type in TABLE_SCHEMAS["trips"].items()
        if name.endswith(("_id", "_at"))
    },
    CURRENT_RIDES.period,
)
DICTIONARY = Table(
    "dictionary",
    {
        "station_id": "bigint",
        "coordinates": "string",
        "station_name": "string",
        "city_id": "bigint",
        "trip_count": "bigint",
        "change": "string",
    },
)
# Occurrence counts of the records already included in the dictionary, keyed by start time and digest.
COUNTED_RECORDS = Table(
    "counted_records",
    {"started_at": "timestamp_ntz", "digest": "bigint", "copies": "bigint"},
    CURRENT_RIDES.period,
)
REFRESHED_LEGS = Table(
    "refreshed_legs",
    {**TABLE_SCHEMAS["road_legs"], "change": "string", "response_id": "bigint"},
)


def trip_delivery_merge(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    bucket_rides: int = RIDES_PER_BUCKET,
) -> DataFrame:
    """Merge monthly deliveries into a stored table of each ride's latest version, and return the table.

    The table is partitioned by ride week, in buckets of up to roughly ``bucket_rides`` rides. A delivery rewrites only
    the buckets containing rides it replaces, and input files merged by a previous run are skipped.
    """
    return _merge_deliveries(spark, data, output, bucket_rides).read(CURRENT_RIDES)


def delivery_merge_report(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    bucket_rides: int = RIDES_PER_BUCKET,
) -> DataFrame:
    """Merge deliveries as in ``trip_delivery_merge`` and return the change counts per month and city.

    A ride's latest version in a month is ``new`` if it has no previous version, ``corrected`` if it differs from that
    version and ``resent`` if it is unchanged. A high correction count suggests a faulty feed.
    """
    merge_log = _merge_deliveries(spark, data, output, bucket_rides).read(MERGE_LOG)
    return merge_log.groupBy("month", "city_id").agg(
        *(F.sum(name).alias(name) for name in _MERGE_COUNTS)
    )


def _merge_deliveries(
    spark: SparkSession, data: DataSource, output: str | None, bucket_rides: int
) -> Store:
    store = Store(spark, resolve_output_folder(spark, output))
    for source, version, delivery in _iter_pending_deliveries(
        store, CURRENT_RIDES, data
    ):
        with store.update(source, version):
            added, replaced = RideTable(store, CURRENT_RIDES, bucket_rides).merge(
                delivery
            )
            store.append(MERGE_LOG, _compute_merge_counts(added, replaced))
    return store


def _compute_merge_counts(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """Count merge outcomes. Only replacements are joined to their previous version, to avoid shuffling new rides."""
    ride_struct = F.struct("city_id", *RIDE_COLUMNS)
    replaced_ids = select_ride_ids(replaced)
    group_keys = month_start("received_at").alias("month"), "city_id"
    matched = added.join(replaced_ids, "trip_id", "semi").join(
        replaced.select("trip_id", ride_struct.alias("earlier")), "trip_id"
    )
    compared = matched.select(
        *group_keys, (F.col("earlier") == ride_struct).alias("is_same")
    )
    new_rides = added.join(replaced_ids, "trip_id", "anti").select(
        *group_keys, F.lit(None).cast("boolean")
    )
    conditions = (F.isnull("is_same"), ~F.col("is_same"), F.col("is_same"))
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in zip(_MERGE_COUNTS, conditions)
    )
    return compared.union(new_rides).groupBy("month", "city_id").agg(*counts)


def incremental_net_flow(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    bucket_rides: int = RIDES_PER_BUCKET,
) -> DataFrame:
    """Incrementally update weekly net flow as late and corrected rides arrive, counting each ride once.

    Each delivery adds the counts of its rides and retracts those of the versions it replaces. Other weeks are left
    unchanged.
    """

    def aggregate_flows(flows: DataFrame) -> DataFrame:
        return total_flow(
            flows, ["city_id", "week_start", "station_id", "hour"]
        ).filter("departures + arrivals > 0")

    store = Store(spark, resolve_output_folder(spark, output))
    for source, version, delivery in _iter_pending_deliveries(store, NET_FLOW, data):
        with store.update(source, version):
            changes = RideTable(store, COUNTED_RIDES, bucket_rides).merge(delivery)
            added, removed = (hourly_net_flow(with_week(rides)) for rides in changes)
            retractions = removed.withColumns(
                {name: -F.col(name) for name in ("departures", "arrivals", "net_add")}
            )
            store.combine(NET_FLOW, added.union(retractions), aggregate_flows)
    return store.read(NET_FLOW)


def _iter_pending_deliveries(
    store: Store, table: Table, data: DataSource
) -> Iterator[Delivery]:
    """Yield each input month that may contain new data, and record the files as merged once all months are done.

    Files older than every new or modified file are skipped without being opened.
    """
    spark = store.spark
    path = resolve_parquet_path(spark, data, "trips")
    if not (folder := path and TaskFolder.at(spark, path)):
        yield from _iter_pending_months(
            store, table, load(spark, data, "trips"), is_scan=bool(path)
        )
        return
    manifest = Table(
        f"{table.name}_files",
        {"name": "string", "size": "bigint", "modified": "bigint"},
    )
    all_files = folder.files(spark).withColumn(
        "name", F.concat(F.lit(folder.uri), "name")
    )
    # Load after listing, so a file that arrives in between can't be recorded without having been read.
    trips = load(spark, data, "trips")
    new_files = all_files.join(store.read(manifest), list(manifest.columns), "anti")
    if (min_modified_ms := new_files.agg(F.min("modified")).first()[0]) is not None:
        # Some file systems report modification times to Spark with only second precision.
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_seconds(
            F.lit(min_modified_ms // 1000)
        )
        yield from _iter_pending_months(
            store, table, trips.filter(is_recent), is_scan=True
        )
        with store.update(f"{table.name} files", path):
            store.append(manifest, new_files)


def _iter_pending_months(
    store: Store, table: Table, trips: DataFrame, *, is_scan: bool
) -> Iterator[Delivery]:
    """Yield months whose current fingerprint has not been applied, so a month with new rows is reprocessed.

    The same pass collects each month's files, so merging a month reads only those files.
    """
    file_hashes_expr = F.collect_set(F.expr(FILE_HASH_SQL if is_scan else "0"))
    months = trips.groupBy(month_start("received_at")).agg(
        fingerprint("trip_id", "received_at"), file_hashes_expr
    )
    for month, version, file_hashes in sorted(months.collect()):
        source = f"{table.name} {month:%Y-%m}"
        pruned_trips = (
            trips.filter(build_file_filter(file_hashes)) if is_scan else trips
        )
        if not store.has_applied(source, version):
            yield source, version, pruned_trips.filter(
                in_date_range(
                    "received_at", month, monthrange(month.year, month.month)[1]
                )
            )


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of the rows."""
    return F.concat_ws(
        "-", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20)"))
    )


def station_dictionary_upsert(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Upsert a season's departure counts into the stored station dictionary, and return the dictionary.

    Processed records are tracked with their occurrence counts, and only additional occurrences are added. Seasons can
    therefore overlap, be replayed or contain each other's late rides, in any order. Identical records in two batches
    are treated as a replay; to count both, pass a distinct ``season`` for each batch.
    """
    stations = load(spark, data, "stations")
    store = Store(spark, resolve_output_folder(spark, output))
    trips = filter_not_null(
        load(spark, data, "trips"), "start_station_id", "start_station_name"
    )
    departure_columns = [
        "city_id",
        *(name for name in trips.columns if name.startswith("start")),
    ]
    digest = F.xxhash64(F.lit(season or ""), *trips.columns).alias("digest")
    new_records = materialize(
        trips.groupBy(*departure_columns, digest).agg(F.expr("count(*) AS copies"))
    )
    if store.partitions(COUNTED_RECORDS):
        record_key = F.struct("started_at", "digest")
        existing_records = store.read(
            COUNTED_RECORDS, COUNTED_RECORDS.partitions_of(new_records)
        )
        existing_counts = existing_records.groupBy(record_key.alias("record")).agg(
            F.sum("copies").alias("counted")
        )
        joined = new_records.join(
            existing_counts, record_key == F.col("record"), "left"
        )
        new_records = materialize(
            joined.withColumn("copies", F.expr("copies - ifnull(counted, 0)")).filter(
                "copies > 0"
            )
        )
    if not (store.partitions(DICTIONARY) and new_records.isEmpty()):
        with store.update("seasons", season or "unnamed"):
            stored = (
                store.read(DICTIONARY) if store.partitions(DICTIONARY) else stations
            )
            store.replace(
                DICTIONARY,
                upsert_season(
                    stored,
                    dictionary_rows(
                        count_departures_by_location(new_records, copies="copies")
                    ),
                ),
            )
            store.append(COUNTED_RECORDS, new_records)
    return store.read(DICTIONARY)


def road_legs_upsert(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Upsert the router's single-leg responses into the stored road costs, and return the table.

    Unusable responses are quarantined. An older response never overwrites values from a newer one.
    """
    road_legs = load(spark, data, "road_legs")
    responses = load(spark, data, "router_responses")
    run = RunOutput.at(spark, output)
    leg_responses = materialize(
        parse_responses_by_kind(repartition_if_small(responses, "response_id"), "leg")
        .withColumn(
            "status", F.expr("if(a_id IS NULL OR b_id IS NULL, 'no_pair', status)")
        )
        .withColumn("body", F.expr("if(status = 'ok', NULL, body)"))
        .select(
            "response_id", "a_id", "b_id", "distance_m", "duration_s", "status", "body"
        )
    )
    run.json(
        "unusable_leg_answers",
        leg_responses.filter("status != 'ok'").drop("distance_m", "duration_s"),
    )
    store = Store(spark, run.folder)
    version = leg_responses.agg(fingerprint("response_id")).first()[0]
    if not store.has_applied("leg answers", version):
        with store.update("leg answers", version):
            seed = road_legs.selectExpr("*", "bigint(NULL) AS response_id")
            stored = (
                store.read(REFRESHED_LEGS) if store.partitions(REFRESHED_LEGS) else seed
            )
            store.replace(
                REFRESHED_LEGS,
                upsert_legs(
                    stored, get_latest_successful(leg_responses, ["a_id", "b_id"])
                ),
            )
    return store.read(REFRESHED_LEGS).withColumn(
        "response_id", F.expr("if(change = 'kept', NULL, response_id)")
    )
