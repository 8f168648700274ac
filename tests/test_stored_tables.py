"""Tests for stored tables with duplicate, out-of-order and interrupted deliveries."""

import json
import os
from functools import partial
from pathlib import Path
from random import Random

import pytest

from dockflow.plans.intake import upkeep
from dockflow.sources.ride_table import RideTable
from dockflow.sources.store import Store, Table
from tests.support import (
    at,
    list_data_files,
    count_scanned_rows,
    measure_scratch_bytes,
    stop_at,
    read_table_rows,
    collect_tuples,
    write_tables,
)


def make_delivery(trip_id, received_at, started_at, end_station_id):
    timestamps = {
        "received_at": at(received_at),
        "started_at": at(started_at),
        "ended_at": at(started_at),
    }
    return {
        "trip_id": trip_id,
        "city_id": 1,
        "start_station_id": 1,
        "end_station_id": end_station_id,
        **timestamps,
    }


NOVEMBER = [
    make_delivery(1, "2020-11-17", "2020-11-16 08:00", 2),
    make_delivery(2, "2020-11-24", "2020-11-23 09:00", 2),
]
# The correction moves ride 2 to another week and sets its end station to null.
DECEMBER = [
    make_delivery(2, "2020-12-02", "2020-11-30 10:00", None),
    make_delivery(3, "2020-12-02", None, 2),
]
MERGED = [
    (1, at("2020-11-16 08:00"), 2),
    (2, at("2020-11-30 10:00"), None),
    (3, None, 2),
]


def merge(spark, data_dir, output_dir):
    return collect_tuples(
        upkeep.trip_delivery_merge(spark, data_dir, str(output_dir)),
        "trip_id",
        "started_at",
        "end_station_id",
    )


def test_older_delivery_does_not_overwrite_newer_records(spark, tmp_path):
    merge(spark, write_tables(tmp_path / "later", trips=DECEMBER), tmp_path)
    assert (
        merge(spark, write_tables(tmp_path / "earlier", trips=NOVEMBER), tmp_path)
        == MERGED
    )


def test_interrupted_merge_keeps_last_commit_and_resumes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", trips=NOVEMBER + DECEMBER)
    with stop_at(commit=2):
        merge(spark, data_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert list(store.applied()) == ["current_rides 2020-11"]
    assert collect_tuples(
        store.read(upkeep.CURRENT_RIDES), "trip_id", "end_station_id"
    ) == [(1, 2), (2, 2)]

    assert merge(spark, data_dir, tmp_path) == MERGED
    written_files = list_data_files(tmp_path)
    assert (
        merge(spark, data_dir, tmp_path) == MERGED
        and list_data_files(tmp_path) == written_files
    )


def test_small_delivery_prunes_week_partitions_by_trip_id(spark, tmp_path):
    merge(spark, write_tables(tmp_path / "november", trips=NOVEMBER), tmp_path)
    (first_week_path,) = Store(spark, tmp_path).paths(
        upkeep.CURRENT_RIDES, ["2020-11-16"]
    )
    for file in Path(first_week_path).glob("*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    upkeep.trip_delivery_merge(
        spark, write_tables(tmp_path / "december", trips=DECEMBER), str(tmp_path)
    )
    assert Store(spark, tmp_path).partitions(upkeep.CURRENT_RIDES) == {
        "2020-11-16",
        "2020-11-30",
        "undated",
    }


def generate_rides(seed, count, received_at):
    """Generate rides across four weeks, with random IDs that are uncorrelated with start time."""
    rng = Random(seed)
    return [
        make_delivery(
            rng.getrandbits(64) - 2**63, received_at, f"2020-11-{2 + n % 28:02}", 2
        )
        for n in range(count)
    ]


def test_small_delivery_with_random_ids_scans_and_rewrites_few_buckets(spark, tmp_path):
    rides = generate_rides(1, 12_000, "2020-11-30")
    upkeep.trip_delivery_merge(
        spark,
        write_tables(tmp_path / "data", trips=rides),
        str(tmp_path),
        bucket_rides=250,
    )
    store = Store(spark, tmp_path)
    initial_paths = set(store.paths(upkeep.CURRENT_RIDES))
    corrected_rides = [
        {**ride, "received_at": at("2020-12-05"), "end_station_id": 3}
        for ride in rides[:28:10]
    ]
    new_rides = generate_rides(2, 200, "2020-12-05")
    data_dir = write_tables(
        tmp_path / "small", trips=[*corrected_rides, rides[100], *new_rides]
    )

    matched_df = RideTable(store, upkeep.CURRENT_RIDES).find(
        spark.read.parquet(f"{data_dir}/trips.parquet")
    )
    assert (
        len(initial_paths) == 64
        and matched_df.count() == 4
        and count_scanned_rows(matched_df) < 0.08 * len(rides)
    )
    merged_df = upkeep.trip_delivery_merge(
        spark, data_dir, str(tmp_path), bucket_rides=250
    )
    assert len(
        initial_paths - set(Store(spark, tmp_path).paths(upkeep.CURRENT_RIDES))
    ) == len(corrected_rides)
    expected = {
        ride["trip_id"]: ride["end_station_id"]
        for ride in rides + corrected_rides + new_rides
    }
    assert collect_tuples(merged_df, "trip_id", "end_station_id") == sorted(
        expected.items()
    )


def test_merge_matches_existing_rides_after_bucket_count_doubles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dockflow.sources.ride_table._PROBED_IDS", 10)
    initial_rides = generate_rides(3, 56, "2020-11-30")
    new_rides = generate_rides(4, 196, "2020-12-01")
    moved_rides = [
        make_delivery(ride["trip_id"], "2021-01-01", "2020-11-03", 3)
        for ride in initial_rides[:14] + new_rides[:7]
    ]
    data_dir = write_tables(
        tmp_path / "data", trips=initial_rides + new_rides + moved_rides
    )
    merged_df = upkeep.trip_delivery_merge(
        spark, data_dir, str(tmp_path), bucket_rides=20
    )
    expected = {
        ride["trip_id"]: ride["started_at"]
        for ride in initial_rides + new_rides + moved_rides
    }
    assert collect_tuples(merged_df, "trip_id", "started_at") == sorted(
        expected.items()
    )
    assert len(Store(spark, tmp_path).partitions(upkeep.CURRENT_RIDES)) == 16


NAME_BYTES = 2000


def generate_large_deliveries():
    """Generate two monthly deliveries with a few duplicates and corrections. Incompressible names dominate their size."""
    rng, rides = Random(0), generate_rides(5, 1000, "2020-11-30") + generate_rides(
        6, 1000, "2020-12-01"
    )
    rides = [
        {**ride, "start_station_name": rng.randbytes(NAME_BYTES // 2).hex()}
        for ride in rides
    ]
    redelivered = [
        {**ride, "received_at": at("2020-12-05"), "end_station_id": 2 + n % 2}
        for n, ride in enumerate(rides[:9])
    ]
    return rides[:1000] + rides[:5], rides[1000:] + redelivered


def test_merge_shuffles_each_ride_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dockflow.sources.ride_table._PROBED_IDS", 10)
    store = Store(spark, tmp_path)
    for month, rides in enumerate(generate_large_deliveries()):
        delivery_df = spark.read.parquet(
            f"{write_tables(tmp_path / str(month), trips=rides)}/trips.parquet"
        )
        with store.update("rides", str(month)):
            scratch_bytes = measure_scratch_bytes(
                spark,
                partial(RideTable(store, upkeep.CURRENT_RIDES).merge, delivery_df),
            )
        assert scratch_bytes < 1.5 * NAME_BYTES * len(rides)
    assert store.read(upkeep.CURRENT_RIDES).count() == 2000


def test_merge_report_does_not_reshuffle_new_rides(spark, tmp_path):
    november, december = generate_large_deliveries()
    data_dir = write_tables(tmp_path / "data", trips=november + december)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    run_report = partial(upkeep.delivery_merge_report, session, data_dir, str(tmp_path))
    assert measure_scratch_bytes(session, run_report) < 1.3 * NAME_BYTES * len(
        november + december
    )
    assert [row[2:] for row in collect_tuples(run_report())] == [
        (1000, 0, 0),
        (1000, 4, 5),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_merge_deduplicates_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("dockflow.sources.ride_table._PROBED_IDS", 0)
    monkeypatch.setattr("dockflow.sources.ride_table._BROADCAST_IDS", broadcast_ids)
    superseded = make_delivery(2, "2020-12-01", "2020-11-16 07:00", 9)
    data_dir = write_tables(
        tmp_path / "data", trips=[*NOVEMBER * 2, superseded, *DECEMBER]
    )
    assert merge(spark, data_dir, tmp_path) == MERGED


def test_merge_skips_already_processed_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", "b", trips=NOVEMBER)
    processed_file = tmp_path / "data/trips.parquet/b.parquet"
    os.utime(processed_file, (0, 86400))
    merge(spark, data_dir, tmp_path)
    # Corrupt the file so that any read fails, but preserve its size and modification time.
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    os.utime(processed_file, (0, 86400))
    assert (
        merge(spark, write_tables(tmp_path / "data", "a", trips=DECEMBER), tmp_path)
        == MERGED
    )


def test_initial_load_scans_only_matching_files_per_month(spark, tmp_path):
    write_tables(tmp_path / "data", "november", trips=NOVEMBER * 3)
    data_dir = write_tables(tmp_path / "data", "december", trips=DECEMBER)
    pending_deliveries = upkeep._iter_pending_deliveries(
        Store(spark, tmp_path), upkeep.CURRENT_RIDES, data_dir
    )
    assert [
        count_scanned_rows(delivery_df) for _, _, delivery_df in pending_deliveries
    ] == [6, 2]


def test_month_with_new_files_is_reprocessed(spark, tmp_path):
    merge(spark, write_tables(tmp_path / "data", "first", trips=NOVEMBER[:1]), tmp_path)
    assert (
        len(
            merge(
                spark,
                write_tables(tmp_path / "data", "second", trips=NOVEMBER[1:]),
                tmp_path,
            )
        )
        == 2
    )


def test_correction_retracts_old_counts_without_rewriting_other_weeks(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", "november", trips=NOVEMBER * 2)
    upkeep.incremental_net_flow(spark, data_dir, str(tmp_path))
    unaffected_paths = Store(spark, tmp_path).paths(upkeep.NET_FLOW, ["2020-11-16"])

    write_tables(tmp_path / "data", "december", trips=DECEMBER)
    with stop_at(commit=1):
        upkeep.incremental_net_flow(spark, data_dir, str(tmp_path))
    net_flow_df = upkeep.incremental_net_flow(spark, data_dir, str(tmp_path))
    assert collect_tuples(net_flow_df, "hour", "station_id", "net_add") == [
        (8, 1, -1),
        (8, 2, 1),
        (10, 1, -1),
    ]
    assert (
        Store(spark, tmp_path).paths(upkeep.NET_FLOW, ["2020-11-16"])
        == unaffected_paths
        != []
    )


def test_dictionary_upsert_is_idempotent_per_season(spark, tmp_path):
    existing_station = {
        "station_id": 1,
        "coordinates": "nan,nan",
        "station_name": "Quay",
        "trip_count": 10,
        "city_id": 1,
    }
    ride = {"city_id": 1, "start_station_id": 1, "start_station_name": "Quay"}
    spring, summer, spring_with_late_ride = (
        write_tables(
            tmp_path / f"{day}-{n}",
            stations=[existing_station],
            trips=[{**ride, "started_at": at(day)}] * n,
        )
        for day, n in [("2021-04-01", 5), ("2021-07-01", 5), ("2021-04-01", 6)]
    )

    def upsert_season(season):
        return collect_tuples(
            upkeep.station_dictionary_upsert(spark, season, str(tmp_path)), "trip_count"
        )

    with stop_at(commit=1):
        upsert_season(spring)
    seasons = (spring, spring, summer, spring_with_late_ride, summer)
    assert [upsert_season(season) for season in seasons] == [
        [(15,)],
        [(15,)],
        [(20,)],
        [(21,)],
        [(21,)],
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upserting_overlapping_seasons_matches_single_load(
    spark, sample, tmp_path, order
):
    stations = read_table_rows(sample, "stations")
    trips = read_table_rows(sample, "trips")
    batches = [
        [ride for ride in trips if (ride["received_at"] >= at("2020-12-15")) == is_late]
        for is_late in (False, True)
    ]
    start_dates = (
        {ride["started_at"].date() for ride in batch if ride["started_at"]}
        for batch in batches
    )
    assert set.intersection(*start_dates)
    for batch in order:
        data_dir = write_tables(
            tmp_path / str(batch), stations=stations, trips=batches[batch]
        )
        incremental_df = upkeep.station_dictionary_upsert(
            spark, data_dir, str(tmp_path)
        )
    assert collect_tuples(incremental_df.drop("change")) == collect_tuples(
        upkeep.station_dictionary_upsert(spark, sample).drop("change")
    )


def test_identical_input_is_recounted_only_under_new_season_name(spark, tmp_path):
    ride = {"city_id": 1, "start_station_id": 1, "start_station_name": "Quay"}
    data_dir = write_tables(tmp_path / "data", stations=[], trips=[ride] * 2)
    results = (
        upkeep.station_dictionary_upsert(spark, data_dir, str(tmp_path), season)
        for season in ("a", "a", "b")
    )
    assert [
        collect_tuples(dictionary_df, "trip_count") for dictionary_df in results
    ] == [[(2,)], [(2,)], [(4,)]]


def test_road_legs_upsert_handles_replayed_and_late_responses(spark, tmp_path):
    def upsert_responses(batch_name, *payloads):
        responses = [
            {
                "response_id": response_id,
                "kind": "leg",
                "a_id": 1,
                "b_id": 2,
                "body": json.dumps(body),
            }
            for response_id, body in payloads
        ]
        data_dir = write_tables(
            tmp_path / batch_name,
            road_legs=[{"from_id": 1, "to_id": 2}],
            router_responses=responses,
        )
        return collect_tuples(
            upkeep.road_legs_upsert(spark, data_dir, str(tmp_path)),
            "distance_m",
            "change",
            "response_id",
        )

    def make_ok_body(distance_m):
        return {"code": "Ok", "routes": [{"distance": distance_m, "duration": 1}]}

    for _ in range(2):
        assert upsert_responses(
            "new", (5, make_ok_body(50)), (6, {"code": "NoRoute"})
        ) == [(50.0, "updated", 5)]
    assert collect_tuples(
        spark.read.json(str(tmp_path / "unusable_leg_answers")), "response_id", "status"
    ) == [(6, "error")]
    assert upsert_responses("late", (4, make_ok_body(40))) == [(50.0, "kept", None)]


def test_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dockflow.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    table = Table("numbers", {"id": "bigint"})
    store = Store(spark, tmp_path)
    for number in range(11):
        with store.update("counter", str(number)):
            store.append(table, spark.range(number, number + 1))
    reopened_store = Store(spark, tmp_path)
    assert len(reopened_store.paths(table)) <= 2
    assert collect_tuples(reopened_store.read(table)) == [
        (number,) for number in range(11)
    ]


def test_writer_deletes_only_its_own_expired_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dockflow.sources.store.READABLE_STATES", 2)
    table = Table("numbers", {"id": "bigint"})
    for run in ([0], [1, 2, 3, 4]):
        store = Store(spark, tmp_path)
        for number in run:
            with store.update("counter", str(number)):
                store.replace(table, spark.range(number, number + 1))
    assert collect_tuples(store.read(table)) == [(4,)]
    assert collect_tuples(spark.read.parquet(*store.unused_paths(table))) == [
        (0,),
        (3,),
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    table = Table("numbers", {"id": "bigint"})
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.update("first", "1"):
        first_writer.append(table, spark.range(1))
    with pytest.raises(FileExistsError), second_writer.update("second", "1"):
        second_writer.append(table, spark.range(5, 6))
    assert collect_tuples(second_writer.read(table)) == [(0,)]
    assert collect_tuples(spark.read.parquet(*second_writer.unused_paths(table))) == [
        (5,)
    ]
