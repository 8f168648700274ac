"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from dockflow.catalog import TOPICS
from dockflow.sources.store import Store
from dockflow.sources.tables import InputError
from dockflow.streaming import rides
from dockflow.streaming.runner import Pace
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, at, stop_at, collect_tuples, write_tables

FEEDS = ("trips", "van_stops", "router_responses")


@pytest.mark.parametrize("job", TOPICS["Streams"])
def test_restarted_stream_processes_rows_exactly_once(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    output_dir = tmp_path / "out"
    for name in FEEDS:
        Random(0).shuffle(tables[name])

    def write_batch(batch_index):
        return write_tables(
            tmp_path / "data",
            str(batch_index),
            **{name: tables[name][batch_index::3] for name in FEEDS},
        )

    write_tables(tmp_path / "data", station_regions=tables["station_regions"])
    data_dir = write_batch(0)
    assert_matches_sql(job(spark, data_dir, str(output_dir)).toArrow(), job, data_dir)

    # Simulate a crash after the results are written but before Spark commits the batch to the checkpoint.
    commit_files = list(output_dir.glob("*/checkpoints/*/commits/*0*"))
    assert commit_files and not list(output_dir.glob("*/checkpoints/*/state"))
    for commit_file in commit_files:
        commit_file.unlink()
    write_batch(1)
    write_batch(2)
    assert_matches_sql(
        job(spark, data_dir, str(output_dir), Pace(files_per_batch=1)).toArrow(),
        job,
        data_dir,
    )


def test_stream_rejects_csv_input(spark, tmp_path):
    (tmp_path / "trips.csv").write_text("started_at\n")
    with pytest.raises(InputError, match="needs trips as Parquet"):
        rides.stream_station_flow(spark, str(tmp_path))


def pickups(*times):
    return [
        {"city_id": 1, "start_station_id": 1, "started_at": at(time)} for time in times
    ]


def test_uncommitted_batch_is_replayed_on_restart(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", trips=pickups("2021-01-04 08:10", "2021-01-04 08:50")
    )
    with stop_at(commit=1):
        rides.stream_station_flow(spark, data_dir, str(tmp_path))
    assert collect_tuples(
        rides.stream_station_flow(spark, data_dir, str(tmp_path))
    ) == [(1, 1, at("2021-01-04 08:00"), 2, 0, -2)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    def wait_for_departures(expected):
        deadline = time.monotonic() + 120
        while collect_tuples(
            Store(spark, tmp_path / "station_flow").read(rides.STATION_FLOW),
            "departures",
        ) != [(expected,)]:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    data_dir = write_tables(
        tmp_path / "data", "first", trips=pickups("2021-01-04 08:10")
    )
    write_tables(tmp_path / "next", "second", trips=pickups("2021-01-04 08:20"))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            rides.stream_station_flow,
            spark,
            data_dir,
            str(tmp_path),
            Pace(every="1 second"),
        )
        try:
            wait_for_departures(1)
            (tmp_path / "data/trips.parquet/second.parquet").hardlink_to(
                tmp_path / "next/trips.parquet/second.parquet"
            )
            wait_for_departures(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(stream_future.result(), "departures") == [(2,)]


def test_late_arrivals_update_then_retract_alert(spark, tmp_path):
    def ingest_and_get_alerts(batch_name, trips):
        data_dir = write_tables(tmp_path / "data", batch_name, trips=trips)
        return collect_tuples(
            rides.stream_shortage_alerts(spark, data_dir, str(tmp_path)),
            "alert_at",
            "lowest",
        )

    arrival = {"city_id": 1, "end_station_id": 1, "ended_at": at("2021-01-04 08:00")}
    assert ingest_and_get_alerts(
        "a", pickups(*["2021-01-04 08:00"] * 6, "2021-01-04 09:00")
    ) == [(at("2021-01-04 08:00"), -2)]
    assert ingest_and_get_alerts("b", [arrival]) == [(at("2021-01-04 09:00"), -1)]
    assert ingest_and_get_alerts("c", [arrival]) == []


def test_late_pickup_merges_two_bursts_across_midnight(spark, tmp_path):
    def ingest_and_get_surges(batch_name, trips):
        data_dir = write_tables(tmp_path / "data", batch_name, trips=trips)
        return collect_tuples(
            rides.stream_pickup_surges(spark, data_dir, str(tmp_path)),
            "first_at",
            "last_at",
            "pickups",
        )

    assert (
        ingest_and_get_surges(
            "a",
            pickups(
                *["2021-01-04 23:55", "2021-01-05 00:15"] * 2,
                "2021-01-05 00:25:00.000001",
            ),
        )
        == []
    )
    assert ingest_and_get_surges("b", pickups("2021-01-05 00:05")) == [
        (at("2021-01-04 23:55"), at("2021-01-05 00:15"), 5)
    ]


def test_late_pickup_rewrites_only_affected_burst_partition(spark, tmp_path):
    def ingest_and_get_paths(batch_name, trips):
        rides.stream_pickup_surges(
            spark,
            write_tables(tmp_path / "data", batch_name, trips=trips),
            str(tmp_path),
        )
        return set(Store(spark, tmp_path / "pickup_surges").paths(rides.BURSTS))

    initial_paths = ingest_and_get_paths(
        "a", pickups(*(f"2021-01-{day:02} 08:00" for day in range(1, 31)))
    )
    changed_paths = initial_paths ^ ingest_and_get_paths(
        "b", pickups("2021-01-02 08:05")
    )
    assert (
        len(initial_paths) == 30
        and [path.rpartition("=")[2] for path in changed_paths]
        == ["2021-01-02_2021-01-02"] * 2
    )
