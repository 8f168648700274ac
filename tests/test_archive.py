"""Tests for archiving trips in daily partitions and reading a single week or day from the archive."""

from collections import Counter
from itertools import batched
from random import Random

import pytest

from dockflow.operators.periods import Period
from dockflow.plans.demand.flow import hourly_net_flow
from dockflow.plans.intake.archiving import archive_trips
from dockflow.plans.intake.upkeep import trip_delivery_merge
from dockflow.plans.popularity.counts import top_hotspots
from dockflow.sources.tables import InputError, load, load_period
from tests.support import (
    at,
    list_data_files,
    count_scanned_rows,
    stop_at,
    collect_tuples,
    write_tables,
)
from tests.test_periods import OUTLIER_TIMESTAMPS, TIMES


def rides(*start_times):
    return [
        {"trip_id": trip_id, "city_id": 1, "started_at": at(start)}
        for trip_id, start in enumerate(start_times)
    ]


def collect_trips_by_day(daily_counts_df):
    return dict(collect_tuples(daily_counts_df.selectExpr("string(day)", "trips")))


@pytest.fixture(scope="module")
def scattered(tmp_path_factory):
    """Write eight years of unpartitioned trips, with every file spanning all years."""
    folder = tmp_path_factory.mktemp("scattered")
    for part, times in enumerate(
        batched(OUTLIER_TIMESTAMPS + Random(0).sample(TIMES, 116), 40)
    ):
        write_tables(
            folder,
            str(part),
            trips=[{"city_id": 1, "started_at": time} for time in times],
        )
    return str(folder)


@pytest.fixture(scope="module")
def archived(spark, scattered, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archived"))
    archive_trips(spark, scattered, folder)
    return folder


@pytest.mark.usefixtures("either_file_access")
@pytest.mark.parametrize(
    "period",
    [Period(week=47), Period(week=1), Period(day=2), Period(day=2, month=12)],
    ids=str,
)
def test_load_period_prunes_archive_partitions(spark, scattered, archived, period):
    source_df, archive_df = (
        load_period(spark, data, "trips", period) for data in (scattered, archived)
    )
    assert collect_tuples(archive_df) == collect_tuples(source_df) != []
    assert (
        count_scanned_rows(archive_df)
        == archive_df.count()
        < 0.1 * count_scanned_rows(source_df)
    )


def test_archive_preserves_rows_and_downstream_results(spark, data, tmp_path):
    archive_trips(spark, data, str(tmp_path))
    for job in (
        lambda folder: load(spark, folder, "trips"),
        lambda folder: hourly_net_flow(spark, folder, week=53, year=2020),
        lambda folder: top_hotspots(spark, folder, day=2),
    ):
        assert collect_tuples(job(str(tmp_path))) == collect_tuples(job(data))


def test_delivery_merge_keeps_latest_version_from_archive(spark, tmp_path):
    versions = [
        {**rides("2020-11-16 08:00")[0], "received_at": at(f"2020-11-{day}")}
        for day in (16, 17)
    ]
    archive_trips(
        spark, write_tables(tmp_path / "in", trips=versions), str(tmp_path / "out")
    )
    assert collect_tuples(
        trip_delivery_merge(spark, str(tmp_path / "out")), "received_at"
    ) == [(at("2020-11-17"),)]


def test_late_arriving_trips_are_appended_idempotently(spark, tmp_path):
    first_batch = write_tables(
        tmp_path / "a", trips=rides("2020-11-22 23:59", "2020-11-23 00:00", None)
    )
    second_batch = write_tables(
        tmp_path / "b", trips=rides("2020-11-22 08:00", "2020-12-01 08:00") * 2
    )
    output = tmp_path / "out"
    archive_trips(spark, first_batch, str(output))
    initial_files = list_data_files(output)
    expected = {"2020-11-22": 3, "2020-11-23": 1, "2020-12-01": 2, None: 1}
    assert (
        collect_trips_by_day(archive_trips(spark, second_batch, str(output), "2020-12"))
        == expected
    )
    assert initial_files < (all_files := list_data_files(output))
    assert (
        collect_trips_by_day(archive_trips(spark, second_batch, str(output), "2020-12"))
        == expected
    )
    assert list_data_files(output) == all_files
    assert load_period(spark, str(output), "trips", Period(week=47)).count() == 3


def test_interrupted_batch_is_archived_exactly_once_on_restart(spark, tmp_path):
    data = write_tables(tmp_path / "in", trips=rides("2020-11-22", "2020-11-23"))
    output = str(tmp_path / "out")
    with stop_at(1):
        archive_trips(spark, data, output)
    assert collect_trips_by_day(archive_trips(spark, data, output)) == {
        "2020-11-22": 1,
        "2020-11-23": 1,
    }


def test_invalid_batches_are_rejected_without_modifying_archive(spark, tmp_path):
    data = write_tables(tmp_path / "in", trips=rides("2020-11-22"))
    output = tmp_path / "out"
    archive_trips(spark, data, str(output))
    initial_files = list_data_files(output)
    trips_df = load(spark, data, "trips")
    with pytest.raises(InputError, match="other rides"):
        archive_trips(spark, {"trips": trips_df.union(trips_df)}, str(output))
    with pytest.raises(InputError, match="columns"):
        archive_trips(spark, {"trips": trips_df.drop("trip_id")}, str(output), "export")
    with pytest.raises(ValueError, match="named by"):
        archive_trips(spark, data, str(output), "../elsewhere")
    assert list_data_files(output) == initial_files


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    for part in range(6):
        data = write_tables(
            tmp_path / "in", str(part), trips=rides(*["2020-11-22 08:00"] * 5000)
        )
    assert collect_trips_by_day(
        archive_trips(session, data, str(tmp_path / "out"))
    ) == {"2020-11-22": 30_000}
    assert (
        Counter(path.parent.name for path, _ in list_data_files(tmp_path / "out"))[
            "archive_day=2020-11-22"
        ]
        > 1
    )


def test_archive_supports_remote_filesystem(spark, tmp_path, mount_table):
    archive_trips(
        spark,
        write_tables(tmp_path / "in", trips=rides("2020-11-22", "2020-11-23")),
        f"{mount_table}/out",
    )
    assert (
        count_scanned_rows(
            load_period(spark, f"{mount_table}/out", "trips", Period(week=47))
        )
        == 1
    )
