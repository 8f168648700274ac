"""Tests for job outputs and their overwrite behaviour on reruns and restarts."""

import json
from datetime import date
from pathlib import Path

import pytest

from dockflow.operators.groups import WHOLE_GROUP_LIMIT_SETTING
from dockflow.operators.ordered_text import OrderedText
from dockflow.plans.demand import exports
from dockflow.plans.planning.weekly_run import weekly_planning_run
from dockflow.plans.routing import roads, router, vans
from dockflow.plans.sql import get_sql_path
from dockflow.runtime import get_shared_folder
from dockflow.sources import filesystem
from dockflow.sources.documents import write_files
from dockflow.sources.sinks import RunOutput, Scope, write_csv
from dockflow.sources.tables import InputError
from tests.support import (
    at,
    list_data_files,
    records,
    query_rows,
    stop_at,
    read_folder_text,
    collect_tuples,
    write_tables,
)


def ride(started_at, station):
    endpoints = {
        "start_station_id": station,
        "end_station_id": station,
        "start_station_name": "A",
        "end_station_name": "A",
    }
    return {"city_id": 1, "started_at": at(started_at), **endpoints}


@pytest.mark.usefixtures("either_file_access")
def test_rerunning_week_overwrites_only_its_partitions(spark, tmp_path):
    def export(name, regions, **options):
        assignments = [
            {"station_id": station, "region": region}
            for station, region in regions.items()
        ]
        trips = [
            ride(day, station)
            for day in ("2021-01-04", "2021-01-11")
            for station in regions
        ]
        data = write_tables(tmp_path / name, trips=trips, station_regions=assignments)
        written_df = exports.regional_demand_export(
            spark, data, str(tmp_path), **options
        )
        return collect_tuples(written_df, "week_start", "city_id", "region", "document")

    both_weeks = export("before", {1: 1, 2: 2})
    assert collect_tuples(exports.REGIONAL_DEMAND.read(spark, tmp_path)) == both_weeks
    first_week_files = list_data_files(
        tmp_path / "regional_demand/week_start=2021-01-04"
    )

    second_week = export("after", {1: 1, 2: 1}, week=2, year=2021)
    assert (
        collect_tuples(exports.REGIONAL_DEMAND.read(spark, tmp_path))
        == both_weeks[:2] + second_week
    )
    assert (
        list_data_files(tmp_path / "regional_demand/week_start=2021-01-04")
        == first_week_files
    )

    one_region = export("more", {1: 1, 3: 3}, week=2, region=3)
    assert (
        collect_tuples(exports.REGIONAL_DEMAND.read(spark, tmp_path))
        == both_weeks[:2] + second_week + one_region
    )

    assert export("moved", {1: 1}, week=2, region=3) == []
    assert (
        collect_tuples(exports.REGIONAL_DEMAND.read(spark, tmp_path))
        == both_weeks[:2] + second_week
    )


def test_rerunning_week_without_trips_deletes_stale_documents(spark, tmp_path):
    trips = [ride("2021-01-04", 1), ride("2021-01-11", 1)]
    exports.station_flow_export(
        spark, write_tables(tmp_path / "both", trips=trips), str(tmp_path)
    )
    exports.station_flow_export(
        spark, write_tables(tmp_path / "one", trips=trips[:1]), str(tmp_path), week=2
    )
    assert collect_tuples(exports.STATION_FLOW.read(spark, tmp_path), "week_start") == [
        (date(2021, 1, 4),)
    ]


def test_tasks_reject_non_shared_output_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        filesystem,
        "task_uri",
        lambda spark, path: f"file://{tmp_path}/disk_of_an_executor",
    )
    with pytest.raises(Exception, match="not the same folder on every machine"):
        write_files(
            spark.sql("SELECT 'a.txt' AS name, 'text' AS text"), str(tmp_path / "out")
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]


@pytest.mark.parametrize(
    ("export", "documents"),
    [
        (exports.station_flow_export, exports.STATION_FLOW),
        (exports.regional_demand_export, exports.REGIONAL_DEMAND),
    ],
)
def test_oversized_documents_are_streamed_with_identical_bytes(
    spark, odd, tmp_path, export, documents
):
    session = spark.newSession()
    session.conf.set(WHOLE_GROUP_LIMIT_SETTING, "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    export(session, odd, str(tmp_path))
    expected = {
        tuple(
            f"{key}={row[key]}" for key in documents.keys
        ): f"{row['document']}\n".encode()
        for row in query_rows(odd, get_sql_path(export).read_text())
    }
    written = {
        path.relative_to(tmp_path).parts[1:-1]: path.read_bytes()
        for path, _ in list_data_files(tmp_path)
    }
    assert (
        written == expected and max(text.count(b" ") for text in written.values()) > 50
    )


def test_tasks_write_many_reports_to_hadoop_uri(
    spark, tmp_path, mount_table, monkeypatch
):
    monkeypatch.delattr("dockflow.sources.documents.partition_writer")
    key_exprs = (
        "date '2021-01-04' AS plan_date",
        "id div 3 AS city_id",
        "int(id % 3) AS region",
    )
    for count in (1200, 1190):
        df = spark.range(count).selectExpr(*key_exprs, "'£' || id AS document")
        texts = OrderedText.whole(df, vans.ROUTE_REPORTS.keys)
        vans.ROUTE_REPORTS.replace(texts, f"{mount_table}/new folder", Scope(week=1))
    written = sorted(
        path.read_text("utf-8")
        for path in (tmp_path / "new folder").rglob("*")
        if path.is_file()
    )
    assert written == ["\n"] * 10 + sorted(f"£{number}\n" for number in range(1190))


def test_failed_write_preserves_existing_document(spark, tmp_path):
    write_files(spark.sql("SELECT 'a.txt' AS name, 'earlier' AS text"), str(tmp_path))
    with pytest.raises(Exception, match="NoneType"):
        write_files(
            spark.sql("SELECT 'a.txt' AS name, string(NULL) AS text"), str(tmp_path)
        )
    assert read_folder_text(tmp_path) == "earlier"


def test_filtered_run_preserves_other_results_for_same_run_date(spark, tmp_path):
    def write_inputs(name, regions, days):
        stop = {"city_id": 1, "plan_date": date(2021, 1, 4), "t": 9, "station_id": 1}
        inputs = {
            "stations": [{"station_id": 1}],
            "router_responses": [],
            "road_legs": [],
        }
        van_stops = [{**stop, "region": region} for region in regions]
        return write_tables(
            tmp_path / name,
            van_stops=van_stops,
            trips=[ride(day, 1) for day in days],
            **inputs,
        )

    def run(data, filter_value):
        vans.van_route_report(spark, data, str(tmp_path), region=filter_value)
        roads.path_distances(spark, data, str(tmp_path), week=filter_value)
        key_cols = {"unanswered_hours": "region", "path_distances": "week_start"}
        return [
            collect_tuples(spark.read.csv(str(tmp_path / name), header=True), key)
            for name, key in key_cols.items()
        ]

    full_data = write_inputs("both", [1, 2], ["2021-01-04", "2021-01-11"])
    run(full_data, 1)
    assert run(full_data, 2) == [
        [(1,), (2,)],
        [(date(2021, 1, 4),), (date(2021, 1, 11),)],
    ]
    assert run(write_inputs("none", [], []), 1) == [[(2,)], [(date(2021, 1, 11),)]]


def test_export_rejects_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(InputError, match="trips not found"):
        exports.station_flow_export(spark, str(tmp_path))
    spark.range(1).toDF("city_id").write.parquet(str(tmp_path / "trips.parquet"))
    with pytest.raises(InputError, match="lacks columns: started_at"):
        exports.station_flow_export(spark, str(tmp_path))


def test_route_report_has_one_line_per_hour_and_totals(spark, tmp_path):
    schedule = {"city_id": 1, "region": 2, "plan_date": date(2021, 1, 4)}
    waypoints = [{"waypoint_index": index} for index in (0, 2, 3, 1)]
    body = json.dumps(
        {
            "code": "Ok",
            "trips": [{"distance": 4250, "duration": 479}],
            "waypoints": waypoints,
        }
    )
    data = write_tables(
        tmp_path / "data",
        stations=[
            {"station_id": n, "station_name": name}
            for n, name in enumerate(["Quay", "Mill", "Park\tGate"])
        ],
        van_stops=[
            {**schedule, "t": t, "station_id": n}
            for t, n in [(13, 0), (9, 0), (9, 1), (9, 2)]
        ],
        router_responses=[
            {
                **schedule,
                "kind": "hourly",
                "t": 9,
                "station_ids": [0, 1, 2],
                "body": body,
            }
        ],
    )
    vans.van_route_report(spark, data, str(tmp_path))
    assert read_folder_text(
        tmp_path / "van_routes/plan_date=2021-01-04/city_id=1/region=2"
    ).splitlines() == [
        "time\tkm\t£\tmin\tstations\tstation name",
        "9\t4.2\t0.4\t7\t3\tPark Gate|Quay|Mill",
        "13\t-\t-\t-\t1\t-",
        "",
        "Region 2 summary",
        "Total fuel cost: £0.4",
        "Total distance: 4.2 km",
        "Total working hours: 2h",
        "Total pay: £18.40",
    ]
    assert collect_tuples(
        spark.read.csv(str(tmp_path / "unanswered_hours"), header=True), "t"
    ) == [("13",)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (router.hourly_route_requests, "hourly_requests"),
        (router.path_route_requests, "path_requests"),
        (router.pending_pair_requests, "pair_requests"),
        (roads.path_distances, "path_distances"),
    ],
)
def test_csv_output_round_trips(spark, sample, tmp_path, job, name):
    result = job(spark, sample, str(tmp_path))
    (folder,) = (tmp_path / name).glob("run_date=*")
    written_df = spark.read.csv(str(folder), result.schema, header=True, escape='"')
    assert collect_tuples(written_df, *result.columns) == collect_tuples(result)


def test_empty_result_overwrites_output_for_same_run_date(spark, tmp_path):
    run = RunOutput.at(spark, str(tmp_path))
    run.csv("open", spark.range(3))
    run.csv("open", spark.range(0))
    assert read_folder_text(Path(run.path("open"))) == "id\n"


def test_write_csv_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_weekly_run_resumes_and_returns_manifest(spark, odd, tmp_path):
    with stop_at(commit=2):
        weekly_planning_run(spark, odd, str(tmp_path))
    committed_dirs = [
        tmp_path / commits.parent.name for commits in tmp_path.glob("record/*/commits")
    ]
    files_before = [list_data_files(folder) for folder in committed_dirs]
    manifest_df = weekly_planning_run(spark, odd, str(tmp_path))
    assert (
        len(committed_dirs) == 2
        and [list_data_files(folder) for folder in committed_dirs] == files_before
    )

    expected = query_rows(
        odd,
        """
        SELECT 'station_flow' AS job, city_id, week_start, 0 AS region, count(*) AS items FROM weekly_flow GROUP BY ALL
        UNION ALL
        SELECT 'regional_demand', city_id, week_start, region, count(DISTINCT station_id)
        FROM hourly_flow JOIN station_regions USING (station_id) GROUP BY ALL
        UNION ALL
        SELECT 'van_routes', city_id, plan_date, region, count(*) FROM scheduled_hours GROUP BY ALL
        """,
    )
    assert collect_tuples(manifest_df.drop("location")) == sorted(
        tuple(row.values()) for row in expected
    )
    texts = [
        (row["job"], read_folder_text(Path(row["location"])))
        for row in records(manifest_df)
    ]
    for export in (exports.station_flow_export, exports.regional_demand_export):
        job = export.__name__.removesuffix("_export")
        documents = [
            row["document"] + "\n"
            for row in query_rows(odd, get_sql_path(export).read_text())
        ]
        assert sorted(text for name, text in texts if name == job) == sorted(documents)
    assert all(
        text.count("Total pay") == 1 for name, text in texts if name == "van_routes"
    )


def test_weekly_run_applies_filters_and_detects_new_input(spark, tmp_path):
    def run():
        manifest_df = weekly_planning_run(
            spark, data, str(tmp_path), ["regional_demand"], week=1, year=2021, region=2
        )
        return collect_tuples(manifest_df, "period_start", "region", "items")

    regions = [
        {"station_id": station, "region": region}
        for station, region in [(1, 1), (2, 2), (3, 2)]
    ]
    trips = [
        ride(day, station) for day in ("2021-01-04", "2021-01-11") for station in (1, 2)
    ]
    data = write_tables(tmp_path / "data", trips=trips, station_regions=regions)
    assert run() == [(date(2021, 1, 4), 2, 1)]
    write_tables(tmp_path / "data", "late", trips=[ride("2021-01-05", 3)])
    assert run() == [(date(2021, 1, 4), 2, 2)]


@pytest.mark.parametrize(
    "options",
    [
        {"jobs": ["station_flow", "lunch"]},
        {"jobs": ["station_flow"], "fuel_price": float("nan")},
        {"jobs": ["station_flow"], "fuel_price": -1.0},
        {"jobs": ["station_flow"], "week": 54},
        {"jobs": ["station_flow"], "week": 53, "year": 2021},
        {"jobs": ["station_flow", "van_routes"]},
    ],
)
def test_weekly_run_validates_inputs_before_writing(spark, sample, tmp_path, options):
    with pytest.raises(ValueError):
        weekly_planning_run(
            spark, {"trips": f"{sample}/trips.parquet"}, str(tmp_path), **options
        )
    assert list(tmp_path.iterdir()) == []
