"""Tests for ingesting trip exports, schedules, lookups and router responses. The malformed files are synthetic."""

import csv
import gzip
import json
import os
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from dockflow.plans.demand.flow import hourly_net_flow
from dockflow.plans.intake import files, lookups
from dockflow.plans.routing.router import parse_router_folder, request_stop_folder
from dockflow.sources import tables
from dockflow.sources.schemas import RIDE_COLUMNS
from dockflow.sources.stop_files import read_stops
from dockflow.sources.store import Store
from dockflow.sources.text_files import TextFolder
from tests.support import (
    assert_same_rows,
    at,
    records,
    stop_at,
    read_table_rows,
    read_folder_text,
    collect_tuples,
    write_tables,
)

HEADER = ",".join(RIDE_COLUMNS)
RIDE = '2020-11-30 23:50:00,2020-12-01T00:10:00.5+01:00,1," Quay, ""East"" ",55.95,-3.19,2,Mill,55.96,-3.2'


def write_input_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def parse_csv_lines(text):
    return [
        next(csv.reader([line]), [])
        for line in re.split(r"\r?\n", (text or "").removeprefix("\ufeff"))
    ]


def test_trip_ingestion_matches_python_csv_module(spark, larger_sample, tmp_path):
    def parse_naive_timestamp(text):
        return datetime.fromisoformat(text).replace(tzinfo=None)

    parsers = {
        "timestamp_ntz": parse_naive_timestamp,
        "bigint": np.int64,
        "double": float,
        "string": str,
    }
    trip_files = read_table_rows(larger_sample, "trip_files")
    expected = []
    for file in trip_files:
        header, *lines = parse_csv_lines(file["csv_text"])
        for line_no, line in enumerate(lines, 2):
            try:
                fields = dict(zip(header, line, strict=True))
                trip = {
                    name: parsers[dtype](fields[name]) if fields[name] else None
                    for name, dtype in RIDE_COLUMNS.items()
                }
            except (KeyError, ValueError, OverflowError):
                continue
            expected.append(
                {
                    "file_id": file["file_id"],
                    "line_no": line_no,
                    "city_id": file["city_id"],
                    **trip,
                }
            )
    path_template = "city_id={city_id}/file_id={file_id}/{file_name}"
    contents = {
        path_template.format(**row): row["csv_text"] or "" for row in trip_files
    }
    assert_same_rows(
        records(files.ingest_trip_folder(spark, write_input_files(tmp_path, contents))),
        expected,
    )


@pytest.mark.usefixtures("either_file_access")
def test_malformed_trip_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    lines = [
        HEADER,
        RIDE,
        "",
        RIDE + ",x",
        RIDE[:-4] + '"-3.2',
        RIDE.replace("11-30", "11-31"),
        HEADER,
        ',,"",,,,,,,',
    ]
    folder = write_input_files(
        tmp_path / "in",
        {
            "file_id=1 [é] 100%.csv": "\ufeff" + "\r\n".join(lines),
            "file_id=2.csv": HEADER.replace("ended_at", "Ended_at") + "\n" + RIDE,
            "file_id=3.csv": "",
        },
    )
    times = at("2020-11-30 23:50"), at("2020-12-01 00:10:00.5")
    trip = (*times, 1, ' Quay, "East" ', 55.95, -3.19, 2, "Mill", 55.96, -3.2)
    loaded_df = files.ingest_trip_folder(
        spark, folder, str(tmp_path / "out"), city_id=7
    )
    assert collect_tuples(loaded_df) == [(1, 2, 7, *trip), (1, 8, 7, *[None] * 10)]
    store = Store(spark, tmp_path / "out")
    assert store.partitions(files.RIDES) == {"2020-11-01", "undated"}
    assert collect_tuples(
        store.read(files.QUARANTINE), "file_id", "line_no", "reason"
    ) == [
        (1, 4, "wrong_field_count"),
        (1, 5, "unclosed_quote"),
        (1, 6, "bad_value: started_at"),
        (1, 7, "bad_value: started_at"),
        (2, 1, "missing_columns: ended_at"),
        (3, None, "empty_file"),
    ]


def test_trip_files_are_ingested_exactly_once_after_failure_or_rerun(spark, tmp_path):
    folder = write_input_files(
        tmp_path / "in", {"file_id=1.csv": f"{HEADER}\n{RIDE}\n"}
    )
    output = str(tmp_path / "out")
    files.ingest_trip_folder(spark, folder, output)
    write_input_files(tmp_path / "in", {"file_id=2.csv": f"{HEADER}\n{RIDE}\n"})
    os.utime(tmp_path / "in/file_id=2.csv", (0, 86400))
    with stop_at(commit=1):
        files.ingest_trip_folder(spark, folder, output)
    assert collect_tuples(Store(spark, output).read(files.RIDES), "file_id") == [(1,)]
    write_input_files(tmp_path / "in", {"file_id=3.csv": f"{HEADER}\n{RIDE}\n"})
    for _ in range(2):
        assert collect_tuples(
            files.ingest_trip_folder(spark, folder, output), "file_id"
        ) == [(1,), (2,), (3,)]


@pytest.mark.usefixtures("either_file_access")
def test_backlog_counts_files_added_since_last_load(spark, tmp_path):
    folder = write_input_files(tmp_path / "in", {"city_id=2/a.csv": "loaded"})
    store = Store(spark, tmp_path / "out")
    with store.update("ride files", folder):
        store.append(
            files.LOADED_FILES,
            TextFolder(spark, folder).files().toDF("file", "file_id"),
        )
    write_input_files(
        tmp_path / "in", {"city_id=2/b.csv": "é", "city_id=2/c.csv": "", "d.csv": "abc"}
    )
    assert collect_tuples(files.trip_folder_backlog(spark, folder, store.root)) == [
        (1, 1, 0, 1, 3),
        (2, 3, 1, 2, 2),
    ]


def test_file_with_duplicate_id_is_quarantined_once(spark, tmp_path):
    text = f"{HEADER}\n{RIDE}\n"
    output = str(tmp_path / "out")
    folder = write_input_files(
        tmp_path / "in", {"file_id=7/a.csv": text, "file_id=7/b.csv": text + RIDE}
    )
    files.ingest_trip_folder(spark, folder, output)
    write_input_files(tmp_path / "in", {"file_id=7/c.csv": text})
    assert collect_tuples(
        files.ingest_trip_folder(spark, folder, output), "file_id", "line_no"
    ) == [(7, 2)]
    rejected = collect_tuples(
        Store(spark, output).read(files.QUARANTINE), "file", "reason"
    )
    assert [(file[-5:], reason) for file, reason in rejected] == [
        (f"{n}.csv", "duplicate_file_id") for n in "bc"
    ]


@pytest.mark.usefixtures("either_file_access")
def test_files_older_than_all_pending_files_are_not_opened(spark, tmp_path):
    # The old file has a .gz extension but is not valid gzip, so reading it would fail.
    write_input_files(tmp_path, {"old.csv.gz": "plain", "new.csv": "a"})
    os.utime(tmp_path / "old.csv.gz", (0, 86400))
    folder = TextFolder(spark, str(tmp_path))
    pending_df = folder.files().filter("file LIKE '%new.csv'")
    assert collect_tuples(folder.lines(pending_df, lambda header: header), "line") == [
        ("a",)
    ]


@pytest.mark.usefixtures("either_file_access")
def test_line_numbers_are_preserved_across_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    folder = TextFolder(
        session,
        write_input_files(tmp_path, {"a.csv": "\r\n".join(map(str, range(1, 1001)))}),
        block_bytes=500,
    )
    lines_df = folder.lines(folder.files(), lambda header: header)
    assert collect_tuples(lines_df, "line_no", "line", "header") == [
        (n, str(n), "1") for n in range(1, 1001)
    ]


@pytest.mark.parametrize("block_bytes", [1, 3, 1000])
def test_each_line_is_read_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    text = "\ufeffé,a\r\n\n\na longer line\nb\n\nlast"
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    folder = TextFolder(
        spark,
        write_input_files(tmp_path, {"open.csv": text, "ended.csv": text + "\n"}),
        block_bytes,
    )
    expected = enumerate(["é,a", "", "", "a longer line", "b", "", "last"], 1)
    assert collect_tuples(
        folder.lines(folder.files(), lambda header: header), "line_no", "line"
    ) == sorted([*expected] * 3)


def test_distributed_listing_matches_spark_recursive_file_lookup(
    spark, tmp_path, mount_table
):
    names = [f"{n % 7}/city_id={n}/{n % 3}/a b#[é]%20.csv" for n in range(300)] + [
        "top.csv",
        "_kept=1/x",
    ]
    hidden = ["_SUCCESS", ".a.crc", "_temporary/a.csv", "0/.git/a", "b._COPYING_"]
    write_input_files(tmp_path, dict.fromkeys(names + hidden, ""))
    listed_files = collect_tuples(TextFolder(spark, str(tmp_path)).files(), "file")
    assert (
        len(listed_files)
        == len(names)
        == TextFolder(spark, mount_table).files().count()
    )
    assert listed_files == sorted(
        zip(spark.read.text(str(tmp_path), recursiveFileLookup=True).inputFiles())
    )


def test_ingestion_does_not_plan_scan_of_input_files(spark, tmp_path, monkeypatch):
    for method_name in ("text", "load"):
        monkeypatch.delattr(DataFrameReader, method_name)
    folder = write_input_files(tmp_path, {"file_id=1.csv": f"{HEADER}\n{RIDE}"})
    assert collect_tuples(files.ingest_trip_folder(spark, folder), "file_id") == [(1,)]


def test_text_folder_accepts_glob_pattern(spark, tmp_path):
    folder = TextFolder(
        spark, write_input_files(tmp_path, {"a.csv": "a", "b.txt": "b"}) + "/*.csv"
    )
    assert collect_tuples(folder.texts(), "text") == [("a",)]


def test_audit_reports_schema_issues_and_line_counts_per_file(
    spark, larger_sample, tmp_path
):
    edge_cases = ["\n", "\ufeff", f'"b",{HEADER},a,b\n"x\n"x\r\n\n \n']
    trip_files = read_table_rows(larger_sample, "trip_files") + [
        {"file_id": -n, "csv_text": t} for n, t in enumerate(edge_cases)
    ]
    expected = []
    for file in sorted(trip_files, key=lambda row: row["file_id"]):
        text = file["csv_text"] or ""
        header, *lines = parse_csv_lines(text)
        header = header or [""] * bool(text)
        missing = sorted(set(RIDE_COLUMNS) - set(header))
        raw_lines = [line for line in re.split(r"\r?\n", text)[1:] if line]
        status = "empty" if not text else "missing_columns" if missing else "ok"
        counts = (
            len(raw_lines),
            sum(len(line) != len(header) for line in lines if line),
            len(raw_lines) - len(set(raw_lines)),
        )
        expected.append(
            (
                file["file_id"],
                status,
                missing,
                [n for n in header if n not in RIDE_COLUMNS],
                *counts,
            )
        )
    assert (
        collect_tuples(
            files.trip_file_audit(spark, write_tables(tmp_path, trip_files=trip_files))
        )
        == expected
    )


def test_schedule_load_preserves_order_and_overwrites_on_reload(spark, tmp_path):
    partition_path = "region=2/plan_date=2021-01-04"
    output = str(tmp_path / "out")
    lines = [
        " t , station_id",
        "11,7",
        " 12, 08 ",
        "",
        "11,7,x",
        "24,7",
        "11,-7",
        "11," + "9" * 19,
        "11,9",
    ]
    folder = write_input_files(
        tmp_path / "in",
        {
            f"{partition_path}/file_id=1.csv": "\r\n".join(lines),
            f"{partition_path}/file_id=2.csv": "station_id,t\n5,0\n",
            f"{partition_path}/file_id=3.csv": "5,0\n6,0\n",
            "file_id=4.csv": "station_id,t\n5,0\n",
        },
    )
    columns = ("file_id", "stop_seq", "t", "station_id", "is_last")
    stops_df = files.load_stop_folder(spark, folder, output)
    first_file_rows = [(1, 1, 11, 7, False), (1, 2, 12, 8, True), (1, 3, 11, 9, True)]
    assert collect_tuples(stops_df, *columns) == [*first_file_rows, (2, 1, 0, 5, True)]
    assert set(collect_tuples(stops_df, "city_id", "region", "plan_date")) == {
        (1, 2, date(2021, 1, 4))
    }
    bad_files = [(3, "bad_header"), (4, "unknown_schedule")]
    bad_lines = [
        (1, "bad_hour"),
        (1, "bad_station_id"),
        (1, "bad_station_id"),
        (1, "wrong_field_count"),
    ]
    assert (
        collect_tuples(Store(spark, output).read(files.QUARANTINE), "file_id", "reason")
        == bad_lines + bad_files
    )

    corrected_folder = write_input_files(
        tmp_path / "again", {"file_id=1.csv": "station_id,t\n3,9"}
    )
    stops_df = files.load_stop_folder(
        spark, corrected_folder, output, region=2, plan_date=date(2021, 2, 1)
    )
    assert collect_tuples(stops_df, *columns) == [
        (1, 1, 9, 3, True),
        (2, 1, 0, 5, True),
    ]
    assert (
        collect_tuples(Store(spark, output).read(files.QUARANTINE), "file_id", "reason")
        == bad_files
    )


def test_read_stops_reads_and_validates_single_file(spark, tmp_path):
    write_input_files(
        tmp_path,
        {"good.csv": "station_id,t\n9,11\n7,11\n", "bad.csv": "station_id,t\n9,noon\n"},
    )
    day = date(2021, 1, 4)
    assert collect_tuples(read_stops(spark, tmp_path / "good.csv", 3, day)) == [
        (2, 1, 3, day, 9, 11),
        (3, 1, 3, day, 7, 11),
    ]
    with pytest.raises(tables.InputError, match="bad_hour on line 2"):
        read_stops(spark, tmp_path / "bad.csv", 3, day)


def test_builds_router_requests_from_raw_schedule_file(spark, tmp_path):
    stations = [
        {"station_id": n, "coordinates": f"{n}.0,5.0", "station_name": "Quay"}
        for n in (7, 9)
    ]
    cities = [{"city_id": 1, "depot_latitude": 2.0, "depot_longitude": 1.0}]
    data = write_tables(tmp_path / "data", stations=stations, cities=cities)
    folder = write_input_files(
        tmp_path / "in", {"region=2.csv": "station_id,t\n9,11\n7,12\n7,11\n"}
    )
    assert collect_tuples(
        request_stop_folder(spark, data, folder), "region", "t", "waypoints"
    ) == [
        (2, 11, "1.0,2.0;9.0,5.0;7.0,5.0"),
        (2, 12, "1.0,2.0;7.0,5.0"),
    ]


def test_single_city_csv_export_loads_as_trips_table(spark, tmp_path):
    folder = write_input_files(
        tmp_path, {"trips.csv": f"duration,{HEADER}\n1200,{RIDE}\n"}
    )
    assert collect_tuples(
        hourly_net_flow(spark, folder), "city_id", "station_id", "hour"
    ) == [(1, 1, 23), (1, 2, 0)]
    assert collect_tuples(
        tables.read_trips(spark, f"{folder}/trips.csv"), "start_station_name"
    ) == [(' Quay, "East" ',)]


def test_station_dictionary_names_round_trip_through_csv(spark, tmp_path):
    names = [
        " padded ",
        'a "quote", and a comma',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "",
        "#5",
        "NULL",
        "\t",
    ]
    rows = [
        {
            "station_id": n,
            "coordinates": "1.5,2.5",
            "station_name": name,
            "trip_count": 1,
            "city_id": 1,
        }
        for n, name in enumerate(names)
    ]
    loaded_df = lookups.load_station_dictionary(
        spark, write_tables(tmp_path, stations=rows)
    )
    assert collect_tuples(loaded_df) == [
        (n, 1, name, 2.5, 1.5, 1) for n, name in enumerate(names)
    ]


def test_read_stations_validates_required_columns(spark, tmp_path):
    folder = write_input_files(
        tmp_path,
        {"a.csv": 'coordinates,station_id,station_name,count\n"-3.1,55.9",4,Quay,12\n'},
    )
    assert collect_tuples(tables.read_stations(spark, folder, city_id=2)) == [
        ("-3.1,55.9", 4, "Quay", 12, 2)
    ]
    with pytest.raises(tables.InputError, match="lacks columns: city_id"):
        tables.read_stations(spark, folder)


@pytest.mark.parametrize("region", ["2.5", "west", ""])
def test_non_integer_region_is_rejected(spark, tmp_path, region):
    regions_df = tables.read_regions(
        spark,
        write_input_files(tmp_path, {"a.csv": f"region,station_id\n1,4\n{region},5\n"}),
    )
    with pytest.raises(PySparkException, match=f"region is not a valid int: {region}"):
        regions_df.collect()


def test_region_partition_can_be_read_independently(spark, odd, tmp_path):
    assignments_df = lookups.load_station_regions(spark, odd, str(tmp_path))
    (folder,) = tmp_path.glob("region_stations/*/region=4")
    station_ids = [
        (int(line.split(",")[0]),) for line in read_folder_text(folder).splitlines()[1:]
    ]
    assert (
        station_ids
        == collect_tuples(assignments_df.filter("region = 4"), "station_id")
        != []
    )


def test_blank_legs_are_quarantined_and_the_rest_stored(spark, odd, tmp_path):
    legs_df = lookups.load_road_legs(spark, odd, str(tmp_path))
    blank_df = spark.read.csv(
        str(tmp_path / "blank_legs"), header=True, inferSchema=True
    )
    assert (
        collect_tuples(blank_df, "from_id", "to_id")
        == collect_tuples(legs_df.filter("status = 'blank'"), "from_id", "to_id")
        != []
    )
    stored_df = Store(spark, tmp_path).read(lookups.ROAD_COSTS)
    assert collect_tuples(stored_df) == collect_tuples(
        legs_df.filter("status != 'blank'"), *stored_df.columns
    )


@pytest.mark.usefixtures("either_file_access")
def test_router_responses_are_parsed_from_json_files(spark, tmp_path):
    response = {
        "code": "Ok",
        "trips": [{"distance": 5, "duration": 1.5}],
        "waypoints": [{"waypoint_index": 0}, {}],
    }
    contents = {
        "1.json": json.dumps(response, indent=4),
        "2.json": json.dumps(response)[:-1],
        "answer-3.json": "",
    }
    parsed_df = parse_router_folder(
        spark, write_input_files(tmp_path / "in", contents), str(tmp_path)
    )
    assert collect_tuples(parsed_df) == [
        (1, "ok", "Ok", 5.0, 1.5, [0]),
        (2, "invalid", *[None] * 4),
        (3, "no_body", *[None] * 4),
    ]
    failures_df = spark.read.json(str(tmp_path / "failed_answers"))
    assert collect_tuples(failures_df, "status", "body") == [
        ("invalid", contents["2.json"]),
        ("no_body", None),
    ]


def test_response_parser_rejects_trailing_text_but_allows_duplicate_extra_key(
    spark, tmp_path
):
    valid_prefix = (
        '{"code": "Ok", "routes": [{"distance": 5, "duration": 2}], "note": 1'
    )
    folder = write_input_files(
        tmp_path,
        {
            "1.json": valid_prefix + '},"end"] junk',
            "2.json": valid_prefix + ', "note": 2}',
        },
    )
    parsed_df = parse_router_folder(spark.newSession(), folder)
    assert collect_tuples(parsed_df, "response_id", "status") == [
        (1, "invalid"),
        (2, "ok"),
    ]


def test_duplicate_json_key_uses_last_value_without_changing_session_config(
    spark, tmp_path
):
    body = '{"code": "No", "code": "Ok", "trips": [{"distance": 1, "distance": 5, "duration": 2}], "waypoints": []}'
    bodies = [
        body,
        body + "}",
        body.replace('"duration": 2', '"duration": "2"'),
        body.replace('"Ok"', "'Ok'"),
    ]
    session = spark.newSession()
    original_conf = session.conf.getAll
    parsed_df = parse_router_folder(
        session,
        write_input_files(
            tmp_path, {f"{n}.json": text for n, text in enumerate(bodies)}
        ),
    )
    expected = [
        (0, "ok", 5.0),
        (1, "invalid", None),
        (2, "no_route", None),
        (3, "invalid", None),
    ]
    assert collect_tuples(parsed_df, "response_id", "status", "distance_m") == expected
    assert session.conf.getAll == original_conf
