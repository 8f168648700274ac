"""Test routing against a hand-computed example and a brute-force search."""

import json
from datetime import date
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from dockflow.cli import main
from dockflow.operators.pairs import station_pairs
from dockflow.plans.intake.files import QUARANTINE, load_stop_folder
from dockflow.plans.routing import tours, vans
from dockflow.plans.routing.stop_reports import DRIVER_REPORTS, report_stop_folder
from dockflow.sources.store import Store
from tests.support import (
    group_rows,
    records,
    query_rows,
    read_table_rows,
    read_folder_text,
    collect_tuples,
    write_tables,
)

DEPOT = -1
METRES = {
    DEPOT: {1: 1000, 2: 2000, 3: 5000},
    1: {DEPOT: 1500, 2: 4000, 3: 1200},
    2: {DEPOT: 2000, 1: 1000, 3: 3000},
    3: {DEPOT: 5000, 1: 1200, 2: 3000},
}
SCHEDULE = {"city_id": 1, "region": 1, "plan_date": date(2021, 1, 4)}


def write_city_tables(folder, metres, stops):
    """Write input tables for one city with a van speed of 10 m/s. ``stops`` holds (hour, station_id) pairs."""
    station_ids = [node for node in metres if node != DEPOT]
    return write_tables(
        folder,
        cities=[{"city_id": 1, "depot_id": DEPOT}],
        stations=[
            {"station_id": id_, "station_name": f"Stop {id_}", "trip_count": 1}
            for id_ in station_ids
        ],
        van_stops=[
            {**SCHEDULE, "stop_id": n, "t": t, "station_id": id_}
            for n, (t, id_) in enumerate(stops)
        ],
        road_legs=[
            {
                "from_id": a,
                "to_id": b,
                "distance_m": float(distance),
                "duration_s": distance / 10,
            }
            for a in metres
            for b, distance in metres[a].items()
        ],
        trips=[
            {
                "city_id": 1,
                "start_station_id": id_,
                "start_station_name": f"Stop {id_}",
                "start_station_latitude": 55.0,
                "start_station_longitude": float(id_),
            }
            for id_ in station_ids
        ],
    )


@pytest.fixture
def town(tmp_path):
    stops = [
        (11, 1),
        (13, 1),
        (11, 2),
        (11, 3),
        (13, 3),
        (13, 2),
        (13, 3),
        (24, 1),
        (12, 77),
    ]
    return write_city_tables(tmp_path / "data", METRES, stops)


def load_drivable_legs(data):
    rows = query_rows(data, "SELECT * FROM drivable")
    return {
        (row["from_id"], row["to_id"]): (
            Fraction(row["seconds"]),
            Fraction(row["metres"]),
        )
        for row in rows
    }


def brute_force_route(legs, start, stops, end):
    """Return (duration, stop order) for the fastest route, or None if no route is feasible.

    Ties are broken by the lexicographically smallest ID sequence.
    """

    @cache
    def search(current, unvisited):
        if not unvisited:
            return (legs[current, end][0], ()) if (current, end) in legs else None
        candidates = (
            (stop, search(stop, unvisited - {stop}))
            for stop in unvisited
            if (current, stop) in legs
        )
        return min(
            (
                (legs[current, stop][0] + suffix[0], (stop, *suffix[1]))
                for stop, suffix in candidates
                if suffix
            ),
            default=None,
        )

    return search(start, frozenset(stops))


def find_nearest_neighbour_route(legs, start, stops, end):
    path, unvisited = [start], set(stops)
    while candidates := [
        (legs[path[-1], stop][0], stop)
        for stop in unvisited
        if (path[-1], stop) in legs
    ]:
        path.append(min(candidates)[1])
        unvisited.remove(path[-1])
    return None if unvisited or (path[-1], end) not in legs else [*path, end]


def compute_route_totals(legs, path):
    return [sum(values) for values in zip(*(legs[leg] for leg in pairwise(path)))]


def assert_hourly_routes_are_optimal(spark, data):
    legs = load_drivable_legs(data)
    station_ids = {row["station_id"] for row in read_table_rows(data, "stations")}
    depots = {
        row["city_id"]: row["depot_id"] for row in read_table_rows(data, "cities")
    }
    stops = sorted(read_table_rows(data, "van_stops"), key=lambda row: row["stop_id"])
    valid_stops = [
        row
        for row in stops
        if row["t"] in range(24)
        and row["station_id"] in station_ids
        and row["city_id"] in depots
    ]
    stops_by_route = group_rows(valid_stops, "city_id", "region", "plan_date", "t")
    routes = group_rows(
        records(vans.hourly_van_routes(spark, data)),
        "city_id",
        "region",
        "plan_date",
        "t",
    )
    assert routes.keys() == stops_by_route.keys()
    for route_key, (route,) in routes.items():
        depot = depots[route_key[0]]
        last_stop = stops_by_route[route_key][-1]["station_id"]
        intermediate_stops = {
            row["station_id"] for row in stops_by_route[route_key]
        } - {last_stop}
        assert (route["stops"], route["is_exact"]) == (
            len(intermediate_stops) + 1,
            len(intermediate_stops) < 12,
        )
        if route["is_exact"]:
            best_route = brute_force_route(legs, depot, intermediate_stops, last_stop)
            assert route["path"] == (best_route and [*best_route[1], last_stop])
        elif greedy_path := find_nearest_neighbour_route(
            legs, depot, intermediate_stops, last_stop
        ):
            assert (
                compute_route_totals(legs, [depot, *route["path"]])[0]
                <= compute_route_totals(legs, greedy_path)[0]
            )
        costs = [route["km"], route["minutes"], route["fuel_cost"]]
        if route["path"] is None:
            assert costs == [None] * 3
            continue
        assert (sorted(route["path"][:-1]), route["path"][-1]) == (
            sorted(intermediate_stops),
            last_stop,
        )
        seconds, metres = compute_route_totals(legs, [depot, *route["path"]])
        km = round(metres / 1000, 1)
        assert costs == [
            float(km),
            seconds // 60,
            float(round(km * Fraction("0.076") * Fraction("1.2"), 1)),
        ]
    return [route for (route,) in routes.values()]


def test_hourly_routes_are_optimal(spark, data):
    assert_hourly_routes_are_optimal(spark, data)


@pytest.mark.parametrize("road_share", [1.0, 0.8, 0.3])
def test_routes_of_varying_length_on_incomplete_road_networks(
    spark, tmp_path, road_share
):
    rng, nodes = Random(5), [DEPOT, *range(1, 41)]
    metres = {
        a: {b: rng.randint(1, 9) * 500 for b in nodes if rng.random() < road_share}
        for a in nodes
    }
    lengths = [*range(1, 15), 25, 40]
    stops = [
        (t, station)
        for t, length in enumerate(lengths)
        for station in rng.sample(nodes[1:], length)
    ]
    routes = assert_hourly_routes_are_optimal(
        spark, write_city_tables(tmp_path, metres, stops)
    )
    assert road_share < 1 or all(route["path"] for route in routes)


@pytest.mark.parametrize("road_share", [1.0, 0.5])
def test_candidate_list_routes_match_routes_using_all_legs(
    spark, tmp_path, limit_groups, road_share
):
    # Three distant clusters, each larger than a candidate list, exhaust the lists and force the search to resume.
    rng, nodes = Random(6), [DEPOT, *range(1, 121)]
    metres = {
        a: {
            b: rng.randint(1, 9) * 100 + 5000 * (a % 3 != b % 3)
            for b in nodes
            if rng.random() < road_share
        }
        for a in nodes
    }
    stops = [
        (t, stop)
        for t, upper_bound in ((8, 120), (9, 100), (10, 20))
        for stop in range(1, upper_bound)
    ]
    data = write_city_tables(tmp_path, metres, stops)
    baseline_routes = assert_hourly_routes_are_optimal(spark, data)
    limit_groups(900)
    assert sorted(map(str, assert_hourly_routes_are_optimal(spark, data))) == sorted(
        map(str, baseline_routes)
    )


def test_inspection_tour_visits_all_connected_stations_no_slower_than_nearest_neighbour(
    spark, data
):
    legs = load_drivable_legs(data)
    depots = {
        row["city_id"]: row["depot_id"] for row in read_table_rows(data, "cities")
    }
    stations_by_city = group_rows(read_table_rows(data, "stations"), "city_id")
    inspection_tours = records(tours.station_inspection_tours(spark, data))
    for tour in inspection_tours:
        depot, station_ids = depots[tour["city_id"]], {
            row["station_id"] for row in stations_by_city[tour["city_id"],]
        }
        stops = {
            stop
            for stop in station_ids
            if (depot, stop) in legs and (stop, depot) in legs
        }
        greedy_path = find_nearest_neighbour_route(legs, depot, stops, depot)
        assert tour["stops"] == len(stops) and (tour["path"] or not greedy_path)
        if tour["path"]:
            seconds, metres = compute_route_totals(legs, [depot, *tour["path"], depot])
            assert sorted(tour["path"]) == sorted(stops) and (
                not greedy_path or seconds <= compute_route_totals(legs, greedy_path)[0]
            )
            assert (tour["duration_s"], tour["distance_m"]) == (
                float(seconds),
                float(metres),
            )
    assert any(tour["path"] for tour in inspection_tours)


def test_hotspot_tours_are_optimal(spark, data):
    legs = load_drivable_legs(data)
    hotspots = query_rows(
        data,
        """
        SELECT city_id, side, hour, depot_id, list(station_id ORDER BY n DESC, station_id)[:10] AS ids
        FROM (SELECT city_id, side, hour, station_id, count(*) AS n FROM timed_ends GROUP BY ALL)
        JOIN cities USING (city_id) GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, tour in zip(
        hotspots, collect_tuples(tours.hotspot_tours(spark, data)), strict=True
    ):
        depot = row["depot_id"]
        expected = (None, None, None)
        if best_route := brute_force_route(legs, depot, row["ids"], depot):
            seconds, metres = compute_route_totals(legs, [depot, *best_route[1], depot])
            expected = (list(best_route[1]), float(metres), float(seconds))
        assert tour == (
            row["city_id"],
            row["side"],
            row["hour"],
            len(row["ids"]),
            *expected,
        )


def test_shift_is_routed_priced_and_written(spark, town, tmp_path):
    routes_df = vans.hourly_van_routes(spark, town, str(tmp_path))
    assert collect_tuples(routes_df, "t", "path", "km", "minutes", "fuel_cost") == [
        (t, [2, 1, 3], 4.2, 7, 0.4) for t in (11, 13)
    ]
    assert vans.hourly_van_routes(
        spark, town, str(tmp_path), week=1, region=2
    ).isEmpty()

    def read_output_lines(name):
        (folder,) = (tmp_path / name).glob("run_date=*/selection=all")
        return read_folder_text(folder).splitlines()

    assert {json.loads(line)["itinerary"] for line in read_output_lines("routes")} == {
        "Stop 2|Stop 1|Stop 3"
    }
    assert read_output_lines("shifts")[1:] == ["1,1,2021-01-04,11,13,2,0,18.40,8.4,0.8"]
    assert {line.split(",")[-1] for line in read_output_lines("set_aside_stops")} == {
        "reason",
        "bad_hour",
        "unknown_station",
    }


def test_loaded_schedule_file_can_be_routed(spark, town, tmp_path):
    (tmp_path / "stops.csv").write_text("station_id,t\n3,11\n1,11\n2,11\n")
    stops_df = load_stop_folder(
        spark, str(tmp_path / "stops.csv"), region=1, plan_date=SCHEDULE["plan_date"]
    )
    table_paths = {
        name: f"{town}/{name}.parquet" for name in ("stations", "cities", "road_legs")
    }
    assert collect_tuples(
        vans.hourly_van_routes(spark, {"van_stops": stops_df, **table_paths}),
        "path",
        "km",
    ) == [([1, 3, 2], 5.2)]


def test_cli_generates_driver_report_from_raw_stop_file(spark, town, tmp_path):
    (tmp_path / "stops.csv").write_text(
        "station_id,t\n1,11\n2,11\n3,11\n77,11\n1,noon\n1,14\n"
    )
    path_args = [
        "--data",
        town,
        "--folder",
        str(tmp_path / "stops.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    main(["report_stop_folder", *path_args, "--region", "2", "--fuel-price", "2.5"])
    (folder,) = (tmp_path / "out/driver_reports").glob("city_id=1/region=2/file_id=*")
    assert read_folder_text(folder).splitlines()[1:] == [
        "11\t4.2\t0.8\t7\t3\tStop 2|Stop 1|Stop 3",
        "14\t1.0\t0.2\t1\t1\tStop 1",
        "",
        "Region 2 summary",
        "Total fuel cost: £1.0",
        "Total distance: 5.2 km",
        "Total working hours: 2h",
        "Total pay: £18.4",
    ]
    quarantine_df = Store(spark, tmp_path / "out").read(QUARANTINE)
    assert collect_tuples(quarantine_df, "line_no", "reason") == [
        (5, "unknown_station"),
        (6, "bad_hour"),
    ]


def test_reprocessing_stop_file_overwrites_only_its_own_output(spark, town, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("file_id=1.csv", "file_id=2.csv"):
        (tmp_path / "in" / name).write_text("station_id,t\n1,9\n")
    output = str(tmp_path / "out")
    reports_df = report_stop_folder(spark, town, str(tmp_path / "in"), output, region=1)
    route = {
        "t": 9,
        "stops": 1,
        "is_exact": True,
        "path": [1],
        "km": 1.0,
        "minutes": 1,
        "fuel_cost": 0.1,
    }
    assert collect_tuples(reports_df, "file_id", "routes", "pay") == [
        (1, [route], 9.2),
        (2, [route], 9.2),
    ]
    assert report_stop_folder(
        spark, town, str(tmp_path / "in/file_id=2.csv"), output, city_id=5, region=1
    ).isEmpty()
    assert collect_tuples(DRIVER_REPORTS.read(spark, output), "file_id") == [(1,)]
    assert collect_tuples(
        Store(spark, output).read(QUARANTINE), "file_id", "reason"
    ) == [(2, "unknown_city")]


@pytest.mark.parametrize(("name", "price"), [("missing.csv", 1.2), ("stops.csv", 0.0)])
def test_missing_file_or_invalid_price_raises_before_writing(
    spark, town, tmp_path, name, price
):
    (tmp_path / "stops.csv").write_text("station_id,t\n1,9\n")
    with pytest.raises(ValueError):
        report_stop_folder(
            spark, town, str(tmp_path / name), str(tmp_path / "out"), price, region=1
        )
    assert not (tmp_path / "out").exists()


def test_pair_tour_writes_are_idempotent_per_run_date(spark, town, tmp_path):
    for day in (4, 5, 5):
        tours_df = tours.station_pair_tours(
            spark, town, str(tmp_path), date(2021, 1, day)
        )
    assert collect_tuples(tours_df)[0] == (1, 0, 1, 2, 4.5, 7.5, 2, 1)

    def read_output_lines(name, day=5):
        return read_folder_text(
            tmp_path / name / f"run_date=2021-01-0{day}"
        ).splitlines()

    assert read_output_lines("pair_ids") == ["1,0,1,2", "1,1,1,3", "1,2,2,3"]
    assert read_output_lines("pair_coordinates")[0] == '1,0,"1.0,55.0","2.0,55.0"'
    assert read_output_lines("station_dictionary")[:2] == [
        "city_id,position,coordinates,station_id,station_name,trip_count",
        '1,0,"1.0,55.0",1,Stop 1,1',
    ]
    assert len(read_output_lines("pair_tours")) == 4 and read_output_lines(
        "pair_tours"
    ) == read_output_lines("pair_tours", day=4)


def test_pair_ids_are_sequential_across_tiles(spark):
    station_counts = {1: 11, 2: 1, 3: 3}
    rows = [
        (city, 100 * city + n)
        for city, count in station_counts.items()
        for n in range(count)
    ]
    pairs_df = station_pairs(
        spark.createDataFrame(rows, "city_id bigint, station_id bigint"), tile=3
    )
    assert collect_tuples(
        pairs_df.selectExpr(
            "city_id", "pair_id", "a.station_id AS a", "b.station_id AS b"
        )
    ) == [
        (city, pair_id, *pair)
        for city, count in station_counts.items()
        for pair_id, pair in enumerate(
            combinations(range(100 * city, 100 * city + count), 2)
        )
    ]
