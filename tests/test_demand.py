"""Tests for flow and popularity on six hand-checkable trips, and for approximations against exact results."""

import math
from datetime import date

import pytest

from dockflow.operators import trips as ride_operators
from dockflow.plans.demand import exports, flow, rides
from dockflow.plans.popularity import counts
from dockflow.sources.tables import load
from tests.support import (
    at,
    haversine_km,
    records,
    query_rows,
    read_table_rows,
    collect_tuples,
    write_tables,
)

POSITIONS = {1: (55.95, -3.19), 2: (55.960004, -0.0005), 3: (56.0, None)}

RIDES = [
    ("2020-11-16 08:05", "2020-11-16 08:20", 1, "Alpha", 2),
    ("2020-11-17 08:50", "2020-11-17 09:10", 1, "Alfa", 2),
    ("2020-11-18 09:00", "2020-11-18 09:30", 2, "Beta", 2),
    ("2020-11-19 17:00", "2020-11-19 17:15", 2, "Beta", 1),
    ("2020-11-22 23:50", "2020-11-23 00:10", 2, "Beta", 3),
    ("2020-11-15 23:55", "2020-11-16 00:05", 1, "Alpha", 2),
]


@pytest.fixture
def six_rides(tmp_path):
    rows = [
        {
            "trip_id": trip_id,
            "city_id": 1,
            "started_at": at(started_at),
            "ended_at": at(ended_at),
            "start_station_id": origin,
            "start_station_name": name,
            "end_station_id": destination,
            **dict(
                zip(
                    ride_operators.COORDINATES,
                    POSITIONS[origin] + POSITIONS[destination],
                )
            ),
        }
        for trip_id, (started_at, ended_at, origin, name, destination) in enumerate(
            RIDES, 1
        )
    ]
    regions = [
        {"station_id": station, "region": region}
        for station, region in [(3, 2), (1, 2), (2, 4), (9, 2)]
    ]
    return write_tables(tmp_path, trips=rows, station_regions=regions)


def test_net_flow_ignores_name_variants_and_assigns_arrivals_to_start_week(
    spark, six_rides
):
    net_flow_df = flow.hourly_net_flow(spark, six_rides, week=47)
    expected = [
        (1, 8, -2),
        (1, 17, 1),
        (2, 8, 1),
        (2, 9, 1),
        (2, 17, -1),
        (2, 23, -1),
        (3, 0, 1),
    ]
    assert collect_tuples(net_flow_df, "station_id", "hour", "net_add") == expected


def test_net_flow_matrix_zero_fills_hours_without_trips(spark, six_rides):
    matrix_df = flow.net_flow_matrix(spark, six_rides, week=47, year=2020).drop(
        "city_id", "week_start"
    )
    assert collect_tuples(matrix_df)[2] == (3, 1, *[0] * 23)


def test_flow_export_sorts_stations_by_ascending_activity(spark, six_rides):
    document = (
        "Latitude: [56.0 55.95 55.96\n]\nLongitude: [nan -3.19 -0.0005\n]\n"
        "net_flow_in: [1 0 0\n]\nnet_flow_out: [0 1 0\n]\nstation_id: [3 1 2\n]"
    )
    assert collect_tuples(exports.station_flow_export(spark, six_rides, week=47)) == [
        (1, date(2020, 11, 16), 3, document)
    ]


def test_demand_export_aligns_station_ids_with_rows_for_each_region(spark, six_rides):
    documents = dict(
        collect_tuples(
            exports.regional_demand_export(spark, six_rides, week=47),
            "region",
            "document",
        )
    )
    station_1_flow = "0 " * 8 + "-2" + " 0" * 8 + " 1" + " 0" * 6
    station_3_flow = "1" + " 0" * 23
    stock = "5.0" + " 0.0" * 23
    assert (
        documents[2]
        == f"net_add: [{station_1_flow}\n{station_3_flow}\n]\nini_bikes: [{stock}\n{stock}\n]\nstation_id: [1 3\n]"
    )
    assert documents[4].endswith("station_id: [2\n]")


def test_filters_compose(spark, six_rides):
    trips_df = load(spark, six_rides, "trips")
    assert collect_tuples(
        ride_operators.filter_hour(
            ride_operators.filter_week(trips_df, 47), 23, "start"
        ),
        "trip_id",
    ) == [(5,)]
    assert collect_tuples(
        ride_operators.filter_hour(ride_operators.filter_day(trips_df, 17), 9, "end"),
        "trip_id",
    ) == [(2,)]


def test_timestamps_are_parsed_from_strings(spark):
    raw_df = spark.createDataFrame(
        [("2020-11-16T08:05:00Z", "soon")], "started_at string, ended_at string"
    )
    assert collect_tuples(ride_operators.parse_timestamps(raw_df)) == [
        (at("2020-11-16 08:05"), None)
    ]


def test_geodesic_distances_match_haversine_reference(spark, data):
    coordinates_by_key = {
        (row["trip_id"], row["received_at"]): [
            row[name] for name in ride_operators.COORDINATES
        ]
        for row in read_table_rows(data, "trips")
    }
    result = records(rides.ride_geodesic_distances(spark, data))
    assert len(result) == len(read_table_rows(data, "trips"))
    for row in result:
        coordinates = coordinates_by_key[row["trip_id"], row["received_at"]]
        if None in coordinates:
            assert row["sphere_km"] is None and row["ellipsoid_km"] is None
        else:
            assert row["sphere_km"] == pytest.approx(
                haversine_km(*coordinates), abs=1e-9
            )
            assert row["ellipsoid_km"] == pytest.approx(row["sphere_km"], rel=0.006)


def test_approx_distinct_paths_are_within_tolerance_at_every_grouping_level(
    spark, larger_sample
):
    exact = query_rows(
        larger_sample,
        """
        SELECT city_id, week_start, count(*) AS trips, count(DISTINCT (start_station_id, end_station_id)) AS paths
        FROM rides WHERE week_start IS NOT NULL AND start_station_id + end_station_id IS NOT NULL
        GROUP BY CUBE (city_id, week_start)
        """,
    )
    result = records(counts.approx_distinct_paths(spark, larger_sample))
    estimates = {(row["city_id"], row["week_start"]): row for row in result}
    assert len(result) == len(exact)
    for row in exact:
        estimate = estimates[row["city_id"], row["week_start"]]
        level = (
            "_".join(
                ["city"] * bool(row["city_id"]) + ["week"] * bool(row["week_start"])
            )
            or "all"
        )
        assert (estimate["level"], estimate["trips"]) == (level, row["trips"])
        assert estimate["paths"] == pytest.approx(row["paths"], rel=0.03)


def test_approx_ride_time_quantiles_are_within_rank_tolerance(spark, data):
    exact = query_rows(
        data,
        """
        SELECT city_id, start_station_id, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)) AS times
        FROM trips WHERE ended_at > started_at AND start_station_id IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, (*key, n, p50, p90, p99) in zip(
        exact,
        collect_tuples(rides.approx_ride_time_quantiles(spark, data)),
        strict=True,
    ):
        assert (key, n) == (
            [row["city_id"], row["start_station_id"]],
            len(row["times"]),
        )
        for q, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert row["times"][min_rank - 1] <= estimate <= row["times"][max_rank - 1]
