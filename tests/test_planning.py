"""Invariant tests for usage clustering, region assignment, stop scheduling and the rebalancing plan."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest

from dockflow.operators import planning
from dockflow.operators.scheduling import schedule_stops
from dockflow.plans.planning import groupings, rebalancing
from tests.support import (
    at,
    group_rows,
    records,
    query_rows,
    read_table_rows,
    collect_tuples,
    write_tables,
)

LARGE_SIZE_LIMIT = 1_000_000


def compute_inertia(points, labels):
    return sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )


def assert_converged(points, labels):
    """Assert that each point is assigned to its nearest centroid and return the distances to those centroids."""
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    return assigned_distances


def assert_compact_regions(spark, data):
    region_by_station = dict(
        collect_tuples(
            groupings.geographic_regions(spark, data), "station_id", "region"
        )
    )
    entries = query_rows(data, "SELECT * FROM entries ORDER BY longitude, station_id")
    assert region_by_station.keys() == {row["station_id"] for row in entries}
    for stations in group_rows(entries, "city_id").values():
        points = np.array([(row["longitude"], row["latitude"]) for row in stations])
        points[:, 0] *= math.cos(math.radians(points[:, 1].mean()))
        ids = [row["station_id"] for row in stations]
        region_order = list(
            dict.fromkeys(region_by_station[station] for station in sorted(ids))
        )
        assert region_order == [1, 2, 3][: len(np.unique(points, axis=0))]
        labels = np.array([region_by_station[station] - 1 for station in ids])
        assert_converged(points, labels)
        assert (
            compute_inertia(points, labels)
            <= compute_inertia(points, 3 * np.arange(len(ids)) // len(ids)) + 1e-12
        )


def test_geographic_regions_converge_and_are_no_worse_than_longitude_bands(spark, data):
    assert_compact_regions(spark, data)


@pytest.mark.parametrize("limit", [LARGE_SIZE_LIMIT, 2])
def test_geographic_regions_handle_few_distinct_positions(
    spark, tmp_path, limit_groups, limit
):
    limit_groups(limit)
    longitudes = {
        1: [0.1] * 7,
        2: [0.1] * 6 + [0.7],
        3: [0.1] * 7 + [0.7, 0.9],
        4: [0.3],
        5: [1, 2, 3, 4, 8, 9, 20],
    }
    rows = [
        {
            "city_id": city,
            "station_id": 100 * city - n,
            "coordinates": f"{longitude},50.1",
        }
        for city in longitudes
        for n, longitude in enumerate(longitudes[city])
    ]
    assert_compact_regions(spark, write_tables(tmp_path, stations=rows))


def test_geographic_regions_are_unchanged_when_group_limit_is_exceeded(
    spark, larger_sample, limit_groups
):
    expected = collect_tuples(groupings.geographic_regions(spark, larger_sample))
    limit_groups(2)
    assert (
        collect_tuples(groupings.geographic_regions(spark, larger_sample)) == expected
    )


def test_usage_clusters_converge_and_reduce_inertia(spark, larger_sample):
    result = collect_tuples(groupings.station_usage_clusters(spark, larger_sample))
    slots_sql = """
        SELECT station_id, list(if(side = 'start', hour, hour + 24)) AS slots
        FROM timed_ends GROUP BY ALL HAVING count(*) >= 50
    """
    assert [row[:3] for row in result] == sorted(
        (
            row["station_id"],
            len(row["slots"]),
            list(np.bincount(row["slots"], minlength=48) / len(row["slots"])),
        )
        for row in query_rows(larger_sample, slots_sql)
    )
    profiles, labels, distances = (
        np.array(column) for column in list(zip(*result))[2:]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert distances == pytest.approx(assert_converged(profiles, labels))
    assert compute_inertia(profiles, labels) <= 0.7 * compute_inertia(
        profiles, 0 * labels
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_stations_with_the_same_profile_share_a_cluster(spark, tmp_path, kinds):
    hours = [*[0] * 20, *range(kinds)]
    trips = [
        {"start_station_id": n, "started_at": datetime(2021, 1, 4, hour)}
        for n, hour in enumerate(hours)
    ]
    clusters_df = groupings.station_usage_clusters(
        spark, write_tables(tmp_path, trips=trips), min_ends=1
    )
    assert sorted(set(collect_tuples(clusters_df, "cluster", "distance"))) == [
        (cluster, 0.0) for cluster in range(kinds)
    ]


def test_city_division_balances_net_inflow_and_outflow_stations(spark, data):
    division_df = rebalancing.optimise_city_division(spark, data)
    flags_sql = "SELECT city_id, week_start, station_id, (net_add > 0)::INT AS a, (net_add < 0)::INT AS b FROM weekly_flow"
    assert collect_tuples(
        division_df,
        "city_id",
        "week_start",
        "station_id",
        "net_flow_in",
        "net_flow_out",
    ) == sorted(tuple(row.values()) for row in query_rows(data, flags_sql))
    assert division_df.filter("(region IS NULL) != (latitude IS NULL)").isEmpty()
    for stations in group_rows(
        records(division_df.filter("region IS NOT NULL")), "city_id", "week_start"
    ).values():
        assert sorted({row["region"] for row in stations}) == [1, 2, 3][: len(stations)]
        for flow_group in group_rows(stations, "net_flow_in", "net_flow_out").values():
            assert max(
                Counter(row["region"] for row in flow_group).values()
            ) <= math.ceil(len(flow_group) * 2 / 5)


def test_balanced_regions_match_three_separate_districts(spark):
    districts = [(55.90, -3.30), (55.99, -3.20), (55.90, -3.10)]
    rows = [
        (1, 10 * n + k, latitude + k / 1000, longitude, (-1) ** k)
        for n, (latitude, longitude) in enumerate(districts)
        for k in range(6)
    ]
    stations_df = spark.createDataFrame(
        rows, "g int, station_id long, latitude double, longitude double, net_add long"
    )
    division_df = planning.assign_balanced_regions(stations_df, ["g"])
    assert collect_tuples(division_df, "station_id", "region") == [
        (row[1], row[1] // 10 + 1) for row in rows
    ]
    assert max(collect_tuples(division_df, "centre_km")) < (0.3,)


def test_schedule_meets_all_demand_except_reported_unmet_bikes(spark, larger_sample):
    rows = records(rebalancing.optimise_stop_schedule(spark, larger_sample))
    visits = [row for row in rows if row["van"]]
    assert (
        max(
            map(
                len,
                group_rows(
                    visits, "city_id", "week_start", "region", "t", "van"
                ).values(),
            )
        )
        <= 6
    )
    capacities = {
        row["station_id"]: row["docks"]
        for row in read_table_rows(larger_sample, "station_docks")
    }
    pending_stops = group_rows(rows, "city_id", "week_start", "station_id", "t")
    for profile in query_rows(larger_sample, "SELECT * FROM day_profiles"):
        stock = 5
        docks = capacities.get(profile["station_id"]) or 10
        for t, net_flow in enumerate(profile["net_add"]):
            unmet_bikes = 0
            for stop in pending_stops.pop(
                (profile["city_id"], profile["week_start"], profile["station_id"], t),
                [],
            ):
                stock = stock + stop["bikes"]
                unmet_bikes = stop["unmet_bikes"]
                assert (stop["bikes"] != 0) == bool(stop["van"]) and 0 <= stock == stop[
                    "stock_after"
                ] <= docks
            unclamped_stock = stock + net_flow
            stock = max(0, min(stock + net_flow, docks))
            assert (
                abs(unclamped_stock - stock)
                == unmet_bikes
                == max(abs(net_flow) - docks, 0)
            )
    assert visits and not pending_stops and any(row["unmet_bikes"] for row in rows)


def create_profiles_df(spark, flows):
    rows = [
        (1, station, [hourly_flow.get(t, 0) for t in range(24)], 10)
        for station, hourly_flow in flows.items()
    ]
    return spark.createDataFrame(
        rows, "g int, station_id long, net_add array<long>, docks int"
    )


def test_schedule_reports_unmet_bikes_when_hourly_demand_exceeds_capacity(spark):
    schedule_df = schedule_stops(
        create_profiles_df(spark, {1: {8: -220}, 2: {7: 5, 8: -30}}), ["g"]
    )
    assert collect_tuples(schedule_df) == [
        (1, 8, None, 2, 0, 10, 20),
        (1, 8, 1, 1, 5, 10, 210),
    ]


@pytest.mark.parametrize(
    ("rush_hour", "expected"),
    [
        (8, [(6, 1), (7, 1), (7, 1), (8, 1), (8, 1)]),
        (0, [(0, 1), (0, 1), (0, 2), (0, 2), (0, 3)]),
    ],
)
def test_schedule_meets_peak_demand_with_earlier_visits_or_extra_vans(
    spark, limit_groups, rush_hour, expected
):
    limit_groups(2)
    flows = {station: {rush_hour: -7} for station in range(5)} | {
        9: dict(enumerate([5, -5] * 12))
    }
    visits_df = schedule_stops(
        create_profiles_df(spark, flows), ["g"], stops_per_hour=2
    )
    assert collect_tuples(visits_df, "t", "van") == expected
    assert collect_tuples(visits_df, "station_id", "bikes") == [
        (station, 2) for station in range(5)
    ]


def test_end_to_end_plan_is_routed_priced_and_written(spark, data, tmp_path):
    plan = records(rebalancing.end_to_end_rebalancing_plan(spark, data, str(tmp_path)))
    division_df = spark.read.csv(
        str(tmp_path / "city_division"), header=True, inferSchema=True
    )
    assignments = set(
        collect_tuples(division_df, "city_id", "week_start", "region", "station_id")
    )
    prices = sorted(
        (row["price_date"], row["price_per_litre"])
        for row in read_table_rows(data, "fuel_prices")
    )
    depots = {
        row["city_id"]: row["depot_id"] for row in read_table_rows(data, "cities")
    }
    metres = {
        (leg["from_id"], leg["to_id"]): leg["metres"]
        for leg in query_rows(data, "SELECT * FROM drivable")
    }
    assert plan and len(
        group_rows(plan, "city_id", "region", "plan_date", "van", "t")
    ) == len(plan)
    for route in plan:
        previous_week_start = route["plan_date"] - timedelta(
            7 + route["plan_date"].weekday()
        )
        assert {
            (route["city_id"], previous_week_start, route["region"], station)
            for station in route["path"]
        } <= assignments
        assert (
            route["stops"]
            == len(set(route["path"]))
            == len(route["bikes"])
            == len(route["itinerary"].split("|"))
        )
        assert (
            route["price"]
            == [None, *(price for day, price in prices if day <= route["plan_date"])][
                -1
            ]
        )
        assert route["load"] == max(accumulate(route["bikes"], initial=0))
        legs = list(
            pairwise(
                [depots[route["city_id"]], *route["path"], depots[route["city_id"]]]
            )
        )
        assert route["estimated_legs"] == sum(leg not in metres for leg in legs)
        known_km = float(round(sum(metres.get(leg, 0) for leg in legs) / 1000, 1))
        assert (
            route["km"] >= known_km
            if route["estimated_legs"]
            else route["km"] == known_km
        )
        assert route["minutes"] <= 60 * route["paid_hours"] and route["overruns"] == (
            route["paid_hours"] > 1
        )
        if route["price"]:
            assert route["fuel_cost"] == pytest.approx(
                route["km"] * 0.076 * route["price"], abs=0.051
            )
    shifts_df = spark.read.csv(
        str(tmp_path / "planned_shifts"), header=True, inferSchema=True
    )
    assert sum(pay for (pay,) in collect_tuples(shifts_df, "pay")) == pytest.approx(
        9.2 * sum(r["paid_hours"] for r in plan)
    )
    assert shifts_df.filter("(price IS NULL) != (total_fuel_cost IS NULL)").isEmpty()


def test_end_to_end_plan_schedules_each_day_separately(spark, tmp_path):
    def make_pickups(city, station, started_at, count, latitude=55.0):
        coordinates = {
            "start_station_latitude": latitude,
            "start_station_longitude": 1.0,
        }
        return [
            {
                "city_id": city,
                "start_station_id": station,
                "started_at": at(started_at),
                **coordinates,
            }
        ] * count

    # Weekdays (4 pickups each) need no visit; only Saturday (8) and Sunday (13) do.
    trips = [
        trip
        for day, n in enumerate([4] * 5 + [8, 13], 4)
        for trip in make_pickups(1, 1, f"2021-01-{day:02} 09", n)
    ]
    data = write_tables(
        tmp_path / "data",
        trips=[
            *trips,
            *make_pickups(1, 2, "2021-01-04 09", 9, latitude=None),
            *make_pickups(2, 3, "2021-01-04 09", 9),
        ],
        stations=[],
        cities=[
            {
                "city_id": 1,
                "depot_id": 9,
                "depot_latitude": 55.1,
                "depot_longitude": 1.0,
            }
        ],
        road_legs=[
            {"from_id": a, "to_id": b, "distance_m": 25e3, "duration_s": 2100.0}
            for a, b in [(9, 1), (1, 9)]
        ],
        fuel_prices=[{"price_date": date(2021, 1, 1), "price_per_litre": 1.5}],
    )
    plan_df = rebalancing.end_to_end_rebalancing_plan(spark, data, str(tmp_path))
    assert collect_tuples(
        plan_df,
        "plan_date",
        "t",
        "path",
        "bikes",
        "km",
        "minutes",
        "overruns",
        "fuel_cost",
    ) == [
        (date(2021, 1, 16), 9, [1], [3], 50.0, 70, True, 5.7),
        (date(2021, 1, 17), 9, [1], [5], 50.0, 70, True, 5.7),
    ]

    def read_output(name, *columns):
        return collect_tuples(
            spark.read.csv(str(tmp_path / name), header=True), *columns
        )

    assert read_output("planned_shifts", "pay") == [("18.40",)] * 2
    assert read_output("unmet_demand", "plan_date", "unmet_bikes") == [
        ("2021-01-17", "3")
    ]
    assert read_output("set_aside_stations", "station_id", "reason") == [
        ("2", "no_position"),
        ("3", "no_depot"),
    ]
