"""Test unmet demand at empty and full stations against a reference simulation of bike movements."""

from collections import Counter
from datetime import date, datetime
from itertools import product
from random import Random

from dockflow.plans.demand.stock import optimise_opening_stock, rides_saved_by_visits
from tests.support import group_rows, query_rows, collect_tuples, write_tables

EVENTS_SQL = """
    WITH events AS (
        SELECT city_id, start_station_id AS station_id, started_at AS seen_at, 2 AS turn FROM latest_trips
        UNION ALL SELECT city_id, end_station_id, ended_at, 1 FROM latest_trips
        UNION ALL
        SELECT DISTINCT city_id, station_id, plan_date + to_hours(t), 0 FROM van_stops WHERE t BETWEEN 0 AND 23
    )
    SELECT city_id, station_id, seen_at::DATE AS day, coalesce(docks, 10) AS docks, turn
    FROM events LEFT JOIN station_docks USING (station_id)
    WHERE station_id IS NOT NULL AND seen_at IS NOT NULL ORDER BY seen_at, turn
"""
VISIT, ARRIVAL, DEPARTURE = range(3)


def replay_events(event_types, docks):
    stock = 5
    bikes_moved = 0
    failed_pickups = 0
    failed_returns = 0
    for event_type in event_types:
        if event_type == VISIT:
            stock, bikes_moved = 5, bikes_moved + abs(stock - 5)
        elif event_type == ARRIVAL:
            stock, failed_returns = min(stock + 1, docks), failed_returns + (
                stock == docks
            )
        else:
            stock, failed_pickups = max(stock - 1, 0), failed_pickups + (stock == 0)
    return bikes_moved, failed_pickups, failed_returns


def assert_failures_match_replay(spark, data):
    expected = []
    for (*station_day, docks), events in group_rows(
        query_rows(data, EVENTS_SQL), "city_id", "station_id", "day", "docks"
    ).items():
        event_types = [event["turn"] for event in events]
        with_visits = replay_events(event_types, docks)
        without_visits = replay_events(
            [kind for kind in event_types if kind != VISIT], docks
        )
        expected.append(
            (
                *station_day,
                *map(event_types.count, (DEPARTURE, ARRIVAL, VISIT)),
                *with_visits,
                sum(without_visits) - sum(with_visits[1:]),
            )
        )
    assert collect_tuples(rides_saved_by_visits(spark, data)) == sorted(expected)


def test_failure_counts_match_event_replay(spark, data):
    assert_failures_match_replay(spark, data)


def generate_ride_bursts(rng, city, stations, count):
    """Generate ``count`` bursts of 1 to 12 simultaneous pickups or returns over a small set of timestamps."""
    rides = []
    for _ in range(count):
        timestamp = datetime(
            2021,
            1,
            rng.randint(4, 7),
            rng.randint(7, 9),
            rng.randrange(2),
            rng.randrange(3),
        )
        side = rng.choice(["start", "end"])
        endpoint = {
            f"{side}_station_id": rng.choice(stations),
            f"{side}ed_at": timestamp,
        }
        rides += [{"city_id": city, **endpoint}] * rng.randint(1, 12)
    return rides


def test_failure_counts_match_replay_with_simultaneous_rides_and_visits(
    spark, tmp_path
):
    rides = [
        {**ride, "trip_id": n}
        for n, ride in enumerate(generate_ride_bursts(Random(1), 1, [1, 2], 300))
    ]
    station_hours = product((1, 2, 3), (8, 9, 9))
    visits = [
        {"city_id": 1, "station_id": n, "plan_date": date(2021, 1, 4), "t": t}
        for n, t in station_hours
    ]
    docks = [{"station_id": 1, "docks": 7}]
    assert_failures_match_replay(
        spark,
        write_tables(tmp_path, trips=rides, van_stops=visits, station_docks=docks),
    )


def test_opening_stock_matches_brute_force_optimum(spark, tmp_path):
    rng = Random(2)
    cities = {city: [3 * city + n for n in range(3)] for city in range(12)}
    rides = [
        ride
        for city, stations in cities.items()
        for ride in generate_ride_bursts(rng, city, stations, 25)
    ]
    capacities = {station: rng.choice([5, 14, None]) for station in range(36)}
    docks = [
        {"station_id": station, "docks": count} for station, count in capacities.items()
    ]
    data = write_tables(tmp_path, trips=rides, station_docks=docks)
    hourly_flow_sql = "SELECT station_id, day, hour, sum(change)::INT AS net FROM timed_ends GROUP BY ALL ORDER BY hour"
    capacities, unmet_demand = {
        station: count or 10 for station, count in capacities.items()
    }, Counter()
    for (station, _), hourly_flows in group_rows(
        query_rows(data, hourly_flow_sql), "station_id", "day"
    ).items():
        for opening_stock in range(capacities[station] + 1):
            stock = opening_stock
            for flow in hourly_flows:
                unclamped_stock = stock + flow["net"]
                stock = max(0, min(stock + flow["net"], capacities[station]))
                unmet_demand[station, opening_stock] += abs(unclamped_stock - stock)

    expected = []
    for city, stations in cities.items():
        allocations = (
            alloc
            for alloc in product(*(range(capacities[n], -1, -1) for n in stations))
            if sum(alloc) <= 15
        )
        best = min(
            allocations,
            key=lambda alloc: (
                sum(unmet_demand[pair] for pair in zip(stations, alloc)),
                sum(alloc),
            ),
        )
        expected += [
            (city, n, capacities[n], bikes, unmet_demand[n, bikes], unmet_demand[n, 5])
            for n, bikes in zip(stations, best)
        ]
    assert collect_tuples(optimise_opening_stock(spark, data)) == expected
