"""Tests for filtering by week and day number, and for per-period planning packs."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched

import pyarrow.parquet as pq
import pytest

from dockflow.operators.periods import Period
from dockflow.operators.trips import filter_week
from dockflow.plans.demand.flow import hourly_net_flow
from dockflow.plans.popularity.counts import top_hotspots
from dockflow.sources import filesystem
from dockflow.sources.tables import load_period
from tests.support import (
    at,
    group_rows,
    count_scanned_rows,
    query_rows,
    collect_tuples,
    write_tables,
)
from tests.test_routes import (
    brute_force_route,
    load_drivable_legs,
    compute_route_totals,
)

OUTLIER_TIMESTAMPS = [
    None,
    datetime(1, 11, 21),
    datetime(1970, 1, 2),
    datetime(9999, 12, 2, 23),
]
# Eight years of trip start times, including some on day boundaries.
TIMES = [
    datetime(2015, 1, 1) + timedelta(hours=12 * n, microseconds=-(n % 3))
    for n in range(5844)
]


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    write_tables(
        folder, "strays", trips=[{"started_at": time} for time in OUTLIER_TIMESTAMPS]
    )
    trips = [
        {
            "started_at": time,
            "city_id": 1,
            "start_station_id": 1,
            "start_station_name": "Quay",
        }
        for time in TIMES
    ]
    for part, batch in enumerate(batched(trips, 8)):
        write_tables(folder, str(part), trips=batch)
    return str(folder)


@pytest.mark.parametrize(
    ("period", "holds"),
    [
        (Period(week=47), lambda time: time.isocalendar().week == 47),
        (Period(week=1), lambda time: time.isocalendar().week == 1),
        (Period(week=53, year=2020), lambda time: time.isocalendar()[:2] == (2020, 53)),
        (Period(day=2), lambda time: time.day == 2),
        (Period(day=29, month=2), lambda time: (time.month, time.day) == (2, 29)),
        (Period(day=31, year=2019), lambda time: (time.year, time.day) == (2019, 31)),
        (
            Period(week=47, day=20),
            lambda time: (time.isocalendar().week, time.day) == (47, 20),
        ),
    ],
    ids=range(7),
)
def test_load_period_returns_matching_trips_and_prunes_scan(
    spark, history, period, holds
):
    filtered_df = load_period(spark, history, "trips", period).select("started_at")
    assert (
        collect_tuples(filtered_df)
        == sorted(
            (time,) for time in TIMES + OUTLIER_TIMESTAMPS if time and holds(time)
        )
        != []
    )
    assert count_scanned_rows(filtered_df) < 0.2 * len(TIMES)


@pytest.mark.parametrize("footers", [True, False])
def test_week_without_year_is_pushed_down_as_range_filters(
    spark, sample, capsys, monkeypatch, footers
):
    if not footers:
        monkeypatch.setattr(filesystem, "task_uri", lambda spark, path: None)
    trips_df = spark.read.parquet(f"{sample}/trips.parquet")
    for df in (hourly_net_flow(spark, sample, week=47), filter_week(trips_df, 47)):
        df.explain("formatted")
        (pushed_filters,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("PushedFilters")
        )
        assert (
            "GreaterThanOrEqual(started_at,2020-11-16T00:00),LessThan(started_at,2020-11-23T00:00)"
            in pushed_filters
        )


def test_files_without_statistics_are_still_read(spark, tmp_path):
    data = write_tables(tmp_path, trips=[{"started_at": at("2020-11-17")}])
    file = tmp_path / "trips.parquet/0.parquet"
    pq.write_table(pq.read_table(file), file, write_statistics=False)
    assert load_period(spark, data, "trips", Period(week=47)).count() == 1


def test_day_filter_combines_with_month_and_year(spark, history):
    def count_pickups(**period):
        return sum(
            trips
            for (trips,) in collect_tuples(
                top_hotspots(spark, history, day=2, **period), "trips"
            )
        )

    assert (
        count_pickups(),
        count_pickups(month=3),
        count_pickups(month=3, year=2020),
    ) == tuple(
        sum(str(time)[10 - len(suffix) : 10] == suffix for time in TIMES)
        for suffix in ("02", "03-02", "2020-03-02")
    )


def compute_expected_packs(data):
    """Yield each period's expected planning pack, using SQL for trips and paths and brute force for tours."""
    periods_sql = """
        (SELECT *, 'day' AS period, started_at::DATE AS period_start FROM trips WHERE started_at IS NOT NULL UNION ALL
         SELECT *, 'week', date_trunc('week', started_at)::DATE FROM trips WHERE started_at IS NOT NULL)
    """
    key_cols = "city_id, period, period_start"
    station_cols = "start_station_id, end_station_id"
    paths = f"""
        SELECT {key_cols}, n, if(start_station_id = end_station_id, 0, distance_m::DECIMAL(18, 1)) AS metres
        FROM (SELECT {key_cols}, {station_cols}, start_station_name, end_station_name,
                     round_even(COLUMNS('itude') * 1e5, 0) + 0, count(*) AS n
              FROM {periods_sql} WHERE COLUMNS('station_(id|name)') IS NOT NULL GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT * FROM road_legs) ON from_id = start_station_id AND to_id = end_station_id
    """
    hotspots = f"""
        SELECT {key_cols}, side, hour, depot_id, list(id ORDER BY n DESC, id)[:10] AS ids
        FROM (SELECT *, count(*) AS n
              FROM (SELECT {key_cols}, 'start' AS side, hour(started_at) AS hour, start_station_id AS id FROM {periods_sql}
                    UNION ALL SELECT {key_cols}, 'end', hour(ended_at), end_station_id FROM {periods_sql})
              WHERE hour IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
        JOIN cities USING (city_id) GROUP BY ALL ORDER BY side DESC, hour
    """
    keys = key_cols.split(", ")
    legs = load_drivable_legs(data)
    paths, hotspots = (
        group_rows(query_rows(data, query), *keys) for query in (paths, hotspots)
    )
    for key, trips in group_rows(
        query_rows(data, f"SELECT {key_cols} FROM {periods_sql} ORDER BY ALL"), *keys
    ).items():
        tours, period_paths = [], paths.get(key, [])
        for row in hotspots.get(key, []):
            depot = row["depot_id"]
            route = dict.fromkeys(["path", "duration_s", "distance_m"])
            if best := brute_force_route(legs, depot, row["ids"], depot):
                route = dict(
                    zip(
                        route,
                        (
                            list(best[1]),
                            *map(
                                float,
                                compute_route_totals(legs, [depot, *best[1], depot]),
                            ),
                        ),
                    )
                )
            tours.append(
                {
                    "side": row["side"],
                    "hour": row["hour"],
                    "stops": len(row["ids"]),
                    **route,
                }
            )
        km = [
            row["n"] * round(Decimal(row["metres"]) / 1000, 3)
            for row in period_paths
            if row["metres"] is not None
        ]
        yield *key, len(trips), len(period_paths), len(period_paths) - len(km), float(
            sum(km)
        ), tours
