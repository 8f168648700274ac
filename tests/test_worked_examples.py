"""Tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest

from dockflow.catalog import JOBS
from tests.support import at, collect_tuples, write_tables

MONDAY = date(2021, 1, 4)
SCHEDULE = {"city_id": 1, "region": 1, "plan_date": MONDAY}
CITIES = [
    {"city_id": 1, "depot_id": 9, "depot_latitude": 0.0, "depot_longitude": -0.0005}
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, and return the named columns."""

    def run_job(name, columns, options=None, **tables):
        return collect_tuples(
            JOBS[name](spark, write_tables(tmp_path, **tables), **options or {}),
            *columns.split(),
        )

    return run_job


def end(side, station_id, time=None, name=None, position=(None, None)):
    station_fields = dict(
        zip(("id", "name", "longitude", "latitude"), (station_id, name, *position))
    )
    return {
        "city_id": 1,
        f"{side}ed_at": at(time),
        **{f"{side}_station_{key}": value for key, value in station_fields.items()},
    }


def make_pickup(*args):
    return end("start", *args)


def make_dropoff(*args):
    return end("end", *args)


def make_station(station_id, name="Quay", coordinates="1.0,2.0", count=1, city=1):
    station_fields = {
        "station_id": station_id,
        "station_name": name,
        "coordinates": coordinates,
    }
    return {**station_fields, "trip_count": count, "city_id": city}


def stops(*rows):
    return [
        {**SCHEDULE, "stop_id": n, "t": t, "station_id": station_id}
        for n, (t, station_id) in enumerate(rows)
    ]


def legs(*rows):
    return [
        dict(zip(("from_id", "to_id", "distance_m", "duration_s"), leg)) for leg in rows
    ]


def make_router_responses(*outcomes):
    """Build router responses from (request, distance in metres) pairs. A distance of None marks a failed request."""
    return [
        {
            "response_id": n,
            **request,
            "body": distance_m
            and json.dumps({"code": "Ok", "trips": [make_router_trip(distance_m, 60)]}),
        }
        for n, (request, distance_m) in enumerate(outcomes)
    ]


def make_router_trip(distance_m, duration_s):
    return {"distance": distance_m, "duration": duration_s}


def hour(t):
    return {**SCHEDULE, "kind": "hourly", "t": t}


def test_back_to_back_rides_are_not_concurrent(run):
    intervals = [
        ("04 23:00", "05 08:30"),
        ("05 08:00", "05 08:30"),
        ("05 08:30", "05 09:00"),
        ("05 08:40", "05 08:40"),
    ]
    trips = [
        {
            "trip_id": n,
            "received_at": at("2021-01-06"),
            **make_pickup(1, f"2021-01-{start_time}"),
            **make_dropoff(1, f"2021-01-{end_time}"),
        }
        for n, (start_time, end_time) in enumerate(intervals)
    ]
    assert run("peak_bikes_in_use", "rides peak_bikes peak_at", trips=trips * 2) == [
        (1, 1, at("2021-01-04 23:00")),
        (2, 2, at("2021-01-05 08:00")),
    ]


def test_shortage_carries_forward_through_idle_hours(run):
    trips = [make_pickup(1, "2021-01-04 08:10")] * 7 + [
        make_dropoff(1, "2021-01-04 11:59")
    ] * 9
    columns = "lowest highest closing first_short_hour short_hours bikes_needed"
    assert run("station_stock_projection", columns, trips=trips) == [
        (-2, 7, 7, 8, 3, 7)
    ]


def test_station_history_adds_version_for_reverted_name_and_ignores_typo(run):
    observations = [
        (4, "Quay"),
        (6, "Quay"),
        (6, "Quay"),
        (6, "Qauy"),
        (7, "Pier"),
        (9, "Quay"),
    ]
    trips = [
        make_pickup(1, f"2021-01-0{day}", name, (1.0, 2.0))
        for day, name in observations
    ]
    assert run(
        "station_history", "version station_name valid_to days_seen", trips=trips
    ) == [
        (1, "Quay", date(2021, 1, 7), 2),
        (2, "Pier", date(2021, 1, 9), 1),
        (3, "Quay", None, 1),
    ]


def test_loss_streak_spans_year_boundary_and_ends_at_balanced_week(run):
    weeks = [str(date(2020, 12, 21) + timedelta(7 * n)) for n in range(6)]
    trips = [make_pickup(1, week) for week in [weeks[0], *weeks]] + [
        {**make_pickup(None, weeks[3]), **make_dropoff(1)}
    ]
    columns = "first_week last_week direction weeks net_bikes"
    assert run("chronic_imbalance", columns, trips=trips) == [
        (date(2020, 12, 21), MONDAY, "loss", 3, -4)
    ]


def test_weekday_demand_counts_day_without_departures_as_zero(run):
    trips = [make_pickup(1, "2021-01-04 08:00")] * 4 + [
        make_pickup(2, "2021-01-12 09:00")
    ]
    columns = "station_id weekday days mean_departures sd_departures peak_departures"
    assert run("weekday_hour_demand", columns, trips=trips) == [
        (1, 0, 2, 2.0, 2.0, 4),
        (2, 1, 2, 0.5, 0.5, 1),
    ]


def test_schedule_coverage_counts_covered_missed_and_needless_stops(run):
    trips = [make_pickup(n, "2021-01-10 08:00") for n in (1, 1, 2, 2, 2, 3, 4, 4)]
    station_regions = [
        {"station_id": n, "region": 1 + (n == 4)} for n in (1, 1, 2, 3, 4)
    ]
    tables = {
        "trips": trips,
        "station_regions": station_regions,
        "van_stops": stops((8, 1), (8, 1), (8, 3), (24, 2)),
    }
    assert run(
        "schedule_coverage", "covered missed needless missed_bikes", **tables
    ) == [(1, 1, 1, 3)]


SHIFT = {
    "stations": [make_station(1)],
    "van_stops": stops((8, 1), (8, 1), (9, 1), (15, 1), (16, 77)),
    "router_responses": make_router_responses(
        (hour(8), 99_000), (hour(8), 10_250), (hour(8), None), (hour(9), 10_350)
    ),
}


def test_shift_summary_pays_unrouted_hours_and_uses_last_known_fuel_price(run):
    prices = [
        {"price_date": date(2021, 1, day), "price_per_litre": price}
        for day, price in [(1, 2.0), (5, 9.0)]
    ]
    columns = "first_hour last_hour working_hours unanswered_hours pay price total_km total_fuel_cost"
    assert run("van_shift_summary", columns, fuel_prices=prices, **SHIFT) == [
        (8, 15, 3, 1, 27.6, 2.0, 20.6, 3.2)
    ]


def test_cost_per_ride_is_zero_for_week_without_van_shifts(run):
    trips = [
        make_pickup(1, day) for day in ("2021-01-04", "2021-01-10 23:59", "2021-01-11")
    ]
    assert run(
        "rebalancing_cost_per_ride",
        "rides van_hours pay fuel_cost cost_per_ride",
        trips=trips,
        **SHIFT,
    ) == [
        (1, 0, 0.0, 0.0, 0.0),
        (2, 3, 27.6, 1.8, 14.7),
    ]


def test_overrun_is_false_at_exactly_one_hour_and_null_if_missing_legs_are_inconclusive(
    run,
):
    road_legs = legs(
        (9, 1, 10, 1800), (1, 9, 10, 1800), (9, 2, 10, 3600.1), (1, 3, None, 5)
    )
    tables = {
        "van_stops": stops((8, 1), (8, 1), (9, 2), (10, 1), (10, 3)),
        "cities": CITIES,
        "road_legs": road_legs,
    }
    assert run(
        "listed_route_overruns", "t legs missing_legs duration_s overruns", **tables
    ) == [
        (8, 3, 0, 3600.0, False),
        (9, 2, 1, 3600.1, True),
        (10, 3, 2, 1800.0, None),
    ]


def test_visit_order_can_differ_from_request_order(run):
    router_trip = {
        **make_router_trip(600, 60),
        "legs": [
            make_router_trip(100, 10),
            make_router_trip(200, 20),
            make_router_trip(300, 30),
        ],
    }
    body = json.dumps(
        {
            "code": "Ok",
            "trips": [router_trip],
            "waypoints": [{"waypoint_index": n} for n in (0, 3, 1, 2)],
        }
    )
    responses = [{"response_id": 1, **hour(8), "station_ids": [1, 2, 77], "body": body}]
    tables = {
        "router_responses": responses,
        "stations": [
            make_station(1),
            make_station(2, "Mill", count=2),
            make_station(2, "Mil"),
        ],
    }
    assert run(
        "route_itineraries", "list_no visit_no station_name leg_m elapsed_s", **tables
    ) == [
        (1, 3, "Quay", 300.0, 60.0),
        (2, 1, "Mill", 100.0, 10.0),
        (3, 2, None, 200.0, 30.0),
    ]


def test_failure_after_success_is_not_counted_as_retry(run):
    responses = make_router_responses(
        (hour(8), 5),
        (hour(9), None),
        (hour(8), None),
        (hour(9), None),
        (hour(9), 5),
        (hour(10), None),
    )
    columns = "requests attempts first_try recovered unanswered most_attempts"
    assert run("router_retry_report", columns, router_responses=responses) == [
        (3, 6, 1, 1, 1, 3)
    ]


def test_quality_report_counts_each_issue_type(run):
    def make_record(trip_id, received_at, ended_at, station_id=2, position=(1.0, 0.0)):
        endpoints = make_pickup(1, "2021-01-04 08:00", "A", (1.0, 1.0)) | make_dropoff(
            station_id, ended_at, "B", position
        )
        return {"trip_id": trip_id, "received_at": at(received_at), **endpoints}

    trips = [
        *[make_record(1, "2021-01-05 09:00", "2021-01-05 08:00")] * 2,
        make_record(2, "2021-01-04 09:00", None, None),
        make_record(2, "2021-01-06 00:00", "2021-01-05 08:00:01"),
        make_record(3, "2021-01-04 08:00", "2021-01-04 08:00", position=(0.0, 0.0)),
    ]
    columns = "records exact_repeats superseded missing_time missing_station bad_position not_forward over_a_day late"
    assert run("trip_quality_report", columns, trips=trips) == [
        (5, 1, 1, 1, 1, 1, 1, 1, 1)
    ]


def test_reconciliation_merges_name_variants_but_keeps_positions_separate(run):
    stations = [
        make_station(1, "Mill Lane", count=140, city=2),
        make_station(1, "Mill lane", count=3),
        make_station(1, "Mill", "nan,nan"),
    ]
    assert run(
        "reconcile_stations",
        "coordinates station_name city_id trip_count other_names",
        stations=stations,
    ) == [
        ("1.0,2.0", "Mill Lane", 2, 143, ["Mill lane"]),
        ("nan,nan", "Mill", 1, 1, []),
    ]


def test_missing_reverse_leg_is_estimated_not_copied(run):
    tables = {
        "stations": [make_station(1, coordinates="-0.0005,0.01")],
        "cities": CITIES,
        "road_legs": legs((9, 1, 5, 6)),
    }
    assert run(
        "travel_cost_matrix",
        "from_id to_id distance_m duration_s is_estimated",
        **tables,
    ) == [
        (1, 1, 0.0, 0.0, False),
        (1, 9, pytest.approx(1334.341), pytest.approx(160.1209), True),
        (9, 1, 5.0, 6.0, False),
        (9, 9, 0.0, 0.0, False),
    ]


def test_path_distances_round_half_to_even_and_are_directional(run):
    trips = [
        make_pickup(start_id, "2021-01-04", "A") | make_dropoff(end_id, None, "B")
        for start_id, end_id in [(1, 2), (1, 2), (2, 1), (1, 1)]
    ]
    road_legs = legs((1, 2, 1234.5, None), (1, 2, 1234.5, None), (1, 1, 50, 5))
    columns = "start_station_id end_station_id trips distance_km"
    expected = [(1, 1, 1, 0.0), (1, 2, 2, 1.234), (2, 1, 1, None)]
    assert run("path_distances", columns, trips=trips, road_legs=road_legs) == expected


TRIANGLE = {
    "stations": [make_station(1), make_station(2), make_station(3)],
    "cities": CITIES,
    "road_legs": legs(
        (9, 1, 1, 50),
        (1, 9, 1, 60),
        (9, 2, 1, 70),
        (2, 9, 1, 80),
        (1, 2, 1, 10),
        (2, 1, 1, 30),
    ),
}


def test_site_with_no_reachable_stops_ranks_last_despite_zero_cost(run):
    columns = "position site_id is_depot unreached total_s"
    assert run(
        "depot_site_ranking",
        columns,
        van_stops=stops((8, 1), (9, 1), (9, 2)),
        **TRIANGLE,
    ) == [
        (0, 1, False, 0, 40.0),
        (1, 2, False, 0, 80.0),
        (2, 9, True, 0, 370.0),
        (3, 3, False, 3, 0.0),
    ]


def test_shared_tour_uses_faster_direction(run):
    expected = [(1, 2, 260.0, 140.0, 120.0), (2, 1, 260.0, 140.0, 120.0)]
    assert (
        run(
            "pair_tour_savings",
            "station_id partner_id separate_s shared_s saving_s",
            **TRIANGLE,
        )
        == expected
    )


RUSH = [
    *[make_pickup(1, "2021-01-04 08:00", "Lost")] * 9,
    *[make_pickup(2, "2021-01-04 08:00", "No fix", (0.0, 0.0))] * 8,
    *[make_pickup(3, "2021-01-04 08:00", name, (3.0, 3.5)) for name in ("Quay", "quay")]
    * 3,
    *[make_pickup(4, "2021-01-04 08:00", "Mill", (4.0, 4.5))] * 4,
    make_pickup(5, "2021-01-04 08:00", "Park", (5.0, 5.5)),
    *[
        make_pickup(5, time, "Park", (5.0, 5.5))
        for time in ("2021-01-04 09:00", "2021-01-11 08:00")
    ]
    * 20,
]


def test_hotspots_are_grouped_by_exact_name_and_coordinates(run):
    result = run(
        "top_hotspots",
        "position station_name coordinates trips",
        {"k": 4, "hour": 8, "week": 1},
        trips=RUSH,
    )
    expected = [
        ("Lost", "nan,nan", 9),
        ("No fix", "0.0,0.0", 8),
        ("Mill", "4.0,4.5", 4),
        ("Quay", "3.0,3.5", 3),
    ]
    assert result == [(position, *hotspot) for position, hotspot in enumerate(expected)]


def test_hotspot_tour_uses_distinct_stations_with_valid_coordinates(run):
    options = {"k": 3, "hour": 8, "day": 4}
    assert run(
        "hotspot_tour_requests", "stops request", options, trips=RUSH, cities=CITIES
    ) == [(3, "/trip/v1/driving/-0.0005,0.0;3.0,3.5;4.0,4.5;5.0,5.5?source=first")]


def test_hourly_request_preserves_stop_order_and_skips_stations_without_coordinates(
    run,
):
    stations = [
        make_station(1),
        make_station(2, coordinates="3.50,4.0"),
        make_station(2, "Old", "nan,nan", 9),
        make_station(3, "C", "nan,nan"),
    ]
    tables = {
        "van_stops": stops((8, 2), (8, 3), (8, 1), (8, 2), (9, 3)),
        "stations": stations,
        "cities": CITIES,
    }
    request = "/trip/v1/driving/-0.0005,0.0;3.50,4.0;1.0,2.0;3.50,4.0?roundtrip=false&source=first&destination=last"
    assert run("hourly_route_requests", "t stops request", **tables) == [
        (8, 3, request)
    ]


def test_leg_requests_are_deduplicated_by_rounded_coordinates(run):
    starts = [
        ("2021-01-04", 1.000001),
        ("2021-01-05", 0.999999),
        ("2021-01-05", None),
        ("2021-01-11", 7.0),
    ]
    trips = [
        make_pickup(None, day, None, (longitude, 2.0))
        | make_dropoff(None, None, None, (3.0, -0.0005))
        for day, longitude in starts
    ]
    request = "/route/v1/driving/1.0,2.0;3.0,-0.0005?overview=false"
    assert run("path_route_requests", "request trips", {"week": 1}, trips=trips) == [
        (request, 2)
    ]


def test_pair_is_not_pending_after_success_in_either_order(run):
    outcomes = [(2, 1, 5), (3, 1, None), (1, 3, None)]
    responses = make_router_responses(
        *(
            ({"kind": "pair", "a_id": a_id, "b_id": b_id}, distance_m)
            for a_id, b_id, distance_m in outcomes
        )
    )
    tables = {
        "stations": [make_station(n, coordinates=f"{n}.0,1.0") for n in (1, 2, 3)],
        "router_responses": responses,
    }
    assert run(
        "pending_pair_requests", "a_id b_id attempts request", cities=CITIES, **tables
    ) == [
        (1, 3, 2, "/trip/v1/driving/-0.0005,0.0;1.0,1.0;3.0,1.0?source=first"),
        (2, 3, 0, "/trip/v1/driving/-0.0005,0.0;2.0,1.0;3.0,1.0?source=first"),
    ]


def rides(*station_pairs, time="2021-01-04 08:50"):
    """Build rides from (start, end) station ID pairs, ending at 09:10 the same day. Stations 1-4 are named A-D."""
    names = {1: "A", 2: "B", 3: "C", 4: "D"}
    return [
        make_pickup(start_id, time, names.get(start_id))
        | make_dropoff(end_id, f"{time[:10]} 09:10", names.get(end_id))
        for start_id, end_id in station_pairs
    ]


def regions(*rows):
    return [{"station_id": station_id, "region": region} for station_id, region in rows]


# Station 1 has four departures and two arrivals; 2 and 3 each gain one bike. Two trip endpoints have no station.
MORNING = rides((1, 2), (1, 2), (2, 1), (1, 3), (1, 1), (3, None), (None, 3))
# Length of 0.01 degrees of longitude at the equator.
STEP_KM = pytest.approx(1.11195, abs=1e-5)


def test_prepare_trips_uses_iso_weeks_and_rounds_half_to_even(run):
    pickup = make_pickup(1, "2021-01-03 23:59", None, (-0.0005, 0.000025))
    trips = [pickup | make_dropoff(2, "2021-01-04 00:01", None, (3.0, None))]
    columns = "start_lon_lat end_lat_lon start_weekday start_week start_hour end_weekday end_week end_day"
    assert run("prepare_trips", columns, trips=trips) == [
        ("-0.0005,0.00002", "nan,3.0", 6, 53, 23, 0, 1, 4)
    ]


def test_select_trips_returns_one_row_per_matching_filter(run):
    options = {
        "week": 49,
        "week_of": date(2021, 1, 1),
        "day": 2,
        "on_date": date(2020, 12, 2),
        "hour": 9,
    }
    trips = [
        *rides((1, 2), time="2020-12-02 09:00"),
        *rides((3, 4), time="2021-01-02 08:00"),
        make_dropoff(5),
    ]
    assert run("select_trips", "start_station_id selection", options, trips=trips) == [
        *(
            (1, selection)
            for selection in ("date", "day", "dropoff_hour", "pickup_hour", "week")
        ),
        *((3, selection) for selection in ("day", "dropoff_hour", "year_week")),
    ]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "departure_counts",
            "start_station_name trips",
            [("A", 4), ("B", 1), ("C", 1)],
        ),
        ("arrival_counts", "end_station_name trips", [("A", 2), ("B", 2), ("C", 2)]),
        (
            "od_counts",
            "key_position start_station_id end_station_id trips count_position",
            [(0, 1, 1, 1, 1), (1, 1, 2, 2, 0), (2, 1, 3, 1, 2), (3, 2, 1, 1, 3)],
        ),
        (
            "station_flow_flags",
            "position station_id departures arrivals net_flow_in net_flow_out",
            [(0, 2, 1, 2, 1, 0), (1, 3, 1, 2, 1, 0), (2, 1, 4, 2, 0, 1)],
        ),
        (
            "hourly_station_counts",
            "hour station_name trips",
            [
                (8, "A", 4),
                (8, "B", 1),
                (8, "C", 1),
                (9, "A", 2),
                (9, "B", 2),
                (9, "C", 2),
            ],
        ),
        (
            "one_way_paths",
            "position a_id b_id net_to_b one_way_share",
            [(0, 1, 2, 1, 1 / 3), (1, 1, 3, 1, 1.0)],
        ),
    ],
)
def test_count_jobs_aggregate_morning_trips(run, job, columns, expected):
    assert run(job, columns, trips=MORNING) == expected


def test_popular_path_share_threshold_is_inclusive(run):
    columns = "start_station_id end_station_id trips city_trips"
    assert run("approx_popular_paths", columns, {"share": 0.4}, trips=MORNING) == [
        (1, 2, 2, 5)
    ]


def test_moved_station_is_counted_at_each_position(run):
    trips = [
        make_pickup(1, "2021-01-04", "A", (longitude, 2.0))
        for longitude in (1.000001, 1.000004, 1.5, None)
    ]
    assert run("located_station_counts", "longitude trips", trips=trips) == [
        (None, 1),
        (1.0, 2),
        (1.5, 1),
    ]


def test_multi_region_station_contributes_flow_to_each_region(run):
    station_regions = regions((1, 1), (1, 1), (1, 2), (3, 2), (4, 2))
    result = run(
        "regional_net_flow",
        "region station_id net_add ini_bikes",
        trips=MORNING,
        station_regions=station_regions,
    )
    assert [(*row[:2], row[2][7:11], row[3][:2]) for row in result] == [
        (1, 1, [0, -4, 2, 0], [5.0, 0.0]),
        (2, 1, [0, -4, 2, 0], [5.0, 0.0]),
        (2, 3, [0, -1, 2, 0], [5.0, 0.0]),
    ]


def test_region_transfers_and_rollup_include_unassigned_stations(run):
    tables = {"trips": MORNING, "station_regions": regions((1, 1), (1, 3), (2, 2))}
    transfers = run(
        "region_transfers", "from_region to_region trips net_trips", **tables
    )
    assert transfers == [(1, 0, 1, 1), (1, 1, 1, 0), (1, 2, 2, 1), (2, 1, 1, -1)]
    assert run(
        "weekly_imbalance_rollup", "level region stations surplus deficit", **tables
    ) == [
        ("all", None, 3, 2, 2),
        ("city", None, 3, 2, 2),
        ("region", 0, 1, 1, 0),
        ("region", 1, 1, 0, 2),
        ("region", 2, 1, 1, 0),
    ]


def test_rank_change_is_positive_for_rising_station_and_null_for_new_station(run):
    trips = rides((1, 2), (1, 2), (2, 1)) + rides(
        (2, 1), (2, 1), (3, 1), time="2021-01-11 08:00"
    )
    result = run(
        "station_rank_changes",
        "week_start position station_id previous_departures places_gained",
        trips=trips,
    )
    assert [row[1:] for row in result[2:]] == [(0, 2, 1, 1), (1, 3, 0, None)]


def test_stops_are_numbered_after_filtering_unknown_stations_and_out_of_range_hours(
    run,
):
    van_stops = stops((11, 1), (10, 1), (11, 77), (11, 1), (22, 1), (23, 1))
    stations = [
        make_station(1, "Old", "nan,nan", 9),
        make_station(1, "Quay", "1.0,2.0", 2),
        make_station(1, "Key", "5.0,6.0", 1),
    ]
    assert run(
        "located_stops",
        "t stop_seq stops_in_hour station_name",
        van_stops=van_stops,
        stations=stations,
    ) == [
        (11, 1, 2, "Quay"),
        (11, 2, 2, "Quay"),
        (22, 1, 1, "Quay"),
    ]


def test_coverage_audit_reports_findings_per_station(run):
    tables = {
        "stations": [make_station(1), make_station(3)],
        "station_regions": regions((1, 1), (3, 1), (3, 2)),
        "van_stops": [],
    }
    assert run(
        "station_coverage_audit", "station_id findings", trips=rides((1, 2)), **tables
    ) == [
        (1, []),
        (2, ["not_in_dictionary", "no_region", "arrival_only"]),
        (3, ["several_regions", "idle"]),
    ]


def test_distances_along_the_equator(run):
    stations = [
        make_station(1, "A", "0.0,0.0"),
        make_station(2, "B", "0.01,0.0"),
        make_station(3, "C", "-0.01,0.0"),
    ]
    tables = {
        "trips": MORNING,
        "stations": stations,
        "road_legs": legs((1, 2, 1500.0, None), (2, 1, 3000.0, 1.0)),
    }
    detours = run(
        "road_detours", "position from_id trips road_km straight_km", **tables
    )
    assert detours == [(0, 2, 1, 3.0, STEP_KM), (1, 1, 2, 1.5, STEP_KM)]
    donors = run(
        "nearest_surplus_stations", "position donor_id deficit surplus km", **tables
    )
    assert donors == [(0, 2, 2, 1, STEP_KM), (1, 3, 2, 1, STEP_KM)]


def test_unassigned_station_gets_lowest_region_id_of_nearest_neighbour(run):
    trips = [
        make_pickup(n, None, None, (longitude, 0.0))
        for n, longitude in enumerate((0.0, 0.01, -0.02))
    ]
    station_regions = regions((1, 3), (1, 2), (2, 1))
    result = run(
        "assign_missing_regions",
        "station_id neighbour_id region km",
        trips=trips,
        station_regions=station_regions,
    )
    assert result == [(0, 1, 2, STEP_KM)]


def test_undocked_dropoff_matches_station_at_222_metres_but_not_256(run):
    trips = [
        {"trip_id": n, **make_dropoff(None, None, None, (longitude, 0.0))}
        for n, longitude in enumerate((0.002, 0.0023))
    ]
    result = run(
        "match_undocked_ends",
        "trip_id station_id",
        trips=trips * 2,
        stations=[make_station(7, "A", "0.0,0.0")],
    )
    assert result == [(0, 7), (1, None)]


def test_station_graph_finds_connected_components_and_flow_roles(run):
    trips = rides((1, 2), (2, 3), (3, 2), (3, 4), (5, 5))
    assert run("station_islands", "station_id island_id island_size", trips=trips)[
        3:
    ] == [(4, 1, 4), (5, 5, 1)]
    roles = [
        (1, 1, "source"),
        (2, 2, "through"),
        (3, 2, "through"),
        (4, 4, "sink"),
        (5, 5, "closed"),
    ]
    assert run("bike_traps", "station_id group_id role", trips=trips) == roles


def test_streaming_jobs_aggregate_morning_trips(run):
    tables = {"trips": MORNING, "station_regions": regions((1, 1))}
    assert run("stream_daily_hotspots", "side position station_id trips", **tables)[
        3:
    ] == [
        ("start", 0, 1, 4),
        ("start", 1, 2, 1),
        ("start", 2, 3, 1),
    ]
    balance = run("stream_region_balance", "region span_start net_add", **tables)
    assert [
        (window_start.hour, net_add)
        for region, window_start, net_add in balance
        if region
    ] == [(6, -4), (7, -2), (8, -2), (9, 2)]


def test_streaming_ingestion_deduplicates_and_reports_first_validation_error(run):
    negative_duration_ride = make_pickup(1, "2021-01-04 08:00:01") | make_dropoff(
        2, "2021-01-04 08:00:00.5"
    )
    input_rides = [*rides((1, 2), (1, None)), negative_duration_ride, make_pickup(None)]
    trips = [
        {"trip_id": n, "received_at": at("2021-01-05"), **ride}
        for n, ride in enumerate(input_rides)
    ]
    assert run("stream_trip_intake", "trip_id status duration_s", trips=trips * 2) == [
        (0, "ok", 1200.0),
        (1, "missing_station", 1200.0),
        (2, "ends_before_start", -0.5),
        (3, "missing_time", None),
    ]


def test_streamed_responses_update_route_readiness_and_pair_tour_results(run):
    pair_request = {"kind": "pair", "a_id": 1, "b_id": 2}
    base_responses = make_router_responses(
        (hour(8), None),
        (hour(8), 900),
        (hour(9), None),
        (hour(11), 5),
        (pair_request, 1125),
        (pair_request, None),
    )
    responses = [
        {"city_id": 1, **response, "received_at": at("2021-01-03")}
        for response in base_responses
    ]
    tables = {
        "van_stops": stops((8, 1), (8, 1), (9, 1), (10, 1)),
        "router_responses": responses,
    }
    readiness = run("stream_route_readiness", "t stops attempts status", **tables)
    assert readiness == [(8, 2, 2, "ready"), (9, 1, 1, "failed"), (10, 1, 0, "waiting")]
    assert run("stream_pair_tour_results", "response_id km minutes", **tables) == [
        (4, 1.12, 1.0)
    ]
