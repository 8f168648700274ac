"""Small synthetic test tables with many nulls, duplicates, ties and boundary values."""

import json
from datetime import date, datetime, timedelta
from random import Random

NAMES = [
    "Quay",
    "quay",
    " Quay ",
    'The "Old", Mill',
    "Écluse",
    "Écluse",
    "🚲 Park",
    "￮",
    "a\\b",
    "#1",
    "",
]

# City 1 straddles longitude 0 and the equator, city 2 the date line, and city 3 is missing from ``cities``.
CENTRES = {1: (0.0, 0.0), 2: (-16.5, 179.999), 3: (55.95, -3.19)}
STATIONS = {1: range(1, 17), 2: range(21, 28), 3: range(31, 35)}
DEPOTS = {1: -1, 2: 900}
DAYS = [
    date(2020, 11, 22),
    date(2020, 12, 2),
    *(date(2020, 12, 27) + timedelta(n) for n in (0, 7, 8, 15)),
]
HOURS = [0, 2, 16, 16, 23]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    positions = {
        station: _generate_nearby_point(rng, CENTRES[city], 0.004)
        for city in STATIONS
        for station in STATIONS[city]
    }
    positions.update(
        {
            1: (0.000015, -0.000004),
            2: (0.0002, -0.0005),
            3: (0.0002, -0.0005),
            4: (0.0001, -0.0003),
        }
    )
    stops = _generate_van_stops(rng)
    return {
        "trips": _generate_trips(rng, positions),
        "trip_files": [],
        "stop_files": [],
        "cities": [
            {
                "city_id": 1,
                "depot_id": DEPOTS[1],
                "depot_latitude": -0.0,
                "depot_longitude": 0.00001234567,
            },
            {
                "city_id": 2,
                "depot_id": DEPOTS[2],
                "depot_latitude": -16.512345,
                "depot_longitude": 180.0,
            },
            {
                "city_id": 4,
                "depot_id": 901,
                "depot_latitude": 90.0,
                "depot_longitude": 3.0,
            },
        ],
        "stations": _generate_stations(rng, positions),
        "station_regions": [
            {
                "station_id": rng.choice([*STATIONS[1], *STATIONS[2], 999]),
                "region": rng.choice([0, 1, 1, 2, 2, 4]),
            }
            for _ in range(30)
        ],
        "van_stops": stops,
        "road_legs": _generate_road_legs(rng),
        "router_responses": _generate_responses(rng, stops),
        "fuel_prices": [
            {"price_date": DAYS[1], "price_per_litre": 1.25},
            {"price_date": date(2021, 1, 1), "price_per_litre": 1.199},
        ],
        "station_docks": [
            {"station_id": n, "docks": [5, 6, None, 80][n % 4]}
            for n in (*range(1, 24), 999)
        ],
        "vans": _generate_vans(rng, stops),
    }


def _maybe_null(rng: Random, value: object, null_probability: float = 0.06) -> object:
    return None if rng.random() < null_probability else value


def _generate_nearby_point(
    rng: Random, centre: tuple[float, float], max_offset_deg: float
) -> tuple[float, float]:
    latitude, longitude = (
        coordinate + rng.uniform(-max_offset_deg, max_offset_deg)
        for coordinate in centre
    )
    return round(latitude, 6), round((longitude + 180) % 360 - 180, 6)


def _generate_trips(rng: Random, positions: dict) -> list[dict]:
    rows_by_key = {}
    for _ in range(700):
        city = rng.choice([1, 1, 1, 1, 2, 2, 3])
        day = rng.choice([*DAYS, date(2021, 3, 14)])
        start = datetime(
            day.year, day.month, day.day, rng.choice(HOURS), rng.randrange(0, 60, 10)
        )
        end = start + timedelta(
            seconds=rng.choice([-60, 0, 0.000001, 600, 600, 1200.5, 86400, 86400.25])
        )
        trip = {"started_at": start, "ended_at": end}
        for side in ("start", "end"):
            ids = STATIONS[city if rng.random() < 0.98 else 1]
            station = (
                ids[0] if side == "start" and rng.random() < 0.5 else rng.choice(ids)
            )
            position = rng.choices(
                [
                    positions[station],
                    _generate_nearby_point(rng, positions[station], 0.003),
                    (0.0, 0.0),
                ],
                [12, 2, 1],
            )
            trip[f"{side}_station_id"] = station
            trip[f"{side}_station_name"] = NAMES[
                (station + (rng.random() < 0.3)) % len(NAMES)
            ]
            trip[f"{side}_station_latitude"], trip[f"{side}_station_longitude"] = (
                position[0]
            )
        key = {
            "trip_id": rng.randrange(1500),
            "received_at": end + timedelta(hours=rng.choice([0, 1, 2, 200])),
        }
        rows_by_key[tuple(key.values())] = {
            **key,
            "city_id": city,
            **{k: _maybe_null(rng, v) for k, v in trip.items()},
        }
    rows = list(rows_by_key.values())
    return rows + rng.choices(rows, k=60)


def _generate_stations(rng: Random, positions: dict) -> list[dict]:
    rows_by_key = {}
    for city, ids in STATIONS.items():
        for station in [*ids[:-1], *rng.choices(ids[:-1], k=len(ids))]:
            latitude, longitude = rng.choices(
                [
                    positions[station],
                    _generate_nearby_point(rng, positions[station], 0.001),
                ],
                [5, 1],
            )[0]
            candidates = [
                f"{longitude:.5f},{latitude:.5f}",
                "nan,nan",
                "1.5,nan",
                "inf,2",
            ]
            coordinates = rng.choices(candidates, [20, 2, 1, 1])
            key = {
                "station_id": station,
                "coordinates": coordinates[0],
                "station_name": rng.choice(NAMES),
            }
            assigned_city = city if rng.random() < 0.9 else 2
            rows_by_key[tuple(key.values())] = {
                **key,
                "trip_count": rng.choice([0, 5, 5, 9]),
                "city_id": assigned_city,
            }
    return list(rows_by_key.values())


def _generate_van_stops(rng: Random) -> list[dict]:
    rows = [
        {
            "city_id": 1,
            "region": 1,
            "plan_date": DAYS[3],
            "t": 12,
            "station_id": station,
        }
        for station in STATIONS[1]
    ]
    rows.append(
        {"city_id": 1, "region": 9, "plan_date": DAYS[0], "t": None, "station_id": None}
    )
    for _ in range(320):
        city = rng.choice([1, 1, 1, 2, 3])
        rows.append(
            {
                "city_id": city,
                "region": rng.choice([1, 2]),
                "plan_date": rng.choice(DAYS[:4]),
                "t": _maybe_null(rng, rng.choice([*HOURS, *HOURS, -1, 24])),
                "station_id": _maybe_null(rng, rng.choice([*STATIONS[city], 999])),
            }
        )
    rng.shuffle(rows)
    return [{**row, "stop_id": 5000 - 7 * index} for index, row in enumerate(rows)]


def _generate_vans(rng: Random, stops: list[dict]) -> list[dict]:
    """Generate vans whose shifts overlap, leave gaps or last one hour. The last region in ``stops`` has no van."""
    regions = [
        *sorted({(stop["city_id"], stop["region"]) for stop in stops})[:-1],
        (4, 1),
    ]
    shifts = [(0, 23), (0, 2), (1, 1), (1, 16), (15, 15), (17, 23), (16, 22)]
    fleet = [
        (*region, rng.choice([4, 24]), *shift)
        for region in regions
        for shift in rng.sample(shifts, 3)
    ]
    columns = ("van_id", "city_id", "region", "capacity", "first_hour", "last_hour")
    return [dict(zip(columns, (van_id, *van))) for van_id, van in enumerate(fleet)]


def _generate_road_legs(rng: Random) -> list[dict]:
    nodes_per_city = [[depot, *STATIONS[city]] for city, depot in DEPOTS.items()]
    pairs = [
        (a, b)
        for nodes in nodes_per_city
        for a in nodes
        for b in nodes
        if rng.random() < 0.9
    ]
    rows = [
        {
            "from_id": a,
            "to_id": b,
            "distance_m": _maybe_null(
                rng, rng.choice([0.0, 0.1, 125.0, 250.0, 1000.5, 1001.5, 6250.0]), 0.03
            ),
            "duration_s": _maybe_null(
                rng, rng.choice([0.0, 0.1, 0.2, 0.3, 60.0, 60.3, 1800.0]), 0.03
            ),
        }
        for a, b in [*pairs, (1, 31), (31, 32), (32, 33)]
    ]
    return rows + rng.choices(rows, k=20)


def _generate_responses(rng: Random, stops: list[dict]) -> list[dict]:
    rows = []
    for response_id in range(300):
        kind = rng.choice(["hourly", "hourly", "pair", "leg", "Pair"])
        stop = rng.choice(stops)
        ids = rng.choices(
            [*STATIONS[stop["city_id"]][:6], 999],
            k=rng.randrange(5) if kind == "hourly" else 2,
        )
        request = (
            {"station_ids": ids, **stop}
            if kind == "hourly"
            else {"a_id": ids[0], "b_id": ids[1]}
        )
        rows.append(
            {
                **{
                    name: _maybe_null(rng, value, 0.03)
                    for name, value in request.items()
                },
                "response_id": response_id,
                "city_id": stop["city_id"],
                "kind": kind,
                "received_at": datetime(2021, 1, rng.randint(1, 3), rng.randrange(24)),
                "body": _generate_response_body(
                    rng,
                    "routes" if (kind == "leg") == (rng.random() < 0.9) else "trips",
                    len(ids),
                ),
            }
        )
    return rows


def _generate_response_body(
    rng: Random, results_key: str, num_stops: int
) -> str | None:
    def generate_metrics() -> dict:
        distance = rng.choice(
            [0, 50, 150, 1005, 1015.0, 6250, 31250.0, 62500, 987.6, 987.6, "12", None]
        )
        return {
            "distance": distance,
            "duration": rng.choice([0.3, 0.9, 59.9, 60, 60, 1234.5, 1234.5, True]),
        }

    waypoint_indices = [0, *rng.sample(range(1, num_stops + 1), num_stops)]
    response = {
        "waypoints": [
            {"waypoint_index": i} if rng.random() < 0.9 else {"name": 'A "road"'}
            for i in waypoint_indices
        ],
        **rng.choice(
            [
                {},
                {},
                {"trips": []},
                {"routes": [generate_metrics()]},
                {"waypoints": None},
            ]
        ),
        results_key: [
            {
                **generate_metrics(),
                "legs": [
                    generate_metrics() for _ in range(num_stops - (rng.random() < 0.2))
                ],
            },
            generate_metrics(),
        ],
        "code": rng.choices(["Ok", "ok", "NoTrips", None], [20, 1, 1, 1])[0],
    }
    text = json.dumps(response, indent=rng.choice([None, 2]))
    malformed = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "{}",
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        str(response),
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.2
        else rng.choice([text, f"\n {text} \n"])
    )
