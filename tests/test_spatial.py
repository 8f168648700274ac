"""Test grid-based spatial joins against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from dockflow.operators import spatial
from dockflow.plans.stations.nearby import colocated_station_sites
from tests.support import assert_matches_sql, haversine_km, collect_tuples, write_tables


def generate_positions(rng, count, first_id):
    """Generate random positions near the North Pole, across the antimeridian, near (0, 0) and worldwide."""
    bounding_boxes = [
        ((89.99, 90), (-180, 180)),
        ((10, 10.02), (179.99, 180.01)),
        ((-0.01, 0.01),) * 2,
        ((-90, 90), (0, 360)),
    ]
    sampled_boxes = rng.choices(bounding_boxes, [5, 5, 5, 1], k=count)
    return [
        (
            first_id + n,
            rng.uniform(*lat_range),
            (rng.uniform(*lon_range) + 180) % 360 - 180,
        )
        for n, (lat_range, lon_range) in enumerate(sampled_boxes)
    ]


def table(spark, rows, id_col):
    return spark.createDataFrame(
        rows, f"{id_col} bigint, latitude double, longitude double"
    )


def test_radius_join_returns_each_matching_pair_once(spark):
    rng = Random(6)
    points = generate_positions(rng, 200, 0)
    places = generate_positions(rng, 200, 1000)
    join_inputs = (
        spatial.with_radius(table(spark, *side), 400)
        for side in ((points, "point"), (places, "place"))
    )
    expected = [
        (p, q)
        for p, *point_coords in points
        for q, *place_coords in places
        if haversine_km(*point_coords, *place_coords) <= 0.4
    ]
    assert len(expected) > 500
    assert (
        collect_tuples(spatial.join_within_radius(*join_inputs), "point", "place")
        == expected
    )


def test_finds_nearest_places_at_any_distance(spark):
    rng = Random(7)
    points, places = [
        *generate_positions(rng, 60, 0),
        (99, -90.0, 0.0),
    ], generate_positions(rng, 150, 1000)
    places += [(2000 + n, *points[0][1:]) for n in range(5)]
    join_inputs = (
        table(spark, *side).selectExpr("*", "1 AS g")
        for side in ((points, "point"), (places, "place"))
    )
    expected = [
        (point, rank, place)
        for point, *point_coords in points
        for rank, (_, place) in enumerate(
            sorted(
                (haversine_km(*point_coords, *place_coords), q)
                for q, *place_coords in places
            )[:3]
        )
    ]
    assert (
        collect_tuples(
            spatial.find_nearest_places(*join_inputs, ["g"], "point", "place", 3),
            "point",
            "position",
            "place",
        )
        == expected
    )


def test_colocated_sites_are_connected_components(spark, tmp_path):
    rng = Random(9)
    stations = [
        {
            "station_id": n,
            "coordinates": f"{rng.uniform(-0.004, 0.004):.5f},{rng.uniform(50, 50.005):.5f}",
        }
        for n in range(150)
    ]
    data = write_tables(tmp_path, stations=stations)
    sites_df = colocated_station_sites(spark, data)
    assert len(set(collect_tuples(sites_df, "site_size"))) > 4
    assert_matches_sql(sites_df.toArrow(), colocated_station_sites, data)


def test_neighbour_edge_count_is_linear_for_dense_cluster(spark):
    stations_df = spark.range(900).selectExpr(
        "id AS station_id", "id % 30 / 2e5 AS latitude", "id div 30 / 2e5 AS longitude"
    )
    assert 899 <= spatial.build_neighbour_edges(stations_df, 50).count() <= 900 * 8


@pytest.mark.parametrize("apart_m", [49.0, 50.2])
def test_adjacent_dense_cells_avoid_all_pairs_comparison(spark, monkeypatch, apart_m):
    # Two 10 m wide squares of 10,000 stations each, separated by apart_m metres.
    degrees_per_metre = 1 / 111_195.08
    longitude_expr = f"(id % 100 / 10 + id div 10000 * {9.9 + apart_m}) * {degrees_per_metre:e} AS longitude"
    latitude_expr = f"id div 100 % 100 / 10 * {degrees_per_metre:e} AS latitude"
    positions_df = spark.range(20_000).selectExpr(
        "id div 10000 AS cell", latitude_expr, longitude_expr
    )
    row_counts = []
    original_materialize = spatial.materialize

    def materialize_and_count(rows):
        rows = original_materialize(rows)
        row_counts.append(rows.count() * ("is_few" in rows.columns))
        return rows

    monkeypatch.setattr(spatial, "materialize", materialize_and_count)
    edges_df = spatial.filter_cell_pairs_by_distance(
        spark.sql("SELECT 0L AS src, 1L AS dst"), positions_df, 50
    )
    assert collect_tuples(edges_df) == [(0, 1)] * (apart_m <= 50)
    assert sum(row_counts) * spatial._FEW_PAIRS < 0.02 * 10_000**2


def test_dense_cell_distance_filter_matches_brute_force(spark):
    rng = Random(10)
    centres = [
        (60 + rng.uniform(0, 0.0012), 179.999 + rng.uniform(0, 0.0024))
        for _ in range(12)
    ] + [(90, 0)] * 2
    cells = [
        [
            (
                min(y + rng.uniform(0, 2e-4), 90.0),
                (x + rng.uniform(0, 4e-4) + 180) % 360 - 180,
            )
            for _ in range(60)
        ]
        for y, x in centres
    ]
    pairs = list(combinations(range(len(cells)), 2))
    expected = [
        (a, b)
        for a, b in pairs
        if any(haversine_km(*p, *q) <= 0.05 for p in cells[a] for q in cells[b])
    ]
    positions_df = table(
        spark,
        [(cell, *point) for cell, points in enumerate(cells) for point in points],
        "cell",
    )
    assert 5 < len(expected) < 60
    assert (
        collect_tuples(
            spatial.filter_cell_pairs_by_distance(
                spark.createDataFrame(pairs, "src long, dst long"), positions_df, 50
            )
        )
        == expected
    )
