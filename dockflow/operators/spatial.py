"""Exact radius and nearest-neighbour joins on the sphere.

Positions are bucketed into the cubic cells of a 3D grid and equi-joined on the cell ID. Unlike a latitude/longitude
grid, it has no discontinuity at the antimeridian and no distortion at the poles.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geodesy import EARTH_RADIUS_KM, sphere_km
from dockflow.operators.components import connected_components, label_edges
from dockflow.operators.ranking import first_per_group, top_k_per_group
from dockflow.operators.trips import filter_not_null
from dockflow.runtime import materialize

_UNIT_VECTOR_SQL = (
    "cos(radians(latitude)) * cos(radians(longitude))",
    "cos(radians(latitude)) * sin(radians(longitude))",
    "sin(radians(latitude))",
)
# The search radius on the unit sphere, padded slightly so that rounding errors can't exclude a neighbour.
_ANGULAR_RADIUS_SQL = f"(radius_km * {1.000001 / EARTH_RADIUS_KM:e})"

_MAX_RADIUS_KM = math.ceil(math.pi * EARTH_RADIUS_KM)
_INITIAL_RADIUS_KM = 1.0
_RADIUS_GROWTH_FACTOR = 8
_SMALL_GROUP_THRESHOLD = 64
# Two cells with at most _FEW_PAIRS point pairs are compared by brute force. Others are split into _PARTS per axis.
_FEW_PAIRS, _PARTS = 256, 4
# A bounding box on the unit sphere narrower than this is a single point at double precision.
_POINT_TOLERANCE = 1e-15


def _grid_cell_sql(offsets: Sequence[int]) -> str:
    """Build SQL for the grid cell ID of a position shifted by ``offsets`` radii.

    A cell is two radii wide, so a search circle intersects at most eight cells.
    """
    return f"xxhash64({', '.join(f'floor((({axis} + 1) / {_ANGULAR_RADIUS_SQL} + {offset}) / 2)' for axis, offset in zip(_UNIT_VECTOR_SQL, offsets))})"


def join_within_radius(
    points: DataFrame, places: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join each point to the places in its group within ``radius_km``, adding their distance ``km``.

    Both sides must have ``latitude``, ``longitude`` and the group's ``radius_km``. The other columns of ``places`` are
    kept, so their names must not collide with those of ``points``.
    """
    corner_cells_sql = ", ".join(
        _grid_cell_sql(offsets) for offsets in product((-1, 1), repeat=3)
    )
    shared_cols = [*by, "cube", "latitude", "longitude"]
    places = places.selectExpr(
        "*", f"explode(array_distinct(array({corner_cells_sql}))) AS cube"
    ).drop("radius_km")
    places = places.withColumnsRenamed({name: f"place_{name}" for name in shared_cols})
    km = sphere_km("latitude", "longitude", "place_latitude", "place_longitude")
    condition = F.expr(
        " AND ".join(f"{key} = place_{key}" for key in (*by, "cube"))
    ) & (km <= F.col("radius_km"))
    joined = (
        points.selectExpr("*", f"{_grid_cell_sql((0, 0, 0))} AS cube")
        .join(places, condition, how)
        .withColumn("km", km)
    )
    return joined.drop("cube", *(f"place_{name}" for name in shared_cols))


def with_radius(rows: DataFrame, radius_m: float) -> DataFrame:
    return rows.withColumn("radius_km", F.lit(radius_m / 1000))


def top_k_per_location(
    places: DataFrame, place_id_col: str, by: Sequence[str] = (), k: int = 1
) -> DataFrame:
    """Keep the ``k`` smallest IDs at each location. Distance ties are broken by ID, so the rest are never nearest."""
    return top_k_per_group(
        places, [*by, "latitude", "longitude"], [place_id_col], k
    ).drop("position")


def find_nearest_places(
    points: DataFrame,
    places: DataFrame,
    by: Sequence[str],
    point_id_col: str,
    place_id_col: str,
    k: int,
) -> DataFrame:
    """Return each point's ``k`` nearest places in its group, at any distance, with ``km`` and zero-based ``position``.

    The search radius starts small and grows only for points that still have too few neighbours. A group with
    few places starts at the maximum radius and is resolved in the first pass.
    """
    points, places = (
        filter_not_null(df, "latitude", "longitude") for df in (points, places)
    )
    places = materialize(top_k_per_location(places, place_id_col, by, k))
    search_params = places.groupBy(*by).agg(
        F.expr(f"least(count(*), {k}) AS wanted"),
        F.expr(
            f"double(if(count(*) <= {_SMALL_GROUP_THRESHOLD}, {_MAX_RADIUS_KM}, {_INITIAL_RADIUS_KM})) AS radius_km"
        ),
    )
    places, pending = places.join(search_params.drop("wanted"), list(by)), points.join(
        search_params, list(by)
    )
    point_keys = [*by, point_id_col]
    next_radius = F.col("radius_km") * _RADIUS_GROWTH_FACTOR
    results = []
    while True:
        nearest = materialize(
            top_k_per_group(
                join_within_radius(pending, places, by),
                point_keys,
                ["km", place_id_col],
                k,
            )
        )
        resolved = nearest.filter("position = wanted - 1").select(*point_keys)
        pending = materialize(
            pending.join(resolved, point_keys, "left_anti").withColumn(
                "radius_km", next_radius
            )
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, results, nearest).drop(
                "wanted", "radius_km"
            )
        results.append(nearest.join(resolved, point_keys, "left_semi"))
        places = places.withColumn("radius_km", next_radius)


def build_neighbour_edges(stations: DataFrame, radius_m: float) -> DataFrame:
    """Build edges that connect, directly or transitively, any two stations within ``radius_m`` of each other.

    Stations in a grid cell half that wide are all neighbours, so each is linked to its cell's representative (the first
    station), and representatives within range are linked to each other. That is enough to connect a dense cluster.
    Only nearby cells that remain in different components are searched for a pair within range.
    """
    bucketed = with_radius(stations, radius_m / 4).selectExpr(
        *stations.columns, f"{_grid_cell_sql((0, 0, 0))} AS small_cube"
    )
    representatives = materialize(
        first_per_group(bucketed, ["small_cube"], ["station_id"]).withColumnRenamed(
            "station_id", "dst"
        )
    )
    members = bucketed.join(representatives.select("small_cube", "dst"), "small_cube")
    # A station is at most one cell diagonal from its cell's representative.
    search_points = with_radius(
        representatives.select("dst", "latitude", "longitude"),
        radius_m * (1.001 + math.sqrt(3)),
    )
    candidates = materialize(
        join_within_radius(
            search_points.withColumnRenamed("dst", "src"), search_points
        ).select("src", "dst", "km")
    )
    direct_edges = candidates.filter(F.col("km") <= radius_m / 1000).drop("km")
    unconnected = label_edges(
        candidates, connected_components(direct_edges), by=()
    ).filter("src_label < dst_label")
    positions = members.selectExpr("dst AS cell", "latitude", "longitude").distinct()
    bridging_edges = filter_cell_pairs_by_distance(
        unconnected.select("src", "dst"), positions, radius_m
    )
    return (
        members.select("station_id", "dst")
        .union(direct_edges)
        .union(bridging_edges)
        .toDF("src", "dst")
        .filter("src != dst")
    )


def filter_cell_pairs_by_distance(
    pairs: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Keep cell ``pairs`` (src, dst) whose closest ``positions`` (cell, latitude, longitude) are within ``radius_m``.

    A pair is pruned if its bounding boxes are farther apart, and accepted immediately if its sample positions are
    within range. Otherwise both cells are subdivided and the checks repeat on the smaller boxes. A pair leaves the
    search as soon as any of its boxes match. Positions are compared pairwise only between boxes with few points.
    """

    def is_within_radius(a: str, b: str) -> Column:
        return (
            sphere_km(
                f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude"
            )
            <= radius_m / 1000
        )

    def join_both_cells(rows: DataFrame, cell_df: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(
                cell_df.select("cell", column).toDF(f"{side}_cell", f"{side}_{column}"),
                f"{side}_cell",
            )
        return rows

    axes = range(len(_UNIT_VECTOR_SQL))
    min_sql, max_sql = (
        ", ".join(f"{bound}(at[{axis}])" for axis in axes) for bound in ("min", "max")
    )
    box_sql = f"struct(array({min_sql}) AS low, array({max_sql}) AS high, count(*) AS size, min(place) AS sample) AS box"
    squared_gaps = [
        f"pow(greatest(0, a_box.low[{n}] - b_box.high[{n}], b_box.low[{n}] - a_box.high[{n}]), 2)"
        for n in axes
    ]
    width_sql = (
        f"greatest({', '.join(f'box.high[{axis}] - box.low[{axis}]' for axis in axes)})"
    )
    index_exprs = (
        f"least(floor((at[{axis}] - box.low[{axis}]) / {width_sql} * {_PARTS}), {_PARTS - 1})"
        for axis in axes
    )
    subcell_sql = f"if({width_sql} > {_POINT_TOLERANCE}, xxhash64(cell, {', '.join(index_exprs)}), cell) AS part"

    points = positions.selectExpr(
        "cell",
        "struct(latitude, longitude) AS place",
        f"array({', '.join(_UNIT_VECTOR_SQL)}) AS at",
    )
    pairs = materialize(
        pairs.selectExpr("src", "dst", "src AS a_cell", "dst AS b_cell")
    )
    results = [pairs.select("src", "dst").limit(0)]
    while not pairs.isEmpty():
        points = materialize(
            points.join(
                pairs.selectExpr("explode(array(a_cell, b_cell)) AS cell"),
                "cell",
                "semi",
            )
        )
        boxes = points.groupBy("cell").agg(F.expr(box_sql))
        candidates = materialize(
            with_radius(join_both_cells(pairs, boxes, "box"), radius_m)
            .filter(f"sqrt({' + '.join(squared_gaps)}) <= {_ANGULAR_RADIUS_SQL}")
            .withColumn("is_sure", is_within_radius("a_box.sample", "b_box.sample"))
            .selectExpr(
                *pairs.columns,
                "is_sure",
                f"double(a_box.size) * b_box.size <= {_FEW_PAIRS} AS is_few",
            )
        )
        pairwise_matches = join_both_cells(
            candidates.filter("is_few AND NOT is_sure"), points, "place"
        ).filter(is_within_radius("a_place", "b_place"))
        matches = (
            candidates.filter("is_sure")
            .select("src", "dst")
            .union(pairwise_matches.select("src", "dst"))
        )
        results.append(materialize(matches.distinct()))
        deduplicated = points.join(boxes, "cell").filter(
            f"{width_sql} > {_POINT_TOLERANCE} OR place = box.sample"
        )
        subdivided = deduplicated.selectExpr("cell", "place", "at", subcell_sql)
        unresolved = candidates.filter("NOT is_few").join(
            results[-1], ["src", "dst"], "anti"
        )
        subcell_pairs = join_both_cells(
            unresolved, subdivided.select("cell", "part").distinct(), "part"
        )
        pairs = materialize(
            subcell_pairs.selectExpr(
                "src", "dst", "a_part AS a_cell", "b_part AS b_cell"
            )
        )
        points = subdivided.selectExpr("part AS cell", "place", "at")
    return reduce(DataFrame.union, results)
