"""Station pairs and the round-trip tour from the depot through each pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators import CITY_KEYS
from dockflow.operators.costs import LEG_KEYS, LEG_COORDINATES, with_both_legs
from dockflow.operators.groups import all_groups_fit
from dockflow.operators.ranking import number_rows, top_k_per_group
from dockflow.operators.shifts import with_tour_units
from dockflow.runtime import materialize, spread

_TILE_SIZE = 256


def station_pairs(
    stations: DataFrame,
    by: Sequence[str] = CITY_KEYS,
    order: Sequence[str] = ("station_id",),
    tile: int = _TILE_SIZE,
    groups_fit: bool | None = None,
) -> DataFrame:
    """Return all unordered station pairs per group as structs ``a`` and ``b``, with a zero-based ``pair_id``.

    Intended for jobs that output the full pair table. The upper triangle of the pair matrix is split into square
    tiles and equi-joined on the tile keys, which distributes a large city across many tasks. Pass ``groups_fit``
    to skip the size check if it is already known whether every group fits in one task.
    """
    if groups_fit is None:
        stations = materialize(stations)
        groups_fit = all_groups_fit(stations, by)
    numbered = number_rows(stations, by, {"position": order}, groups_fit=groups_fit)
    if groups_fit:
        with_counts = numbered.withColumn(
            "n", F.count("*").over(Window.partitionBy(*by))
        )
    else:
        with_counts = numbered.join(
            numbered.groupBy(*by).agg(F.expr("count(*) AS n")), list(by)
        )
    tiled = with_counts.select(
        *by,
        "n",
        F.struct(*numbered.drop(*by).columns).alias("member"),
        F.expr(f"position div {tile} AS tile"),
    )
    left = tiled.selectExpr(
        *by,
        "n",
        "member AS a",
        "tile AS a_tile",
        f"explode(sequence(tile, (n - 1) div {tile})) AS b_tile",
    )
    right = tiled.selectExpr(
        *by, "member AS b", "tile AS b_tile", "explode(sequence(0L, tile)) AS a_tile"
    )
    join_keys = [*by, "a_tile", "b_tile"]
    return (
        spread(left, *join_keys)
        .join(spread(right, *join_keys), join_keys)
        .filter("a.position < b.position")
        .selectExpr(
            *by,
            "a.position * (2 * n - a.position - 3) div 2 + b.position - 1 AS pair_id",
            "a",
            "b",
        )
    )


def directed_pairs(locations: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Return a leg in each direction for every pair of locations in a group, with endpoint coordinates."""
    pairs = station_pairs(
        locations.select(*by, "station_id", "latitude", "longitude"), by
    )
    return _pairs_to_legs(pairs.selectExpr(*by, "stack(2, a, b, b, a) AS (a, b)"), by)


def self_pairs(locations: DataFrame, by: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Return the leg from each location to itself."""
    return _pairs_to_legs(
        locations.selectExpr(*by, "struct(*) AS a", "struct(*) AS b"), by
    )


def _pairs_to_legs(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    fields = (
        "a.station_id",
        "b.station_id",
        "a.latitude",
        "a.longitude",
        "b.latitude",
        "b.longitude",
    )
    return pairs.select(
        *by,
        *(
            F.col(field).alias(name)
            for field, name in zip(fields, LEG_KEYS + LEG_COORDINATES)
        ),
    )


def with_depot_legs(
    stations: DataFrame, cities: DataFrame, roads: DataFrame
) -> DataFrame:
    """Add the legs from (``outward``) and to (``homeward``) the depot, null if missing from the two-way ``roads``.

    Looking them up once per station, before pairing, avoids two of the three joins that each pair would need.
    """
    with_depot = stations.join(cities.select("city_id", "depot_id"), "city_id")
    return with_both_legs(
        with_depot, roads, "depot_id", "station_id", "outward", "homeward"
    ).drop("depot_id")


def pair_tours(pairs: DataFrame, roads: DataFrame) -> DataFrame:
    """Select the faster tour direction for each station pair with depot legs. Ties visit the smaller id first."""

    def tour_sql(first: str, second: str) -> str:
        duration_sql, distance_sql = (
            f"{first}.outward.{unit} + {first}_to_{second}.{unit} + {second}.homeward.{unit}"
            for unit in ("deciseconds", "decimetres")
        )
        totals_sql = f"struct({duration_sql} AS deciseconds, {first}_id AS first_id, {distance_sql} AS decimetres)"
        return f"if({duration_sql} IS NULL, NULL, {totals_sql})"

    keyed_pairs = pairs.selectExpr("*", "a.station_id AS a_id", "b.station_id AS b_id")
    tours = (
        with_both_legs(keyed_pairs, roads, "a_id", "b_id", "a_to_b", "b_to_a")
        .withColumn(
            "best", F.expr(f"least({tour_sql('a', 'b')}, {tour_sql('b', 'a')})")
        )
        .selectExpr(
            "*",
            "best.decimetres / 10 AS distance_m",
            "best.deciseconds / 10 AS duration_s",
        )
    )
    return with_tour_units(tours).selectExpr(
        *pairs.columns,
        "a_id",
        "b_id",
        "double(km) AS km",
        "double(minutes) AS minutes",
        "2 - int(best.first_id = a_id) AS a_position",
        "2 - int(best.first_id = b_id) AS b_position",
    )


def find_best_partners(stations: DataFrame, legs: DataFrame, k: int) -> DataFrame:
    """Return each station's top ``k`` partners by time saved on a shared tour. ``stations`` must have depot legs.

    A shared tour needs a road between the two stations, so candidates come from ``legs`` rather than all pairs.
    """
    reachable = stations.filter("outward IS NOT NULL AND homeward IS NOT NULL")
    origins, destinations = (
        reachable.selectExpr(
            "city_id",
            f"station_id AS {prefix}_id",
            f"outward.deciseconds AS {prefix}_out",
            f"homeward.deciseconds AS {prefix}_home",
        )
        for prefix in ("from", "to")
    )
    savings = (
        legs.filter("from_id != to_id")
        .join(origins, "from_id")
        .join(destinations, ["city_id", "to_id"])
        .selectExpr(
            "*", "stack(2, from_id, to_id, to_id, from_id) AS (station_id, partner_id)"
        )
        .groupBy("city_id", "station_id", "partner_id")
        .agg(
            F.expr("min(from_out + from_home + to_out + to_home) AS separate"),
            F.expr("min(from_out + deciseconds + to_home) AS shared"),
        )
    )
    return top_k_per_group(
        savings,
        ["city_id", "station_id"],
        [F.expr("shared - separate"), "partner_id"],
        k,
    ).selectExpr(
        "city_id",
        "station_id",
        "position",
        "partner_id",
        "separate / 10 AS separate_s",
        "shared / 10 AS shared_s",
        "(separate - shared) / 10 AS saving_s",
    )
