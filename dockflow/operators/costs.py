"""Driving costs between locations. Legs are directed: the reverse leg is never used as a fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.defaults import DETOUR_FACTOR, VAN_SPEED_KMH
from dockflow.functions import units
from dockflow.functions.geodesy import sphere_km
from dockflow.operators import CITY_KEYS
from dockflow.operators.ranking import with_row_numbers
from dockflow.operators.trips import filter_not_null

LEG_KEYS = ("from_id", "to_id")
LEG_COORDINATES = ("from_latitude", "from_longitude", "to_latitude", "to_longitude")

# Below this distance, a few metres of coordinate error would dominate the detour ratio.
_MIN_DETOUR_KM = 0.1


def get_drivable_legs(road_legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct legs with both a distance and a duration, as integer ``decimetres`` and ``deciseconds``."""
    return _to_fixed_point(road_legs, by).distinct()


def build_two_way_roads(road_legs: DataFrame) -> DataFrame:
    """Return one row per (``low_id``, ``high_id``) pair with its drivable ``up`` and ``down`` legs, null if missing.

    This lets a job that needs both directions shuffle and join the legs once instead of twice.
    """
    leg_sql = "struct(deciseconds, decimetres)"
    return (
        filter_not_null(_to_fixed_point(road_legs), *LEG_KEYS)
        .groupBy(
            F.least(*LEG_KEYS).alias("low_id"), F.greatest(*LEG_KEYS).alias("high_id")
        )
        .agg(
            F.expr(f"min({leg_sql}) FILTER (WHERE from_id <= to_id) AS up"),
            F.expr(f"min({leg_sql}) FILTER (WHERE from_id >= to_id) AS down"),
        )
    )


def with_both_legs(
    df: DataFrame,
    roads: DataFrame,
    start_col: str,
    end_col: str,
    forward_col: str,
    reverse_col: str,
) -> DataFrame:
    """Add the forward and reverse legs between ``start_col`` and ``end_col``, from ``build_two_way_roads`` output."""
    join_condition = F.expr(
        f"low_id = least({start_col}, {end_col}) AND high_id = greatest({start_col}, {end_col})"
    )
    leg_cols = {
        name: F.expr(
            f"CASE WHEN {origin} <= {target} THEN up WHEN {origin} > {target} THEN down END"
        )
        for name, origin, target in (
            (forward_col, start_col, end_col),
            (reverse_col, end_col, start_col),
        )
    }
    return (
        df.join(roads, join_condition, "left")
        .withColumns(leg_cols)
        .drop(*roads.columns)
    )


def _to_fixed_point(road_legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    metrics = units.to_tenths("distance_m").alias("decimetres"), units.to_tenths(
        "duration_s"
    ).alias("deciseconds")
    return filter_not_null(road_legs, "distance_m", "duration_s").select(
        *by, *LEG_KEYS, *metrics
    )


def get_legs_with_metric(road_legs: DataFrame, metric_col: str) -> DataFrame:
    """Return the distinct legs where ``metric_col`` is not null."""
    return (
        filter_not_null(road_legs, metric_col).select(*LEG_KEYS, metric_col).distinct()
    )


def validate_legs(road_legs: DataFrame) -> DataFrame:
    """Deduplicate legs and add a status (``ok``, ``self`` or ``blank``), an occurrence count and a return-leg flag."""
    status_sql = """
        CASE WHEN from_id = to_id THEN 'self' WHEN distance_m IS NULL OR duration_s IS NULL THEN 'blank' ELSE 'ok' END
    """
    # Both directions of a pair share a window partition of at most two rows.
    valid_directions_sql = "count_if(status != 'blank') OVER (PARTITION BY least(from_id, to_id), greatest(from_id, to_id))"
    return (
        road_legs.groupBy(*LEG_KEYS, "distance_m", "duration_s")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *LEG_KEYS,
            "status",
            "CASE status WHEN 'ok' THEN distance_m WHEN 'self' THEN 0 END AS distance_m",
            "CASE status WHEN 'ok' THEN duration_s WHEN 'self' THEN 0 END AS duration_s",
            "copies",
            f"{valid_directions_sql} > int(status = 'ok') AS has_return",
        )
    )


def upsert_legs(legs: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert router responses (one per pair) into the legs. Only a newer ``response_id`` updates an existing leg."""
    updates = responses.selectExpr(
        "a_id AS from_id",
        "b_id AS to_id",
        "struct(distance_m, duration_s, response_id) AS new",
    )
    existing = legs.selectExpr(
        *LEG_KEYS, "struct(distance_m, duration_s, response_id) AS old"
    ).distinct()
    change_sql = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL OR new.response_id <= old.response_id THEN 'kept'
             ELSE 'updated' END
    """
    merged = existing.join(updates, list(LEG_KEYS), "full").withColumn(
        "change", F.expr(change_sql)
    )
    return merged.selectExpr(
        *LEG_KEYS, "if(change = 'kept', old, new) AS leg", "change"
    ).select(*LEG_KEYS, "leg.*", "change")


def with_road_distance(paths: DataFrame, road_legs: DataFrame) -> DataFrame:
    """Add ``distance_km`` to path counts: 0 for a round trip, null if the road distance is unknown."""
    distances = get_legs_with_metric(road_legs, "distance_m").toDF(
        "start_station_id", "end_station_id", "distance_m"
    )
    km = F.when(F.expr("start_station_id = end_station_id"), 0.0).otherwise(
        units.to_kilometres("distance_m", 3)
    )
    joined = paths.join(distances, ["start_station_id", "end_station_id"], "left")
    return joined.select(*paths.columns, km.cast("double").alias("distance_km"))


def with_leg_coordinates(
    legs: DataFrame, locations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the coordinates of each leg's endpoints. Drop legs with an endpoint missing from ``locations``."""
    for prefix in ("from", "to"):
        coords = locations.select(*by, "station_id", "latitude", "longitude")
        legs = legs.join(
            coords.toDF(
                *by, f"{prefix}_id", f"{prefix}_latitude", f"{prefix}_longitude"
            ),
            [*by, f"{prefix}_id"],
        )
    return legs


def with_travel_costs(
    legs: DataFrame,
    road_legs: DataFrame,
    detour_factor: float = DETOUR_FACTOR,
    speed_kmh: float = VAN_SPEED_KMH,
) -> DataFrame:
    """Add road distance and duration, falling back to an estimate from the leg's coordinates flagged ``is_estimated``."""
    estimated_m = units.estimate_road_metres(sphere_km(*LEG_COORDINATES), detour_factor)
    roads = filter_not_null(road_legs, "distance_m", "duration_s").filter(
        "from_id != to_id"
    )
    leg_costs = legs.join(
        roads.select(*LEG_KEYS, "distance_m", "duration_s").distinct(),
        list(LEG_KEYS),
        "left",
    ).withColumns(
        {
            "distance_m": F.coalesce("distance_m", estimated_m),
            "duration_s": F.coalesce(
                "duration_s", units.driving_seconds(estimated_m, speed_kmh)
            ),
            "is_estimated": F.expr("distance_m IS NULL AND from_id != to_id"),
        }
    )
    return leg_costs.select(
        *legs.drop(*LEG_COORDINATES).columns, "distance_m", "duration_s", "is_estimated"
    )


def get_depot_locations(cities: DataFrame) -> DataFrame:
    """Return the depots using the station location schema. Depots and stations share one id space."""
    return cities.selectExpr(
        "city_id",
        "depot_id AS station_id",
        "depot_latitude AS latitude",
        "depot_longitude AS longitude",
    )


def rank_detours(od: DataFrame, stations: DataFrame, road_legs: DataFrame) -> DataFrame:
    """Rank each city's origin-destination pairs by the ratio of road to straight-line distance, highest first."""
    od_legs = od.withColumnsRenamed(
        {"start_station_id": "from_id", "end_station_id": "to_id"}
    )
    detours = (
        with_leg_coordinates(
            od_legs.join(get_legs_with_metric(road_legs, "distance_m"), list(LEG_KEYS)),
            stations,
        )
        .withColumns(
            {
                "road_km": F.col("distance_m") / 1000,
                "straight_km": sphere_km(*LEG_COORDINATES),
            }
        )
        .filter(F.col("straight_km") >= _MIN_DETOUR_KM)
        .selectExpr(
            "city_id",
            *LEG_KEYS,
            "trips",
            "road_km",
            "straight_km",
            "road_km / straight_km AS detour",
        )
    )
    return with_row_numbers(detours, CITY_KEYS, position=[F.desc("detour"), *LEG_KEYS])


def rank_depot_sites(
    stops: DataFrame, stations: DataFrame, cities: DataFrame, road_legs: DataFrame
) -> DataFrame:
    """Rank each city's depot and stations as candidate depot sites, by unreachable stops and then total round-trip time.

    Only pairs connected by road are generated. A site's unreachable stops are the city total minus its reachable stops.
    """
    demand = stops.groupBy("city_id", "station_id").agg(F.expr("count(*) AS stops"))
    round_trips = (
        get_legs_with_metric(road_legs, "duration_s")
        .groupBy(F.least(*LEG_KEYS).alias("a_id"), F.greatest(*LEG_KEYS).alias("b_id"))
        .agg(
            F.sum(units.to_tenths("duration_s")).alias("deciseconds"),
            F.expr("count(*) AS ways"),
        )
        .filter("ways = 2")
        .selectExpr(
            "stack(2, a_id, b_id, b_id, a_id) AS (station_id, site_id)", "deciseconds"
        )
    )
    coverage = (
        demand.join(round_trips, "station_id")
        .unionByName(
            demand.selectExpr("*", "station_id AS site_id", "0L AS deciseconds")
        )
        .groupBy("city_id", "site_id")
        .agg(
            F.expr("sum(stops) AS reached"),
            F.expr("sum(stops * deciseconds) AS deciseconds"),
        )
    )
    depots = cities.join(
        demand.groupBy("city_id").agg(F.expr("sum(stops) AS demand")), "city_id"
    )
    sites = stations.selectExpr("city_id", "station_id AS site_id").union(
        cities.select("city_id", "depot_id")
    )
    site_costs = (
        sites.distinct()
        .join(depots, "city_id")
        .join(coverage, ["city_id", "site_id"], "left")
        .selectExpr(
            "city_id",
            "site_id",
            "site_id = depot_id AS is_depot",
            "demand - coalesce(reached, 0) AS unreached",
            "coalesce(deciseconds, 0) / 10 AS total_s",
        )
    )
    return with_row_numbers(
        site_costs, CITY_KEYS, position=["unreached", "total_s", "site_id"]
    )
