"""Graph jobs for station connectivity, shortest road paths and rebalancing transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import CITY_KEYS, CITY_WEEK_KEYS, components
from dockflow.operators.communities import communities
from dockflow.operators.costs import LEG_KEYS, get_drivable_legs
from dockflow.operators.flow import station_net_flow
from dockflow.operators.pagerank import pagerank
from dockflow.operators.popularity import od_counts
from dockflow.operators.road_paths import find_fastest_paths
from dockflow.operators.transport import plan_transfers
from dockflow.plans.demand.flow import load_weekly_trips
from dockflow.runtime import materialize
from dockflow.sources.tables import DataSource, load, load_all


def _build_ride_edges(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    return od_counts(trips, by).toDF(*by, "src", "dst", "weight")


def station_islands(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the connected components (islands) of each week's ride graph.

    Rides are treated as undirected edges. Each component is identified by its smallest station id.
    """
    node_components = components.connected_components(
        _build_ride_edges(load_weekly_trips(spark, data), CITY_WEEK_KEYS),
        CITY_WEEK_KEYS,
    )
    return components.with_component_sizes(node_components, CITY_WEEK_KEYS).selectExpr(
        *CITY_WEEK_KEYS,
        "node AS station_id",
        "component AS island_id",
        "size AS island_size"
    )


def bike_traps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the strongly connected components of each week's ride graph and identify bike sinks and sources.

    Within a component, every station is reachable from every other. Its ``role`` is ``sink`` if rides only enter it,
    ``source`` if they only leave, ``through`` if both and ``closed`` if neither.
    """
    edges = materialize(
        _build_ride_edges(load_weekly_trips(spark, data), CITY_WEEK_KEYS)
    )
    node_components = components.with_component_sizes(
        components.strongly_connected_components(edges, CITY_WEEK_KEYS), CITY_WEEK_KEYS
    )
    return components.with_component_roles(
        edges, node_components, CITY_WEEK_KEYS
    ).selectExpr(
        *CITY_WEEK_KEYS,
        "node AS station_id",
        "component AS group_id",
        "size AS group_size",
        "role"
    )


def long_run_bike_shares(
    spark: SparkSession, data: DataSource, damping: float = 0.85
) -> DataFrame:
    """Estimate each city's steady-state bike distribution with PageRank, assuming stable ride patterns.

    At each step a bike follows one of its station's outgoing rides with probability ``damping``; otherwise a van
    moves it to a uniformly random station in the city. Shares sum to 1 per city.
    """
    shares = pagerank(
        _build_ride_edges(load(spark, data, "trips"), CITY_KEYS), CITY_KEYS, damping
    )
    return shares.withColumnRenamed("node", "station_id")


def flow_communities(spark: SparkSession, data: DataSource) -> DataFrame:
    """Propose service regions by running community detection on the ride graph.

    Each community is identified by its smallest station id. ``modularity`` is computed per city: it is near 0 if
    rides are independent of the communities, and increases as more rides stay within them.
    """
    assignments = communities(
        _build_ride_edges(load(spark, data, "trips"), CITY_KEYS).filter("src != dst"),
        CITY_KEYS,
    )
    return assignments.withColumnsRenamed(
        {"node": "station_id", "community": "community_id"}
    )


def quickest_road_paths(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the fastest road path for each origin-destination pair with rides, including pairs with no direct leg.

    Ties are broken by distance, then by fewest legs. ``direct_s`` is the duration of the direct leg, for
    comparison.
    """
    trips, road_legs = load_all(spark, data, "trips", "road_legs")
    od_pairs = (
        _build_ride_edges(trips, by=())
        .filter("src != dst")
        .selectExpr("src AS from_id", "dst AS to_id")
    )
    legs = get_drivable_legs(road_legs)
    return (
        find_fastest_paths(od_pairs, legs)
        .selectExpr(
            *LEG_KEYS,
            "deciseconds / 10 AS duration_s",
            "decimetres / 10 AS distance_m",
            "int(legs) AS legs"
        )
        .join(
            legs.selectExpr(*LEG_KEYS, "deciseconds / 10 AS direct_s"),
            list(LEG_KEYS),
            "left",
        )
    )


def rebalancing_transfers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Plan weekly bike transfers from surplus stations to deficit stations with minimum road distance.

    Moves as many bikes as the road network allows, each over a single leg. Among such plans, ``moves`` is one that
    minimises ``bike_metres``.
    """
    net_flows = station_net_flow(load_weekly_trips(spark, data))
    return plan_transfers(
        net_flows, get_drivable_legs(load(spark, data, "road_legs")), CITY_WEEK_KEYS
    )
