"""Min-cost max-flow planning of bike transfers from surplus to deficit stations, using road distance as cost."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.components import index_nodes
from dockflow.operators.costs import LEG_KEYS
from dockflow.operators.groups import (
    enforce_whole_group_limit,
    apply_per_group,
    split_by_size,
)
from dockflow.operators.ranking import top_k_per_group
from dockflow.runtime import materialize

# Exceeds the cost of any real path, so supply is left unmoved only when no transfer is feasible.
_UNMOVED_PENALTY = 1 << 44
_INFINITE_DISTANCE = 1 << 62
_ARCS_PER_NODE = 8

_PLAN_SCHEMA = "from_id bigint, to_id bigint, decimetres bigint, bikes bigint, from_price bigint, to_price bigint"


def plan_transfers(
    net_flows: DataFrame,
    legs: DataFrame,
    by: Sequence[str],
    shortlist: int = _ARCS_PER_NODE,
) -> DataFrame:
    """Compute an optimal transfer plan per group from station ``net_add`` values and drivable ``legs``."""
    net_flows = materialize(net_flows.select(*by, "station_id", "net_add"))
    sources = net_flows.filter("net_add > 0").selectExpr(
        *by, "station_id AS from_id", "net_add AS supply"
    )
    sinks = net_flows.filter("net_add < 0").selectExpr(
        *by, "station_id AS to_id", "-net_add AS demand"
    )
    small_groups, large_groups = split_by_size(
        sources.join(legs, "from_id").join(sinks, [*by, "to_id"]), by
    )
    flows = apply_per_group(small_groups, by, _plan_transfers_local, _PLAN_SCHEMA)
    if large_groups is not None:
        flows = flows.unionByName(
            _plan_by_column_generation(large_groups, by, shortlist)
        )
    plans = (
        enforce_whole_group_limit(flows.filter("bikes > 0"), by)
        .groupBy(*by)
        .agg(
            F.expr("sum(bikes) AS moved"),
            F.expr("sum(bikes * decimetres) / 10 AS bike_metres"),
            F.expr("sort_array(collect_list(struct(from_id, to_id, bikes))) AS moves"),
        )
    )
    surpluses = net_flows.groupBy(*by).agg(
        F.expr("sum(greatest(net_add, 0)) AS surplus")
    )
    return surpluses.join(plans, list(by), "left").selectExpr(
        *by,
        "surplus",
        "coalesce(moved, 0) AS moved",
        "coalesce(bike_metres, 0) AS bike_metres",
        "coalesce(moves, array()) AS moves",
    )


def _plan_by_column_generation(
    candidate_legs: DataFrame, by: Sequence[str], shortlist: int
) -> DataFrame:
    """Use column generation to solve groups with too many legs for a single task.

    A task solves the restricted problem on a few legs per station and returns each station's dual price. A join
    then searches all legs for negative reduced costs. If there are none, the plan is optimal.
    """

    def select_cheapest_legs(legs: DataFrame, cost_expr: str) -> DataFrame:
        outgoing, incoming = (
            top_k_per_group(legs, [*by, key], [F.expr(cost_expr), *LEG_KEYS], shortlist)
            for key in LEG_KEYS
        )
        return outgoing.union(incoming).select(*candidate_legs.columns).distinct()

    active_legs = materialize(select_cheapest_legs(candidate_legs, "decimetres"))
    while True:
        plan = materialize(
            apply_per_group(
                enforce_whole_group_limit(active_legs, by),
                by,
                _plan_transfers_local,
                _PLAN_SCHEMA,
            )
        )
        priced_legs = candidate_legs
        for endpoint in ("from", "to"):
            priced_legs = priced_legs.join(
                plan.select(*by, f"{endpoint}_id", f"{endpoint}_price").distinct(),
                [*by, f"{endpoint}_id"],
            )
        reduced_cost = "decimetres + from_price - to_price"
        improving_legs = materialize(
            select_cheapest_legs(
                priced_legs.filter(f"{reduced_cost} < 0"), reduced_cost
            )
        )
        if improving_legs.isEmpty():
            return plan
        active_legs = materialize(active_legs.unionByName(improving_legs))


def _plan_transfers_local(
    from_id: np.ndarray,
    to_id: np.ndarray,
    decimetres: np.ndarray,
    supply: np.ndarray,
    demand: np.ndarray,
) -> tuple:
    nodes, src, dst = index_nodes(from_id, to_id)
    balance = np.zeros(len(nodes), np.int64)
    balance[src], balance[dst] = supply, -demand
    bikes, price = min_cost_max_flow(balance, src, dst, decimetres)
    return from_id, to_id, decimetres, bikes, price[src], price[dst]


def min_cost_max_flow(
    balance: np.ndarray, src: np.ndarray, dst: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the min-cost max flow from positive to negative ``balance`` nodes over arcs ``src`` -> ``dst``.

    Uses successive shortest paths with integer arithmetic (Edmonds and Karp, 1972). Returns each arc's flow and each
    node's dual price; all reduced costs are non-negative. A dummy node absorbs unmatched supply and demand.
    """
    sources = np.flatnonzero(balance > 0)
    sinks = np.flatnonzero(balance < 0)
    dummy_node = len(balance)
    num_arcs = len(src)
    src = np.concatenate([src, sources, np.full(len(sinks), dummy_node)])
    dst = np.concatenate([dst, np.full(len(sources), dummy_node), sinks])
    cost = np.concatenate(
        [cost, np.full(len(sources), _UNMOVED_PENALTY), np.zeros(len(sinks), np.int64)]
    )
    balance = np.append(balance, -balance.sum())
    flow = np.zeros(len(src), np.int64)
    price = np.zeros(len(balance), np.int64)

    # Arcs with a reduced cost above ``max_delta`` can't be on a shortest path until some price has risen that much.
    arc_limit = _ARCS_PER_NODE * len(balance)
    while total_imbalance := np.abs(balance).sum():
        reduced_cost = cost + price[src] - price[dst]
        max_delta = (
            np.partition(reduced_cost, arc_limit)[arc_limit]
            if arc_limit < len(src)
            else _INFINITE_DISTANCE - 1
        )
        active = np.flatnonzero(reduced_cost <= max_delta)
        flow[active] = _augment_flow(
            balance,
            price,
            src[active],
            dst[active],
            cost[active],
            flow[active],
            max_delta,
        )
        if np.abs(balance).sum() == total_imbalance:
            arc_limit *= 2
    return flow[:num_arcs], price[:dummy_node]


def _augment_flow(
    balance: np.ndarray,
    price: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray,
    flow: np.ndarray,
    max_delta: int,
) -> np.ndarray:
    """Augment flow along shortest paths, raising each price by at most ``max_delta``.

    Updates ``balance``, ``price`` and ``flow`` in place.
    """
    while balance.any():
        # The residual graph has every forward arc, plus a reverse arc with zero reduced cost wherever there is flow.
        used_arcs = np.flatnonzero(flow)
        tails = np.concatenate([src, dst[used_arcs]])
        heads = np.concatenate([dst, src[used_arcs]])
        lengths = np.concatenate(
            [cost + price[src] - price[dst], np.zeros(len(used_arcs), np.int64)]
        )
        distance, parent_arc = _shortest_paths(balance > 0, tails, heads, lengths)
        sinks = np.flatnonzero((distance <= max_delta) & (balance < 0))
        delta = distance[sinks].max() if len(sinks) else max_delta
        price += np.minimum(distance, delta)
        max_delta -= delta
        if not len(sinks):
            break
        for sink in sinks[distance[sinks].argsort(kind="stable")]:
            forward_arcs, reverse_arcs, node = [], [], sink
            while (residual_arc := parent_arc[node]) >= 0:
                if residual_arc < len(src):
                    forward_arcs.append(residual_arc)
                elif flow[arc := used_arcs[residual_arc - len(src)]]:
                    reverse_arcs.append(arc)
                else:
                    break
                node = tails[residual_arc]
            # An earlier path in this iteration may have exhausted the source's supply or saturated a reverse arc.
            if residual_arc < 0 and (
                bottleneck := min(balance[node], -balance[sink], *flow[reverse_arcs])
            ):
                flow[forward_arcs] += bottleneck
                flow[reverse_arcs] -= bottleneck
                balance[node] -= bottleneck
                balance[sink] += bottleneck
    return flow


def _shortest_paths(
    is_source: np.ndarray, tails: np.ndarray, heads: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's distance from the nearest source and its parent arc (-1 if none), using Bellman-Ford."""
    distance = np.where(is_source, 0, _INFINITE_DISTANCE)
    parent_arc = np.full(len(is_source), -1)
    while True:
        new_distance = distance[tails] + lengths
        improving_arcs = np.flatnonzero(new_distance < distance[heads])
        if not len(improving_arcs):
            return distance, parent_arc
        np.minimum.at(distance, heads[improving_arcs], new_distance[improving_arcs])
        best_arcs = improving_arcs[
            new_distance[improving_arcs] == distance[heads[improving_arcs]]
        ]
        parent_arc[heads[best_arcs]] = best_arcs
