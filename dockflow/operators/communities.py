"""Modularity-based community detection, to find groups of stations that mostly exchange bikes among themselves.

The algorithm is based on the Louvain method (Blondel et al., 2008) and repeats three phases until convergence: move
nodes while modularity improves, split disconnected communities, and merge communities. In the result, every community
is connected and no node move or merge increases modularity.

Moves are ranked by modularity gain and applied in batches. The top-ranked move involving a community determines whether
it is a source or a target in that batch. A move is applied only if its gain stays positive after all higher-ranked
moves out of its source and into its target. Graphs that fit in a single task use NumPy and larger ones use joins, with
identical results.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.components import (
    connected_components,
    label_edges,
    index_nodes,
    find_component_roots,
)
from dockflow.operators.groups import apply_per_group, split_by_size
from dockflow.operators.ranking import Order, first_per_group, in_ranges
from dockflow.runtime import materialize

# Gains are scaled by the squared total degree. A gain below this fraction of it may be floating-point error.
_GAIN_TOLERANCE = 1e-14


def communities(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``community`` (labelled by minimum node id) and its graph's ``modularity``."""
    symmetric_edges = edges.filter("src != dst").selectExpr(
        *by, "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    weighted_edges = symmetric_edges.groupBy(*by, "src", "dst").agg(
        F.expr("double(sum(weight)) AS weight")
    )
    small, large = split_by_size(weighted_edges, by)
    labels = apply_per_group(
        small,
        by,
        _detect_communities_local,
        "node bigint, community bigint, modularity double",
    )
    return (
        labels
        if large is None
        else labels.unionByName(_detect_communities_distributed(large, by))
    )


def _detect_communities_local(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray
) -> tuple:
    nodes, src_idx, dst_idx = index_nodes(src, dst)
    singletons = np.arange(len(nodes))
    degree = np.bincount(src_idx, weight)
    total = weight.sum()
    labels = singletons
    while True:
        while (
            new_labels := _move_nodes(labels, src_idx, dst_idx, weight, degree)
        ) is not None:
            labels = new_labels
        internal = labels[src_idx] == labels[dst_idx]
        prev_count = len(np.unique(labels))
        labels = find_component_roots(len(nodes), src_idx[internal], dst_idx[internal])
        volume = np.bincount(labels, degree, len(nodes))
        merged = _move_nodes(
            singletons,
            labels[src_idx[~internal]],
            labels[dst_idx[~internal]],
            weight[~internal],
            volume,
        )
        if merged is not None:
            labels = merged[labels]
        elif len(np.unique(labels)) == prev_count:
            return (
                nodes,
                nodes[labels],
                np.full(
                    len(nodes),
                    (weight[internal].sum() * total - volume @ volume) / total**2,
                ),
            )


def _move_nodes(
    labels: np.ndarray,
    src_idx: np.ndarray,
    dst_idx: np.ndarray,
    weight: np.ndarray,
    degree: np.ndarray,
) -> np.ndarray | None:
    """Return the community labels after one batch of moves, or None if no move improves modularity."""
    volume = np.bincount(labels, degree, len(labels))
    total = degree.sum()
    pairs, pair_idx = np.unique(
        src_idx * len(labels) + labels[dst_idx], return_inverse=True
    )
    (node, target), target_weight = np.divmod(pairs, len(labels)), np.bincount(
        pair_idx, weight
    )
    internal_weight = np.bincount(
        node, target_weight * (target == labels[node]), len(labels)
    )
    gain = (target_weight - internal_weight[node]) * total - degree[node] * (
        volume[target] - volume[labels[node]] + degree[node]
    )

    ranked = np.lexsort((target, node, -gain))[
        : np.count_nonzero(gain > _GAIN_TOLERANCE * total * total)
    ]
    if not len(ranked):
        return None
    moves = ranked[np.sort(np.unique(node[ranked], return_index=True)[1])]
    transitions = np.column_stack([labels[node[moves]], target[moves]])
    _, first_idx, community_idx = np.unique(
        transitions, return_index=True, return_inverse=True
    )
    matches_roles = (
        first_idx[community_idx].reshape(transitions.shape) % 2 == (0, 1)
    ).all(axis=1)
    moves = moves[matches_roles]
    transitions = transitions[matches_roles]
    move_degree = degree[node[moves]]
    prior_degree = _exclusive_cumsum_by_key(
        transitions[:, 0], move_degree
    ) + _exclusive_cumsum_by_key(transitions[:, 1], move_degree)
    moves = moves[gain[moves] > move_degree * prior_degree]
    labels = labels.copy()
    labels[node[moves]] = target[moves]
    return labels


def _exclusive_cumsum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the preceding values with the same key."""
    order = keys.argsort(kind="stable")
    prefix_sums = values[order].cumsum() - values[order]
    return (prefix_sums - prefix_sums[keys[order].searchsorted(keys[order])])[
        order.argsort()
    ]


def _detect_communities_distributed(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a join-based ``_detect_communities_local`` on all graphs at once. Converged graphs stay unchanged."""
    totals = edges.groupBy(*by).agg(F.sum("weight").alias("total"))
    degrees = edges.groupBy(*by, F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = materialize(
        degrees.join(totals, list(by)).withColumn("component", F.col("node"))
    )
    while True:
        while (updated_nodes := _move_nodes_distributed(nodes, edges, by)) is not None:
            nodes = updated_nodes
        prev_count = _sum_community_degrees(nodes, by).count()
        components = connected_components(
            label_edges(edges, nodes, by).filter("src_label = dst_label"), by
        )
        nodes = _relabel(
            nodes.withColumn("component", F.col("node")),
            components.toDF(*by, "node", "target"),
        )
        supernodes = materialize(
            _sum_community_degrees(nodes, by)
            .selectExpr("*", "component AS node", "ends AS degree")
            .drop("ends")
        )
        community_edges = label_edges(edges, nodes, by).selectExpr(
            *by, "src_label AS src", "dst_label AS dst", "weight"
        )
        merged = _move_nodes_distributed(
            supernodes, community_edges.filter("src != dst"), by
        )
        if merged is not None:
            nodes = _relabel(
                nodes,
                merged.selectExpr(*by, "node AS component", "component AS target"),
            )
        elif supernodes.count() == prev_count:
            break
    internal_weights = (
        community_edges.filter("src = dst")
        .groupBy(*by)
        .agg(F.sum("weight").alias("inside"))
    )
    expected_weights = supernodes.groupBy(*by).agg(
        F.expr("sum(degree * degree) AS expected")
    )
    return nodes.join(
        internal_weights.join(expected_weights, list(by)), list(by)
    ).selectExpr(
        *by,
        "node",
        "component AS community",
        "(inside * total - expected) / (total * total) AS modularity",
    )


def _sum_community_degrees(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    return nodes.groupBy(*by, "total", "component").agg(F.sum("degree").alias("ends"))


def _relabel(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Reassign each node that matches a row of ``updates`` to that row's ``target`` community."""
    joined = nodes.join(updates, updates.drop("target").columns, "left")
    return materialize(
        joined.withColumn("component", F.coalesce("target", "component")).drop("target")
    )


def _move_nodes_distributed(
    nodes: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame | None:
    volumes = _sum_community_degrees(nodes, by).drop("total")
    order_by = [F.desc("gain"), "node", "target"]
    internal_weight = F.sum(F.expr("if(target = component, pull, 0)")).over(
        Window.partitionBy(*by, "node")
    )
    candidates = (
        edges.join(
            nodes.selectExpr(*by, "node AS dst", "component AS target"), [*by, "dst"]
        )
        .groupBy(*by, F.col("src").alias("node"), "target")
        .agg(F.sum("weight").alias("pull"))
        .join(nodes.join(volumes, [*by, "component"]), [*by, "node"])
        .withColumn("held", internal_weight)
        .join(volumes.toDF(*by, "target", "target_ends"), [*by, "target"])
        .withColumn(
            "gain",
            F.expr("(pull - held) * total - degree * (target_ends - ends + degree)"),
        )
        .filter(F.col("gain") > _GAIN_TOLERANCE * F.col("total") * F.col("total"))
    )
    moves = materialize(first_per_group(candidates, [*by, "node"], order_by))
    if moves.isEmpty():
        return None
    return _relabel(nodes, _select_safe_moves(moves, by, order_by))


def _select_safe_moves(
    moves: DataFrame, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Select the moves that match both communities' roles and keep a positive gain after higher-ranked moves.

    Each community's moves are range-partitioned, and only the per-range summaries go to a single task. This avoids
    a hot key when most stations move to the same community.
    """
    unpivot_sql = "stack(2, component, 'gives', target, 'takes') AS (touched, role)"
    community_keys = [*by, "touched"]
    range_keys = [*by, "touched", "_range"]
    community_moves = in_ranges(
        moves.selectExpr(*by, "node", "target", "gain", "degree", unpivot_sql),
        community_keys,
        order_by,
    )
    community_window = Window.partitionBy(*community_keys).orderBy("_range")
    range_window = Window.partitionBy(*range_keys).orderBy("_serial")
    summaries = (
        community_moves.groupBy(*range_keys)
        .agg(
            F.min_by("role", "_serial").alias("first_role"),
            F.sum("degree").alias("moving"),
        )
        .withColumn("first_role", F.first("first_role").over(community_window))
        .withColumn("moved", F.sum("moving").over(community_window) - F.col("moving"))
    )
    return (
        community_moves.join(summaries, range_keys)
        .withColumn(
            "ahead",
            F.col("moved") + F.sum("degree").over(range_window) - F.col("degree"),
        )
        .groupBy(*by, "node", "target")
        .agg(
            F.expr(
                "bool_and(role = first_role) AND min(gain) > min(degree) * sum(ahead) AS is_safe"
            )
        )
        .filter("is_safe")
        .drop("is_safe")
    )
