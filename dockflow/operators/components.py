"""Connected and strongly connected components.

A graph is a group of ``src`` and ``dst`` rows, such as the rides of one city and week. Graphs that fit in a
single task are labelled in parallel in one pass. Larger graphs use iterative joins.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.groups import apply_per_group, split_by_size
from dockflow.runtime import materialize

_LABELS_SCHEMA = "node bigint, component bigint"


def index_nodes(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node ids, and each edge's source and destination as indexes into them."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, endpoint_idx[: len(src)], endpoint_idx[len(src) :]


def find_component_roots(
    num_nodes: int, src_idx: np.ndarray, dst_idx: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[src_idx], root[dst_idx]):
        np.minimum.at(
            root,
            np.maximum(root[src_idx], root[dst_idx]),
            np.minimum(root[src_idx], root[dst_idx]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def get_nodes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.selectExpr(*by, "explode(array(src, dst)) AS node").distinct()


def label_edges(edges: DataFrame, labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each endpoint's ``component`` as ``src_label`` and ``dst_label``. Drop edges with an unlabelled endpoint."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.selectExpr(
                *by, f"node AS {endpoint}", f"component AS {endpoint}_label"
            ),
            [*by, endpoint],
        )
    return edges


def with_component_sizes(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``size`` of each node's component."""
    labels = materialize(labels)
    return labels.join(
        labels.groupBy(*by, "component").agg(F.expr("count(*) AS size")),
        [*by, "component"],
    )


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each ``node`` with its connected ``component``, labelled by minimum node id. Edge direction is ignored.

    Without ``by``, the whole table is treated as one graph and is always contracted with joins first.
    """
    edges = edges.select(*by, "src", "dst")
    return (
        _label(edges, by, depth=0)
        if by
        else _contract_graph(materialize(edges), by, depth=0)
    )


def _label(edges: DataFrame, by: Sequence[str], depth: int) -> DataFrame:
    small, large = split_by_size(edges, by)
    labels = apply_per_group(small, by, _connected_components_local, _LABELS_SCHEMA)
    return (
        labels
        if large is None
        else labels.unionByName(_contract_graph(large, by, depth))
    )


def _connected_components_local(src: np.ndarray, dst: np.ndarray) -> tuple:
    nodes, src_idx, dst_idx = index_nodes(src, dst)
    return nodes, nodes[find_component_roots(len(nodes), src_idx, dst_idx)]


def _contract_graph(edges: DataFrame, by: Sequence[str], depth: int) -> DataFrame:
    """Label connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node merges into the neighbour with the minimum hash. This removes a roughly constant fraction of the
    nodes, even on a long chain, so the graph fits in a single task after a few levels.
    """
    representatives = materialize(
        edges.selectExpr(
            *by, "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, other)"
        )
        .groupBy(*by, "node")
        .agg(F.expr(f"min_by(other, xxhash64({depth}, other)) AS component"))
    )
    cross_edges = label_edges(edges, representatives, by).filter(
        "src_label != dst_label"
    )
    contracted = cross_edges.selectExpr(
        *by,
        "least(src_label, dst_label) AS src",
        "greatest(src_label, dst_label) AS dst",
    )
    roots = _label(contracted.distinct(), by, depth + 1).selectExpr(
        *by, "node AS component", "component AS root"
    )
    labels = representatives.join(roots, [*by, "component"], "left").withColumn(
        "component", F.coalesce("root", "component")
    )
    return _relabel_by_min_node(labels, by)


def _relabel_by_min_node(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    labels = materialize(labels.select(*by, "node", "component"))
    min_nodes = labels.groupBy(*by, "component").agg(F.min("node").alias("smallest"))
    return labels.join(min_nodes, [*by, "component"]).selectExpr(
        *by, "node", "smallest AS component"
    )


def strongly_connected_components(
    edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component`` (SCC), labelled by minimum node id."""
    small, large = split_by_size(edges.select(*by, "src", "dst"), by)
    labels = apply_per_group(small, by, _scc_local, _LABELS_SCHEMA)
    return labels if large is None else labels.unionByName(_scc_distributed(large, by))


def _scc_local(src: np.ndarray, dst: np.ndarray) -> tuple:
    """Find the SCCs of one graph in memory, using the same algorithm as ``_scc_distributed``."""
    nodes, src_idx, dst_idx = index_nodes(src, dst)
    initial_labels = np.random.default_rng(0).permutation(len(nodes))

    def propagate_labels(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        min_labels = initial_labels.copy()
        while (min_labels[sources] < min_labels[targets]).any():
            np.minimum.at(min_labels, targets, min_labels[sources])
        return min_labels

    labels = initial_labels.copy()
    while len(src_idx):
        forward = propagate_labels(src_idx, dst_idx)
        backward = propagate_labels(dst_idx, src_idx)
        labels = np.where(forward == backward, np.minimum(labels, forward), labels)
        unresolved = (
            (forward[src_idx] != backward[src_idx])
            & (forward[src_idx] == forward[dst_idx])
            & (backward[src_idx] == backward[dst_idx])
        )
        src_idx = src_idx[unresolved]
        dst_idx = dst_idx[unresolved]
    _, first_idx, component_idx = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return nodes, nodes[first_idx[component_idx]]


def _scc_distributed(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find SCCs by giving each node a pseudorandom label and propagating the minimum forward and backward.

    A node that receives the same label in both directions is in the same SCC as that label's original node. Edges
    whose endpoints receive different labels cross SCCs and are dropped. The process repeats on the unresolved edges.
    """
    node_keys = [*by, "node"]
    resolved = [get_nodes(edges, by).withColumn("component", F.xxhash64("node"))]
    while not edges.isEmpty():
        backward = _propagate_min_label(
            edges.selectExpr(*by, "dst AS src", "src AS dst"), by
        )
        min_labels = _propagate_min_label(edges, by).join(
            backward.withColumnRenamed("ticket", "backward"), node_keys
        )
        resolved.append(
            min_labels.filter("ticket = backward").selectExpr(
                *node_keys, "ticket AS component"
            )
        )
        unresolved = min_labels.filter("ticket != backward").selectExpr(
            *node_keys, "struct(ticket, backward) AS component"
        )
        edges = materialize(
            label_edges(edges, unresolved, by)
            .filter("src_label = dst_label")
            .select(*by, "src", "dst")
        )
    labels = (
        reduce(DataFrame.unionByName, resolved)
        .groupBy(*node_keys)
        .agg(F.min("component").alias("component"))
    )
    return _relabel_by_min_node(labels, by)


def _propagate_min_label(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the minimum label among the nodes that reach each node. Each iteration propagates only changed labels."""
    state = get_nodes(edges, by).selectExpr(
        "*", "xxhash64(node) AS ticket", "true AS changed"
    )
    while True:
        messages = (
            state.filter("changed")
            .withColumnRenamed("node", "src")
            .join(edges, [*by, "src"])
        )
        state = materialize(
            state.selectExpr(*by, "node", "ticket", "ticket AS held")
            .unionByName(
                messages.selectExpr(*by, "dst AS node", "ticket"),
                allowMissingColumns=True,
            )
            .groupBy(*by, "node")
            .agg(
                F.min("ticket").alias("ticket"),
                (F.min("ticket") < F.min("held")).alias("changed"),
            )
        )
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def with_component_roles(
    edges: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each component's ``role`` (source, sink, through or closed), based on its incoming and outgoing edges."""
    roles = (
        label_edges(edges, labels, by)
        .filter("src_label != dst_label")
        .selectExpr(
            *by, "stack(2, src_label, 'source', dst_label, 'sink') AS (component, role)"
        )
        .groupBy(*by, "component")
        .agg(F.expr("if(min(role) = max(role), min(role), 'through') AS role"))
    )
    return labels.join(roles, [*by, "component"], "left").fillna({"role": "closed"})
