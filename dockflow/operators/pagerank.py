"""Stationary distribution of bikes across stations, computed as PageRank over weighted ``src``/``dst`` edges.

A bike that doesn't follow an edge teleports to a uniformly random station. Scores are therefore proportional to
the expected visits of one terminating random walk from each node, which both implementations accumulate.
Once the residual mass at every node is within ``_TOLERANCE``, so is the relative error. The local and distributed
implementations check convergence at the same interval and stop each graph at the same iteration, so they agree.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.components import get_nodes, index_nodes
from dockflow.operators.groups import apply_per_group, split_by_size
from dockflow.runtime import materialize

_TOLERANCE = 1e-6
_CONVERGENCE_CHECK_INTERVAL = 4


def pagerank(edges: DataFrame, by: Sequence[str], damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its PageRank as ``share``. Graphs too large for one task use iterative joins."""
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    small_graphs, large_graphs = split_by_size(
        edges.select(*by, "src", "dst", "weight"), by
    )
    ranks = apply_per_group(
        small_graphs,
        by,
        partial(_pagerank_local, damping=damping),
        "node bigint, share double",
    )
    return (
        ranks
        if large_graphs is None
        else ranks.unionByName(_pagerank_distributed(large_graphs, by, damping))
    )


def _pagerank_local(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray, *, damping: float
) -> tuple:
    nodes, src_idx, dst_idx = index_nodes(src, dst)
    transition_prob = damping * weight / np.bincount(src_idx, weight)[src_idx]
    visits = np.zeros(len(nodes))
    residual = np.ones(len(nodes))
    while residual.max() > _TOLERANCE:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            visits += residual
            residual = np.bincount(
                dst_idx, residual[src_idx] * transition_prob, len(nodes)
            )
    return nodes, visits / visits.sum()


def _pagerank_distributed(
    edges: DataFrame, by: Sequence[str], damping: float
) -> DataFrame:
    out_weights = edges.groupBy(*by, "src").agg(F.sum("weight").alias("leaving"))
    transition_prob = (F.expr("weight / leaving") * damping).alias("chance")
    transitions = materialize(
        edges.join(out_weights, [*by, "src"]).select(
            *by, F.col("src").alias("node"), "dst", transition_prob
        )
    )
    # Self-loops carry each node's accumulated visits forward, so each iteration reads the state only once.
    nodes = get_nodes(edges, by)
    transitions = transitions.unionByName(
        materialize(nodes.selectExpr("*", "node AS dst", "double(NULL) AS chance"))
    )
    state = nodes.selectExpr("*", "1D AS moving", "0D AS visits")
    converged_states = []
    num_active = edges.select(*by).distinct().count()
    while num_active:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            state = (
                state.join(transitions, [*by, "node"])
                .groupBy(*by, F.col("dst").alias("node"))
                .agg(
                    F.sum(F.expr("moving * coalesce(chance, 0)")).alias("moving"),
                    F.sum(F.expr("if(chance IS NULL, visits + moving, 0)")).alias(
                        "visits"
                    ),
                )
            )
        state = materialize(state)
        unconverged_keys = (
            state.filter(F.col("moving") > _TOLERANCE).select(*by).distinct()
        )
        if (num_unconverged := unconverged_keys.count()) < num_active:
            converged_states.append(state.join(unconverged_keys, list(by), "anti"))
            state = state.join(unconverged_keys, list(by), "semi")
            num_active = num_unconverged
    state = reduce(DataFrame.union, converged_states)
    totals = state.groupBy(*by).agg(F.sum("visits").alias("total"))
    return state.join(totals, list(by)).selectExpr(
        *by, "node", "visits / total AS share"
    )
