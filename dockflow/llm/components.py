"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.components import index_nodes, find_component_roots
from dockflow.runtime import materialize

_MAX_EDGES_PER_TASK = 2**20


def connected_components(
    input_edges: DataFrame, max_edges_per_task: int = _MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``label`` (its component's representative node) for an undirected edge list (a, b).

    In each iteration, every node selects the node with the smallest hash among itself and its neighbours, and nodes
    that select the same one are merged. Each iteration removes a roughly constant fraction of the nodes regardless of
    topology, so even a long chain needs only O(log n) iterations. Adjacency lists are never collected. Once at most
    ``max_edges_per_task`` edges remain, a single task finishes the work, as scheduling overhead would dominate.
    """
    edges = materialize(input_edges.select("a", "b"))
    contractions = []
    while edges.count() > max_edges_per_task:
        priority = F.least(
            _random_priority("a", len(contractions)),
            _random_priority("b", len(contractions)),
        ).alias("named")
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), priority)
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("named")["node"].alias("label"))
        ).hint("merge")
        for endpoint, other in (("a", "b"), ("b", "a")):
            edges = edges.join(mapping.toDF(endpoint, "label"), endpoint).select(
                other, F.col("label").alias(endpoint)
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        contractions.append(mapping)
    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node long, label long"
    )
    for mapping in reversed(contractions):
        labels = mapping.join(labels.toDF("label", "final"), "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _random_priority(node_column: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_column).alias("draw"),
        F.col(node_column).alias("node"),
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, a, b = index_nodes(*edges)
    yield pa.record_batch(
        {"node": nodes, "label": nodes[find_component_roots(len(nodes), a, b)]}
    )
