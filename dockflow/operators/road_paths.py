"""Shortest paths by travel time over a graph of road legs.

Only the requested pairs are solved. Times to and from a few *landmarks* give, by the triangle inequality, a
lower bound on the time between any two nodes (Goldberg and Harrelson, 2005). A path is pruned once that bound
shows that it can't improve any requested pair with the same origin.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.components import (
    connected_components,
    index_nodes,
    with_component_sizes,
)
from dockflow.operators.costs import LEG_KEYS
from dockflow.operators.groups import get_group_limit, apply_per_group
from dockflow.operators.ranking import top_k_per_group
from dockflow.runtime import materialize, spread

# Paths are compared lexicographically by these columns.
_COST_COLUMNS = ("deciseconds", "decimetres", "legs")
_PATH_SCHEMA = ", ".join(f"{name} bigint" for name in (*LEG_KEYS, *_COST_COLUMNS))
_TILED_PATH_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*LEG_KEYS, "from_tile", "to_tile", *_COST_COLUMNS)
)
# A network is sparse if less than this fraction of its node pairs have a leg.
_SPARSE_THRESHOLD = 0.03
# Once this fraction of a large network's pairs is requested, computing all-pairs shortest paths is cheapest.
_REQUESTED_PAIRS_THRESHOLD = 0.1
_LANDMARKS, _LANDMARK_ROUNDS = 8, 4
_NO_LEG = -1
_MAX_LEGS = 1 << 20


def find_fastest_paths(pairs: DataFrame, legs: DataFrame) -> DataFrame:
    """Add the total costs of the fastest path over drivable ``legs`` to each distinct pair, or nulls if unreachable.

    The graph is first split into connected components (networks). Those that fit in a task are searched in parallel.
    A larger one is searched with joins, or with blocked Floyd-Warshall if it is dense and enough pairs are requested.
    """
    legs = materialize(legs.filter("from_id != to_id"))
    pairs = materialize(pairs)
    networks = with_component_sizes(
        connected_components(legs.selectExpr("from_id AS src", "to_id AS dst")), by=()
    )
    tile_size = max(isqrt(get_group_limit(legs.sparkSession)) // 2, 1)
    nodes = networks.selectExpr(
        "node AS from_id",
        "component AS network",
        "size",
        f"ceil(size / {tile_size}) AS tiles",
    )
    requests = pairs.select(*LEG_KEYS).withColumns(
        dict.fromkeys(_COST_COLUMNS[:2], F.lit(_NO_LEG))
    )
    combined = legs.unionByName(requests).join(nodes, "from_id")
    paths = apply_per_group(
        combined.filter("tiles = 1"), ["network"], _find_paths_local, _PATH_SCHEMA
    ).drop("network")
    if not nodes.filter("tiles > 1").isEmpty():
        paths = paths.union(_find_paths_distributed(combined.filter("tiles > 1")))
    return pairs.join(paths, list(LEG_KEYS), "left")


class RoadNetwork:
    """Adjacency matrix of one network's legs, by node index. ``extended`` counts the paths expanded by searches.

    NumPy orders complex numbers by real part and then imaginary part. Time is the real part, and distance and leg
    count are packed into the high and low digits of the imaginary part, so one minimum applies every tie-breaker.
    """

    def __init__(
        self,
        size: int,
        a: np.ndarray,
        b: np.ndarray,
        deciseconds: np.ndarray,
        decimetres: np.ndarray,
    ):
        self._legs = np.full((size, size), np.inf, complex)
        self.extended = 0
        self._legs[a, b] = deciseconds + 1j * (decimetres * _MAX_LEGS + 1)
        self._least, min_times = np.zeros((size, size)), np.full(size, np.inf)
        for _ in range(min(_LANDMARKS, size)):
            # Pick the node farthest from the existing landmarks, which spreads them around the network's periphery.
            outbound, inbound = (
                _shortest_times_from(min_times.argmax(), times)
                for times in (self._legs.real, self._legs.real.T)
            )
            min_times = np.minimum(min_times, np.minimum(outbound, inbound))
            with np.errstate(invalid="ignore"):
                self._least = np.fmax(
                    self._least,
                    np.fmax(outbound - outbound[:, None], inbound[:, None] - inbound),
                )
        np.fill_diagonal(self._least, np.inf)

    def quickest(self, origin: int, targets: np.ndarray) -> np.ndarray:
        """Return the cost of the fastest path to each target, or infinity if it is unreachable."""
        costs = self._legs[origin].copy()
        costs[origin], frontier = 0, np.flatnonzero(np.isfinite(costs))
        while len(frontier):
            lower_bounds = (
                costs.real[frontier, None] + self._least[np.ix_(frontier, targets)]
            )
            to_expand = frontier[
                ((lower_bounds <= costs.real[targets]) & np.isfinite(lower_bounds)).any(
                    axis=1
                )
            ]
            self.extended += len(to_expand)
            candidates = (costs[to_expand, None] + self._legs[to_expand]).min(
                axis=0, initial=np.inf
            )
            frontier = np.flatnonzero((candidates < costs) & np.isfinite(candidates))
            costs[frontier] = candidates[frontier]
        return costs[targets]


def _shortest_times_from(start: int, leg_times: np.ndarray) -> np.ndarray:
    best_times = np.where(np.arange(len(leg_times)) == start, 0, np.inf)
    frontier = [start]
    while len(frontier):
        candidates = (best_times[frontier, None] + leg_times[frontier]).min(axis=0)
        best_times, frontier = np.minimum(best_times, candidates), np.flatnonzero(
            candidates < best_times
        )
    return best_times


def _find_paths_local(
    from_id: np.ndarray,
    to_id: np.ndarray,
    deciseconds: np.ndarray,
    decimetres: np.ndarray,
) -> tuple:
    """Solve one network in memory. Rows must be sorted by origin; those marked ``_NO_LEG`` are the requested pairs."""
    (nodes, src, dst), is_leg = index_nodes(from_id, to_id), deciseconds != _NO_LEG
    # A requested destination may be in another network, and must not enlarge this network's matrix.
    road_nodes = np.union1d(src[is_leg], dst[is_leg])
    is_requested = ~is_leg & np.isin(dst, road_nodes)
    nodes, src, dst = (
        nodes[road_nodes],
        road_nodes.searchsorted(src),
        road_nodes.searchsorted(dst),
    )
    network = RoadNetwork(
        len(nodes), src[is_leg], dst[is_leg], deciseconds[is_leg], decimetres[is_leg]
    )
    src, dst = src[is_requested], dst[is_requested]
    costs = np.concatenate(
        [
            np.zeros(0, complex),
            *(network.quickest(start, dst[src == start]) for start in np.unique(src)),
        ]
    )
    reachable = np.isfinite(costs)
    times = costs.real[reachable].astype(np.int64)
    packed = costs.imag[reachable].astype(np.int64)
    return (
        nodes[src[reachable]],
        nodes[dst[reachable]],
        times,
        *np.divmod(packed, _MAX_LEGS),
    )


def _find_paths_distributed(df: DataFrame) -> DataFrame:
    """Find paths in networks too large for one task. ``df`` holds both their legs and the requested pairs."""
    network_flags = df.groupBy("network").agg(
        F.expr(
            f"count_if(deciseconds != {_NO_LEG}) >= {_SPARSE_THRESHOLD} * max(size) * max(size) AS is_dense"
        ),
        F.expr(
            f"count_if(deciseconds = {_NO_LEG}) >= {_REQUESTED_PAIRS_THRESHOLD} * max(size) * max(size) AS is_mostly_asked"
        ),
    )
    df = materialize(spread(df.join(network_flags, "network"), "from_id"))
    roads = df.filter(f"deciseconds != {_NO_LEG}")
    is_tiled = F.expr("is_dense AND is_mostly_asked")
    tiled_legs = roads.filter(is_tiled)
    search_legs = roads.filter(~is_tiled)
    requests = (
        df.filter(f"deciseconds = {_NO_LEG}")
        .join(search_legs, ["network", "to_id"], "semi")
        .select(*LEG_KEYS)
    )
    search_paths = _search(
        materialize(requests),
        search_legs.select(*LEG_KEYS, *_COST_COLUMNS[:2]),
        _compute_landmark_potentials(search_legs.filter("is_dense")),
    )
    return _complete(tiled_legs, tiled_legs.agg(F.max("tiles")).first()[0] or 1).union(
        search_paths
    )


def _compute_landmark_potentials(roads: DataFrame) -> DataFrame:
    """Return ``potentials`` for each node ``to_id``. No potential increases along a leg by more than the leg's time.

    Potentials are the times from each landmark and the negated times to it. After a few rounds, all times below the
    smallest one still improving are final. The rest are capped at that value, which keeps the lower bounds valid.
    """
    nodes = materialize(
        roads.selectExpr(
            "network", "explode(array(from_id, to_id)) AS to_id"
        ).distinct()
    )
    search_keys = ["network", "position", "sign"]
    landmarks = top_k_per_group(nodes, ["network"], [F.xxhash64("to_id")], _LANDMARKS)
    times = landmarks.selectExpr(
        "*", "explode(array(1, -1)) AS sign", "0L AS time", "true AS fresh"
    )
    bidirectional_sql = (
        "stack(2, 1, from_id, to_id, -1, to_id, from_id) AS (sign, to_id, next_id)"
    )
    next_legs = roads.selectExpr(bidirectional_sql, "deciseconds")
    for _ in range(_LANDMARK_ROUNDS):
        if times.filter("fresh").isEmpty():
            break
        expanded = times.filter("fresh").join(next_legs, ["sign", "to_id"])
        candidates = expanded.selectExpr(
            *search_keys, "next_id AS to_id", "time + deciseconds AS time", "fresh"
        )
        times = materialize(
            _relax_paths(times, candidates, [*search_keys, "to_id"], ["time"])
        )
    cutoffs = times.groupBy(*search_keys).agg(
        F.expr("coalesce(min(time) FILTER (WHERE fresh), max(time)) AS settled")
    )
    potential_sql = "struct(position, sign, sign * least(time, settled) AS potential)"
    return materialize(
        nodes.join(cutoffs, "network")
        .join(times, [*search_keys, "to_id"], "left")
        .groupBy("to_id")
        .agg(
            F.expr(f"sort_array(collect_list({potential_sql})).potential AS potentials")
        )
    )


def _relax_paths(
    current: DataFrame, candidates: DataFrame, keys: Sequence[str], cost: Sequence[str]
) -> DataFrame:
    """Keep the minimum ``cost`` per key, marking it ``fresh`` only if a candidate improves on the current path."""
    return (
        current.withColumn("fresh", F.lit(False))
        .unionByName(candidates)
        .groupBy(*keys)
        .agg(F.min(F.struct(*cost, "fresh")).alias("best"))
        .select(*keys, "best.*")
    )


def _complete(roads: DataFrame, passes: int) -> DataFrame:
    """Compute all-pairs shortest paths with blocked Floyd-Warshall (Venkataraman, Sahni and Mukhopadhyaya, 2003).

    Pass ``k`` allows the nodes of tile ``k`` as intermediates. Paths from those nodes are replicated to every tile in
    their column, and paths to them to every tile in their row. A network leaves the loop after its last tile.
    """
    tile_exprs = (
        f"pmod(xxhash64({endpoint}_id), tiles) AS {endpoint}_tile"
        for endpoint in ("from", "to")
    )
    paths = roads.selectExpr("*", *tile_exprs, "1L AS legs")
    results = []
    for k in range(passes):
        for endpoint, axis in (("from", "tile_row"), ("to", "tile_column")):
            target_tiles = F.expr(
                f"if({endpoint}_tile = {k}, sequence(0L, tiles - 1), array({endpoint}_tile))"
            )
            paths = paths.withColumn(axis, F.explode(target_tiles))
        tile_keys = ["network", "tiles", "tile_row", "tile_column"]
        paths = apply_per_group(
            paths, tile_keys, partial(_relax_via_tile, via_tile=k), _TILED_PATH_SCHEMA
        )
        paths = paths.filter("from_tile = tile_row AND to_tile = tile_column")
        paths = materialize(paths) if k < passes - 1 else paths
        results.append(
            paths.filter(f"tiles = {k + 1}").select(*LEG_KEYS, *_COST_COLUMNS)
        )
        paths = paths.filter(f"tiles > {k + 1}")
    return reduce(DataFrame.union, results)


def _relax_via_tile(
    from_id: np.ndarray,
    to_id: np.ndarray,
    from_tile: np.ndarray,
    to_tile: np.ndarray,
    deciseconds: np.ndarray,
    decimetres: np.ndarray,
    legs: np.ndarray,
    *,
    via_tile: int,
) -> tuple:
    """Relax paths through every node of ``via_tile``. Costs are encoded as complex numbers, as in ``RoadNetwork``."""
    origins, first_from, src = np.unique(
        from_id, return_index=True, return_inverse=True
    )
    targets, first_to, dst = np.unique(to_id, return_index=True, return_inverse=True)
    costs = np.full((len(origins), len(targets)), np.inf, complex)
    costs[src, dst] = deciseconds + 1j * (decimetres * _MAX_LEGS + legs)
    via_nodes = np.intersect1d(origins[from_tile[first_from] == via_tile], targets)
    for via_col, via_row in zip(
        targets.searchsorted(via_nodes), origins.searchsorted(via_nodes)
    ):
        np.minimum(costs, costs[:, via_col, None] + costs[via_row], out=costs)
    src, dst = np.nonzero(np.isfinite(costs))
    times = costs.real[src, dst].astype(np.int64)
    packed = costs.imag[src, dst].astype(np.int64)
    return (
        origins[src],
        targets[dst],
        from_tile[first_from[src]],
        to_tile[first_to[dst]],
        times,
        *np.divmod(packed, _MAX_LEGS),
    )


def _search(wanted: DataFrame, legs: DataFrame, potentials: DataFrame) -> DataFrame:
    """Find paths for the ``wanted`` pairs by extending newly improved paths one leg at a time until convergence.

    Once an origin has reached all its destinations, paths slower than the slowest of them (its ``horizon``) are pruned.
    The same bound holds after subtracting each potential of the node reached, which gives the ``budgets``.
    An origin has converged when none of its paths improved, and only its requested paths are then kept.
    """
    next_legs = legs.toDF("to_id", "next_id", "next_deciseconds", "next_decimetres")
    paths = legs.join(wanted, "from_id", "left_semi").selectExpr(
        "*", "1L AS legs", "true AS fresh"
    )
    reduced_costs = [
        f"deciseconds - get(potentials, {i})" for i in range(2 * _LANDMARKS)
    ]
    over_budget_sql = " OR ".join(
        f"{cost} > budgets[{i}]" for i, cost in enumerate(reduced_costs)
    )
    budgets_sql = (
        f"array({', '.join(f'max({cost})' for cost in reduced_costs)}) AS budgets"
    )
    results = [paths.limit(0)]
    while not paths.isEmpty():
        with_potentials = paths.join(potentials, "to_id", "left")
        upper_bounds = (
            wanted.join(with_potentials, list(LEG_KEYS), "left")
            .groupBy("from_id")
            .agg(
                F.max("deciseconds").alias("horizon"),
                F.expr(budgets_sql),
                F.expr("every(legs IS NOT NULL) AS is_known"),
            )
            .filter("is_known")
        )
        candidates = (
            with_potentials.filter("fresh")
            .join(upper_bounds, "from_id", "left")
            .filter(f"({over_budget_sql}) IS NOT TRUE")
            .join(next_legs, "to_id")
            .filter(
                "next_id != from_id AND (horizon IS NULL OR deciseconds + next_deciseconds <= horizon)"
            )
            .selectExpr(
                "from_id",
                "next_id AS to_id",
                "deciseconds + next_deciseconds AS deciseconds",
                "decimetres + next_decimetres AS decimetres",
                "legs + 1 AS legs",
                "fresh",
            )
        )
        paths = materialize(_relax_paths(paths, candidates, LEG_KEYS, _COST_COLUMNS))
        active_origins = paths.filter("fresh").select("from_id").distinct()
        results.append(
            materialize(
                paths.join(active_origins, "from_id", "anti").join(
                    wanted, list(LEG_KEYS), "semi"
                )
            )
        )
        paths = paths.join(active_origins, "from_id", "semi")
    return reduce(DataFrame.unionByName, results).select(*LEG_KEYS, *_COST_COLUMNS)
