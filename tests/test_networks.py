"""Tests for single-task and distributed graph algorithms against reference implementations."""

import heapq
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.operators import components, road_paths
from dockflow.operators.communities import communities
from dockflow.operators.groups import GROUP_LIMIT_SETTING
from dockflow.operators.ranking import in_ranges
from dockflow.operators.transport import min_cost_max_flow, plan_transfers
from dockflow.plans.network import graphs
from tests.support import group_rows, records, query_rows, collect_tuples, write_tables

FITS, TOO_LARGE = 1_000_000, 30


def find_reachable_nodes(edges, start):
    visited, stack = {start}, [start]
    while stack:
        node = stack.pop()
        unvisited = {b for a, b in edges if a == node} - visited
        visited |= unvisited
        stack += unvisited
    return visited


def symmetrize_edges(edges):
    return {*edges, *((b, a) for a, b in edges)}


@pytest.mark.parametrize("limit", [FITS, 8])
def test_components_of_chains_cycles_and_self_loops(spark, limit_groups, limit):
    limit_groups(limit)
    ids = Random(2).sample(range(-50, 50), 12)
    index_pairs = [
        (0, 1),
        (1, 2),
        (2, 0),
        (2, 3),
        (3, 4),
        (4, 3),
        (4, 5),
        (6, 5),
        (7, 7),
        (8, 9),
        (9, 8),
        (10, 11),
    ]
    edges = {1: [(ids[a], ids[b]) for a, b in index_pairs], 2: [(ids[0], ids[7])]}
    edges_df = spark.createDataFrame(
        [(g, *edge) for g in edges for edge in edges[g]],
        "g int, src bigint, dst bigint",
    )
    nodes = sorted({(g, node) for g in edges for edge in edges[g] for node in edge})

    expected_wcc = [
        (g, node, min(find_reachable_nodes(symmetrize_edges(edges[g]), node)))
        for g, node in nodes
    ]
    assert (
        collect_tuples(components.connected_components(edges_df, ["g"])) == expected_wcc
    )
    expected_scc = [
        (
            g,
            n,
            min(
                m
                for m in find_reachable_nodes(edges[g], n)
                if n in find_reachable_nodes(edges[g], m)
            ),
        )
        for g, n in nodes
    ]
    assert (
        collect_tuples(components.strongly_connected_components(edges_df, ["g"]))
        == expected_scc
    )


def test_long_chain_contracts_to_one_component(spark, limit_groups):
    limit_groups(500)
    chain_df = spark.range(5000).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_tuples(
        components.connected_components(chain_df).groupBy("component").count()
    ) == [(0, 5001)]


def count_rides_by_edge(data):
    rows = query_rows(
        data,
        """
        SELECT city_id, start_station_id AS a, end_station_id AS b, count(*) AS n
        FROM trips WHERE a + b IS NOT NULL GROUP BY ALL
        """,
    )
    return {
        city: {(row["a"], row["b"]): row["n"] for row in city_rows}
        for (city,), city_rows in group_rows(rows, "city_id").items()
    }


@pytest.mark.parametrize(("limit", "damping"), [(FITS, 0.85), (TOO_LARGE, 0.4)])
def test_bike_shares_match_exact_pagerank(spark, odd, limit_groups, limit, damping):
    limit_groups(limit)
    expected = []
    for city, rides in sorted(count_rides_by_edge(odd).items()):
        nodes = sorted({node for pair in rides for node in pair})
        counts = np.array([[rides.get((a, b), 0) for b in nodes] for a in nodes], float)
        counts[counts.sum(axis=1) == 0] = 1
        transitions = damping * counts / counts.sum(axis=1, keepdims=True)
        shares = np.linalg.solve(
            np.eye(len(nodes)) - transitions.T,
            np.full(len(nodes), (1 - damping) / len(nodes)),
        )
        expected += [
            (city, node, pytest.approx(share, rel=1e-4))
            for node, share in zip(nodes, shares)
        ]
    actual = collect_tuples(graphs.long_run_bike_shares(spark, odd, damping))
    assert actual == expected
    limit_groups(FITS)
    assert np.array(actual) == pytest.approx(
        np.array(collect_tuples(graphs.long_run_bike_shares(spark, odd, damping))),
        1e-12,
    )


def modularity(edges, community):
    total_weight = sum(edges.values())
    degrees = Counter()
    for (a, b), weight in edges.items():
        degrees[community[a]] += weight
        degrees[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def assert_locally_optimal_communities(edges, assignments, slack):
    community = {node: label for node, label, _ in assignments}
    assert len(assignments) == len(community) and community.keys() == {
        node for pair in edges for node in pair
    }
    score = modularity(edges, community)
    labels = set(community.values())
    assert score >= 0 and [reported for *_, reported in assignments] == pytest.approx(
        [score] * len(assignments)
    )
    internal_edges = symmetrize_edges(
        [(a, b) for a, b in edges if community[a] == community[b]]
    )
    for label in labels:
        members = {node for node in community if community[node] == label}
        assert (min(members), find_reachable_nodes(internal_edges, label)) == (
            label,
            members,
        )
    moves = [
        {**community, node: label} for node in community for label in [*labels, None]
    ]
    merges = [
        {n: a if label == b else label for n, label in community.items()}
        for a, b in combinations(labels, 2)
    ]
    assert (
        max(modularity(edges, candidate) for candidate in moves + merges)
        <= score + slack
    )


def test_communities_cannot_be_improved_by_one_move_or_merge(spark, data):
    result = collect_tuples(graphs.flow_communities(spark, data))
    for city, rides in count_rides_by_edge(data).items():
        edges = {(a, b): n for (a, b), n in rides.items() if a != b}
        assert_locally_optimal_communities(
            edges, [row[1:] for row in result if row[0] == city], 1e-12
        )


def test_distributed_communities_match_single_task_result(spark, limit_groups):
    rng = Random(3)
    planted = {
        (a, b): 5
        for a, b in combinations(range(60), 2)
        if a // 20 == b // 20 and rng.random() < 0.5
    }
    edges = {
        1: planted | {(0, 20): 1, (21, 40): 1},
        2: {(n, (n + 1) % 9): 1 + n % 2 for n in range(9)},
    }
    rows = [(g, *pair, weight) for g in edges for pair, weight in edges[g].items()]
    edges_df = spark.createDataFrame(rows, "g int, src long, dst long, weight long")
    assignments = collect_tuples(communities(edges_df, ["g"]))
    for g in edges:
        assert_locally_optimal_communities(
            edges[g], [row[1:] for row in assignments if row[0] == g], 1e-12
        )
    assert [row[2] for row in assignments[:60]] == [
        node // 20 * 20 for node in range(60)
    ]
    limit_groups(17)
    assert collect_tuples(communities(edges_df, ["g"])) == assignments


def test_moves_to_hub_community_are_sorted_across_tasks(spark, monkeypatch):
    def in_ranges_spy(*args):
        captured_dfs.append(in_ranges(*args))
        return captured_dfs[-1]

    session, captured_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    star_df = session.range(1, 91).selectExpr(
        "1 AS g", "0L AS src", "id AS dst", "1 + id % 3 AS weight"
    )
    assignments = collect_tuples(communities(star_df, ["g"]))
    monkeypatch.setattr("dockflow.operators.communities.in_ranges", in_ranges_spy)
    session.conf.set(GROUP_LIMIT_SETTING, str(TOO_LARGE))
    assert collect_tuples(communities(star_df, ["g"])) == assignments
    assert len(set(collect_tuples(captured_dfs[0].filter("touched = 0"), "_range"))) > 1


def assert_paths_agree_with_dijkstra(spark, data):
    outgoing_legs = group_rows(query_rows(data, "SELECT * FROM drivable"), "from_id")

    def dijkstra(source, target):
        heap, visited = [(0, 0, 0, source)], set()
        while heap:
            seconds, metres, hops, node = heapq.heappop(heap)
            if node == target:
                return float(seconds), float(metres), hops
            for leg in [] if node in visited else outgoing_legs.get((node,), []):
                heapq.heappush(
                    heap,
                    (
                        seconds + leg["seconds"],
                        metres + leg["metres"],
                        hops + 1,
                        leg["to_id"],
                    ),
                )
            visited.add(node)
        return None, None, None

    direct = {
        (leg["from_id"], leg["to_id"]): float(leg["seconds"])
        for legs in outgoing_legs.values()
        for leg in legs
    }
    pairs = sorted(
        {
            (a, b)
            for rides in count_rides_by_edge(data).values()
            for a, b in rides
            if a != b
        }
    )
    assert collect_tuples(graphs.quickest_road_paths(spark, data)) == [
        (*p, *dijkstra(*p), direct.get(p)) for p in pairs
    ]


@pytest.mark.parametrize("limit", [FITS, 256])
def test_shortest_paths_with_single_and_multiple_tiles(spark, odd, limit_groups, limit):
    limit_groups(limit)
    assert_paths_agree_with_dijkstra(spark, odd)


def test_shortest_paths_in_large_sparse_network(spark, tmp_path, limit_groups):
    limit_groups(256)
    rng = Random(8)
    tree = symmetrize_edges([(node, node // 12) for node in range(1, 150)])
    shortcuts = {(rng.randrange(150), rng.randrange(160)) for _ in range(60)}
    legs = [
        {
            "from_id": a,
            "to_id": b,
            "distance_m": rng.randint(0, 2) / 10,
            "duration_s": rng.randint(1, 2) / 10,
        }
        for a, b in sorted(tree | shortcuts)
    ]
    station_pairs = [(rng.randrange(165), rng.randrange(165)) for _ in range(300)]
    trips = [
        {"city_id": 1, "start_station_id": a, "end_station_id": b}
        for a, b in station_pairs
    ]
    assert_paths_agree_with_dijkstra(
        spark, write_tables(tmp_path, road_legs=legs, trips=trips)
    )


def build_road_network(size):
    """Build a complete graph of nodes on a line. Long edges are slow, so multi-hop paths are faster and often tie."""
    rng = Random(3)
    spans = ((a, b, abs(a - b)) for a in range(size) for b in range(size) if a != b)
    return [
        (a, b, 10 * span + rng.randint(0, 1) * span * span, rng.randint(0, 2))
        for a, b, span in spans
    ]


def test_landmarks_prune_most_expansions_in_dense_network():
    network = road_paths.RoadNetwork(200, *np.transpose(build_road_network(200)))
    for source in range(0, 190, 10):
        assert 100 <= network.quickest(source, np.array([source + 10]))[0].real <= 110
    assert network.extended < 0.1 * 19 * 200


def test_large_dense_network_skips_all_pairs_computation_for_few_pairs(
    spark, tmp_path, limit_groups, monkeypatch
):
    limit_groups(256)
    complete = road_paths._complete
    search = road_paths._search
    captured = {}
    monkeypatch.setattr(
        road_paths,
        "_complete",
        lambda rows, passes: complete(captured.setdefault("tiled", rows), passes),
    )
    monkeypatch.setattr(
        road_paths,
        "_search",
        lambda *tables: search(*captured.setdefault("searched", tables)),
    )
    edges = build_road_network(40)
    legs = [
        {"from_id": a, "to_id": b, "duration_s": time / 10, "distance_m": dist / 10}
        for a, b, time, dist in edges
    ]
    station_pairs = [(0, 6), (0, 3), (20, 12), (39, 30), (15, 99), (99, 15)]
    trips = [
        {"city_id": 1, "start_station_id": a, "end_station_id": b}
        for a, b in station_pairs
    ]
    assert_paths_agree_with_dijkstra(
        spark, write_tables(tmp_path, road_legs=legs, trips=trips)
    )
    potentials = {
        node: np.array(values)
        for node, values in collect_tuples(captured["searched"][2])
    }
    assert captured["tiled"].isEmpty() and (potentials[39] - potentials[0]).max() > 200
    assert all((potentials[b] - potentials[a]).max() <= time for a, b, time, _ in edges)


def assert_optimal_flow(balances, costs, moves):
    """Assert that the flow is feasible and its residual graph has no augmenting path or negative-cost cycle."""
    remaining = dict(balances)
    for (a, b), bikes in moves.items():
        assert bikes > 0 and balances[a] > 0 > balances[b]
        remaining[a] -= bikes
        remaining[b] += bikes
    assert all(remaining[node] * balances[node] >= 0 for node in balances)
    residual_arcs = [
        (a, b, cost)
        for (a, b), cost in costs.items()
        if balances.get(a, 0) > 0 > balances.get(b, 0)
    ]
    residual_arcs += [(b, a, -costs[a, b]) for a, b in moves]
    residual_arcs += [("sink", "source", -1 - sum(costs.values()))]
    for node, balance in balances.items():
        arc = ("source", node) if balance > 0 else (node, "sink")
        residual_arcs += [(*arc, 0)] * (remaining[node] != 0) + [(*arc[::-1], 0)] * (
            remaining[node] != balance
        )
    distance = Counter()
    for _ in range(len(balances) + 3):
        for a, b, cost in residual_arcs:
            distance[b] = min(distance[b], distance[a] + cost)
    assert all(distance[b] <= distance[a] + cost for a, b, cost in residual_arcs)


def test_weekly_transfers_are_optimal(spark, data):
    costs = {
        (leg["from_id"], leg["to_id"]): leg["metres"]
        for leg in query_rows(data, "SELECT * FROM drivable")
    }
    weekly_flows = group_rows(
        query_rows(data, "SELECT * FROM weekly_flow"), "city_id", "week_start"
    )
    plans = group_rows(
        records(graphs.rebalancing_transfers(spark, data)), "city_id", "week_start"
    )
    assert plans.keys() == weekly_flows.keys()
    for city_week, (plan,) in plans.items():
        balances = {
            row["station_id"]: row["net_add"] for row in weekly_flows[city_week]
        }
        moves = {
            (move["from_id"], move["to_id"]): move["bikes"] for move in plan["moves"]
        }
        assert list(moves) == sorted(moves) and len(moves) == len(plan["moves"])
        assert (plan["surplus"], plan["moved"]) == (
            sum(max(net, 0) for net in balances.values()),
            sum(moves.values()),
        )
        assert plan["bike_metres"] == float(
            sum(costs[pair] * bikes for pair, bikes in moves.items())
        )
        assert_optimal_flow(balances, costs, moves)


def test_pricing_finds_arcs_missing_from_shortlist(spark, limit_groups):
    limit_groups(TOO_LARGE)
    rng = Random(4)
    balances = {node: rng.randint(1, 9) * (1 if node < 9 else -1) for node in range(18)}
    costs = {
        (a, b): rng.randint(0, 99)
        for a in range(9)
        for b in range(9, 18)
        if rng.random() < 0.8
    }
    stations_df = spark.createDataFrame(
        [(1, *item) for item in balances.items()],
        "g int, station_id long, net_add long",
    )
    legs_df = spark.createDataFrame(
        [(*pair, c) for pair, c in costs.items()],
        "from_id long, to_id long, decimetres long",
    )
    (plan,) = records(plan_transfers(stations_df, legs_df, ["g"], shortlist=1))
    assert_optimal_flow(
        balances,
        costs,
        {(move["from_id"], move["to_id"]): move["bikes"] for move in plan["moves"]},
    )


def assert_cheapest_flow(balances, costs):
    a, b, cost = (
        np.array([(*pair, cost) for pair, cost in costs.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    flow, price = min_cost_max_flow(np.array(balances), a, b, cost)
    assert_optimal_flow(
        dict(enumerate(balances)),
        costs,
        {pair: n for pair, n in zip(costs, flow.tolist()) if n},
    )
    assert (cost >= price[b] - price[a]).all() and (cost == price[b] - price[a])[
        flow > 0
    ].all()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(-6, 6), min_size=8, max_size=8),
    st.dictionaries(
        st.tuples(st.integers(0, 7), st.integers(0, 7)), st.integers(0, 5), min_size=15
    ),
)
def test_min_cost_flow_on_sparse_arcs_with_many_ties(balances, costs):
    assert_cheapest_flow(
        balances,
        {
            (a, b): cost
            for (a, b), cost in costs.items()
            if balances[a] > 0 > balances[b]
        },
    )


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_flow_when_arc_count_exceeds_search_limit(seed):
    rng = Random(seed)
    max_supply = rng.choice([5, 9, 20])
    max_unit_cost = rng.choice([1, 30, 10**6])
    balances = [rng.randint(1, max_supply) for _ in range(30)] + [
        -rng.randint(1, 9) for _ in range(30)
    ]
    costs = {
        (a, b): abs(a - b % 30) * rng.randint(0, max_unit_cost)
        for a in range(29)
        for b in range(30, 59)
    }
    assert_cheapest_flow(balances, costs)
