"""Tests for graph algorithms against a breadth-first search reference on tricky topologies."""

import os
import random
from collections import defaultdict
from graphlib import TopologicalSorter
from itertools import pairwise

import pytest

from tallyward.operators import graphs
from tallyward.sources import workspace
from tests.support import assert_rows_equal, create_df, large_table_routes


def _build_mixed_edges() -> set[tuple[int, int]]:
    """Build disjoint subgraphs with different topologies and randomly assigned node IDs."""
    rng = random.Random(4)
    edges = {tuple(rng.sample(range(60), 2)) for _ in range(75)}
    edges |= set(pairwise([*range(60, 71), 60])) | set(pairwise([65, 71, 72, 73]))
    edges |= {(80, 81), (81, 80), (81, 82), (82, 83), (83, 84), (84, 83)}
    edges |= {(90, 91), (91, 92), (92, 93), (90, 93), (93, 94)}
    edges |= {(100, leaf) for leaf in range(101, 130)}
    edges |= {(130, 131), (131, 130), (130, 132), (132, 133), (133, 130), (132, 134)}
    node_ids = rng.sample(range(140), 140)
    return {(node_ids[src], node_ids[dst]) for src, dst in edges}


def _build_hub_edges() -> set[tuple[int, int]]:
    """Build a hub with several parents and many spokes that fan in to one node; one spoke links back."""
    spokes = range(40, 80)
    inbound_edges = {(parent, 5) for parent in (0, 11, 22, 41)}
    return (
        inbound_edges
        | {(5, spoke) for spoke in spokes}
        | {(spoke, 3) for spoke in spokes}
        | {(3, 2)}
    )


def _compute_distances(edges, origin: int) -> dict[int, int]:
    hops, frontier = {}, {origin}
    for distance in range(len(edges) + 1):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {dst for src, dst in edges if src in frontier and dst not in hops}
        if not frontier:
            break
    return hops


def _compute_all_distances(edges) -> dict[int, dict[int, int]]:
    return {node: _compute_distances(edges, node) for edge in edges for node in edge}


def _find_cycles(edges) -> dict[int, int]:
    distances = _compute_all_distances(edges)
    components = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    return {
        node: min(members) for node, members in components.items() if len(members) > 1
    }


def _create_edges_df(spark, edges):
    return create_df(spark, "src long, dst long", sorted(edges))


@pytest.fixture(params=["mixed", "hubs", "empty"])
def edges(request, spark):
    if request.param == "hubs":
        with large_table_routes(spark, hot_key_rows=10):
            yield _build_hub_edges()
    else:
        yield _build_mixed_edges() if request.param == "mixed" else set()


def test_connected_components(spark, edges):
    distances = _compute_all_distances(edges | {(dst, src) for src, dst in edges})
    expected = [(node, min(reachable)) for node, reachable in distances.items()]
    assert_rows_equal(
        graphs.connected_components(_create_edges_df(spark, edges)), expected
    )


def test_strongly_connected_components(spark, edges):
    assert_rows_equal(
        graphs.strongly_connected_components(_create_edges_df(spark, edges)),
        _find_cycles(edges).items(),
    )


def test_longest_paths(spark, edges):
    component_ids = _find_cycles(edges)
    parents = defaultdict(set)
    for src, dst in (
        (component_ids.get(src, src), component_ids.get(dst, dst)) for src, dst in edges
    ):
        if src != dst:
            parents[dst].add(src)
    depth = {}
    for node in TopologicalSorter(parents).static_order():
        depth[node] = max(
            (depth[parent] + 1 for parent in parents.get(node, ())), default=0
        )
    dag_df = _create_edges_df(
        spark, {(src, dst) for dst in parents for src in parents[dst]}
    )
    assert_rows_equal(
        graphs.longest_paths(dag_df), [(node, depth[node]) for node in parents]
    )


@pytest.mark.parametrize("nearest_only", [True, False])
def test_shortest_paths(spark, edges, nearest_only):
    origins = [*range(0, 140, 11), 999]
    paths = [
        (node, hops, o)
        for o in origins
        for node, hops in _compute_distances(edges, o).items()
    ]
    if nearest_only:
        paths = {path[0]: path for path in sorted(paths, reverse=True)}.values()
    origins_df = create_df(spark, "node long", zip(origins))
    actual_df = graphs.shortest_paths(
        _create_edges_df(spark, edges), origins_df, nearest_only
    )
    assert_rows_equal(actual_df.select("node", "hops", "origin"), paths)


def test_node_reached_by_many_origins_is_split_as_hot_key(spark, monkeypatch):
    edges = {(root, 100) for root in range(40)} | {
        (100, 101),
        (100, 102),
        (101, 102),
        (102, 103),
    }
    skew_flags = []
    original_propagate = graphs._pass_on

    def propagate_spy(routes, frontier, hubs, hot_nodes):
        skew_flags.append(hot_nodes.exist())
        return original_propagate(routes, frontier, hubs, hot_nodes)

    monkeypatch.setattr(graphs, "_pass_on", propagate_spy)
    monkeypatch.setattr(graphs, "_MAX_HOPS_PER_PASS", 1)
    with large_table_routes(spark, hot_key_rows=10):
        actual_df = graphs.shortest_paths(
            _create_edges_df(spark, edges), spark.range(40).toDF("node"), False
        )
    paths = [
        (node, hops, o)
        for o in range(40)
        for node, hops in _compute_distances(edges, o).items()
    ]
    assert_rows_equal(actual_df.select("node", "hops", "origin"), paths)
    assert skew_flags[:2] == [False, True]


class TestLongChain:
    """Algorithms converge on a 500-node chain in O(log n) iterations rather than O(n)."""

    nodes = random.Random(5).sample(range(500), 500)

    @pytest.fixture(autouse=True)
    def few_passes(self, monkeypatch):
        written_paths = []
        original_store = workspace._stored

        def store_spy(df, path):
            written_paths.append(path)
            assert len(written_paths) <= 30
            return original_store(df, path)

        monkeypatch.setattr(workspace, "_stored", store_spy)
        yield
        assert sum(map(os.path.exists, written_paths)) <= 5

    def test_connected_components(self, spark):
        actual_df = graphs.connected_components(
            _create_edges_df(spark, pairwise(self.nodes))
        )
        assert_rows_equal(actual_df, [(node, 0) for node in self.nodes])

    def test_longest_paths(self, spark):
        actual_df = graphs.longest_paths(_create_edges_df(spark, pairwise(self.nodes)))
        assert_rows_equal(actual_df, zip(self.nodes[1:], range(1, 500)))

    def test_shortest_paths(self, spark):
        origins_df = create_df(spark, "node long", [(self.nodes[0],)])
        actual_df = graphs.shortest_paths(
            _create_edges_df(spark, pairwise(self.nodes)), origins_df, True
        )
        assert_rows_equal(actual_df.select("node", "hops"), zip(self.nodes, range(500)))

    def test_shortest_paths_with_skip_links(self, spark):
        edges_df = _create_edges_df(
            spark, [*pairwise(self.nodes), *zip(self.nodes, self.nodes[2:])]
        )
        actual_df = graphs.shortest_paths(
            edges_df, create_df(spark, "node long", [(self.nodes[0],)]), True
        )
        hops = [(index + 1) // 2 for index in range(500)]
        assert_rows_equal(actual_df.select("node", "hops"), zip(self.nodes, hops))

    @pytest.mark.parametrize("tail", [0, 250])
    def test_strongly_connected_components(self, spark, tail):
        cycle = self.nodes[tail:]
        actual_df = graphs.strongly_connected_components(
            _create_edges_df(spark, pairwise([*self.nodes, cycle[0]]))
        )
        assert_rows_equal(actual_df, [(node, min(cycle)) for node in cycle])
