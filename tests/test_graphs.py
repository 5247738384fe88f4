import random
from collections import defaultdict

import pytest

from plumeworks.operators.graphs import (
    connected_components,
    shortest_paths,
    compute_upstream_sums,
)
from tests.support import rows_written, table, collect_sorted_rows

_randrange = random.Random(4).randrange
DIAMOND_EDGES = [(0, 1), (0, 2), (1, 3), (2, 3)]
GRAPHS = {
    "empty": [],
    "long_chain": [(n, n + 1) for n in range(150)],
    "star": [(n, 0) for n in range(200)],
    "loops": [(1, 1), (2, 3), (3, 2), *((10 + n, 10 + (n + 1) % 9) for n in range(9))],
    "diamonds": [(3 * n + a, 3 * n + b) for n in range(5) for a, b in DIAMOND_EDGES],
    "trees_into_a_loop": [
        *((n, n // 2) for n in range(2, 40)),
        (1, 9),
        (50, 9),
        (50, 7),
        (51, 50),
    ],
    "tangle": [(_randrange(60), _randrange(60)) for _ in range(85)],
    "random": [(_randrange(120), _randrange(120)) for _ in range(110)],
}


def compute_shortest_distances(edges):
    """Return shortest hop counts by (source, target), using breadth-first search from every node."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for origin in list(adjacency):
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited |= frontier
            hops += 1
            distances |= {(origin, node): hops for node in frontier}
    return distances


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_shortest_paths(spark, links):
    edges_df = table(
        spark, "source bigint, target bigint, hops int", [(*edge, 1) for edge in links]
    )
    result_df = shortest_paths(edges_df).filter("source != target")
    assert collect_sorted_rows(result_df) == sorted(
        (*endpoints, hops)
        for endpoints, hops in compute_shortest_distances(links).items()
    )


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, links):
    expected = defaultdict(set)
    actual = defaultdict(list)
    for node, reachable_node in compute_shortest_distances(
        links + [edge[::-1] for edge in links]
    ):
        expected[node] |= {node, reachable_node}
    result_df = connected_components(
        table(spark, "source bigint, target bigint", links)
    )
    for node, component in collect_sorted_rows(result_df):
        actual[component].append(node)
    assert set(map(tuple, actual.values())) == {
        tuple(sorted(nodes)) for nodes in expected.values()
    }


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_upstream_sums(spark, links):
    upstream_distances = {node: {node: 0} for edge in [*links, (999,)] for node in edge}
    for (source, target), hops in compute_shortest_distances(links).items():
        upstream_distances[target][source] = hops
    nodes_df = table(
        spark,
        "node bigint, weight bigint",
        [(node, node) for node in upstream_distances],
    )
    edges_df = table(
        spark, "source bigint, target bigint", {(a, b) for a, b in links if a != b}
    )
    expected = [
        (node, sum(distances), max(distances.values()))
        for node, distances in upstream_distances.items()
    ]
    assert collect_sorted_rows(compute_upstream_sums(nodes_df, edges_df)) == sorted(
        expected
    )


def test_upstream_sums_handle_chain_too_long_for_path_enumeration(spark):
    length = 50_000
    nodes_df = spark.range(length).selectExpr("id AS node", "1L AS size")
    edges_df = spark.range(1, length).selectExpr("id - 1 AS source", "id AS target")
    assert (
        compute_upstream_sums(nodes_df, edges_df)
        .filter("size = node + 1 AND depth = node")
        .count()
        == length
    )


def test_upstream_sums_do_not_materialise_all_pairs_for_forked_chain_and_cycle(spark):
    length = 20_000
    nodes_df = spark.range(-2, 2 * length).selectExpr("id AS node", "1L AS size")
    chain_df = spark.range(-1, length - 1).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    cycle_df = spark.range(length, 2 * length).selectExpr(
        "id", f"{length} + (id + 1) % {length}"
    )
    fork_df = table(spark, "source bigint, target bigint", [(-1, -2)])
    with rows_written() as written_row_counts:
        sums_df = compute_upstream_sums(
            nodes_df, chain_df.union(cycle_df).union(fork_df)
        )
    expected_size = f"CASE WHEN node = -2 THEN 2 WHEN node < {length} THEN node + 2 ELSE {length} END"
    assert (
        sums_df.filter(f"size = {expected_size} AND depth = size - 1").count()
        == 2 * length + 2
    )
    assert max(written_row_counts) <= 2 * length + 2


def test_connected_components_query_planning_scales_to_long_chain(spark):
    length = 200_000
    edges_df = spark.range(1, length).selectExpr("id - 1 AS source", "id AS target")
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert collect_sorted_rows(component_sizes_df, "count") == [(length,)]
