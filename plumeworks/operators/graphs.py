"""Join-based graph algorithms that converge in a logarithmic number of checkpointed iterations.

A graph is a DataFrame of edges with non-null `source` and `target` ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, union_all
from plumeworks.operators.aggregates import Max, Sum
from plumeworks.operators.joins import join_summary
from plumeworks.operators.series import Series
from plumeworks.storage.scratch import (
    materialize_parquet,
    materialize_with_count,
    materialize_with_metric,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another with its `component`, the id of one of its members.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. This shrinks any graph, even a long chain,
    by a constant factor per iteration. Neighbours and component members are never collected.
    """
    both_directions = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    active_edges = edges.selectExpr(both_directions)
    contractions: list[DataFrame] = []
    while True:
        active_edges, n_edges = materialize_with_count(
            active_edges.filter("source != target").distinct()
        )
        if not n_edges:
            break
        source_rank, target_rank = (
            f"struct(xxhash64({node}, {len(contractions)}) AS lot, {node} AS id)"
            for node in ("source", "target")
        )
        edges_by_node = active_edges.groupBy(*named(node="source"))
        representatives = materialize_parquet(
            edges_by_node.agg(
                *named(component=f"min(least({source_rank}, {target_rank})).id")
            )
        )
        contractions.append(representatives)
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            joined_df = active_edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            active_edges = joined_df.selectExpr(
                f"component AS {endpoint}", other_endpoint
            )

    labels = edges.selectExpr("source AS node", "target AS component").limit(0)
    for representatives in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = representatives.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum total `hops` from each `source` to every reachable `target`.

    Edges are weighted by `hops`, and a node on a cycle also reaches itself. Each iteration doubles
    the maximum number of edges per path, extending only the paths at the current maximum. The
    result has one row per connected pair, so this is intended for the small subgraph on which
    `compute_upstream_sums` requires it.
    """
    candidates = with_columns(edges, n_links="1")
    max_edges = 1
    while True:
        shortest = candidates.groupBy("source", "target").agg(
            *named(path="min(struct(hops, n_links))")
        )
        paths, should_continue = materialize_with_metric(
            shortest.select("source", "target", "path.*"),
            F.expr(f"any(n_links = {max_edges})"),
        )
        if not should_continue:
            return paths.drop("n_links")
        extended = (
            paths.filter(f"n_links = {max_edges}")
            .selectExpr("source AS origin", "target AS source", "hops AS so_far")
            .join(paths, "source")
        )
        totals = {"hops": "hops + so_far", "n_links": f"n_links + {max_edges}"}
        extended = with_columns(extended, source="origin", **totals).select(
            *paths.columns
        )
        candidates = paths.unionByName(extended)
        max_edges = 2 * max_edges


def compute_upstream_sums(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each `node`'s other columns over itself and all upstream nodes, counting each once.

    `depth` is the shortest-path distance from the farthest upstream node. Edges must be distinct,
    with no self-loops. Trees of any depth or width are summed with one row per node. A node can
    only be reached twice downstream of a fork or on a cycle. There, each unbranched chain is
    contracted to a single vertex, and paths are enumerated only between those vertices.
    """
    sum_cols = [name for name in nodes.columns if name != "node"]
    merge_exprs = {**{name: f"sum({name})" for name in sum_cols}, "depth": "max(depth)"}
    initial_nodes = with_columns(nodes, depth="0")
    tree_sums = _sum_over_trees(initial_nodes, edges, merge_exprs)
    resolved = tree_sums.filter("NOT tangled")
    if tree_sums.filter("tangled").isEmpty():
        return resolved.select("node", *merge_exprs)

    contributions = resolved.selectExpr(
        "parent AS node", *sum_cols, "depth + 1 AS depth"
    ).unionByName(initial_nodes)
    partial_sums = contributions.groupBy("node").agg(*named(**merge_exprs))
    unresolved = partial_sums.join(
        tree_sums.filter("tangled").select("node"), "node", "left_semi"
    )
    subgraph_nodes = materialize_parquet(
        unresolved.unionByName(resolved.filter("forks").select("node", *merge_exprs))
    )
    subgraph_edges = materialize_parquet(
        edges.join(subgraph_nodes.selectExpr("node AS source"), "source", "left_semi")
    )
    tree_results = resolved.filter("NOT forks").select("node", *merge_exprs)
    return tree_results.unionByName(
        _sum_over_chains(subgraph_nodes, subgraph_edges, sum_cols)
    )


def _sum_over_chains(
    nodes: DataFrame, edges: DataFrame, sum_cols: list[str]
) -> DataFrame:
    """Compute upstream sums for any graph whose nodes each represent a tree of a given `depth`.

    Edges enter a chain only at its start and leave only at its end. A node's upstream set is thus
    the earlier nodes in its chain, all upstream chains and, on a cycle, the rest of its own chain.
    """
    # `lag` is the effective distance from a tree's farthest node to the start of its chain.
    chain_nodes = materialize_parquet(
        with_columns(
            nodes.join(_find_chains(nodes, edges), "node"), lag="depth - place"
        )
    )
    agg_exprs = named(**{name: f"sum({name})" for name in sum_cols}, lag="max(lag)")
    chain_totals = chain_nodes.groupBy(*named(source="chain")).agg(*agg_exprs)
    chain_exits = chain_nodes.selectExpr("node AS source", "chain", "place + 1 AS hops")
    chain_starts = chain_nodes.filter("place = 0").selectExpr("node AS target")
    inter_chain_edges = edges.join(chain_starts, "target").join(chain_exits, "source")
    paths = shortest_paths(
        inter_chain_edges.selectExpr("chain AS source", "target", "hops")
    )

    other_chains_filter = "FILTER (WHERE source != target)"
    upstream_totals = paths.join(chain_totals, "source").groupBy(*named(chain="target"))
    upstream_totals = upstream_totals.agg(
        *named(
            **{f"{name}_in": f"sum({name}) {other_chains_filter}" for name in sum_cols},
            lag_in=f"max(lag + hops) {other_chains_filter}",
            loop="min(hops) FILTER (WHERE source = target)",
        )
    )
    series = Series.of(chain_nodes, ["chain"], ["place"])
    running_totals = series.running(
        series.following(chain_nodes, next_lag=("lag", 1)),
        so_far={
            **{f"{name}_so_far": Sum(name) for name in sum_cols},
            "lag_so_far": Max("lag"),
        },
        from_here={"lag_ahead": Max("next_lag")},
        overall={f"{name}_all": Sum(name) for name in sum_cols},
    )
    in_chain_sums = {
        name: f"if(loop IS NULL, {name}_so_far, {name}_all)" for name in sum_cols
    }
    return join_summary(running_totals, upstream_totals, ["chain"], "left").select(
        "node",
        *named(
            **{
                name: Sum(name).combine(in_chain_sums[name], f"{name}_in")
                for name in sum_cols
            },
            depth="place + greatest(lag_so_far, lag_in, lag_ahead + loop)",
        ),
    )


def _find_chains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `chain` (the id of its first node) and a zero-based position, `place`.

    A chain edge is its source's only outgoing edge and its target's only incoming edge. Each node
    finds the chain's start by pointer doubling on `back`; a cycle starts at its smallest id.
    """
    single_edge_sources = (
        edges.groupBy("source").count().filter("count = 1").select("source")
    )
    predecessors = edges.groupBy("target").agg(
        *named(source="if(count(*) = 1, min(source), NULL)")
    )
    chain_edges = predecessors.join(single_edge_sources, "source").selectExpr(
        "target AS node", "source AS back"
    )
    state = with_columns(
        nodes.select("node").join(chain_edges, "node", "left"),
        start="struct(back IS NOT NULL AS is_inner, node AS chain, 0 AS place)",
        moved="back IS NOT NULL",
    )
    stride = 1
    while True:
        state, should_continue = materialize_with_metric(state, F.expr("any(moved)"))
        if not should_continue:
            return state.select("node", "start.chain", "start.place")
        predecessor_state = state.selectExpr(
            "node AS back",
            "back AS further",
            f"struct(start.is_inner, start.chain, start.place + {stride} AS place) AS offer",
        )
        state = state.join(predecessor_state, "back", "left").selectExpr(
            "node",
            "further AS back",
            "least(start, offer) AS start",
            "offer < start AS moved",
        )
        stride *= 2


def _sum_over_trees(
    initial_nodes: DataFrame, edges: DataFrame, merge_exprs: dict[str, str]
) -> DataFrame:
    """Propagate sums from nodes with a single `parent`. Sums are final unless a node is `tangled`.

    Uses pointer doubling: each node holds the sums over all nodes fewer than `stride` edges below
    it, and sends them to the ancestor at distance `stride`, stored in `above`.
    """
    parents = edges.groupBy(*named(node="source")).agg(
        *named(forks="count(*) > 1", parent="if(count(*) = 1, min(target), NULL)")
    )
    fork_edges = edges.join(
        parents.filter("forks").selectExpr("node AS source"), "source", "left_semi"
    )
    state_parts = [
        initial_nodes,
        with_columns(parents, above="parent"),
        fork_edges.selectExpr("target AS node", "true AS tangled"),
    ]
    state_exprs = named(
        **merge_exprs,
        parent="max(parent)",
        above="max(above)",
        forks="count_if(forks) > 0",
        tangled="count_if(tangled) > 0",
    )
    stride = 1
    while True:
        # Depths in a tree are contiguous, so any depth beyond a gap must come from a cycle.
        not_converged = F.expr(
            f"any(depth = {stride - 1}) AND ({stride} = 1 OR any(depth = {stride - 2}))"
        )
        tree_sums, should_continue = materialize_with_metric(
            union_all(state_parts).groupBy("node").agg(*state_exprs), not_converged
        )
        if not should_continue:
            return with_columns(tree_sums, tangled=f"tangled OR depth = {stride - 1}")
        active_nodes = tree_sums.filter("above IS NOT NULL")
        propagated_sums = with_columns(
            active_nodes, node="above", depth=f"depth + {stride}"
        )
        ancestor_pointers = active_nodes.selectExpr("node AS via", "above")
        state_parts = [
            tree_sums.drop("above"),
            propagated_sums.select("node", *merge_exprs, "tangled"),
            active_nodes.selectExpr("node", "above AS via")
            .join(ancestor_pointers, "via")
            .drop("via"),
        ]
        stride *= 2
