"""Compare hash bucket members in size-bounded tiles and cluster the matches.

Candidate pairs are never materialised. Each bucket is split into blocks, and a task compares two
blocks as matrices, emitting only enough edges to connect its matches. Members of the same group
(`clan`) need not be compared, so a bucket dominated by one group takes linear time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.graphs import connected_components
from plumeworks.storage.workspace import Workspace


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare_tile: Callable[[pa.Table], pa.Table],
    schema: str,
    block_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Apply `compare_tile` to tiles that cover each cross-group pair in a bucket exactly once.

    `members` has `bucket`, `node`, `weight` and `clan` (the group ID, null if ungrouped) and is
    read twice. `payloads` holds each `node`'s payload and is joined only after tiles are assigned.
    `compare_tile` receives the rows of one tile: two blocks, each weighing about `block_weight`.
    See `get_tile_block_indices`.
    """
    group_stats = members.groupBy("bucket", "clan").agg(
        *named(weight="sum(weight)", n="count(*)")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        *named(
            total="sum(weight)",
            n_parties="sum(if(clan IS NULL, n, 1))",
            core="max(if(clan IS NULL, NULL, struct(weight, clan)))",
        )
    )
    # In a large bucket, the largest group gets dedicated blocks that are never paired together.
    candidate_buckets = with_columns(
        bucket_stats.filter("n_parties > 1"),
        core=f"if(total > {block_weight}, core, NULL)",
    )
    block_counts = candidate_buckets.selectExpr(
        "bucket",
        "core.clan AS core",
        f"int(ceil(coalesce(core.weight, 0) / {block_weight})) AS n_core",
        f"int(ceil((total - coalesce(core.weight, 0)) / {block_weight})) AS n_rest",
    )
    block_assignments = with_columns(
        members.join(workspace.store(block_counts), "bucket"),
        block="if(clan = core, n_rest + pmod(hash(node), n_core), pmod(hash(node), n_rest))",
        partner="explode(sequence(0, n_rest + if(clan = core, 0, n_core) - 1))",
    )
    tile_assignments = block_assignments.select(
        "bucket",
        *named(low="least(block, partner)", high="greatest(block, partner)"),
        "block",
        "node",
        "clan",
    )
    tiles = tile_assignments.join(payloads, "node").groupBy("bucket", "low", "high")
    return tiles.applyInArrow(compare_tile, schema)


def get_tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a self-comparison."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(block_ids == low), np.flatnonzero(block_ids == high)


def get_edge_pairs(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoint row indices of each unique edge in a `left` x `right` adjacency matrix."""
    src, dst = np.divmod(np.flatnonzero(adjacency), max(len(right), 1))
    edge_filter = src < dst if np.array_equal(left, right) else slice(None)
    return left[src[edge_filter]], right[dst[edge_filter]]


def find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component."""
    roots = np.arange(n_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def find_component_min_ids(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map each `node` with edges to `linked_id`, the minimum `first_id` in its component."""
    components = connected_components(edges).join(
        nodes.select("node", "first_id"), "node"
    )
    components = workspace.store(components)
    min_ids = workspace.store(
        components.groupBy("component").agg(*named(linked_id="min(first_id)"))
    )
    return components.join(min_ids, "component").select("node", "linked_id")
