"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table buckets
the vectors by a few quantized Gaussian projections, and vectors in the same bucket are compared
exactly. A pair is counted only in the first table where it collides, so edges can be counted
without materializing the edge list.

Identical vectors collapse into one node. A dense cluster of near-duplicates would still need a
quadratic number of comparisons, so clusters are detected first. By the triangle inequality, vectors
within half the threshold angle of a pivot are all linked to each other, so they only need to be
compared with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.corpus import flatten_struct
from plumeworks.llm.tiles import (
    compare_in_tiles,
    get_edge_pairs,
    get_tile_block_indices,
    find_component_min_ids,
    find_component_roots,
)
from plumeworks.llm.words import to_list_array, hash_rows
from plumeworks.storage.scratch import materialize_parquet
from plumeworks.storage.workspace import Workspace, open_workspace

# Cell width as a multiple of the threshold distance. This value nearly minimizes the table count.
_CELL_WIDTH = 4.0
_MIN_PROJECTIONS = 5
_BLOCK_VECTORS = 512
# Number of vectors sampled for pivot selection. Pivots only save work and never change the edges.
_PIVOT_SAMPLE_SIZE = 1024
_MIN_CLUSTER_SIZE = 3
_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class HashFamily:
    """`n_tables` LSH functions, each quantizing `n_projections` projections into cells of `width`."""

    n_tables: int
    n_projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "HashFamily":
        """Choose enough projections to keep buckets small and enough tables to reach `recall`."""
        width = _CELL_WIDTH * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_CELL_WIDTH)
        p_orthogonal = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            max(n_vectors, 1) / _BLOCK_VECTORS, 1 / p_orthogonal
        )
        n_projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        n_tables = math.ceil(math.log(1 - recall) / math.log(1 - p_near**n_projections))
        return cls(n_tables, n_projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each hash table.

        Both operands are rounded to a binary grid on which their products and sums are exact, so
        cell assignment is deterministic across machines regardless of summation order.
        """
        n_dims = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, n_dims])
        directions = rng.standard_normal((n_dims, self.n_tables * self.n_projections))
        projected = _quantize(unit_vectors) @ _quantize(directions)
        cells = np.floor(projected / self.width + rng.random(projected.shape[1]))
        cells = cells.astype(np.int64) + (n_dims << 32)
        return hash_rows(
            cells.reshape(len(unit_vectors), self.n_tables, self.n_projections)
        )


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Group near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. At any
    table size, a pair exactly at the threshold is found with probability `recall`, and closer pairs
    with higher probability. `component_id` is the smallest id in the connected component, and that
    vector is the one kept.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id
    are never linked and always kept. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other. Empty input gives empty output, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vectors = embeddings.select("vec_id", "embedding")
    distinct_vectors = vectors.filter(_IS_VALID_EMBEDDING).groupBy("embedding")
    distinct_vectors = distinct_vectors.agg(
        *named(first_id="min(vec_id)", copies="count(*)")
    )
    with open_workspace(vectors.sparkSession) as workspace:
        indexed = with_columns(distinct_vectors, node=F.monotonically_increasing_id())
        nodes, n_nodes = workspace.store_measured(indexed, F.count("*"))
        family = HashFamily.tuned(n_nodes, threshold, recall, seed)
        matches = workspace.store(_find_edges(nodes, family, threshold, workspace))
        edges = matches.selectExpr("node AS source", "root AS target")
        link_counts = matches.groupBy("node").agg(*named(n_found="sum(n_links)"))
        components = find_component_min_ids(nodes, edges, workspace).join(
            link_counts, "node"
        )
        duplicates = nodes.join(components, "node", "left").filter(
            "copies > 1 OR n_found > 0"
        )
        duplicates = duplicates.selectExpr(
            "embedding AS vector",
            "copies - 1 + coalesce(n_found, 0) AS n_links",
            "coalesce(linked_id, first_id) AS component_id",
        )
        joined = vectors.join(
            duplicates, F.expr("embedding = vector AND vec_id IS NOT NULL"), "left"
        )
        groups = joined.select(
            "vec_id",
            *named(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(component_id, vec_id)",
            ),
        )
        return with_columns(materialize_parquet(groups), kept="vec_id <=> component_id")


def _find_edges(
    nodes: DataFrame, family: HashFamily, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return rows of `node`, a partial edge count `n_links`, and the `root` those edges connect it to."""
    # Use slightly less than half the threshold angle, so rounding error cannot push two members of
    # a cluster below the similarity threshold.
    reach = math.sqrt((1 + threshold) / 2) + 1e-9
    pivots = _select_cluster_pivots(nodes, reach)

    @F.arrow_udf("buckets array<long>, clan long")
    def assign_buckets_and_cluster(vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), family.n_tables), np.int64)
        cluster_ids = np.full(len(vectors), -1)
        for indices, unit_vectors in _group_by_dimension(vectors):
            buckets[indices] = family.buckets(unit_vectors)
            if unit_vectors.shape[1] in pivots:
                pivot_nodes, pivot_vectors = pivots[unit_vectors.shape[1]]
                is_near = unit_vectors @ pivot_vectors.T >= reach
                cluster_ids[indices] = np.where(
                    is_near.any(axis=1), pivot_nodes[is_near.argmax(axis=1)], -1
                )
        fields = [to_list_array(buckets), pa.array(cluster_ids, mask=cluster_ids < 0)]
        return pa.StructArray.from_arrays(fields, ["buckets", "clan"])

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, family, threshold)

    hashed = workspace.store(
        flatten_struct(nodes, assign_buckets_and_cluster("embedding")).drop("embedding")
    )
    bucket_members = hashed.selectExpr(
        "explode(buckets) AS bucket", "node", "clan", "1 AS weight"
    )
    payloads = nodes.select("node", "copies", "embedding")
    schema = "node long, n_links long, root long"
    tile_edges = compare_in_tiles(
        bucket_members, payloads, compare_tile, schema, _BLOCK_VECTORS, workspace
    )

    clustered = hashed.filter("clan IS NOT NULL")
    cluster_sizes = clustered.groupBy("clan").agg(*named(crowd="sum(copies)"))
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    cluster_members = clustered.join(F.broadcast(cluster_sizes), "clan")
    return tile_edges.union(
        cluster_members.selectExpr("node", "crowd - copies AS n_links", "clan AS root")
    )


def _select_cluster_pivots(
    nodes: DataFrame, reach: float
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Select dense-cluster pivots from a sample. Return their node ids and unit vectors by dimension."""
    sample_df = (
        nodes.select("node", "embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(_PIVOT_SAMPLE_SIZE)
    )
    sample = sample_df.toArrow()
    pivots = {}
    for indices, unit_vectors in _group_by_dimension(sample["embedding"]):
        is_near = unit_vectors @ unit_vectors.T >= reach
        selected = []
        while (cluster_sizes := is_near.sum(axis=1)).max() >= _MIN_CLUSTER_SIZE:
            selected.append(cluster_sizes.argmax())
            in_cluster = is_near[selected[-1]].copy()
            is_near[in_cluster] = is_near[:, in_cluster] = False
        if selected:
            pivots[unit_vectors.shape[1]] = (
                sample["node"].to_numpy()[indices[selected]],
                unit_vectors[selected],
            )
    return pivots


def _find_edges_in_tile(
    tile: pa.Table, family: HashFamily, threshold: float
) -> pa.Table:
    unit_vectors = _normalize_rows(tile["embedding"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = get_tile_block_indices(tile)
    sources, targets = get_edge_pairs(
        unit_vectors[left] @ unit_vectors[right].T >= threshold, left, right
    )
    if len(sources):
        cluster_ids = pc.coalesce(tile["clan"], pa.array(-1 - nodes)).to_numpy()
        buckets = family.buckets(unit_vectors)
        table_index = buckets[0].tolist().index(tile["bucket"][0].as_py())
        for group_ids in (cluster_ids, *buckets.T[:table_index]):
            is_new = group_ids[sources] != group_ids[targets]
            sources = sources[is_new]
            targets = targets[is_new]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, sources, copies[targets])
    np.add.at(n_links, targets, copies[sources])
    roots = nodes[find_component_roots(len(nodes), sources, targets)]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "root": roots[has_links],
        }
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, _normalize_rows(vectors.take(indices))


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    # Scale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 2**20) / 2**20


def _collision_probability(width_ratio: float) -> float:
    """Return the probability that two points share a cell, given the cell width over their distance."""
    boundary_term = (
        math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
    )
    return math.erf(width_ratio / math.sqrt(2)) - boundary_term
