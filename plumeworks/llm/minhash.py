"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Documents with identical shingle sets collapse into one node. Nodes whose sketches match on a band
share an LSH bucket, and every edge is verified against the full sets. Buckets are processed in two
passes. The first compares each member with its bucket's leader, which connects a cluster of near
duplicates in linear time. The second compares bucket members that are still in different
components, so no edge between two components is missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.batches import use_small_batches
from plumeworks.llm.corpus import document_key, unique_column_name
from plumeworks.llm.findings import join_sparse_findings
from plumeworks.llm.sieve import bloom_prefilter
from plumeworks.llm.tiles import (
    compare_in_tiles,
    get_edge_pairs,
    get_tile_block_indices,
    find_component_min_ids,
    find_component_roots,
)
from plumeworks.llm.words import (
    GOLDEN_GAMMA,
    Bags,
    Words,
    to_list_array,
    hash_rows,
    mix_hash64,
    iter_text_batches,
)
from plumeworks.operators.graphs import connected_components
from plumeworks.storage.scratch import materialize_parquet
from plumeworks.storage.workspace import Workspace, open_workspace

_ROUND_SHIFT = 48
_EMPTY_BIN = np.iinfo(np.uint64).max
# Approximate shingle count and maximum document count for each block of a tile.
_BLOCK_SHINGLES = 2**17
_BLOCK_DOCUMENTS = 256
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` / 100. With the default bands, the false negative rate is three
    pairs per million at exactly 80% similarity, and two per billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_width: int = 6

    def shingle_sets(self, texts: Sequence[bytes]) -> Bags:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words.of(texts)
        return words.ngrams(words.hashes(), self.shingle_words).distinct()


def compute_similarity_sketches(sets: Bags, size: int) -> np.ndarray:
    """Compute a `size`-bin sketch per set. The share of matching bins estimates Jaccard similarity.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the
    earliest round that hit it, and a set is finished once all its bins are filled. From round
    `size` on, all elements go to one bin per round, so `2 * size` rounds fill the sketch of any
    non-empty set. Later rounds never overwrite earlier ones, so rounds can be batched.
    """
    sketches = np.full((len(sets.sizes), size), _EMPTY_BIN)
    elements, set_indices = sets.values, sets.owners()
    n_rounds = 0
    while len(elements):
        rounds = np.arange(
            n_rounds, min(n_rounds + n_rounds // 2 + 1, 2 * size), dtype=np.uint64
        )
        rounds = rounds[:, np.newaxis]
        hashes = mix_hash64(elements + (rounds + 1) * GOLDEN_GAMMA)
        bins = ((hashes & 0xFFFFFFFF) * size) >> 32
        has_fixed_bin = rounds[:, 0] >= size
        bins[has_fixed_bin] = rounds[has_fixed_bin] - size
        values = rounds << _ROUND_SHIFT | hashes >> (64 - _ROUND_SHIFT)
        flat_indices = set_indices * size + bins.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        unfinished = (sketches.max(axis=1) == _EMPTY_BIN)[set_indices]
        elements = elements[unfinished]
        set_indices = set_indices[unfinished]
        n_rounds += len(rounds)
    return sketches


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. Text is
    split on ASCII whitespace and A to Z are lowercased; a text shorter than one shingle uses all
    its words as a single shingle. Rows with null or blank text, or a null id, match nothing and are
    kept. Rows that share an id are each evaluated on their own text. Empty input gives empty
    output, and other columns are ignored.
    """
    keyed_docs = docs.select(*named(**document_key()), "text")
    with open_workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(_sketch_documents(keyed_docs, config))
        nodes = workspace.store(_deduplicate_shingle_sets(sketches))
        edges = _find_verified_edges(nodes, keyed_docs, config, workspace)
        min_ids = find_component_min_ids(nodes, edges, workspace)
        components = nodes.join(min_ids, "node", "left").selectExpr(
            "set_digest", "coalesce(linked_id, first_id) AS component_id"
        )
        groups = sketches.join(components, "set_digest", "left").selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id",
        )
        return with_columns(materialize_parquet(groups), kept="doc_id <=> component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one.
    """
    groups = group_near_duplicates(docs, config)
    key = document_key()
    deduped = join_sparse_findings(
        docs, groups.filter("NOT kept").select(*key), "left_anti", **key
    )
    if groups.filter("kept").groupBy(*key).count().filter("count > 1").isEmpty():
        return deduped
    hash_col = unique_column_name(docs, "text_hash")
    hashed = deduped.withColumn(hash_col, key["text_hash"])
    return hashed.dropDuplicates(["doc_id", hash_col]).drop(hash_col)


def _sketch_documents(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle count, 128-bit set digest and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_batches(batch["text"]):
                sets = config.shingle_sets(texts)
                sketches = compute_similarity_sketches(
                    sets, config.bands * config.band_width
                )
                buckets = hash_rows(sketches.reshape(len(texts), config.bands, -1))
                rows = batch.slice(offset, len(texts))
                offset += len(texts)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].cast(pa.int64()),
                        "text_hash": rows["text_hash"],
                        "n_shingles": sets.sizes,
                        "set_digest": [
                            xxhash.xxh3_128_digest(hashes) for hashes in sets.each()
                        ],
                        "buckets": to_list_array(buckets),
                    }
                )

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, buckets array<long>"
    use_small_batches(keyed_docs.sparkSession)
    return keyed_docs.mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set, represented by its lowest-id document."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("set_digest").agg(
        *named(first="min(struct(doc_id AS first_id, text_hash, n_shingles, buckets))")
    )
    return with_columns(
        representatives.select("set_digest", "first.*"),
        node=F.monotonically_increasing_id(),
        weight=f"greatest(n_shingles, {_BLOCK_SHINGLES // _BLOCK_DOCUMENTS})",
    )


def _find_candidate_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members and `leader` of each multi-node bucket, dropping duplicate buckets."""
    entries = nodes.selectExpr("explode(buckets) AS bucket", "node", "weight")
    buckets = entries.groupBy("bucket").agg(
        *named(leader="min(node)", last="max(node)")
    )
    shared = workspace.store(buckets.filter("leader < last").drop("last"))
    members = workspace.store(
        bloom_prefilter(entries, shared, "bucket").join(shared, "bucket")
    )
    checksums = members.groupBy("bucket", "leader").agg(
        *named(roster="bit_xor(xxhash64(node))")
    )
    distinct_buckets = checksums.groupBy("leader", "roster").agg(
        *named(bucket="min(bucket)")
    )
    return workspace.store(members.join(distinct_buckets.select("bucket"), "bucket"))


def _find_verified_edges(
    nodes: DataFrame,
    keyed_docs: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    members = _find_candidate_buckets(nodes, workspace)
    keys = nodes.join(members.select("node").distinct(), "node")
    keys = workspace.store(keys.selectExpr("node", "first_id AS doc_id", "text_hash"))
    candidates = bloom_prefilter(keyed_docs, keys, "text_hash").join(
        keys, ["doc_id", "text_hash"]
    )
    texts = workspace.store(candidates.select("node", "text").dropDuplicates(["node"]))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, config)

    def find_edges(bucketed: DataFrame) -> DataFrame:
        schema = "source long, target long"
        edges = compare_in_tiles(
            bucketed, texts, verify_tile, schema, _BLOCK_SHINGLES, workspace
        )
        return workspace.store(edges)

    # Give all non-leader members the same `clan` so that they are only compared with the leader.
    leader_groups = members.selectExpr(
        "leader AS bucket", "node", "weight", "nullif(leader, node) AS clan"
    ).distinct()
    first_pass_edges = find_edges(workspace.store(leader_groups))
    components = connected_components(first_pass_edges).withColumnRenamed(
        "component", "clan"
    )
    components = workspace.store(components)
    second_pass_edges = find_edges(
        workspace.store(members.join(components, "node", "left"))
    )
    return second_pass_edges.unionByName(
        components.selectExpr("node AS source", "clan AS target")
    )


def _find_edges_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = config.shingle_sets(tile["text"].cast(pa.large_binary()).to_pylist())
    left, right = get_tile_block_indices(tile)
    intersection_sizes = _intersection_sizes(sets, left, right)
    union_sizes = sets.sizes[left, np.newaxis] + sets.sizes[right] - intersection_sizes
    pairs = get_edge_pairs(
        100 * intersection_sizes >= config.percent * union_sizes, left, right
    )
    nodes = tile["node"].to_numpy()
    roots = nodes[find_component_roots(len(nodes), *pairs)]
    return pa.table({"source": nodes[nodes != roots], "target": roots[nodes != roots]})


def _intersection_sizes(sets: Bags, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of indicator matrices.

    Only shingles that occur in several sets are counted, so the result is exact except when a set
    is compared with itself.
    """
    _, shingles, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingles] > 1
    rows = sets.owners()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingles[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    width = max(1, min(n_columns, _MATRIX_CELLS // len(sets.sizes)))
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, width):
        in_chunk = (columns >= start) & (columns < start + width)
        indicators = np.zeros((len(sets.sizes), width), np.float32)
        indicators[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (indicators[left] @ indicators[right].T).astype(np.int64)
    return intersections
