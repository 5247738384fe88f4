import numpy as np
import pytest

from plumeworks.llm import embedding_dedup
from plumeworks.llm.embedding_dedup import HashFamily, group_similar_embeddings
from plumeworks.llm.jobs import near_duplicate_embeddings
from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import data_dir, table, collect_sorted_rows


def embeddings(spark, rows, element_type="float"):
    return table(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).repartition(3)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("n_vectors", [1_000, 10**7, 10**9])
def test_lsh_maintains_recall_at_threshold_across_corpus_sizes(n_vectors):
    rng = np.random.default_rng(2)
    family = HashFamily.tuned(n_vectors, threshold=0.95, recall=0.999)
    vectors = unit(rng.standard_normal((2_000, 64)))
    buckets = family.buckets(vectors)
    rotated_buckets = family.buckets(rotate_to_cosine(vectors, 0.95, rng))
    assert (buckets == rotated_buckets).any(axis=1).mean() > 0.995
    assert (buckets[1:] == buckets[:-1]).mean() * n_vectors < 3_000


def test_dense_clusters_chains_and_duplicates_match_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 40)
    rng = np.random.default_rng(4)
    centers = unit(rng.standard_normal((120, 24)))
    chain = [centers[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    cluster = rotate_to_cosine(np.repeat(centers[:1], 200, axis=0), 0.998, rng)
    border_points = rotate_to_cosine(np.repeat(centers[:1], 6, axis=0), 0.965, rng)
    near_threshold = rotate_to_cosine(centers[10:40], 0.9501, rng), rotate_to_cosine(
        centers[40:70], 0.9499, rng
    )
    vectors = np.vstack(
        [
            centers,
            *chain,
            cluster,
            border_points,
            *near_threshold,
            cluster[:30],
            border_points,
            8 * centers[5:9],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)

    unit_vectors = unit(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(vectors))
    ]
    embeddings_df = embeddings(shuffling_spark, enumerate(vectors.tolist()))
    assert (
        collect_sorted_rows(group_similar_embeddings(embeddings_df, recall=0.999999))
        == expected
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [1e300, -0.0])]
    rows += [
        (3, [1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, -0.0]),
    ]
    groups_df = group_similar_embeddings(
        with_conflicting_columns(embeddings(spark, rows, "double"))
    )
    assert collect_sorted_rows(groups_df) == [
        (None, 0, None, True),
        (1, 4, 1, True),
        (2, 4, 1, False),
        (2, 4, 1, False),
        (3, 4, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 4, 1, False),
        *((n, 0, n, True) for n in range(10, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(embeddings(spark, [])).count() == 0


def test_job_finds_no_duplicates_in_unrelated_sample_vectors(spark):
    groups = collect_sorted_rows(near_duplicate_embeddings(spark, data_dir("sf0.001")))
    assert groups and all(row == (row[0], 0, row[0], True) for row in groups)
