import random
from itertools import combinations

import numpy as np
import pytest

from plumeworks.llm import minhash
from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import near_duplicate_documents
from plumeworks.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    compute_similarity_sketches,
)
from plumeworks.llm.words import GOLDEN_GAMMA, Bags, mix_hash64
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, sort_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, shingle_words):
    def get_shingles(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {hash(tuple(words[start : start + shingle_words])) for start in starts}

    def are_near_duplicates(left, right):
        passes_size_filter = 100 * min(len(left), len(right)) >= 80 * max(
            len(left), len(right), 1
        )
        return passes_size_filter and 100 * len(left & right) >= 80 * len(left | right)

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if are_near_duplicates(shingles[a], shingles[b])
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("n_elements", [1, 3, 40, 900])
def test_sketch_matches_sequential_reference(n_elements):
    size = 32
    elements = mix_hash64(np.arange(1, n_elements + 1, dtype=np.uint64))
    expected = {}
    for round_number in range(2 * size):
        for hash_value in mix_hash64(
            elements + np.array([round_number + 1], np.uint64) * GOLDEN_GAMMA
        ).tolist():
            bin_index = (
                (hash_value % 2**32 * size) >> 32
                if round_number < size
                else round_number - size
            )
            expected[bin_index] = min(
                expected.get(bin_index, 2**64), round_number << 48 | hash_value >> 16
            )
    _, sketch = compute_similarity_sketches(
        Bags(elements, np.array([0, n_elements])), size
    )
    assert dict(enumerate(sketch.tolist())) == expected


@pytest.mark.parametrize("n_union", [10, 200, 5_000])
def test_similarity_estimates_are_unbiased_and_as_precise_as_minhash(n_union):
    unions = mix_hash64(np.arange(1, 300 * n_union + 1, dtype=np.uint64)).reshape(
        300, n_union
    )
    n_excluded = n_union // 10
    sizes = np.full(300, n_union - n_union // 10)
    left = compute_similarity_sketches(Bags(unions[:, n_excluded:].ravel(), sizes), 252)
    right = compute_similarity_sketches(
        Bags(unions[:, :-n_excluded].ravel(), sizes), 252
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 252)


def test_large_clusters_chains_and_borderline_duplicates_match_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 500)
    rng = random.Random(6)
    texts = [
        apply_random_edits(generate_text("crowd", 120), rng.randint(1, 16), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(n // 3, 60), n % 3 * 3, rng)
        for n in range(120)
    ]
    chain = [generate_text("chain", 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 5, rng))
    texts += [
        *chain,
        *texts[:20],
        *(f"{generate_text('shared', 60)} {generate_text(n, 12)}" for n in range(40)),
    ]
    rows = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    groups_df = group_near_duplicates(
        documents(shuffling_spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == brute_force_near_dedup(
        rows, 2
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    cases = [
        (None, "a b c d e f g h", 4, None),
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n\t", 0, 3),
        (4, "a b c d e f g h", 4, 4),
        (4, "a b c d e f g h", 4, 4),
        (5, "A\tB  c d e f g h i", 5, 4),
        (5, "its other text", 1, 5),
        (6, "b c d e f g h", 3, 6),
        (7, "Two words", 1, 7),
        (8, "two\nWORDS ", 1, 7),
        (9, "É", 1, 9),
        (10, "é", 1, 10),
        (11, long_text, 199_996, 11),
        (12, f"{long_text} more", 199_997, 11),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, _, size, component_id in cases
    ]
    assert collect_sorted_rows(
        group_near_duplicates(docs_df), *RESULT_COLUMNS
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_docs = {
        (doc_id, text)
        for doc_id, text, _, component_id in cases
        if doc_id == component_id
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        expected_docs
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, input_dir)
    ) == brute_force_near_dedup(rows, 2)
