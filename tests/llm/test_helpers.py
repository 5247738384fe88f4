"""Tests for word hashing, connected components, the Bloom prefilter, tiling and the workspace."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeworks.llm.sieve import bloom_prefilter
from plumeworks.llm.tiles import (
    compare_in_tiles,
    get_edge_pairs,
    get_tile_block_indices,
    find_component_roots,
)
from plumeworks.llm.words import Words
from plumeworks.storage.workspace import open_workspace
from tests.llm.support import reference_components
from tests.support import table, collect_sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "x" * 7,
    "y" * 31,
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=6
    )
)
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    encoded = [text.encode() for text in texts]
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in encoded]
    words = Words.of(encoded)
    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(deadline=None)
def test_component_roots_match_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_component_roots(20, src, dst))) == reference_components(
        range(20), edges
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    candidate_ids = {
        row_id
        for (row_id,) in collect_sorted_rows(
            bloom_prefilter(df, df.filter("id % 100 = 7"), "id")
        )
    }
    assert candidate_ids >= set(range(7, 100_000, 100))
    assert len(candidate_ids) < 1_010


def test_tiles_are_bounded_and_compare_each_cross_cluster_pair_once(shuffling_spark):
    cluster_ids = {
        node: 7 if node < 400 else 8 if node < 410 else None for node in range(430)
    }
    hot_bucket_rows = [
        (1, node, cluster_id, 1) for node, cluster_id in cluster_ids.items()
    ]
    prunable_rows = [(2, 0, 7, 1), (2, 1, 7, 1), (3, 420, None, 1)]
    schema = "bucket long, node long, clan long, weight long"
    members_df = table(shuffling_spark, schema, hot_bucket_rows + prunable_rows)

    def emit_all_pairs(tile):
        left, right = get_tile_block_indices(tile)
        src, dst = get_edge_pairs(np.ones((len(left), len(right)), bool), left, right)
        nodes = tile["node"].to_numpy()
        return pa.table(
            {"a": nodes[src], "b": nodes[dst], "n": np.full(len(src), len(tile))}
        )

    nodes_df = members_df.select("node").distinct()
    with open_workspace(shuffling_spark) as workspace:
        pairs = compare_in_tiles(
            members_df,
            nodes_df,
            emit_all_pairs,
            "a long, b long, n long",
            10,
            workspace,
        )
        pairs = collect_sorted_rows(pairs)
    pair_counts = Counter((min(a, b), max(a, b)) for a, b, _ in pairs)
    cross_cluster_pairs = [
        (a, b)
        for a, b in combinations(cluster_ids, 2)
        if not cluster_ids[a] or cluster_ids[a] != cluster_ids[b]
    ]
    assert all(pair_counts[pair] == 1 for pair in cross_cluster_pairs)
    assert not any(cluster_ids[a] == cluster_ids[b] == 7 for a, b in pair_counts)
    assert max(tile_size for _, _, tile_size in pairs) < 40


def test_workspace_deletes_files_on_exit(spark):
    with open_workspace(spark) as workspace:
        [file_uri, *_] = workspace.store(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file_uri
    assert not Path(file_uri.removeprefix("file://")).exists()
