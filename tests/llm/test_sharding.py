import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import sharded_documents
from plumeworks.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import data_dir, sort_rows, get_physical_plan, collect_sorted_rows

ROWS = [(None, None), (1, ""), (2, "é" * 500_000), (3, "twice"), (3, "twice")]
ROWS += [(doc_id, "the same text") for doc_id in range(4, 100)]


def round_trip_parquet(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@given(st.integers(0, 1100), st.integers(-(2**70), 2**70))
@settings(deadline=None)
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    first, second = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for pair in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.03


def test_permutation_supports_random_access_over_a_trillion_rows():
    permutation = Permutation(10**12 + 1)
    assert permutation.backward(permutation.forward([0, 10**12])).tolist() == [
        0,
        10**12,
    ]
    with pytest.raises(ValueError, match="only the integers"):
        permutation.forward([-1])


def test_shards_are_balanced_contiguous_and_sorted_by_slot(spark, tmp_path):
    docs_df = round_trip_parquet(
        with_conflicting_columns(documents(spark, ROWS)), tmp_path / "docs"
    )
    shards_df = write_shards(docs_df, str(tmp_path / "shards"), n_shards=3)
    assert collect_sorted_rows(shards_df, "doc_id", "text") == sort_rows(ROWS)
    assert_conflicting_columns_preserved(shards_df)
    for shard, size in enumerate([34, 34, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_shard_assignment_uses_row_numbers_regardless_of_input_splits(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    pq.write_table(spark.range(500).toArrow().sort_by("id"), path, row_group_size=20)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    positions = Permutation(500, seed=9).forward(np.arange(500)).tolist()
    expected = [
        (row_number, position % 7, position // 7)
        for row_number, position in enumerate(positions)
    ]
    for session in (spark, small_split_session):
        assigned_df = assign_shards(session.read.parquet(path), 7, seed=9)
        assert "Exchange hashpartitioning" not in get_physical_plan(assigned_df)
        assert collect_sorted_rows(assigned_df, "id", "shard", "slot") == expected


def test_empty_input_produces_empty_shards(spark, tmp_path):
    docs_df = round_trip_parquet(documents(spark, []), tmp_path / "docs")
    assert write_shards(docs_df, str(tmp_path / "shards"), 4).count() == 0


def test_job_returns_metadata_for_every_document(spark):
    input_dir = data_dir("sf0.001")
    manifest = sharded_documents(spark, input_dir).toArrow()
    texts = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == expected
    shard_sizes = Counter(manifest["shard"].to_pylist())
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
