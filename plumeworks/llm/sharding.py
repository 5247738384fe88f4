"""Deterministic shuffling into equal-sized shards using a Feistel permutation of the row numbers.

A row's shard and slot are an invertible function of its row number, given the row count and a seed.
There is no sort on random keys and no lookup table, so a data loader can compute the mapping in
either direction without Spark. Rows are shuffled once, directly into their output files.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns
from plumeworks.llm.numbering import number_stored_rows
from plumeworks.llm.words import GOLDEN_GAMMA, mix_hash64
from plumeworks.operators.slicing import get_shuffle_partitions
from plumeworks.storage.parquet import write_parquet

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in `[0, size)` (Black and Rogaway, 2002).

    A Feistel network permutes the range up to the next power of four. Out-of-range values are
    permuted again until they are in range (cycle walking), which takes under four steps on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        rounds = np.arange(1, _ROUNDS + 1, dtype=np.uint64)
        return mix_hash64(rounds * GOLDEN_GAMMA + np.uint64(self.seed % 2**64))

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"only the integers from 0 to {self.size - 1} are permuted"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        low_mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for key in keys:
                left, right = right, left ^ (mix_hash64(right + key) & low_mask)
            # Leave the halves swapped so that the same network with reversed keys is the inverse.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number` (in storage order), shuffled `position`, `shard` and `slot` columns.

    `df` must be an unfiltered Parquet scan. Materialize a computed DataFrame first, sorted if its
    order should not depend on the cluster. Position p maps to slot `p div n_shards` of shard
    `p mod n_shards`, so shard sizes differ by at most one and slots are contiguous. Assignment
    ignores row contents: null, empty and duplicate rows each get a position, and empty input gives
    empty output. Existing columns with these four names are overwritten; others pass through.
    """
    return _assign_shards_with_count(df, n_shards, seed)[0]


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as `shard=K/part-*` and read it back.

    Reading a shard's files in name order yields its rows in slot order. Each shard is split across
    enough tasks to fill `spark.sql.shuffle.partitions`, so a low shard count does not limit write
    parallelism.
    """
    spark = df.sparkSession
    assigned, n_rows = _assign_shards_with_count(df, n_shards, seed)
    parts_per_shard = -(-get_shuffle_partitions(spark) // n_shards)
    slots_per_part = n_rows // (n_shards * parts_per_shard) + 1
    partition_id = F.expr(f"int(shard * {parts_per_shard} + slot div {slots_per_part})")
    partitioned = assigned.repartitionById(n_shards * parts_per_shard, partition_id)
    write_parquet(
        partitioned.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by="shard",
    )
    return spark.read.schema(assigned.schema).parquet(output_dir)


def _assign_shards_with_count(
    df: DataFrame, n_shards: int, seed: int
) -> tuple[DataFrame, int]:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = number_stored_rows(df, "row_number")
    permutation = Permutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = with_columns(numbered, position=permute("row_number"))
    shard_exprs = {
        "shard": f"int(position % {n_shards})",
        "slot": f"position div {n_shards}",
    }
    return with_columns(permuted, **shard_exprs), n_rows
