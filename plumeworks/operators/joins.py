"""Null-safe and skew-aware equi-joins built on `DataFrame.join`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.operators.slicing import get_shuffle_partitions
from plumeworks.session import get_byte_setting
from plumeworks.storage.scratch import materialize_with_size

# Size limit per shuffle partition for a materialized summary, since a hash table cannot spill.
_HASHED_BYTES = 4 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate so that AQE skew join optimization can apply.

    Spark splits a hot key only if both sides come directly from a shuffle, which an aggregate on
    the join keys does not. The aggregate is therefore materialized first. This also gives Spark its
    actual size, so it is broadcast exactly when it is small. A larger one uses a shuffled hash join
    as long as its partitions fit in memory, so that tasks stream the rows instead of sorting them.
    """
    spark = df.sparkSession
    summary, n_bytes = materialize_with_size(summary)
    broadcast_threshold = get_byte_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )
    if broadcast_threshold < n_bytes <= _HASHED_BYTES * get_shuffle_partitions(spark):
        summary = summary.hint("shuffle_hash")
    return df.join(summary, list(keys), how)
