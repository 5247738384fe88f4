"""Skew handling for the few keys that are too large to collect into an array."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns
from plumeworks.operators.slicing import get_hot_key_threshold, get_shuffle_partitions
from plumeworks.storage.scratch import materialize_with_count


@dataclass(frozen=True)
class LargeKeys:
    """A lookup table of at most `size` hot keys, with one narrow, fixed-width row per key."""

    rows: DataFrame
    size: int

    def join_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table without shuffling each hot key into a single partition.

        A small lookup table is broadcast; a large one is replicated for every salt. The salt comes
        from the input partition id, which is stable across task retries and also distributes
        duplicate rows.
        """
        spark = df.sparkSession
        if self.size <= get_hot_key_threshold(spark):
            return df.join(F.broadcast(self.rows), key, how)
        n_salts = get_shuffle_partitions(spark)
        salted_df = with_columns(df, _salt=f"pmod(spark_partition_id(), {n_salts})")
        replicated_df = with_columns(
            self.rows, _salt=f"explode(sequence(0, {n_salts - 1}))"
        )
        return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
            "_salt"
        )


def split_by_key_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows whose key is small enough to collect into an array, and hot-key rows.

    The second result is None if there are no hot keys. The key must not be null.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    key_counts = df.groupBy(key).count()
    hot_keys = LargeKeys(
        *materialize_with_count(key_counts.filter(f"count > {threshold}").select(key))
    )
    if not hot_keys.size:
        return df, None
    return hot_keys.join_to(df, key, "left_anti"), hot_keys.join_to(
        df, key, "left_semi"
    )
