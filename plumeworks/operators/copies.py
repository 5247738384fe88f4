"""Collapse duplicates into counted rows before a window operation, and expand them afterwards."""

from pyspark.sql import DataFrame

from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.slicing import get_hot_key_threshold, repartition_by_keys

DUPLICATE_COUNT_COLUMN = "_copies"


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, storing each row's count in `DUPLICATE_COUNT_COLUMN`."""
    return df.groupBy(*df.columns).agg(*named(**{DUPLICATE_COUNT_COLUMN: "count(*)"}))


def expand_first_duplicates(collapsed_df: DataFrame, limit: int) -> DataFrame:
    """Restore up to `limit` copies of each row, without a shuffle."""
    explode_sql = (
        f"explode(array_repeat(true, int(least({DUPLICATE_COUNT_COLUMN}, {limit}))))"
    )
    return with_columns(collapsed_df, _copy=explode_sql).drop(
        DUPLICATE_COUNT_COLUMN, "_copy"
    )


def expand_remaining_duplicates(collapsed_df: DataFrame, after: int) -> DataFrame:
    """Restore all but the first `after` copies, in batches distributed across the cluster."""
    batch_size = get_hot_key_threshold(collapsed_df.sparkSession)
    remaining_counts = (
        f"explode(sequence({DUPLICATE_COUNT_COLUMN} - {after}, 1L, -{batch_size}L))"
    )
    batches = with_columns(
        collapsed_df.filter(f"{DUPLICATE_COUNT_COLUMN} > {after}"),
        **{DUPLICATE_COUNT_COLUMN: remaining_counts},
    )
    return expand_first_duplicates(
        repartition_by_keys(batches, *batches.columns), batch_size
    )
