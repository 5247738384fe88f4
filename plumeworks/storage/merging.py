"""Merge a batch into a table, reading and rewriting only the affected partitions.

All functions are idempotent: batches already committed to the table are skipped.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.operators.joins import join_null_safe
from plumeworks.session import run_jobs_concurrently
from plumeworks.storage.tables import Table, partition_name
from plumeworks.storage.workspace import open_workspace

_FOLDERS_BETWEEN_FOLDS = 16


def merge(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: int,
) -> None:
    """Overwrite the partitions affected by `changes_df` with `merge_fn(existing, changes_df)`."""
    if batch <= table.last_batch():
        return
    with open_workspace(table.spark) as workspace:
        affected_partitions = None
        if partitioning := table.spec.partitioning:
            partitions_agg = F.collect_set(partition_name(partitioning))
            changes_df, affected_partitions = workspace.store_measured(
                changes_df, partitions_agg
            )
        table.replace(
            merge_fn(table.read(affected_partitions, initially=changes_df), changes_df),
            affected_partitions,
            batch,
        )


def replace_partitions_in_order(
    loads: Sequence[tuple[Table, DataFrame, Collection[str]]], batch: int
) -> None:
    """Overwrite partitions in several tables, staging concurrently and publishing in order."""
    pending_loads = [
        (table, df, partitions)
        for table, df, partitions in loads
        if batch > table.last_batch()
    ]
    write_jobs = [
        partial(table.stage, df, partitions) for table, df, partitions in pending_loads
    ]
    staged_writes = run_jobs_concurrently(loads[0][0].spark, *write_jobs)
    for (table, _, partitions), staged in zip(
        pending_loads, staged_writes, strict=True
    ):
        table.publish(staged, partitions, batch)


def merge_aggregates(
    table: Table,
    changes_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    batch: int,
    keys: Sequence[str] = (),
) -> None:
    """Merge partial aggregates with stored ones; `aggregate_fn` reduces them to one row per key.

    If `keys` is given, only existing rows that match a change are re-aggregated, and the rest are
    copied unchanged. `changes_df` is then read more than once, so materialize it if it is costly.
    """
    if not keys:
        merge(
            table,
            changes_df,
            lambda existing_df, new_df: aggregate_fn(existing_df.unionByName(new_df)),
            batch,
        )
    elif batch > table.last_batch():
        affected_partitions = table.partitions_of(changes_df)
        existing_df = table.read(affected_partitions, initially=changes_df)
        changed_keys_df = changes_df.select(*keys).distinct()
        with open_workspace(table.spark) as workspace:
            matched_keys_df = workspace.store(
                join_null_safe(
                    existing_df.select(*keys), changed_keys_df, keys, "left_semi"
                )
            )
            merged_df = aggregate_fn(
                join_null_safe(
                    existing_df, matched_keys_df, keys, "left_semi"
                ).unionByName(changes_df)
            )
            unchanged_df = join_null_safe(
                existing_df, matched_keys_df, keys, "left_anti"
            )
            table.publish(
                table.stage(merged_df, settled=unchanged_df), affected_partitions, batch
            )


def append_partial_aggregates(
    table: Table,
    changes_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    batch: int,
) -> None:
    """Append a batch's partial aggregates. Readers must apply `aggregate_fn` to merge them.

    Use this instead of `merge_aggregates` when no partitioning co-locates the keys. The table is
    compacted once the appended rows outnumber those from the last compaction, so the amortized
    cost of a batch is proportional to its size.
    """
    table.append(aggregate_fn(changes_df), batch)
    latest = table.latest()
    [(partition, folders)] = latest.folders.items()
    if len(folders) % _FOLDERS_BETWEEN_FOLDS == 0:
        last_compacted_df = table.read(
            version=replace(latest, folders={partition: folders[:1]})
        )
        if table.read().count() >= 2 * last_compacted_df.count():
            table.replace(aggregate_fn(table.read()))


def upsert(table: Table, rows: DataFrame, keys: Sequence[str], batch: int) -> None:
    """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""

    def overwrite_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return join_null_safe(
            existing_df, new_df.select(*keys), keys, "left_anti"
        ).unionByName(new_df)

    merge(table, rows, overwrite_by_key, batch)


def merge_across_partitions(
    table: Table,
    changes_df: DataFrame,
    candidate_partitions: Collection[str],
    filter_affected: Callable[[DataFrame], DataFrame],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    batch: int,
) -> None:
    """Merge like `merge_aggregates`, allowing a change to move a row to another partition.

    `filter_affected` selects the rows in `candidate_partitions` that may merge with the changes.
    Only partitions containing those rows are rewritten; others are only appended to.
    """
    if batch <= table.last_batch():
        return
    affected_partitions = (
        table.partitions_of(filter_affected(table.read(candidate_partitions)))
        if candidate_partitions
        else set()
    )
    merged_df = aggregate_fn(
        table.read(affected_partitions, initially=changes_df).unionByName(changes_df)
    )
    table.replace(merged_df, affected_partitions, batch)
