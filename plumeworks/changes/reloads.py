"""Fully reload the two change-feed bronze tables from their folders and log each reload's changes.

Source files can be re-exported, renamed or deleted, and their records have no reliable key. Each
reload is therefore compared with the stored table as a multiset of full rows, and the diff is
appended to a regular table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, union_all
from plumeworks.operators.copies import (
    DUPLICATE_COUNT_COLUMN,
    expand_remaining_duplicates,
)
from plumeworks.operators.expectations import ExpectationObserver, ExpectationError
from plumeworks.operators.versions import diff_row_counts
from plumeworks.plans.bronze import GUARDED, BronzeTable
from plumeworks.plans.datasets import CHANGE_FEED
from plumeworks.session import map_concurrently
from plumeworks.sources.arrivals import RUN_DEADLINES, received_between
from plumeworks.sources.feeds import FILE_DELIVERIES
from plumeworks.sources.landed import feed_files, text_records
from plumeworks.storage.tables import Table, TableSpec, by_value
from plumeworks.storage.warehouse import Warehouse
from plumeworks.storage.workspace import open_workspace

logger = logging.getLogger(__name__)

CHANGE_FEED_TABLES = tuple(
    table for table in GUARDED if CHANGE_FEED in table.spec.properties
)

_OUTPUT_COLUMNS = """dataset commit_version change_type config_id valve_id change_seq asset_id changed_at
    operation operational_status methane_limit compliance_status leak_rate""".split()


def get_current_files(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file path, excluding deleted files."""
    latest_df = deliveries.groupBy("file_path").agg(
        *named(delivery_id="max(struct(received_at, delivery_id)).delivery_id")
    )
    writes_df = deliveries.filter("content IS NOT NULL")
    return writes_df.join(latest_df.select("delivery_id"), "delivery_id", "left_semi")


def reload(
    warehouse: Warehouse, bronze: BronzeTable, files: DataFrame, version: int
) -> None:
    """Log the row-level diff, then overwrite the table with the records in its feed's files.

    If the ID expectation fails, logs an empty change set and raises `ExpectationError`. Reloads
    are idempotent, and retrying an interrupted reload completes it.
    """
    table = warehouse.table(bronze.spec)
    change_log = _get_change_log_table(warehouse, bronze)
    if version <= table.last_batch() or version < change_log.last_batch():
        return
    columns = [name for name in bronze.feed.columns if name != "received_at"]
    raw_df = text_records(feed_files(files, bronze.feed), columns).select("text.*")
    observer = ExpectationObserver(bronze.spec.name, bronze.rules)
    with open_workspace(warehouse.spark) as workspace:
        records = workspace.store(bronze.feed.conform(observer.watch(raw_df)))
        changes = _diff_snapshots(table.read(initially=records), records, version)
        try:
            observer.verdict()
        except ExpectationError:
            change_log.replace(changes.limit(0), {str(version)}, version)
            raise
        change_log.replace(changes, {str(version)}, version)
        table.replace(records, batch=version)


def read_changes(
    warehouse: Warehouse, bronze: BronzeTable, starting_version: int = 1
) -> DataFrame:
    """Read logged inserts and deletes from `starting_version` onward, pruning older partitions."""
    change_log = _get_change_log_table(warehouse, bronze)
    return change_log.read(
        {name for name in change_log.partitions() if int(name) >= starting_version}
    )


def _get_change_log_table(warehouse: Warehouse, bronze: BronzeTable) -> Table:
    comment = f"The records that each reload of {bronze.spec.name} inserted or deleted"
    by_version = by_value("commit_version")
    return warehouse.table(
        TableSpec(f"{bronze.spec.name}_log", comment, partitioning=by_version)
    )


def _diff_snapshots(old_df: DataFrame, new_df: DataFrame, version: int) -> DataFrame:
    diff_df = with_columns(
        diff_row_counts(old_df, new_df),
        commit_version=str(version),
        change_type="if(_gain > 0, 'insert', 'delete')",
        **{DUPLICATE_COUNT_COLUMN: "abs(_gain)"},
    )
    return expand_remaining_duplicates(diff_df, after=0).select(
        "commit_version", "change_type", *new_df.columns
    )


def bronze_table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both change-feed tables at each deadline and return their combined change logs."""
    warehouse = Warehouse.scratch(spark)
    deliveries = FILE_DELIVERIES.read(spark, data_dir)
    reloads = list(enumerate([*RUN_DEADLINES, None], start=1))

    def replay_reloads(bronze: BronzeTable) -> DataFrame:
        for version, deadline in [*reloads, reloads[-1]]:
            files = get_current_files(received_between(deliveries, end=deadline))
            try:
                reload(warehouse, bronze, files, version)
            except ExpectationError as error:
                logger.error("reload %d was refused: %s", version, error)
        return read_changes(warehouse, bronze).withColumn(
            "dataset", F.lit(bronze.spec.name)
        )

    return union_all(
        map_concurrently(spark, replay_reloads, CHANGE_FEED_TABLES)
    ).select(*_OUTPUT_COLUMNS)
