"""Asset configuration: current state, SCD Type 2 history and per-run change feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.changes.current_state import IS_DELETE, ChangeFeed
from plumeworks.changes.net_changes import compute_net_changes
from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.aggregates import Min, Sum
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.runs import find_runs
from plumeworks.plans.datasets import CHANGE_FEED
from plumeworks.sources.arrivals import RUN_DEADLINES, runs_with_retry
from plumeworks.sources.feeds import CONFIG_CHANGES, READINGS
from plumeworks.storage.scratch import materialize
from plumeworks.storage.tables import TableSpec, by_value
from plumeworks.storage.warehouse import Warehouse

CONFIG = ChangeFeed(
    CONFIG_CHANGES, key="asset_id", sequence="config_id", state_name="asset_config"
)
SETTINGS = ("operational_status", "methane_limit")

HISTORY = TableSpec(
    "asset_config_history", "Each version of an asset's settings, and when it held"
)
FEED = TableSpec(
    "asset_config_change_feed",
    "Row-level changes to current asset settings, by commit version",
    {CHANGE_FEED: "true"},
    by_value("commit_version"),
)


def build_config_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per period of unchanged asset settings.

    A change that repeats the current settings creates no version, and a delete closes a version
    without opening a new one. Versions are numbered per asset and do not reset after a delete.
    """
    series, points = CONFIG.timeline(changes)
    states = with_columns(
        points, settings=f"if({IS_DELETE}, NULL, struct({', '.join(SETTINGS)}))"
    )
    aggregations = {"opening": Min("struct(changed_at, config_id)")}
    periods = find_runs(series, states, state=["settings"], totals=aggregations)
    series, period_starts = series.derived(
        periods.select("asset_id", "opening.*", "settings")
    )
    versioned_df = series.running(
        period_starts, so_far={"version": Sum("int(settings IS NOT NULL)")}
    )
    history_df = series.following(versioned_df, valid_to=("changed_at", 1))
    return history_df.filter("settings IS NOT NULL").selectExpr(
        "asset_id",
        "int(version) AS version",
        "config_id",
        "settings.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_config_as_of(readings: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each reading to the settings as of its timestamp and flag methane limit violations."""
    config_df = history_df.select(
        "asset_id", "valid_from", "valid_to", "config_id", *SETTINGS
    )
    joined_df = join_as_of(
        readings, config_df, ["asset_id"], "timestamp", "valid_from", "config"
    )
    effective_df = with_columns(
        joined_df, config="if(config.valid_to <= timestamp, NULL, config)"
    )
    return effective_df.select(
        *readings.columns,
        *(f"config.{name}" for name in ("config_id", *SETTINGS)),
        *named(over_limit="methane_level > config.methane_limit"),
    )


def build_config_change_feed(
    changes: DataFrame, deadlines: Sequence[datetime]
) -> DataFrame:
    """Compute each run's net changes to current settings. The run number is the commit version."""
    past_deadline_flags = [
        (F.col("received_at") >= deadline).cast("int") for deadline in deadlines
    ]
    versioned_df = changes.withColumn(
        "commit_version", sum(past_deadline_flags, F.lit(1))
    )
    return compute_net_changes(CONFIG, versioned_df, "commit_version", SETTINGS)


def read_config_feed(warehouse: Warehouse, starting_version: int) -> DataFrame:
    """Read the published change feed from `starting_version` onward, pruning older partitions."""
    table = warehouse.table(FEED)
    return table.read(
        {name for name in table.partitions() if int(name) >= starting_version}
    )


def asset_config_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's changes and return the current settings of non-deleted assets."""
    warehouse = Warehouse.scratch(spark)
    for run, changes in runs_with_retry(CONFIG_CHANGES.read(spark, data_dir)):
        CONFIG.apply(warehouse, changes, run)
    return CONFIG.stored_state(warehouse).select(
        "asset_id", "config_id", "changed_at", *SETTINGS
    )


def asset_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of asset settings with their validity periods."""
    history_df = build_config_history(CONFIG_CHANGES.read(spark, data_dir))
    return Warehouse.scratch(spark).save(HISTORY, history_df)


def asset_config_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the row-level changes to asset settings between consecutive runs."""
    warehouse = Warehouse.scratch(spark)
    feed_df = build_config_change_feed(
        CONFIG_CHANGES.read(spark, data_dir), RUN_DEADLINES
    )
    warehouse.table(FEED).replace(feed_df)
    return read_config_feed(warehouse, starting_version=1)


def readings_with_config_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its asset's point-in-time status and methane limit check."""
    readings = READINGS.read(spark, data_dir)
    history_df = materialize(build_config_history(CONFIG_CHANGES.read(spark, data_dir)))
    return with_config_as_of(
        readings.select("emission_id", "asset_id", "timestamp", "methane_level"),
        history_df,
    )
