"""A live status board of each asset's latest methane reading, settings and failing valves."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumeworks.changes.asset_config import CONFIG, SETTINGS
from plumeworks.changes.valves import IS_NONCOMPLIANT, VALVES
from plumeworks.functions.columns import named, all_not_null, union_all
from plumeworks.operators.versions import latest_per_key
from plumeworks.session import run_jobs_concurrently
from plumeworks.sources.feeds import CONFIG_CHANGES, READINGS, VALVE_CHANGES
from plumeworks.storage.merging import append_partial_aggregates
from plumeworks.storage.tables import TableSpec
from plumeworks.streaming.replay import Backlog, replay
from plumeworks.streaming.sinks import StreamSink

BOARD = TableSpec(
    "asset_status_board", "Each asset's latest methane, settings and failing valves"
)
LATEST_LEVELS = TableSpec(
    "latest_methane", "Each asset's latest reading by batch", listed=False
)

_READING_COLUMNS = ("asset_id", "timestamp", "received_at", "methane_level")
_get_latest_levels = partial(
    latest_per_key, keys=_READING_COLUMNS[:1], order=_READING_COLUMNS[1:]
)


def status_board(
    levels: DataFrame, settings: DataFrame, valves: DataFrame
) -> DataFrame:
    """Return one row for each asset that has a latest reading, current settings or a valve."""
    sources = [
        levels.selectExpr("asset_id", "timestamp AS measured_at", "methane_level"),
        settings.select("asset_id", *SETTINGS),
        valves.selectExpr("asset_id", f"{IS_NONCOMPLIANT} AS is_failing"),
    ]
    aggregations = named(
        **{
            name: f"max({name})" for name in ("measured_at", "methane_level", *SETTINGS)
        },
        over_limit="max(methane_level) > max(methane_limit)",
        n_valves="count(is_failing)",
        n_failing_valves="count_if(is_failing)",
    )
    return (
        union_all(sources)
        .filter(all_not_null("asset_id"))
        .groupBy("asset_id")
        .agg(*aggregations)
    )


def start_status_board(
    readings: DataFrame,
    config_changes: DataFrame,
    valve_changes: DataFrame,
    sink: StreamSink,
) -> StreamingQuery:
    """Maintain the status board from three streams, any of which may be arbitrarily late.

    Each stream is first reduced to its current state. The board is then overwritten, since nearly
    every asset reports in every batch. The cost scales with the number of assets, not with history.
    """
    warehouse = sink.warehouse
    board = warehouse.table(BOARD)
    levels = warehouse.table(LATEST_LEVELS)
    # Batch IDs are scoped to a single query, so the board cannot share other jobs' state tables.
    config, valves = (
        feed.kept_as(f"board_{feed.state_name}") for feed in (CONFIG, VALVES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def select_source(source: str) -> DataFrame:
            return batch_df.filter(all_not_null(source)).select(f"{source}.*")

        if batch_id <= board.last_batch():
            return
        run_jobs_concurrently(
            warehouse.spark,
            lambda: append_partial_aggregates(
                levels, select_source("reading"), _get_latest_levels, batch_id
            ),
            lambda: config.apply(warehouse, select_source("config"), batch_id),
            lambda: valves.apply(warehouse, select_source("valve"), batch_id),
        )
        states = config.stored_state(warehouse), valves.stored_state(warehouse)
        board.replace(
            status_board(_get_latest_levels(levels.read()), *states), batch=batch_id
        )

    streams = {
        "reading": readings.select(*_READING_COLUMNS).filter(
            all_not_null(*_READING_COLUMNS[:2], "methane_level")
        ),
        "config": config_changes,
        "valve": valve_changes,
    }
    combined = union_all(
        df.selectExpr(f"struct(*) AS {source}") for source, df in streams.items()
    )
    return sink.start(BOARD.name, combined, process_batch)


def stream_asset_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings, config changes and valve changes, and return the board's catalog view."""
    readings = READINGS.read(spark, data_dir).select(*_READING_COLUMNS)
    changes = (feed.read(spark, data_dir) for feed in (CONFIG_CHANGES, VALVE_CHANGES))
    warehouse = replay(start_status_board, Backlog(readings), *map(Backlog, changes))
    return spark.table(warehouse.qualified(BOARD.name))
