"""Build silver and gold tables from a stream whose batches are ordered by `received_at`.

Missing values are imputed from an asset's last three readings by arrival time, not event time, so
published rows never need updating. Those readings are kept in a state table and prepended to the
next batch, which lets a skewed asset be split across tasks just as in the batch job.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumeworks.functions.columns import with_columns
from plumeworks.plans.datasets import QUALITY
from plumeworks.plans.gold import MONTHLY, SITE_MONTHS
from plumeworks.plans.silver import (
    FILL_LOOKBACK_ROWS,
    clean_readings,
    reading_order,
    build_reading_series,
)
from plumeworks.plans.totals import combine_totals
from plumeworks.session import run_jobs_concurrently
from plumeworks.sources.feeds import ASSETS, READINGS, SITES
from plumeworks.storage.merging import merge_aggregates
from plumeworks.storage.tables import TableSpec, by_month
from plumeworks.storage.warehouse import Warehouse
from plumeworks.streaming.replay import Backlog, replay
from plumeworks.streaming.sinks import StreamSink

ARRIVAL_ORDER = ("received_at", "timestamp")

LIVE_SILVER = TableSpec(
    "silver_live_sensor_emissions",
    "Readings cleaned in order of arrival",
    {QUALITY: "silver"},
)
LIVE_MONTHLY = replace(
    MONTHLY.spec,
    name="gold_live_monthly_site_emissions",
    partitioning=by_month("month"),
)
MONTHLY_TOTALS = TableSpec(
    f"{LIVE_MONTHLY.name}_totals",
    "Running sums and counts behind the live monthly table",
    partitioning=by_month("timestamp"),
)


def _make_cleaning_handler(
    warehouse: Warehouse, job_name: str, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that passes one cleaned row per input row to `write_batch`."""
    spec = TableSpec(
        f"{job_name}_last_arrivals", "Each asset's last raw readings, for filling gaps"
    )
    lookback_table = warehouse.table(spec)

    def clean_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Read as of the previous batch so that a replayed batch does not see its own writes.
        version = lookback_table.as_of(batch_id - 1)
        lookback = (
            lookback_table.read(version=version) if version else batch_df.limit(0)
        )
        combined = with_columns(lookback, _is_new="false").unionByName(
            with_columns(batch_df, _is_new="true")
        )
        cleaned = clean_readings(
            combined, build_reading_series(combined, ARRIVAL_ORDER)
        )
        return cleaned.filter("_is_new").drop("_is_new")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_jobs_concurrently(
            warehouse.spark,
            lambda: write_batch(clean_batch(batch_df, batch_id), batch_id),
            lambda: merge_aggregates(
                lookback_table, batch_df, _last_arrivals, batch_id
            ),
        )

    return process_batch


def _last_arrivals(raw: DataFrame) -> DataFrame:
    descending_order = ", ".join(
        f"{name} DESC" for name in reading_order(raw, ARRIVAL_ORDER)
    )
    ranked = with_columns(
        raw,
        _age=f"row_number() OVER (PARTITION BY asset_id ORDER BY {descending_order})",
    )
    return ranked.filter(f"_age <= {FILL_LOOKBACK_ROWS}").drop("_age")


def start_silver_cleaning(readings: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append cleaned readings to the live silver table."""
    table = sink.warehouse.table(LIVE_SILVER)

    def write_batch(cleaned: DataFrame, batch_id: int) -> None:
        table.append(
            cleaned.selectExpr("* EXCEPT (received_at)", "received_at"), batch_id
        )

    process_batch = _make_cleaning_handler(
        sink.warehouse, LIVE_SILVER.name, write_batch
    )
    return sink.start(LIVE_SILVER.name, readings, process_batch)


def start_monthly_site(
    readings: DataFrame, sink: StreamSink, assets: DataFrame, sites: DataFrame
) -> StreamingQuery:
    """Clean, enrich and merge each batch into the monthly site table, including all late data."""
    totals = sink.warehouse.table(MONTHLY_TOTALS)
    report = sink.warehouse.table(LIVE_MONTHLY)
    combine_by_site = partial(combine_totals, keys=["timestamp", *SITE_MONTHS.keys])

    def write_batch(cleaned: DataFrame, batch_id: int) -> None:
        batch_totals = SITE_MONTHS.of_cleaned(cleaned, assets, sites)
        merge_aggregates(
            totals, combine_by_site(batch_totals), combine_by_site, batch_id
        )
        if batch_id > report.last_batch():
            months = set(totals.written_after(report.last_batch()).folders)
            report.replace(MONTHLY.summarize(totals.read(months)), months, batch_id)

    process_batch = _make_cleaning_handler(
        sink.warehouse, LIVE_MONTHLY.name, write_batch
    )
    return sink.start(LIVE_MONTHLY.name, readings, process_batch)


def stream_silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings through cleaning and return the live silver table."""
    warehouse = replay(start_silver_cleaning, Backlog(READINGS.read(spark, data_dir)))
    return warehouse.table(LIVE_SILVER).read()


def stream_gold_monthly_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into the gold monthly site table and return it."""
    start_query = partial(
        start_monthly_site,
        assets=ASSETS.read(spark, data_dir),
        sites=SITES.read(spark, data_dir),
    )
    return (
        replay(start_query, Backlog(READINGS.read(spark, data_dir)))
        .table(LIVE_MONTHLY)
        .read()
    )
