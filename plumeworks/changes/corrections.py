"""Deduplicate resent and corrected logger readings, keeping the latest version of each."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns
from plumeworks.operators.versions import latest_per_key
from plumeworks.session import run_jobs_concurrently
from plumeworks.sources.arrivals import runs_with_retry
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.merging import merge_aggregates
from plumeworks.storage.tables import TableSpec, by_range
from plumeworks.storage.warehouse import Warehouse

IDS_PER_PARTITION = 2**20
LATEST_READINGS = TableSpec(
    "latest_sensor_emissions",
    "The last delivery of each reading, and how many there were",
    partitioning=by_range("emission_id", IDS_PER_PARTITION),
)
QUARANTINED_READINGS = TableSpec(
    "sensor_emissions_quarantine", "Readings without an emission_id"
)


def _latest_deliveries(counted: DataFrame) -> DataFrame:
    return latest_per_key(
        counted, ["emission_id"], ["received_at"], n_deliveries="sum(n_deliveries)"
    )


def upsert_readings(warehouse: Warehouse, batch_df: DataFrame, run: int) -> None:
    """Upsert one run's readings into the stored table. Idempotent for a given run.

    Only the ID range partitions affected by the run are read and rewritten.
    """
    valid_df = with_columns(
        batch_df.filter("emission_id IS NOT NULL"), n_deliveries="1L"
    )
    target = warehouse.table(LATEST_READINGS)
    quarantine = warehouse.table(QUARANTINED_READINGS)
    run_jobs_concurrently(
        warehouse.spark,
        lambda: merge_aggregates(
            target, valid_df, _latest_deliveries, run, keys=["emission_id"]
        ),
        lambda: quarantine.append(batch_df.filter("emission_id IS NULL"), run),
    )


def reading_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all scheduled runs and return the latest full raw record for each reading."""
    warehouse = Warehouse.scratch(spark)
    for run, batch_df in runs_with_retry(READINGS.read(spark, data_dir)):
        upsert_readings(warehouse, batch_df, run)
    return warehouse.table(LATEST_READINGS).read()
