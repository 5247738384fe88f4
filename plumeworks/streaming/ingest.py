"""Exactly-once streaming ingestion of files, readings and valve changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeworks.changes.valves import VALVES
from plumeworks.functions.columns import named
from plumeworks.functions.utc import day_start
from plumeworks.plans.datasets import QUALITY
from plumeworks.quality.files import field_readings
from plumeworks.sources.feeds import (
    FIELD_READINGS,
    LANDED_FILES,
    READINGS,
    VALVE_CHANGES,
)
from plumeworks.sources.landed import feed_files
from plumeworks.storage.tables import TableSpec, by_day
from plumeworks.storage.workspace import open_workspace
from plumeworks.streaming.replay import Backlog, replay
from plumeworks.streaming.sinks import StreamSink

FIELD_RECORDS = TableSpec(
    "bronze_field_readings",
    "Typed records of portable-analyser files",
    {QUALITY: "bronze"},
)
DISTINCT_READINGS = TableSpec(
    "distinct_sensor_emissions",
    "Each raw reading once, however often it was delivered",
    {QUALITY: "bronze"},
    by_day("timestamp"),
)


def start_file_ingest(files: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append the typed records of each incoming field-reading file to a bronze table."""
    records = field_readings(feed_files(files, FIELD_READINGS))
    return sink.start(
        FIELD_RECORDS.name, records, sink.warehouse.table(FIELD_RECORDS).append
    )


def start_deduplication(readings: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Deduplicate readings and append the new ones. A correction counts as a distinct reading.

    Duplicates can be arbitrarily late, so no watermark could safely evict streaming state. Batches
    are checked against the table instead. Duplicates share a timestamp, so only that day is read.
    """
    table = sink.warehouse.table(DISTINCT_READINGS)
    payload = readings.drop("received_at")

    def add_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", F.xxhash64(*payload.columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return

        def find_digest_matches(days: set[str], candidates: DataFrame) -> DataFrame:
            stored = table.read(days, initially=add_digest(batch_df))
            return stored.join(
                candidates.select("digest").distinct(), "digest", "left_semi"
            )

        with open_workspace(table.spark) as workspace:
            # Compare digests first, then read full rows only from partitions with the few matches.
            matches = find_digest_matches(
                table.partitions_of(batch_df), add_digest(batch_df)
            )
            matches = workspace.store(
                matches.select("digest", day_start("timestamp").alias("day"))
            )
            days = table.partitions_of(matches.selectExpr("day AS timestamp"))
            existing = find_digest_matches(days, matches).drop("digest")
            # Map-side aggregation of the flags limits skew from heavily duplicated readings.
            flagged = existing.selectExpr("*", "true AS known").unionByName(
                batch_df.selectExpr("*", "false AS known")
            )
            deduplicated = flagged.groupBy(*batch_df.columns).agg(
                *named(known="bool_or(known)")
            )
            # Digests do not compress, so they are added after the last shuffle.
            staged = table.stage(
                deduplicated.filter("NOT known").drop("known"), finish=add_digest
            )
        table.publish(staged, replacing=(), batch=batch_id)

    return sink.start(DISTINCT_READINGS.name, payload, process_batch)


def start_valve_state(changes: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Upsert valve changes into the current-state table and quarantine invalid ones."""
    return sink.start(VALVES.state_name, changes, partial(VALVES.apply, sink.warehouse))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into bronze and return a summary of the stored records per file."""
    warehouse = replay(start_file_ingest, Backlog(LANDED_FILES.read(spark, data_dir)))
    aggregations = named(
        n_records="count(*)",
        n_malformed_records="count_if(n_malformed > 0)",
        first_timestamp="min(timestamp)",
        last_timestamp="max(timestamp)",
        max_methane_level="max(methane_level)",
    )
    return warehouse.table(FIELD_RECORDS).read().groupBy("file_path").agg(*aggregations)


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return them without the duplicates that loggers redeliver."""
    warehouse = replay(start_deduplication, Backlog(READINGS.read(spark, data_dir)))
    return warehouse.table(DISTINCT_READINGS).read().drop("digest")


def stream_valve_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the out-of-order valve feed and return each non-deleted valve's current compliance."""
    warehouse = replay(start_valve_state, Backlog(VALVE_CHANGES.read(spark, data_dir)))
    return VALVES.stored_state(warehouse).drop("operation", "received_at")
