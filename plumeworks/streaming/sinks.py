"""Write streams to warehouse tables.

Spark delivers each micro-batch to the sink at least once, always with the same batch ID. Tables
commit that ID with their data, which gives exactly-once semantics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumeworks.session import STREAM_SETTINGS, TABLE_SETTINGS, default_settings
from plumeworks.storage.merging import upsert
from plumeworks.storage.tables import TableSpec
from plumeworks.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSink:
    """The warehouse for streaming jobs' tables and checkpoints, and their trigger interval.

    Without an `interval` (such as "1 minute"), a job processes all available data and then stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` per batch, resuming from any checkpoint."""
        self.warehouse.attach()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
        )
        with default_settings(stream.sparkSession, STREAM_SETTINGS | TABLE_SETTINGS):
            return writer.start()

    def upsert(
        self, spec: TableSpec, aggregated: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the groups that change."""
        table = self.warehouse.table(spec)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                upsert(table, batch_df, keys, batch_id)
            else:
                # Spark commits aggregation state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        return self.start(spec.name, aggregated, process_batch)
