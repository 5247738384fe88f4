"""Replay historical data through a streaming job to backfill its tables or test restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeworks.session import TABLE_SETTINGS, default_settings, map_concurrently
from plumeworks.storage.files import FileSystem
from plumeworks.storage.parquet import write_parquet
from plumeworks.storage.scratch import temporary_folder
from plumeworks.storage.warehouse import Warehouse
from plumeworks.streaming.sinks import StreamSink

DEFAULT_DELIVERIES = 3


@dataclass(frozen=True)
class Backlog:
    """Historical rows and the name of their arrival time column."""

    rows: DataFrame
    arrival: str = "received_at"


class Inbox:
    """A landing directory fed from a backlog in batches. Equal arrival times share a batch."""

    def __init__(
        self, backlog: Backlog, folder: str, deliveries: int = DEFAULT_DELIVERIES
    ):
        self._rows = backlog.rows
        self._files = FileSystem(backlog.rows.sparkSession)
        self._folder = folder
        arrival_micros = f"unix_micros({backlog.arrival})"
        quantiles = [i / deliveries for i in range(1, deliveries)]
        (cutoffs,) = self._rows.select(
            F.percentile_approx(F.expr(arrival_micros), quantiles, 100)
        ).collect()[0]
        delivery_expr = " + ".join(
            [
                "0",
                *(f"if({arrival_micros} > {cutoff}, 1, 0)" for cutoff in cutoffs or ()),
            ]
        )
        with_delivery = self._rows.withColumn("delivery", F.expr(delivery_expr))
        with default_settings(with_delivery.sparkSession, TABLE_SETTINGS):
            write_parquet(
                with_delivery, f"{folder}/waiting", "delivery", short_lived=True
            )
        self._files.make_folder(f"{folder}/arrived")

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{self._folder}/arrived"
        )

    def deliver(self, index: int) -> None:
        """Move the batch at the zero-based `index` into the landing directory in one rename."""
        staging_path = f"{self._folder}/waiting/delivery={index}"
        landing_path = f"{self._folder}/arrived/delivery-{index}"
        if self._files.exists(staging_path):
            self._files.rename(staging_path, landing_path)
        else:
            write_parquet(self._rows.limit(0), landing_path)


def replay(
    start_query: Callable[..., StreamingQuery],
    *backlogs: Backlog,
    deliveries: int = DEFAULT_DELIVERIES,
) -> Warehouse:
    """Run `start_query(*streams, sink)` over the backlogs and return the populated warehouse.

    The query stops after each delivery and restarts from its checkpoint for the next.
    """
    spark = backlogs[0].rows.sparkSession
    sink = StreamSink(Warehouse.scratch(spark))
    with temporary_folder(spark) as folder:
        inboxes = map_concurrently(
            spark,
            lambda i: Inbox(backlogs[i], f"{folder}/{i}", deliveries),
            range(len(backlogs)),
        )
        streams = [inbox.stream() for inbox in inboxes]
        for index in range(deliveries):
            for inbox in inboxes:
                inbox.deliver(index)
            start_query(*streams, sink).awaitTermination()
    return sink.warehouse
