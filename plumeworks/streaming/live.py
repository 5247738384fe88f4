"""Registry of streaming jobs and their input feeds, for running against CSV directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from plumeworks.sources.csv_folders import CsvFolders
from plumeworks.sources.feeds import (
    ALERTS,
    ASSETS,
    CONFIG_CHANGES,
    FIELD_READINGS,
    READINGS,
    SITES,
    VALVE_CHANGES,
    Feed,
)
from plumeworks.streaming import alarms, board, cleaning, ingest, monitors
from plumeworks.streaming.sinks import StreamSink


@dataclass(frozen=True)
class LiveJob:
    """A streaming job, started as `start(*streams, sink, *reference_tables)`."""

    start: Callable[..., StreamingQuery]
    streamed: tuple[Feed, ...] = (READINGS,)
    registers: tuple[Feed, ...] = ()

    def start_on(self, source: CsvFolders, sink: StreamSink) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint in the sink's warehouse."""
        streams = [source.stream(feed) for feed in self.streamed]
        return self.start(
            *streams, sink, *(source.records(feed) for feed in self.registers)
        )


LIVE_JOBS = {
    "file-ingest": LiveJob(ingest.start_file_ingest, (FIELD_READINGS,)),
    "deduplication": LiveJob(ingest.start_deduplication),
    "valve-state": LiveJob(ingest.start_valve_state, (VALVE_CHANGES,)),
    "silver": LiveJob(cleaning.start_silver_cleaning),
    "monthly-site": LiveJob(cleaning.start_monthly_site, registers=(ASSETS, SITES)),
    "rolling-methane": LiveJob(monitors.start_rolling_methane),
    "rule-monitor": LiveJob(monitors.start_rule_monitor),
    "notifications": LiveJob(alarms.start_notifications, registers=(ASSETS,)),
    "alarm-sessions": LiveJob(alarms.start_alarm_sessions),
    "alert-confirmation": LiveJob(alarms.start_alert_confirmation, (ALERTS, READINGS)),
    "status-board": LiveJob(
        board.start_status_board, (READINGS, CONFIG_CHANGES, VALVE_CHANGES)
    ),
}
