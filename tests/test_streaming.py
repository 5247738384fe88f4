"""Check that streaming jobs produce the same tables after recovering from a mid-batch crash."""

from functools import partial

import pytest

from plumeworks.changes.valves import VALVES
from plumeworks.expected_sql import load_expected_sql
from plumeworks.sources.feeds import ALERTS, ASSETS, READINGS, SITES, VALVE_CHANGES
from plumeworks.streaming import alarms, cleaning, ingest, monitors
from plumeworks.streaming.replay import Backlog, Inbox
from plumeworks.streaming.sinks import StreamSink
from tests.support import (
    assert_same_rows,
    at,
    crash_after_publishing,
    run_duckdb_query,
    create_feed_df,
    reading,
    collect_sorted_rows,
)

# Each job's start function, streaming feeds, static tables, first table written and final table.
STREAMS = {
    "stream_reading_dedup": (
        ingest.start_deduplication,
        [READINGS],
        {},
        ingest.DISTINCT_READINGS,
    ),
    "stream_silver_cleaning": (
        cleaning.start_silver_cleaning,
        [READINGS],
        {},
        cleaning.LIVE_SILVER,
    ),
    "stream_gold_monthly_site": (
        cleaning.start_monthly_site,
        [READINGS],
        {"assets": ASSETS, "sites": SITES},
        cleaning.MONTHLY_TOTALS,
        cleaning.LIVE_MONTHLY,
    ),
    "stream_rolling_site_methane": (
        monitors.start_rolling_methane,
        [READINGS],
        {},
        monitors.ROLLING_METHANE,
    ),
    "stream_critical_notifications": (
        alarms.start_notifications,
        [READINGS],
        {"assets": ASSETS},
        alarms.NOTIFICATIONS,
    ),
    "stream_site_alarm_sessions": (
        alarms.start_alarm_sessions,
        [READINGS],
        {},
        alarms.SESSIONS,
    ),
    "stream_alert_confirmation": (
        alarms.start_alert_confirmation,
        [ALERTS, READINGS],
        {},
        alarms.EVIDENCE,
        alarms.CONFIRMATIONS,
    ),
}


def run_with_crash(start_query, backlogs, warehouse, crash_table_name):
    """Run three batches; the second crashes once, after publishing a table but before checkpointing."""
    inboxes = [
        Inbox(backlog, f"{warehouse.root}/inbox-{n}")
        for n, backlog in enumerate(backlogs)
    ]

    def run_query():
        start_query(
            *(inbox.stream() for inbox in inboxes), StreamSink(warehouse)
        ).awaitTermination()

    for batch_id in range(3):
        for inbox in inboxes:
            inbox.deliver(batch_id)
        if batch_id == 1:
            with crash_after_publishing(crash_table_name):
                run_query()
        run_query()


@pytest.mark.parametrize("name", STREAMS)
def test_replayed_batch_is_applied_exactly_once(spark, warehouse, awkward_dir, name):
    start_query, streaming_feeds, static_feeds, *specs = STREAMS[name]
    # Deliver alerts by resolution time so that either side of the join can arrive first.
    backlogs = [
        Backlog(
            feed.read(spark, awkward_dir),
            "resolved_at" if feed is ALERTS else "received_at",
        )
        for feed in streaming_feeds
    ]
    static_dfs = {
        arg_name: feed.read(spark, awkward_dir)
        for arg_name, feed in static_feeds.items()
    }
    run_with_crash(
        partial(start_query, **static_dfs), backlogs, warehouse, specs[0].name
    )
    result_table = warehouse.table(specs[-1])
    assert [version.batch for version in result_table.history()] == [0, 1, 2]
    expected = run_duckdb_query(awkward_dir, load_expected_sql(name))
    assert_same_rows(
        collect_sorted_rows(result_table.read().drop("digest")),
        collect_sorted_rows(expected),
    )


def test_rolling_windows_recover_from_crash_after_publishing_hourly_sums(
    spark, warehouse, awkward_dir
):
    backlog = Backlog(READINGS.read(spark, awkward_dir))
    run_with_crash(
        monitors.start_rolling_methane, [backlog], warehouse, monitors.SITE_HOURS.name
    )
    expected = run_duckdb_query(
        awkward_dir, load_expected_sql("stream_rolling_site_methane")
    )
    assert_same_rows(
        collect_sorted_rows(warehouse.table(monitors.ROLLING_METHANE).read()),
        collect_sorted_rows(expected),
    )


def test_valve_state_and_quarantine_are_correct_after_replay(
    spark, warehouse, awkward_dir
):
    changes_df = VALVE_CHANGES.read(spark, awkward_dir)
    state_table_name = VALVES.state_table(warehouse).spec.name
    run_with_crash(
        ingest.start_valve_state, [Backlog(changes_df)], warehouse, state_table_name
    )
    catalog_df = spark.table(warehouse.qualified(VALVES.state_name)).select(
        *changes_df.columns
    )
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
        VALVES.current(changes_df)
    )
    assert collect_sorted_rows(VALVES.stored_state(warehouse)) == collect_sorted_rows(
        VALVES.current(changes_df)
    )
    invalid_df = changes_df.filter("valve_id IS NULL OR changed_at IS NULL")
    assert collect_sorted_rows(
        VALVES.quarantine_table(warehouse).read()
    ) == collect_sorted_rows(invalid_df)


def test_long_running_query_with_watermark_drops_late_data(spark, warehouse, tmp_path):
    readings = [
        reading(at(n), 1.0, received_at=at(day)) for n, day in enumerate([20, 21, 0])
    ]
    inbox = Inbox(
        Backlog(create_feed_df(spark, READINGS, readings), "timestamp"),
        str(tmp_path / "inbox"),
    )
    sink = StreamSink(warehouse, interval="100 milliseconds")
    query = monitors.start_rule_monitor(inbox.stream(), sink, watermark="2 days")
    try:
        for batch_id in range(3):
            inbox.deliver(batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    hours = collect_sorted_rows(
        warehouse.table(monitors.RULE_METRICS).read(), "received_hour"
    )
    assert set(hours) == {(at(20),), (at(21),)}
