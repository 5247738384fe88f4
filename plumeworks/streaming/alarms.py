"""Streaming jobs for alarm readings: notifications, sessionization and alert confirmation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import IS_ALARMING, IS_CRITICAL
from plumeworks.functions.utc import HOUR, MINUTE, later, period_number, utc_date
from plumeworks.operators.aggregates import Max, Sum
from plumeworks.operators.intervals import aggregate_over_intervals
from plumeworks.operators.throttle import throttle
from plumeworks.sources.feeds import ALERTS, ASSETS, READINGS
from plumeworks.storage.merging import merge_across_partitions, merge_aggregates, upsert
from plumeworks.storage.scratch import materialize
from plumeworks.storage.tables import TableSpec, by_day, by_week
from plumeworks.streaming.replay import Backlog, replay
from plumeworks.streaming.sinks import StreamSink

NOTIFICATION_WAIT = HOUR
SESSION_GAP = 30 * MINUTE
EVIDENCE_WINDOW = 15 * MINUTE

ALERT_KEY = ("alert_id", "asset_id", "raised_at")

NOTIFICATIONS = TableSpec(
    "critical_notifications", "Notifications sent for critical readings"
)
LAST_NOTIFIED = TableSpec("last_notified", "When each asset last sent a notification")
SESSIONS = TableSpec(
    "site_alarm_sessions",
    "Bursts of alarming readings by site",
    partitioning=by_day("ended_at"),
)
EVIDENCE = TableSpec(
    "alert_evidence",
    "Alarming readings per asset and time",
    partitioning=by_week("timestamp"),
)
CONFIRMATIONS = TableSpec(
    "alert_confirmations",
    "Alerts and the readings behind them",
    partitioning=by_week("raised_at"),
)


def start_notifications(
    readings: DataFrame, sink: StreamSink, assets: DataFrame
) -> StreamingQuery:
    """Notify on critical readings, throttled to once an hour per asset by arrival time."""
    notifications = sink.warehouse.table(NOTIFICATIONS)
    last_notified = sink.warehouse.table(LAST_NOTIFIED)
    asset_names = assets.groupBy("asset_id").agg(*named(asset_name="min(asset_name)"))

    def get_last_notified(df: DataFrame) -> DataFrame:
        return df.groupBy("asset_id").agg(*named(notified_at="max(notified_at)"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.groupBy(
            "asset_id", *named(notified_at="received_at")
        ).agg(*named(reading="min(struct(timestamp, emission_id, methane_level))"))
        previous = last_notified.read(initially=get_last_notified(candidates)).toDF(
            "asset_id", "last_at"
        )
        cooldown_elapsed = (
            f"unix_micros(notified_at) - unix_micros(last_at) >= {NOTIFICATION_WAIT}"
        )
        eligible = candidates.join(previous, "asset_id", "left").filter(
            f"({cooldown_elapsed}) IS NOT FALSE"
        )
        to_send = throttle(
            eligible.drop("last_at"), "asset_id", "notified_at", NOTIFICATION_WAIT
        )
        reading_columns = (
            "reading.emission_id",
            "reading.timestamp",
            "reading.methane_level",
        )
        enriched = to_send.join(asset_names, "asset_id", "left")
        notifications.append(
            enriched.select("asset_id", "notified_at", *reading_columns, "asset_name"),
            batch_id,
        )
        appended = notifications.read(
            version=notifications.written_after(last_notified.last_batch())
        )
        merge_aggregates(
            last_notified,
            appended.select("asset_id", "notified_at"),
            get_last_notified,
            batch_id,
        )

    critical_readings = readings.filter(f"asset_id IS NOT NULL AND {IS_CRITICAL}")
    return sink.start(NOTIFICATIONS.name, critical_readings, process_batch)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each site's sessions that overlap or are at most `SESSION_GAP` apart.

    Callers pass at most two rows per site and gap interval, so the time range bounds window size.
    """
    window_spec = "PARTITION BY site_id ORDER BY started_at, ended_at"
    max_previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    exceeds_gap = (
        f"unix_micros(started_at) - unix_micros({max_previous_end}) > {SESSION_GAP}"
    )
    flagged = with_columns(sessions, paused=exceeds_gap)
    with_session_id = with_columns(
        flagged, session=f"count_if(paused) OVER ({window_spec})"
    )
    aggregations = named(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_readings="sum(n_readings)",
        n_critical="sum(n_critical)",
        peak_methane_level="max(peak_methane_level)",
    )
    return (
        with_session_id.groupBy("site_id", "session").agg(*aggregations).drop("session")
    )


def start_alarm_sessions(readings: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Sessionize alarm readings by site. Late readings can extend or merge any existing sessions.

    Spark's session windows need a watermark and sort all of a site's readings in one task. Instead,
    each batch is pre-aggregated by site and 30-minute bucket, then merged with stored sessions.
    """
    table = sink.warehouse.table(SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = named(
            started_at="min(timestamp)",
            ended_at="max(timestamp)",
            n_readings="count(*)",
            n_critical=f"count_if({IS_CRITICAL})",
            peak_methane_level="max(methane_level)",
        )
        buckets = batch_df.groupBy(
            "site_id", *named(slot=period_number("timestamp", SESSION_GAP))
        )
        bounds = named(
            reach_from=later("min(timestamp)", -SESSION_GAP),
            reach_to=later("max(timestamp)", SESSION_GAP),
        )

        def find_affected(stored: DataFrame) -> DataFrame:
            with_bounds = stored.join(
                batch_df.groupBy("site_id").agg(*bounds), "site_id"
            )
            return with_bounds.filter(
                "ended_at >= reach_from AND started_at <= reach_to"
            )

        # Sessions are partitioned by end date, so older partitions can be pruned.
        first_day = utc_date("reach_from")
        stored_days = F.lit(sorted(table.partitions())).cast("array<string>")
        recent_days = F.filter(stored_days, lambda day: day.cast("date") >= first_day)
        [(days,)] = batch_df.agg(*bounds).select(recent_days).collect()
        merge_across_partitions(
            table,
            buckets.agg(*aggregations).drop("slot"),
            days,
            find_affected,
            merge_sessions,
            batch_id,
        )

    alarms = readings.filter(
        f"{all_not_null('site_id', 'timestamp')} AND {IS_ALARMING}"
    )
    return sink.start(SESSIONS.name, alarms, process_batch)


def confirm_alerts(alerts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Aggregate the asset's alarms in the 15 minutes up to each alert. Alerts must be distinct."""
    intervals = with_columns(
        alerts,
        first_micros=f"unix_micros(raised_at) - {EVIDENCE_WINDOW}",
        last_micros="unix_micros(raised_at)",
    )
    aggregations = {
        "n": Sum("n_readings"),
        "peak_methane_level": Max("peak_methane_level"),
    }
    with_evidence = aggregate_over_intervals(
        intervals, evidence, "asset_id", "timestamp", aggregations, EVIDENCE_WINDOW + 1
    )
    return with_evidence.selectExpr(
        *ALERT_KEY,
        "coalesce(n, 0) AS n_evidence",
        "peak_methane_level",
        "n IS NOT NULL AS is_confirmed",
    )


def start_alert_confirmation(
    alerts: DataFrame, readings: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Match alerts to readings and upsert one row per alert. Either stream may be arbitrarily late.

    A stream-stream join would need unbounded state and emit a row per pair. Instead, both sides are
    stored in tables, and each batch recomputes only its new alerts and those near its readings.
    """
    evidence = sink.warehouse.table(EVIDENCE)
    confirmations = sink.warehouse.table(CONFIRMATIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alarms = batch_df.filter("timestamp IS NOT NULL")
        aggregations = named(
            n_readings="count(*)", peak_methane_level="max(methane_level)"
        )
        evidence.append(
            alarms.groupBy("asset_id", "timestamp").agg(*aggregations), batch_id
        )

        new_alerts = batch_df.filter("raised_at IS NOT NULL").select(*ALERT_KEY)
        bounds = _get_window_bounds(alarms, "timestamp", EVIDENCE_WINDOW, "raised_at")
        existing_alerts = confirmations.read(
            confirmations.partitions_of(bounds), initially=new_alerts
        )
        bucket_column = {"slot": period_number("raised_at", EVIDENCE_WINDOW)}
        buckets = bounds.select("asset_id", *named(**bucket_column)).distinct()
        affected_alerts = with_columns(existing_alerts, **bucket_column).join(
            buckets, ["asset_id", "slot"], "left_semi"
        )
        pending_alerts = materialize(
            affected_alerts.select(*ALERT_KEY).unionByName(new_alerts).distinct()
        )

        weeks = evidence.partitions_of(
            _get_window_bounds(
                pending_alerts, "raised_at", -EVIDENCE_WINDOW, "timestamp"
            )
        )
        upsert(
            confirmations,
            confirm_alerts(pending_alerts, evidence.read(weeks)),
            ALERT_KEY,
            batch_id,
        )

    valid_alerts = alerts.filter(all_not_null("asset_id", "raised_at")).select(
        *ALERT_KEY
    )
    alarm_readings = readings.filter(
        f"{all_not_null('asset_id', 'timestamp')} AND {IS_ALARMING}"
    )
    combined = union_all(
        [valid_alerts, alarm_readings.select("asset_id", "timestamp", "methane_level")]
    )
    return sink.start(CONFIRMATIONS.name, combined, process_batch)


def _get_window_bounds(
    df: DataFrame, time_column: str, offset: int, alias: str
) -> DataFrame:
    """Emit each row's asset twice: at its timestamp, and shifted by `offset` microseconds."""
    return df.selectExpr(
        "asset_id",
        f"explode(array({time_column}, {later(time_column, offset)})) AS {alias}",
    )


def _build_reading_backlog(
    spark: SparkSession, data_dir: str, *id_columns: str
) -> Backlog:
    readings = READINGS.read(spark, data_dir)
    return Backlog(
        readings.select(
            *id_columns, "timestamp", "methane_level", "alert_status", "received_at"
        )
    )


def stream_critical_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return every notification that they triggered."""
    start_query = partial(start_notifications, assets=ASSETS.read(spark, data_dir))
    readings = _build_reading_backlog(spark, data_dir, "emission_id", "asset_id")
    return replay(start_query, readings).table(NOTIFICATIONS).read()


def stream_site_alarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the final alarm sessions for each site."""
    readings = _build_reading_backlog(spark, data_dir, "site_id")
    return replay(start_alarm_sessions, readings).table(SESSIONS).read()


def stream_alert_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts and readings together and return each alert's confirmation status."""
    alerts = Backlog(ALERTS.read(spark, data_dir), arrival="raised_at")
    readings = _build_reading_backlog(spark, data_dir, "asset_id")
    return (
        replay(start_alert_confirmation, alerts, readings).table(CONFIRMATIONS).read()
    )
