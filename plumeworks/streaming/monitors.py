"""Streaming aggregations materialized as tables for live dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import IS_ALARMING
from plumeworks.functions.utc import HOUR, hour_start, later
from plumeworks.plans.silver import RULES
from plumeworks.plans.totals import combine_totals
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.merging import replace_partitions_in_order
from plumeworks.storage.tables import TableSpec, by_day, by_month, partition_name
from plumeworks.storage.workspace import open_workspace
from plumeworks.streaming.replay import Backlog, replay
from plumeworks.streaming.sinks import StreamSink

WINDOW_HOURS = 3

ROLLING_METHANE = TableSpec(
    "rolling_site_methane",
    "Methane per site over three hours, moving every hour",
    partitioning=by_day("window_start"),
)
SITE_HOURS = TableSpec(
    "site_hour_totals",
    "Sums and counts behind the rolling methane table",
    partitioning=by_day("hour"),
    listed=False,
)
RULE_METRICS = TableSpec(
    "expectation_metrics",
    "Raw readings that break each warning rule, by hour of arrival",
    partitioning=by_month("received_hour"),
)


def start_rolling_methane(readings: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain per-site methane metrics over three-hour windows that slide on the hour.

    Late readings are never dropped, so streaming state would be unbounded. Instead, hourly site
    totals are stored in a table and each batch recomputes only the affected windows. Both tables
    are written concurrently. The totals are published first, and a batch is never counted twice.
    """
    hourly_table = sink.warehouse.table(SITE_HOURS)
    window_table = sink.warehouse.table(ROLLING_METHANE)
    keys = ["site_id", "window_start"]

    def explode_windows(totals: DataFrame) -> DataFrame:
        window_starts = ", ".join(
            later("hour", -offset * HOUR) for offset in range(WINDOW_HOURS)
        )
        return with_columns(totals, window_start=f"explode(array({window_starts}))")

    def collect_day_partitions(offset_hours: int) -> Column:
        return F.collect_set(partition_name(by_day(later("hour", offset_hours * HOUR))))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= window_table.last_batch():
            return
        aggregations = named(
            n_readings="count(*)",
            n_alerts=f"count_if({IS_ALARMING})",
            n_methane_level="count(methane_level)",
            sum_methane_level="sum(methane_level)",
            max_methane_level="max(methane_level)",
        )
        by_hour = batch_df.groupBy("site_id", *named(hour=hour_start("timestamp"))).agg(
            *aggregations
        )
        with open_workspace(sink.warehouse.spark) as workspace:
            partition_sets = F.array(
                *map(collect_day_partitions, (1 - WINDOW_HOURS, 0, WINDOW_HOURS - 1))
            )
            batch_totals, (days_before, days, days_after) = workspace.store_measured(
                by_hour, partition_sets
            )
            hourly_totals, writes = (
                hourly_table.read(
                    {*days_before, *days, *days_after}, initially=batch_totals
                ),
                [],
            )
            if batch_id > hourly_table.last_batch():
                combined = hourly_table.read(days, initially=batch_totals).unionByName(
                    batch_totals
                )
                writes.append(
                    (hourly_table, combine_totals(combined, ["site_id", "hour"]), days)
                )
                hourly_totals = hourly_totals.unionByName(batch_totals)
            affected_windows = explode_windows(batch_totals).select(*keys)
            partial_totals = explode_windows(hourly_totals).join(
                affected_windows, keys, "left_semi"
            )
            updated = combine_totals(partial_totals, keys).selectExpr(
                *keys,
                f"{later('window_start', WINDOW_HOURS * HOUR)} AS window_end",
                "n_readings",
                "try_divide(sum_methane_level, n_methane_level) AS avg_methane_level",
                "max_methane_level",
                "n_alerts",
            )
            unchanged = window_table.read(
                {*days_before, *days}, initially=updated
            ).join(affected_windows, keys, "left_anti")
            writes.append(
                (window_table, unchanged.unionByName(updated), {*days_before, *days})
            )
            replace_partitions_in_order(writes, batch_id)

    return sink.start(
        ROLLING_METHANE.name,
        readings.filter(all_not_null("site_id", "timestamp")),
        process_batch,
    )


def start_rule_monitor(
    readings: DataFrame, sink: StreamSink, watermark: str | None = None
) -> StreamingQuery:
    """Maintain counts of missing and failing raw values per arrival hour and warning rule.

    Spark keeps one state row per hour. Set a `watermark` (such as "30 days") to evict state for
    older hours and drop their late data.
    """
    if watermark:
        readings = readings.withWatermark("received_at", watermark)
    rule_structs = ", ".join(
        f"""struct('{rule.name}' AS expectation, count(*) AS n_rows,
                   count_if({column} IS NULL) AS n_missing, count_if({rule.violated}) AS n_fail)"""
        for column, rule in RULES.items()
    )
    hourly_counts = (
        with_columns(readings, alert_status="nullif(alert_status, '')")
        .groupBy(F.window("received_at", "1 hour"))
        .agg(*named(outcomes=f"array({rule_structs})"))
        .selectExpr("window.start AS received_hour", "inline(outcomes)")
    )
    metrics = with_columns(hourly_counts, fail_rate="n_fail / n_rows")
    return sink.upsert(RULE_METRICS, metrics, ["received_hour", "expectation"])


def stream_rolling_site_methane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return rolling three-hour methane metrics per site."""
    readings = READINGS.read(spark, data_dir).select(
        "site_id", "timestamp", "methane_level", "alert_status", "received_at"
    )
    return (
        replay(start_rolling_methane, Backlog(readings)).table(ROLLING_METHANE).read()
    )


def stream_expectation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return hourly rule failures, before imputation masks any nulls."""
    readings = READINGS.read(spark, data_dir).select(*RULES, "received_at")
    return replay(start_rule_monitor, Backlog(readings)).table(RULE_METRICS).read()
