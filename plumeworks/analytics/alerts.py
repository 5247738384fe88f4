"""Control room metrics: missed alerts, response times and resolution times."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.exposure import find_exceedance_episodes
from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import IS_CRITICAL
from plumeworks.functions.utc import DAY, HOUR, MINUTE, elapsed, later, month_start
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.quantiles import exact_percentiles
from plumeworks.operators.series import Series
from plumeworks.sources.feeds import ALERTS, MAINTENANCE, READINGS
from plumeworks.storage.scratch import materialize

# Grace periods after the last high reading in which an alert or repair still counts as a response.
ALERT_GRACE = 15 * MINUTE
REPAIR_GRACE = 7 * DAY


def find_unalerted_readings(
    readings: DataFrame, alerts: DataFrame, grace_micros: int = ALERT_GRACE
) -> DataFrame:
    """Return critical readings with no alert on the same asset within +/- `grace_micros`."""
    critical_readings = readings.filter(
        f"{IS_CRITICAL} AND {all_not_null('asset_id', 'timestamp')}"
    ).select("emission_id", "asset_id", "site_id", "timestamp", "methane_level")
    alert_times = alerts.select("asset_id", "raised_at")
    with_nearest_alerts = with_columns(
        join_as_of(
            critical_readings,
            alert_times,
            ["asset_id"],
            "timestamp",
            "raised_at",
            "earlier",
            "later",
        ),
        since="unix_micros(timestamp) - unix_micros(earlier.raised_at)",
        ahead="unix_micros(later.raised_at) - unix_micros(timestamp)",
    )
    return with_nearest_alerts.filter(
        f"(least(since, ahead) <= {grace_micros}) IS NOT TRUE"
    ).selectExpr(
        *critical_readings.columns,
        "if(since IS NULL OR ahead < since, later, earlier).raised_at AS nearest_alert_at",
    )


def compute_resolution_times(alerts: DataFrame) -> DataFrame:
    """Compute alert counts and exact resolution time statistics by month, type and severity."""
    group_keys = ["month", "alert_type", "severity"]
    raised_alerts = with_columns(
        alerts.filter("raised_at IS NOT NULL").distinct(),
        month=month_start("raised_at"),
        took=elapsed("raised_at", "resolved_at"),
    )
    durations = raised_alerts.selectExpr(
        *group_keys, "if(took >= 0, took, NULL) AS seconds", "took IS NULL AS is_open"
    )
    return exact_percentiles(
        Series.of(durations, group_keys, ["seconds", "is_open"]),
        durations,
        {"median_seconds": 50, "p90_seconds": 90},
        n_alerts="count(*)",
        n_open="count_if(is_open)",
        n_invalid="count_if(seconds IS NULL AND NOT is_open)",
        mean_seconds="avg(seconds)",
    )


def compute_response_times(
    episodes: DataFrame, alerts: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compute the time from each episode's start to the first alert and repair on its asset."""
    repairs = jobs.filter("maintenance_type = 'CORRECTIVE'")
    responses = alerts.selectExpr(
        "asset_id", "'alert' AS kind", "raised_at AS at"
    ).unionByName(
        repairs.selectExpr("asset_id", "'repair' AS kind", "started_at AS at")
    )
    episode_cols = ("asset_id", "started_at", "ended_at", "peak_level")
    episodes_by_kind = materialize(episodes).selectExpr(
        *episode_cols,
        "explode(array('alert', 'repair')) AS kind",
        f"{later('started_at', -1)} AS since",
    )
    matched = join_as_of(
        episodes_by_kind,
        responses,
        ["asset_id", "kind"],
        "since",
        "at",
        upcoming="next",
    )

    def first_response_sql(kind: str, grace_micros: int) -> str:
        deadline = later("ended_at", grace_micros)
        return f"max(next.at) FILTER (WHERE kind = '{kind}' AND next.at <= {deadline})"

    first_response_exprs = named(
        alerted_at=first_response_sql("alert", ALERT_GRACE),
        repair_started_at=first_response_sql("repair", REPAIR_GRACE),
    )
    return with_columns(
        matched.groupBy(*episode_cols).agg(*first_response_exprs),
        minutes_to_alert=elapsed("started_at", "alerted_at", MINUTE),
        hours_to_repair=elapsed("started_at", "repair_started_at", HOUR),
    )


def episode_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to alert and time to repair for each emission episode."""
    episodes = find_exceedance_episodes(READINGS.read(spark, data_dir))
    return compute_response_times(
        episodes, ALERTS.read(spark, data_dir), MAINTENANCE.read(spark, data_dir)
    )


def unalerted_critical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find critical readings for which no alert was raised in time."""
    return find_unalerted_readings(
        READINGS.read(spark, data_dir), ALERTS.read(spark, data_dir)
    )


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly alert volume, backlog and time to resolve."""
    return compute_resolution_times(ALERTS.read(spark, data_dir))
