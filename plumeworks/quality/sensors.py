"""Sensor health checks: reporting gaps, stuck values and data availability."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import get_methane_series
from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import (
    ERROR_CODE,
    MEASURES,
    METHANE_ERROR_CODE,
    typed_readings,
)
from plumeworks.functions.utc import (
    DAY,
    HOUR,
    elapsed,
    hour_start,
    month_start,
    period_number,
)
from plumeworks.operators.aggregates import Sum
from plumeworks.operators.runs import find_runs
from plumeworks.sources.feeds import READINGS


def find_reporting_gaps(raw_df: DataFrame, threshold_micros: int = DAY) -> DataFrame:
    """Find each asset's reporting gaps longer than `threshold_micros`, including ongoing ones.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled. Ongoing gaps are measured up to the latest reading across all assets.
    """
    valid_df = raw_df.filter(all_not_null("asset_id", "timestamp"))
    buckets_df = valid_df.groupBy(
        "asset_id", period_number("timestamp", threshold_micros)
    ).agg(*named(first_seen_at="min(timestamp)", last_seen_at="max(timestamp)"))
    gaps_df = with_columns(
        buckets_df,
        resumed_at="lead(first_seen_at) OVER (PARTITION BY asset_id ORDER BY first_seen_at)",
        newest_at=valid_df.selectExpr("max(timestamp)").scalar(),
    )
    gap_end_sql = "coalesce(resumed_at, newest_at)"
    return gaps_df.filter(
        f"unix_micros({gap_end_sql}) - unix_micros(last_seen_at) > {threshold_micros}"
    ).select(
        "asset_id",
        "last_seen_at",
        "resumed_at",
        *named(silent_hours=elapsed("last_seen_at", gap_end_sql, HOUR)),
    )


def find_stuck_runs(raw_df: DataFrame, min_points: int = 4) -> DataFrame:
    """Find runs of identical methane levels, excluding zero because it indicates idle equipment."""
    series, points_df = get_methane_series(raw_df)
    runs_df = find_runs(
        series,
        points_df,
        state=["level"],
        totals={"n_points": Sum("1")},
        keep=f"n_points >= {min_points} AND level != 0",
    )
    return runs_df.selectExpr(
        "asset_id", "started_at", "ended_at", "n_points", "level AS methane_level"
    )


def compute_data_availability(raw_df: DataFrame, target_percent: int = 90) -> DataFrame:
    """Compute the fraction of reporting hours with a valid value, per month, asset and measure.

    Imputed values and error codes are excluded so that availability reflects actual measurements.
    """
    valid_conditions = {name: f"{name} != {ERROR_CODE}" for name in MEASURES}
    valid_conditions["methane_level"] += f" AND methane_level != {METHANE_ERROR_CODE}D"
    return (
        typed_readings(raw_df.filter(all_not_null("asset_id", "timestamp")))
        .groupBy("asset_id", *named(hour=hour_start("timestamp")))
        .agg(
            *named(**{name: f"bool_or({valid_conditions[name]})" for name in MEASURES})
        )
        .groupBy(*named(month=month_start("hour")), "asset_id")
        .agg(
            *named(
                n_hours="count(*)", **{name: f"count_if({name})" for name in MEASURES}
            )
        )
        .unpivot(
            ["month", "asset_id", "n_hours"],
            list(MEASURES),
            "measure",
            "n_covered_hours",
        )
        .selectExpr(
            "*",
            "n_covered_hours / n_hours AS availability",
            f"n_covered_hours * 100 >= n_hours * {target_percent} AS meets_target",
        )
    )


def sensor_data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly data availability per sensor channel, flagging those below the target."""
    return compute_data_availability(READINGS.read(spark, data_dir))


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each asset's reporting gaps of more than one day."""
    return find_reporting_gaps(READINGS.read(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect methane probes that are stuck at a constant value."""
    return find_stuck_runs(READINGS.read(spark, data_dir))
