"""Maintenance effectiveness and crew travel distance reports."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import measured_methane
from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.units import register_sql_functions
from plumeworks.functions.utc import HOUR
from plumeworks.operators.aggregates import Sum
from plumeworks.operators.intervals import aggregate_over_intervals
from plumeworks.sources.feeds import MAINTENANCE, READINGS

JOB_KEY = ("maintenance_id", "asset_id", "maintenance_type", "started_at", "ended_at")


def compare_methane_before_after(
    jobs: DataFrame, readings: DataFrame, window_micros: int = 168 * HOUR
) -> DataFrame:
    """Compare mean methane over `window_micros` before each job started and after it ended."""
    valid_jobs = jobs.filter("asset_id IS NOT NULL AND started_at <= ended_at").select(
        *JOB_KEY
    )
    windows = valid_jobs.distinct().selectExpr(
        "*",
        f"""stack(2, 'before', unix_micros(started_at) - {window_micros},
                     'after', unix_micros(ended_at) + 1) AS (side, first_micros)""",
    )
    window_totals = aggregate_over_intervals(
        with_columns(windows, last_micros=f"first_micros + {window_micros - 1}"),
        measured_methane(readings),
        "asset_id",
        "timestamp",
        {"n": Sum("1"), "total": Sum("methane_level")},
        length=window_micros,
    )
    job_stats = window_totals.groupBy(*JOB_KEY).agg(
        *named(
            n_before="coalesce(max(n) FILTER (WHERE side = 'before'), 0)",
            n_after="coalesce(max(n) FILTER (WHERE side = 'after'), 0)",
            methane_before="max(total / n) FILTER (WHERE side = 'before')",
            methane_after="max(total / n) FILTER (WHERE side = 'after')",
        )
    )
    return with_columns(
        job_stats, methane_ratio="try_divide(methane_after, methane_before)"
    )


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an asset's methane in the week before and the week after each job."""
    return compare_methane_before_after(
        MAINTENANCE.read(spark, data_dir), READINGS.read(spark, data_dir)
    )


def maintenance_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each job's travel distance to km using the SQL function exposed to analysts."""
    register_sql_functions(spark)
    return MAINTENANCE.read(spark, data_dir).selectExpr(
        "maintenance_id",
        "asset_id",
        "travel_miles",
        "distance_km(travel_miles) AS distance_km",
    )
