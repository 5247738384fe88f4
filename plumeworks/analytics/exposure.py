"""Methane exceedance episodes and time-weighted exposure statistics."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import measured_methane, get_methane_series
from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import METHANE_LIMIT
from plumeworks.functions.utc import DAY, HOUR, SECOND, period_number, utc_date
from plumeworks.operators.aggregates import Max, Sum
from plumeworks.operators.joins import join_summary
from plumeworks.operators.runs import find_runs
from plumeworks.operators.series import Series
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.scratch import materialize

EPISODE_GAP = 2 * HOUR
MAX_FORWARD_FILL = HOUR


def find_exceedance_episodes(
    readings: DataFrame, limit: float = METHANE_LIMIT
) -> DataFrame:
    """Find each asset's continuous periods above `limit`, splitting on gaps of over two hours."""
    series, points = get_methane_series(
        materialize(_filter_near_exceedances(readings, limit))
    )
    episodes = find_runs(
        series,
        with_columns(points, above=f"level > {limit}"),
        state=["above"],
        max_gap=EPISODE_GAP,
        totals={
            "n_points": Sum("1"),
            "peak_level": Max("level"),
            "level_sum": Sum("level"),
        },
        keep="above",
    )
    return with_columns(episodes, mean_level="level_sum / n_points").drop(
        "above", "level_sum"
    )


def _filter_near_exceedances(readings: DataFrame, limit: float) -> DataFrame:
    """Prune before sorting: low readings only matter within `EPISODE_GAP` after an exceedance."""
    bucketed_readings = with_columns(
        measured_methane(readings), slot=period_number("timestamp", EPISODE_GAP)
    )
    exceedances = bucketed_readings.filter(f"methane_level > {limit}")
    candidate_buckets = exceedances.selectExpr(
        "asset_id", "explode(array(slot, slot + 1)) AS slot"
    ).distinct()
    return join_summary(
        bucketed_readings, candidate_buckets, ["asset_id", "slot"], "left_semi"
    ).drop("slot")


def compute_time_weighted_daily_stats(
    readings: DataFrame, limit: float = METHANE_LIMIT
) -> DataFrame:
    """Compute monitored time, time-weighted mean level and time above `limit` per asset and day.

    Each level is forward-filled to the next reading, for at most an hour, so densely sampled
    periods do not outweigh sparse ones. Intervals that cross midnight are split between both days.
    """
    measurements = measured_methane(readings)
    # On timestamp ties the highest level sorts last, so the other readings get zero duration.
    series = Series.of(measurements, ["asset_id"], ["timestamp", "methane_level"])
    intervals = with_columns(
        series.following(measurements, next_at=("timestamp", 1)),
        level="methane_level",
        held=f"least(unix_micros(next_at) - unix_micros(timestamp), {MAX_FORWARD_FILL})",
        left_today=f"{DAY} - pmod(unix_micros(timestamp), {DAY})",
        today=utc_date("timestamp"),
    )
    day_split_expr = "stack(2, today, least(held, left_today), today + 1, held - left_today) AS (day, held)"
    return (
        intervals.selectExpr("asset_id", "level", day_split_expr)
        .filter("held > 0")
        .groupBy("asset_id", "day")
        .agg(
            *named(
                covered_seconds=f"sum(held) / {SECOND}",
                weighted_methane_level="sum(level * held) / sum(held)",
                seconds_above_limit=f"sum(if(level > {limit}, held, 0)) / {SECOND}",
            )
        )
    )


def emission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which an asset's measured methane stayed above the valid limit."""
    return find_exceedance_episodes(READINGS.read(spark, data_dir))


def time_weighted_daily_methane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily methane means from irregularly sampled readings."""
    return compute_time_weighted_daily_stats(READINGS.read(spark, data_dir))
