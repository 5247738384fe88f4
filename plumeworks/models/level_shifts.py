"""CUSUM and change point detection for slow leaks and sustained level shifts.

Both methods process an asset's history sequentially. They use hourly or daily means, so the size of
each asset's array is bounded by the time range rather than the reporting frequency.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import compute_daily_methane, compute_hourly_methane
from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import TOLERANCE
from plumeworks.operators.slicing import repartition_by_keys
from plumeworks.sources.feeds import READINGS

MIN_SEGMENT_DAYS = 2


def detect_cusum_alarms(
    readings: DataFrame, allowance: float = 1.5, threshold: float = 5
) -> DataFrame:
    """Return the hours when the cumulative sum of methane above `allowance` exceeds `threshold`.

    Both parameters are multiples of the baseline, which is the asset's median hourly mean. The sum
    is floored at zero and resets after each alarm.
    """
    grouped_by_asset = repartition_by_keys(
        compute_hourly_methane(readings), "asset_id"
    ).groupBy("asset_id")
    hours_sql = "sort_array(collect_list(struct(timestamp_hour, hourly_methane_level AS level)))"
    cusum_sql = f"greatest(state.excess + (hour.level - {allowance}D * baseline), 0D)"
    new_alarm_sql = (
        f"struct(hour.timestamp_hour AS timestamp_hour, {cusum_sql} AS excess_sum)"
    )
    empty_alarms_sql = (
        "CAST(array() AS array<struct<timestamp_hour: timestamp, excess_sum: double>>)"
    )
    alarms_sql = f"""aggregate(
        hours,
        struct(0D AS excess, {empty_alarms_sql} AS alarms),
        (state, hour) -> if(
            {cusum_sql} - {threshold}D * baseline > {TOLERANCE},
            struct(0D AS excess, concat(state.alarms, array({new_alarm_sql})) AS alarms),
            struct({cusum_sql} AS excess, state.alarms AS alarms)),
        state -> state.alarms)"""
    return (
        grouped_by_asset.agg(
            *named(hours=hours_sql, baseline="median(hourly_methane_level)")
        )
        .filter("baseline > 0")
        .selectExpr(
            "asset_id", "baseline", f"posexplode({alarms_sql}) AS (index, alarm)"
        )
        .selectExpr(
            "asset_id",
            "alarm.timestamp_hour",
            "index + 1 AS alarm_number",
            "baseline",
            "alarm.excess_sum",
        )
    )


def segment_daily_levels(readings: DataFrame) -> DataFrame:
    """Split each asset's daily means into segments that minimize penalized squared error.

    Uses optimal partitioning (Jackson et al., 2005). The state has one candidate per possible start
    day of the current segment, holding the best segmentation up to that day. Each day adds a new
    candidate from the lowest-cost one that meets the minimum segment length, then extends them all.
    """
    best_candidate_sql = f"array_min(filter(open, c -> c.length >= {MIN_SEGMENT_DAYS}))"
    new_candidate_sql = f"""transform(array_compact(array({best_candidate_sql})), c -> struct(
        c.cost + penalty AS cost, 0 AS length, 0D AS mean,
        concat(c.breaks, array(today.day)) AS breaks))"""
    deviation_sql = "(today.daily_level - c.mean)"
    change_points_sql = f"""aggregate(
        days,
        array(struct(0D AS cost, 0 AS length, 0D AS mean, CAST(array() AS array<date>) AS breaks)),
        (open, today) -> transform(concat(open, {new_candidate_sql}), c -> struct(
            c.cost + {deviation_sql} * {deviation_sql} * c.length / (c.length + 1) AS cost,
            c.length + 1 AS length,
            c.mean + {deviation_sql} / (c.length + 1) AS mean,
            c.breaks AS breaks)),
        open -> {best_candidate_sql}.breaks)"""
    histories = (
        repartition_by_keys(compute_daily_methane(readings), "asset_id")
        .groupBy("asset_id")
        .agg(
            *named(
                days="sort_array(collect_list(struct(day, daily_level)))",
                penalty="ln(count(*)) * var_pop(daily_level)",
                splittable=f"""count(*) >= {2 * MIN_SEGMENT_DAYS}
                               AND max(daily_level) - min(daily_level) > {TOLERANCE}""",
            )
        )
    )
    return (
        with_columns(histories, breaks=f"if(splittable, {change_points_sql}, array())")
        .selectExpr("asset_id", "breaks", "inline(days)")
        .selectExpr(
            "* EXCEPT (breaks)", "1 + size(filter(breaks, b -> b <= day)) AS segment"
        )
        .selectExpr(
            "*",
            "avg(daily_level) OVER (PARTITION BY asset_id, segment) AS segment_mean",
        )
    )


def methane_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow leaks by running CUSUM on each asset's hourly methane levels."""
    return detect_cusum_alarms(READINGS.read(spark, data_dir))


def methane_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each asset's daily history at change points, such as a leak's onset or repair."""
    return segment_daily_levels(READINGS.read(spark, data_dir))
