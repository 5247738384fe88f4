"""Approximate fleet metrics from fixed-size sketches, in one pass without shuffling readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import named, all_not_null
from plumeworks.functions.readings import IS_ALARMING
from plumeworks.functions.utc import month_start, utc_date
from plumeworks.plans.trends import WEEKLY_DAYS_BACK
from plumeworks.sources.feeds import READINGS

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# This many counters keeps the count error below 0.04% of the total row count.
_FREQUENT_ITEM_COUNTERS = 10_000
# Pre-merge partial sketches into this many groups, so no task merges one from every partition.
_MERGE_GROUPS = 256


def estimate_methane_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per site and month, as observed values within 0.05% rank error."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    percentile_expr = f"percentile_approx(methane_level, array({probabilities}), {_QUANTILE_ACCURACY})"
    return (
        readings.filter(all_not_null("timestamp", "methane_level"))
        .groupBy(*named(month=month_start("timestamp")), "site_id")
        .agg(*named(n_values="count(*)", estimates=percentile_expr))
        .selectExpr(
            "*", *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
        .drop("estimates")
    )


def estimate_reporting_assets(readings: DataFrame) -> DataFrame:
    """Estimate distinct assets per day and, by merging daily HLL sketches, per trailing week."""
    daily_sketches = (
        readings.filter(all_not_null("asset_id", "timestamp"))
        .groupBy(*named(day=utc_date("timestamp")))
        .agg(
            *named(
                n_readings="count(*)",
                seen=f"hll_sketch_agg(asset_id, {_SKETCH_BITS})",
                alarmed=f"hll_sketch_agg(if({IS_ALARMING}, asset_id, NULL), {_SKETCH_BITS})",
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {WEEKLY_DAYS_BACK})) AS age"
        )
        .groupBy(*named(day="day + age"))
        .agg(
            *named(
                n_readings="max(if(age = 0, n_readings, NULL))",
                assets_day="max(if(age = 0, hll_sketch_estimate(seen), NULL))",
                assets_week="hll_sketch_estimate(hll_union_agg(seen))",
                alarming_assets_week="hll_sketch_estimate(hll_union_agg(alarmed))",
            )
        )
        .filter("n_readings IS NOT NULL")
    )


def find_frequent_alarm_assets(
    readings: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find assets with roughly `min_share` or more of all alarms, using a frequent-items sketch."""
    partial_sketches = (
        readings.filter(f"asset_id IS NOT NULL AND {IS_ALARMING}")
        .selectExpr(
            "asset_id", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *named(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(asset_id, {_FREQUENT_ITEM_COUNTERS})",
            )
        )
    )
    # Group by a constant to handle empty input, since Spark cannot combine zero sketches.
    merge_expr = f"approx_top_k_combine(sketch, {_FREQUENT_ITEM_COUNTERS})"
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        *named(total_alarms="sum(n)", sketch=merge_expr)
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {_FREQUENT_ITEM_COUNTERS}))"
    return merged_sketch.selectExpr(
        f"{top_k_expr} AS (asset_id, estimated_alarms)", "total_alarms"
    ).filter(f"estimated_alarms >= {min_share} * total_alarms")


def approx_site_methane_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of methane per site and month."""
    return estimate_methane_quantiles(READINGS.read(spark, data_dir))


def approx_reporting_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting assets per day and trailing week, and assets with alarms in that week."""
    return estimate_reporting_assets(READINGS.read(spark, data_dir))


def approx_frequent_alarm_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: every asset with at least 0.2% of all alarms, and none below 0.1%."""
    return find_frequent_alarm_assets(READINGS.read(spark, data_dir))
