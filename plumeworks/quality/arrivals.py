"""Arrival latency metrics and data profiling for incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import MEASURES, typed_readings
from plumeworks.functions.utc import elapsed, utc_date
from plumeworks.operators.aggregates import Max
from plumeworks.operators.quantiles import exact_percentiles
from plumeworks.operators.series import Series
from plumeworks.sources.feeds import READINGS

LATE_SECONDS = 3600

# An HLL sketch with 2^12 registers has about 1.6% error; the median's rank error is at most 0.2%.
_SKETCH_BITS = 12
_MEDIAN_ACCURACY = 500


def compute_lateness_by_asset(raw_df: DataFrame) -> DataFrame:
    """Count late and out-of-order readings per asset, and compute exact delay percentiles."""
    timestamped_df = raw_df.filter("timestamp IS NOT NULL").select(
        "asset_id", "received_at", "timestamp"
    )
    # Arrival ties are sorted by event time, so only an earlier arrival can put a row out of order.
    arrival_series = Series.of(
        timestamped_df, ["asset_id"], ["received_at", "timestamp"]
    )
    delays_df = arrival_series.running(
        timestamped_df, so_far={"newest": Max("timestamp")}
    ).select(
        "asset_id",
        *named(
            delay=elapsed("timestamp", "received_at"), overtaken="newest > timestamp"
        ),
    )
    count_exprs = {
        "n_readings": "count(*)",
        "n_late": f"count_if(delay > {LATE_SECONDS})",
        "n_out_of_order": "count_if(overtaken)",
    }
    percentiles = {"median_delay": 50, "p95_delay": 95}
    delay_series, delays_df = arrival_series.derived(delays_df, ["delay", "overtaken"])
    profile_df = exact_percentiles(
        delay_series, delays_df, percentiles, **count_exprs, max_delay="max(delay)"
    )
    return profile_df.select("asset_id", *count_exprs, *percentiles, "max_delay")


def profile_measures(raw_df: DataFrame) -> DataFrame:
    """Compute exact counts and range, and approximate cardinality and median, per arrival day and measure."""
    # Unpivot last: Spark falls back to sort-based aggregation if a task has too many sketch groups.
    profile_structs = ", ".join(
        f"""struct(
            '{name}' AS measure,
            count(*) AS n_rows,
            count(*) - count({name}) AS n_null,
            min({name}) AS min_value,
            max({name}) AS max_value,
            hll_sketch_estimate(hll_sketch_agg(_hash_of_{name}, {_SKETCH_BITS})) AS approx_distinct,
            percentile_approx({name}, 0.5, {_MEDIAN_ACCURACY}) AS approx_median)"""
        for name in MEASURES
    )
    hash_exprs = {
        f"_hash_of_{name}": f"if({name} IS NULL, NULL, xxhash64({name}))"
        for name in MEASURES
    }
    return (
        with_columns(typed_readings(raw_df), **hash_exprs)
        .groupBy(*named(received_day=utc_date("received_at")))
        .agg(*named(profiles=f"array({profile_structs})"))
        .selectExpr("received_day", "inline(profiles)")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency per asset, to help choose how long to wait for a day's late data."""
    return compute_lateness_by_asset(READINGS.read(spark, data_dir))


def approx_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile readings by arrival day to detect data drift or a broken feed."""
    return profile_measures(READINGS.read(spark, data_dir))
