"""Methane trend analysis: spike detection, rising streaks and month-over-month comparison."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import compute_hourly_methane
from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.trends import trend_label
from plumeworks.functions.utc import DAY, HOUR, day_start, month_number, period_number
from plumeworks.operators.slicing import repartition_by_keys
from plumeworks.plans.gold import MONTHLY, MONTHLY_KEY, SITE_MONTHS
from plumeworks.plans.totals import Grain, mean_sql
from plumeworks.plans.trends import OVER_WEEK
from plumeworks.sources.feeds import READINGS

BASELINE_HOURS = 168
MIN_BASELINE_HOURS = 12
MIN_BASELINE_STDDEV = 0.001


def detect_methane_spikes(raw_readings: DataFrame, min_z_score: float = 3) -> DataFrame:
    """Return hours whose mean exceeds `min_z_score` against the asset's trailing 7-day baseline."""
    baseline_window = (
        "OVER (PARTITION BY asset_id ORDER BY hour "
        f"RANGE BETWEEN {BASELINE_HOURS} PRECEDING AND 1 PRECEDING)"
    )
    hourly_df = repartition_by_keys(compute_hourly_methane(raw_readings), "asset_id")
    baseline_df = with_columns(
        with_columns(hourly_df, hour=period_number("timestamp_hour", HOUR)),
        n_baseline_hours=f"count(*) {baseline_window}",
        baseline_mean=f"avg(hourly_methane_level) {baseline_window}",
        baseline_stddev=f"stddev_samp(hourly_methane_level) {baseline_window}",
    )
    valid_df = baseline_df.filter(
        f"n_baseline_hours >= {MIN_BASELINE_HOURS} AND baseline_stddev > {MIN_BASELINE_STDDEV}"
    )
    z_score = "try_divide(hourly_methane_level - baseline_mean, baseline_stddev)"
    return (
        with_columns(valid_df, z_score=z_score)
        .filter(f"z_score > {min_z_score}")
        .drop("hour")
    )


def find_rising_streaks(daily_totals: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days on which an asset's weekly methane trend was INCREASING.

    Uses the same label as the trends table, computed at daily grain to avoid building hourly rows.
    """
    daily_df = (
        daily_totals.filter(all_not_null("asset_id", "timestamp"))
        .groupBy("asset_id", *named(_day=period_number("timestamp", DAY)))
        .agg(*named(level=mean_sql("methane_level")))
    )
    rolling_df = with_columns(daily_df, weekly_mean=f"avg(level) {OVER_WEEK}")
    rising_df = rolling_df.filter(trend_label("level", "weekly_mean") == "INCREASING")
    # Gaps and islands: day minus row number is constant across consecutive days.
    streak_id = "_day - row_number() OVER (PARTITION BY asset_id ORDER BY _day)"
    return (
        with_columns(rising_df, streak=streak_id)
        .groupBy("asset_id", "streak")
        .agg(
            *named(
                first_day="date_from_unix_date(int(min(_day)))",
                last_day="date_from_unix_date(int(max(_day)))",
                n_days="count(*)",
                first_level="min_by(level, _day)",
                last_level="max_by(level, _day)",
                peak_level="max(level)",
            )
        )
        .filter(f"n_days >= {min_days}")
        .drop("streak")
    )


def compare_month_over_month(monthly_df: DataFrame) -> DataFrame:
    """Compare each monthly site row with the previous calendar month, skipping null months."""
    previous_month_window = (
        f"OVER (PARTITION BY {', '.join(SITE_MONTHS.keys)} ORDER BY month_number "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    rates_df = with_columns(
        monthly_df.filter("month IS NOT NULL"),
        month_number=month_number("month"),
        alert_rate="total_alerts / total_measurements",
    )
    comparison_df = with_columns(
        rates_df,
        previous_methane_level=f"max(avg_methane_level) {previous_month_window}",
        previous_alert_rate=f"max(alert_rate) {previous_month_window}",
    )
    return comparison_df.selectExpr(
        *MONTHLY_KEY,
        "avg_methane_level",
        "previous_methane_level",
        "try_divide(avg_methane_level, previous_methane_level) AS methane_ratio",
        "alert_rate",
        "previous_alert_rate",
    )


def hourly_methane_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly methane spikes relative to each asset's trailing 7-day baseline."""
    return detect_methane_spikes(READINGS.read(spark, data_dir))


def rising_trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets whose methane rose for 3 or more consecutive days, a sign of a growing leak."""
    grain = Grain(day_start, ("asset_id",), through="methane_level", status=False)
    return find_rising_streaks(grain.of_snapshot(spark, data_dir))


def site_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly methane and alert rate with the previous month."""
    return compare_month_over_month(MONTHLY.from_snapshot(spark, data_dir))
