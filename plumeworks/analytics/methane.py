"""Methane measurements, without imputation, at the grains used by downstream analyses."""

from pyspark.sql import DataFrame

from plumeworks.functions.columns import named, all_not_null
from plumeworks.functions.utc import hour_start, utc_date
from plumeworks.operators.series import Series


def measured_methane(readings: DataFrame) -> DataFrame:
    """Select asset id, timestamp and methane level from readings where all three are non-null."""
    columns = ("asset_id", "timestamp", "methane_level")
    return readings.filter(all_not_null(*columns)).select(*columns)


def get_methane_series(readings: DataFrame) -> tuple[Series, DataFrame]:
    """Return the series and its points, deduplicated to the max `level` per asset and timestamp."""
    measurements = measured_methane(readings)
    series = Series.of(measurements, ["asset_id"], ["timestamp"])
    return series, series.points(measurements, level="max(methane_level)")


def compute_hourly_methane(readings: DataFrame) -> DataFrame:
    """Compute mean methane per asset and hour, which bounds rows per asset at any sampling rate."""
    hour_key = named(timestamp_hour=hour_start("timestamp"))
    grouped = measured_methane(readings).groupBy("asset_id", *hour_key)
    return grouped.agg(*named(hourly_methane_level="avg(methane_level)"))


def compute_daily_methane(readings: DataFrame) -> DataFrame:
    """Compute mean methane per asset and day."""
    grouped = measured_methane(readings).groupBy(
        "asset_id", *named(day=utc_date("timestamp"))
    )
    return grouped.agg(*named(daily_level="avg(methane_level)"))
