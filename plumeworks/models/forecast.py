"""Forecast an asset's mean methane level for its next reporting day.

Methane stays near an asset's usual level (a rolling median) except during leaks, which last for
days. The forecast is that level plus a fitted fraction of the previous day's deviation from it. A
deviation counts only to the extent that both the daily mean and the day's last reading show it,
which discounts isolated spikes and leaks repaired before the end of the day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import measured_methane
from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.utc import utc_date
from plumeworks.models.holdout import TEST_FROM
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.scratch import materialize

BASELINE_WINDOW_DAYS = 28
_PERSISTENCE_GRID = [step / 10 for step in range(11)]


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Compute the daily mean and lagged features per asset, dropping each asset's first day."""
    daily_levels = (
        measured_methane(readings)
        .groupBy("asset_id", *named(day=utc_date("timestamp")))
        .agg(
            *named(
                actual_level="avg(methane_level)",
                closing_level="max(struct(timestamp, methane_level)).methane_level",
            )
        )
    )
    asset_window = "PARTITION BY asset_id ORDER BY day"

    def trailing_window_sql(lookback_rows: int | str) -> str:
        return f"OVER ({asset_window} ROWS BETWEEN {lookback_rows} PRECEDING AND 1 PRECEDING)"

    features = with_columns(
        daily_levels,
        baseline_level=f"avg(actual_level) {trailing_window_sql('UNBOUNDED')}",
        usual_level=f"percentile(actual_level, 0.5) {trailing_window_sql(BASELINE_WINDOW_DAYS)}",
        last_mean=f"lag(actual_level) OVER ({asset_window})",
        last_closing=f"lag(closing_level) OVER ({asset_window})",
    )
    median_sql = "sort_array(array(last_mean, last_closing, usual_level))[1]"
    return with_columns(
        features.filter("baseline_level IS NOT NULL"),
        departure=f"{median_sql} - usual_level",
    )


def fit_persistence(training: DataFrame) -> float:
    """Grid-search the persistence coefficient that minimizes absolute forecast error."""
    error_aggregates = [
        f"sum(abs(usual_level + {persistence}D * departure - actual_level))"
        for persistence in _PERSISTENCE_GRID
    ]
    (total_errors,) = training.selectExpr(*error_aggregates).collect()
    return (
        0.5
        if total_errors[0] is None
        else min(zip(total_errors, _PERSISTENCE_GRID, strict=True))[1]
    )


def forecast_daily_means(readings: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Return forecasts from `test_from` onward, with actuals and an expanding-mean baseline."""
    features = materialize(build_forecast_features(readings))
    persistence = fit_persistence(features.filter(features["day"] < test_from))
    return features.filter(features["day"] >= test_from).selectExpr(
        "asset_id",
        "day",
        "actual_level",
        "baseline_level",
        f"usual_level + {persistence}D * departure AS forecast_level",
    )


def daily_methane_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's daily mean methane over the holdout period."""
    return forecast_daily_means(READINGS.read(spark, data_dir))
