"""Multivariate anomaly detection for readings whose measures may each look normal in isolation."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.operators.covariance import (
    matrix_entry_column,
    build_moment_aggregates,
    upper_triangle_pairs,
    sweep,
)
from plumeworks.operators.joins import join_summary
from plumeworks.sources.feeds import READINGS

PATTERN_MEASURES = ("methane_level", "co2_level", "temperature", "pressure")
MIN_ROWS = 50

# Added to the diagonal to keep the matrix invertible when measures are collinear.
RIDGE = 0.01


def fit_gaussian_models(complete_readings: DataFrame) -> DataFrame:
    """Fit means, scales and the negated inverse correlation matrix per asset with enough rows."""
    scales = {
        f"scale_{name}": f"if(min({name}) = max({name}), 0, try_divide(1, stddev_pop({name})))"
        for name in PATTERN_MEASURES
    }
    moments = complete_readings.groupBy("asset_id").agg(
        *named(n="count(*)", **scales, **build_moment_aggregates(PATTERN_MEASURES))
    )
    correlations = {
        matrix_entry_column(
            a, b
        ): f"{matrix_entry_column(a, b)} * scale_{a} * scale_{b} + {RIDGE if a == b else 0}D"
        for a, b in upper_triangle_pairs(PATTERN_MEASURES)
    }
    return sweep(
        with_columns(moments.filter(f"n >= {MIN_ROWS}"), **correlations),
        PATTERN_MEASURES,
        PATTERN_MEASURES,
    )


def detect_anomalous_readings(readings: DataFrame, min_score: float = 25) -> DataFrame:
    """Return readings whose per-asset squared Mahalanobis distance exceeds `min_score`."""
    complete_readings = readings.filter(all_not_null("asset_id", *PATTERN_MEASURES))
    z_scores = {
        f"z_{name}": f"({name} - mean_{name}) * scale_{name}"
        for name in PATTERN_MEASURES
    }
    distance_sql = " ".join(
        f"- {1 if a == b else 2} * {matrix_entry_column(a, b)} * z_{a} * z_{b}"
        for a, b in upper_triangle_pairs(PATTERN_MEASURES)
    )
    return (
        with_columns(
            join_summary(
                complete_readings, fit_gaussian_models(complete_readings), ["asset_id"]
            ),
            **z_scores,
        )
        .selectExpr(
            "emission_id", "asset_id", "timestamp", f"{distance_sql} AS anomaly_score"
        )
        .filter(f"anomaly_score > {min_score}")
    )


def multivariate_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multivariate Gaussian to each asset's measures and return the anomalous readings."""
    return detect_anomalous_readings(READINGS.read(spark, data_dir))
