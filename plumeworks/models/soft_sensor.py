"""Estimate methane from an asset's other channels, as a fallback for a failed sensor.

A ridge regression is fitted per asset from a single aggregation. Missing or invalid channel values
are imputed with the asset's mean during both training and inference, so no reading is dropped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import METHANE_LIMIT, TOLERANCE, typed_readings
from plumeworks.models.holdout import TEST_FROM, day_start_sql
from plumeworks.operators.covariance import (
    matrix_entry_column,
    upper_triangle_pairs,
    sweep,
)
from plumeworks.operators.joins import join_summary
from plumeworks.sources.feeds import READINGS

# Physically valid range of each channel. Out-of-range values are device error codes.
CHANNEL_RANGES = {
    "co2_level": (0, 1e6),
    "nox_level": (0, 1e6),
    "temperature": (-273.15, 1e4),
    "pressure": (0, 1e5),
    "flow_rate": (0, 1e7),
}
_VARIABLES = (*CHANNEL_RANGES, "methane_level")


def fit_asset_models(train_df: DataFrame) -> DataFrame:
    """Fit a model per asset, returning each measure's mean and the `slope_<channel>` coefficients.

    The ridge penalty inflates channel variances more for smaller samples, shrinking the estimates
    of an asset with little data towards its mean. A constant channel gets a zero slope.
    """
    means = {f"mean_{name}": f"avg({name})" for name in _VARIABLES}
    cross_products = {
        matrix_entry_column(a, b): f"coalesce(regr_sxy({a}, {b}), 0)"
        for a, b in upper_triangle_pairs(_VARIABLES)
    }
    for name in CHANNEL_RANGES:
        sum_of_squares = f"coalesce(regr_sxx({name}, {name}), 0)"
        cross_products[matrix_entry_column(name, name)] = (
            f"{sum_of_squares} * (1.01D + 2 / count(*)) + {TOLERANCE} * count(*)"
        )
    asset_stats = train_df.groupBy("asset_id").agg(*named(**means, **cross_products))
    slopes = {
        f"slope_{name}": matrix_entry_column(name, "methane_level")
        for name in CHANNEL_RANGES
    }
    solved_df = sweep(asset_stats, _VARIABLES, list(CHANNEL_RANGES))
    return solved_df.select("asset_id", *means, *named(**slopes))


def estimate_methane(raw_readings: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Estimate methane for every reading, training on valid readings before `test_from`.

    Assets without training data fall back to the fleet median.
    """
    readings = with_columns(
        typed_readings(raw_readings.filter(all_not_null("asset_id", "timestamp"))),
        role=f"""CASE WHEN (methane_level BETWEEN 0 AND {METHANE_LIMIT}) IS NOT TRUE
                          THEN 'UNMEASURED'
                      WHEN timestamp < {day_start_sql(test_from)} THEN 'TRAIN'
                      ELSE 'TEST' END""",
        **{
            name: f"if({name} BETWEEN {low} AND {high}, {name}, NULL)"
            for name, (low, high) in CHANNEL_RANGES.items()
        },
    )
    train_df = readings.filter("role = 'TRAIN'")
    # Round first so the exact median has to track at most 1,001 distinct values.
    (fleet_median,) = train_df.selectExpr(
        "median(rint(methane_level * 10)) / 10"
    ).collect()[0]
    joined_df = join_summary(readings, fit_asset_models(train_df), ["asset_id"], "left")
    terms = (
        f"coalesce(slope_{name} * ({name} - mean_{name}), 0)" for name in CHANNEL_RANGES
    )
    asset_estimate = F.expr(" + ".join(["mean_methane_level", *terms]))
    estimate = F.coalesce(asset_estimate, F.lit(fleet_median))
    clamped = F.when(estimate < 0, 0).when(estimate > METHANE_LIMIT, METHANE_LIMIT)
    return joined_df.select(
        "emission_id",
        "asset_id",
        "timestamp",
        "methane_level",
        "role",
        clamped.otherwise(estimate).alias("estimated_methane_level"),
    )


def methane_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate methane for every reading, recording the train/test split in `role`."""
    return estimate_methane(READINGS.read(spark, data_dir))
