"""Backtest missing-value imputation against observed values."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import MEASURES, TOLERANCE
from plumeworks.plans.silver import select_leading_columns, with_estimates
from plumeworks.sources.feeds import READINGS


def evaluate_imputation(raw_df: DataFrame) -> DataFrame:
    """Compute imputation coverage and mean absolute error on observed values, per asset and measure."""
    metric_structs = ", ".join(
        f"""struct(
            '{name}' AS measure,
            count_if({name} IS NULL) AS n_missing,
            count_if({name} IS NULL AND {name}_estimate IS NOT NULL) AS n_filled,
            count({name} - {name}_estimate) AS n_tested,
            avg(abs({name} - {name}_estimate)) AS mean_abs_error)"""
        for name in MEASURES
    )
    metrics_df = (
        with_estimates(select_leading_columns(raw_df, status=False))
        .groupBy("asset_id")
        .agg(*named(results=f"array({metric_structs})"))
        .selectExpr("asset_id", "inline(results)")
    )
    thresholded_error_sql = f"if(mean_abs_error < {TOLERANCE}, 0, mean_abs_error)"
    return with_columns(metrics_df, mean_abs_error=thresholded_error_sql)


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage and error of the three-row rolling mean imputation."""
    return evaluate_imputation(READINGS.read(spark, data_dir))
