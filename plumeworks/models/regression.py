"""Linear regression of methane on operating conditions, by asset type."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import CONDITIONS, TOLERANCE
from plumeworks.operators.covariance import (
    matrix_entry_column,
    build_moment_aggregates,
    pool_moments,
    sweep,
)
from plumeworks.plans.silver import RULES, read_cleaned_snapshot
from plumeworks.plans.totals import enrich_totals
from plumeworks.sources.feeds import ASSETS, SITES
from plumeworks.storage.scratch import materialize

MIN_ROWS = 30

# A predictor is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_by_asset_type(
    cleaned_readings: DataFrame, assets: DataFrame, sites: DataFrame
) -> DataFrame:
    """Fit an OLS regression of methane on temperature, pressure and flow for each asset type.

    Estimates are null if the solution is not unique. Readings are pre-aggregated to moments per
    asset and site, which are then enriched and pooled.
    """
    variables = (*CONDITIONS, "methane_level")
    validity_filters = (
        RULES["methane_level"].condition,
        RULES["pressure"].condition,
        all_not_null(*CONDITIONS),
    )
    partial_moments = (
        cleaned_readings.filter(" AND ".join(validity_filters))
        .groupBy("asset_id", "site_id")
        .agg(*named(n_rows="count(*)", **build_moment_aggregates(variables)))
    )
    enriched_moments = materialize(
        enrich_totals(partial_moments, assets, sites, ["asset_type"])
    )
    pooled_moments = pool_moments(enriched_moments, "asset_type", variables, "n_rows")
    variances = {
        f"variance_{name}": matrix_entry_column(name, name) for name in CONDITIONS
    }
    covariances = with_columns(
        pooled_moments.filter(f"n_rows >= {MIN_ROWS}"), **variances
    )
    is_full_rank = " AND ".join(
        f"pivot_{name} > {_COLLINEARITY_TOLERANCE} * variance_{name} + pow({TOLERANCE} * mean_{name}, 2)"
        for name in CONDITIONS
    )
    slopes = {name: matrix_entry_column(name, "methane_level") for name in CONDITIONS}
    mean_effect_sql = " + ".join(
        f"{slope} * mean_{name}" for name, slope in slopes.items()
    )
    estimates = {
        "intercept": f"mean_methane_level - ({mean_effect_sql})",
        **{f"{name}_coef": slope for name, slope in slopes.items()},
        "rmse": f"sqrt(greatest({matrix_entry_column('methane_level', 'methane_level')}, 0))",
    }
    estimate_columns = named(
        **{name: f"if({is_full_rank}, {sql}, NULL)" for name, sql in estimates.items()}
    )
    return sweep(covariances, variables, CONDITIONS).select(
        "asset_type", "n_rows", *estimate_columns
    )


def methane_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress methane on temperature, pressure and flow for each asset type."""
    cleaned_readings = read_cleaned_snapshot(spark, data_dir, status=False)
    dimension_tables = ASSETS.read(spark, data_dir), SITES.read(spark, data_dir)
    return fit_by_asset_type(cleaned_readings, *dimension_tables)
