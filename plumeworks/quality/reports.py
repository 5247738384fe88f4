"""Record count reconciliation and bias checks for the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, union_all
from plumeworks.functions.readings import ERROR_CODE, METHANE_ERROR_CODE
from plumeworks.functions.utc import month_start
from plumeworks.plans import bronze
from plumeworks.plans.gold import DAILY, MONTHLY
from plumeworks.plans.medallion import MedallionRun
from plumeworks.plans.silver import SILVER, select_leading_columns, with_estimates
from plumeworks.plans.totals import enrich_totals, aggregate_readings
from plumeworks.sources.feeds import READINGS, Snapshots
from plumeworks.storage.warehouse import Warehouse

_RECONCILED_TABLES = (*bronze.UNCHECKED, DAILY, MONTHLY)


def reconcile(
    raw_df: DataFrame,
    assets: DataFrame,
    sites: DataFrame,
    daily_df: DataFrame,
    monthly_df: DataFrame,
) -> DataFrame:
    """Compare each month's raw reading count with the counts in the daily and monthly tables.

    The tables should count each reading once, plus the fan-out from duplicate dimension keys. A
    mismatch means that the month is stale, or that a load is missing or duplicated.
    """
    raw_counts = aggregate_readings(
        raw_df.select("asset_id", "site_id", "timestamp"), month_start
    )
    expected_counts = enrich_totals(
        with_columns(raw_counts, received="n_readings"), assets, sites, ()
    )
    count_dfs = [
        expected_counts.selectExpr(
            "timestamp AS month", "received", "n_readings AS expected"
        ),
        daily_df.select(
            *named(month=month_start("date"), in_daily="measurement_count")
        ),
        monthly_df.selectExpr("month", "total_measurements AS in_monthly"),
    ]
    agg_exprs = named(
        n_received="coalesce(sum(received), 0)",
        n_added_by_registers="coalesce(sum(expected - received), 0)",
        n_in_daily="coalesce(sum(in_daily), 0)",
        n_in_monthly="coalesce(sum(in_monthly), 0)",
    )
    counts_match = (
        "n_in_daily = n_received + n_added_by_registers AND n_in_monthly = n_in_daily"
    )
    return with_columns(
        union_all(count_dfs).groupBy("month").agg(*agg_exprs), reconciles=counts_match
    )


def compute_methane_bias(raw_df: DataFrame) -> DataFrame:
    """Compute the bias in mean methane from device error codes and imputation, per site and month.

    Cleaning treats error codes as measurements and also imputes from them. The two bias components
    sum to the difference between the reported mean and the mean of the actual measurements.
    """
    is_error_code = f"methane_level IN ({ERROR_CODE}D, {METHANE_ERROR_CODE}D)"
    agg_exprs = named(
        n_measured=f"count_if(NOT {is_error_code})",
        n_error_codes=f"count_if({is_error_code})",
        n_filled="count_if(methane_level IS NULL AND methane_level_estimate IS NOT NULL)",
        measured_level=f"avg(methane_level) FILTER (WHERE NOT {is_error_code})",
        sent_level="avg(methane_level)",
        reported_level="avg(coalesce(methane_level, methane_level_estimate))",
    )
    estimates_df = with_estimates(
        select_leading_columns(raw_df, "methane_level", status=False)
    )
    return with_columns(
        estimates_df.groupBy(*named(month=month_start("timestamp")), "site_id").agg(
            *agg_exprs
        ),
        error_code_shift="sent_level - measured_level",
        fill_shift="reported_level - sent_level",
    ).drop("sent_level")


def reconcile_stored(warehouse: Warehouse) -> DataFrame:
    """Run `reconcile` on the bronze and gold tables published in a warehouse."""
    return reconcile(
        *(warehouse.table(table.spec).read() for table in _RECONCILED_TABLES)
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily and monthly tables, then reconcile their counts with the raw readings."""
    warehouse = Warehouse.scratch(spark)
    datasets = [SILVER.name, *(table.spec.name for table in _RECONCILED_TABLES)]
    MedallionRun(warehouse, Snapshots(spark, data_dir)).build(datasets)
    return reconcile_stored(warehouse)


def reported_methane_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much error codes and imputed values bias each site's monthly methane mean."""
    return compute_methane_bias(READINGS.read(spark, data_dir))
