"""Silver layer: cast readings, impute missing values, fill in alert status and score quality."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, all_not_null
from plumeworks.functions.parsing import parse
from plumeworks.functions.readings import (
    MEASURES,
    METHANE_LIMIT,
    PRESSURE_LIMIT,
    quality_score,
    status_or_unknown,
)
from plumeworks.operators.expectations import Expectation
from plumeworks.operators.series import Series
from plumeworks.plans.datasets import QUALITY, RESET_ALLOWED, TableLoad
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.tables import TableSpec, by_day, partition_name
from plumeworks.storage.warehouse import Warehouse

# Suffix of the partition that holds a day's readings with missing measures.
GAP_PARTITION_SUFFIX = "-gaps"


def _by_day_and_gap() -> Column:
    """Partition by day and `had_gap` to avoid rewriting complete rows; only imputed values change."""
    return F.concat(
        partition_name(by_day("timestamp")),
        F.expr(f"if(had_gap, '{GAP_PARTITION_SUFFIX}', '')"),
    )


SILVER = TableSpec(
    "silver_sensor_emissions",
    "Typed sensor readings with gaps filled and quality scored",
    {QUALITY: "silver", RESET_ALLOWED: "false"},
    _by_day_and_gap,
)
# Consumer-facing columns. The table also has metadata columns for incremental updates.
SILVER_COLUMNS = (
    *(name for name in READINGS.columns if name != "received_at"),
    "processed_timestamp",
    "data_quality_score",
)

FILL_LOOKBACK_ROWS = 3

# Warn-only expectations, keyed by the column they validate.
RULES = {
    "methane_level": Expectation(
        "valid_methane_level", f"methane_level BETWEEN 0 AND {METHANE_LIMIT}"
    ),
    "pressure": Expectation(
        "valid_pressure", f"pressure BETWEEN 0 AND {PRESSURE_LIMIT}"
    ),
    "alert_status": Expectation(
        "valid_alert_status",
        "alert_status IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')",
    ),
}


def select_leading_columns(
    raw_df: DataFrame, through: str = "flow_rate", status: bool = True
) -> DataFrame:
    """Select columns in schema order up to and including `through`, and optionally `alert_status`.

    Timestamp ties are broken by the other columns in schema order, so later measures cannot affect
    the imputation of earlier ones. A report that needs only methane can therefore prune the rest.
    """
    columns = list(READINGS.columns)
    return raw_df.select(
        *columns[: columns.index(through) + 1], *(["alert_status"] if status else [])
    )


def reading_order(raw_df: DataFrame, order_by: Sequence[str]) -> list[str]:
    """Return the sort keys for an asset's readings: `order_by`, then the rest in schema order."""
    tiebreakers = [
        name for name in READINGS.columns if name not in ("asset_id", *order_by)
    ]
    return [*order_by, *(name for name in tiebreakers if name in raw_df.columns)]


def build_reading_series(
    raw_df: DataFrame, order_by: Sequence[str] = ("timestamp",)
) -> Series:
    """Build an ordered series of readings per asset. Rows with a null `asset_id` form one series."""
    return Series.of(raw_df, ["asset_id"], reading_order(raw_df, order_by))


def with_estimates(raw_df: DataFrame, series: Series | None = None) -> DataFrame:
    """Cast the measures and add `<measure>_estimate`, the mean of the three preceding rows.

    Estimates use observed values only, so imputed values do not propagate through a long gap.
    """
    series = series or build_reading_series(raw_df)
    value_columns = {
        measure: measure for measure in MEASURES if measure in raw_df.columns
    }
    if "flow_rate" in value_columns:
        # Keep the original string column because it is part of the sort key.
        raw_df = raw_df.withColumn("_flow_rate", parse("flow_rate", "double"))
        value_columns["flow_rate"] = "_flow_rate"

    lags_by_measure = {
        measure: {
            f"_{measure}_back_{n}": (column, n)
            for n in range(FILL_LOOKBACK_ROWS, 0, -1)
        }
        for measure, column in value_columns.items()
    }
    lags = {
        name: lag
        for measure_lags in lags_by_measure.values()
        for name, lag in measure_lags.items()
    }
    estimates = {
        f"{measure}_estimate": _non_null_mean_sql(lag_columns)
        for measure, lag_columns in lags_by_measure.items()
    }
    return with_columns(
        series.preceding(raw_df, **lags), **estimates, **value_columns
    ).drop(*lags, "_flow_rate")


def _non_null_mean_sql(columns: Collection[str]) -> str:
    """Return SQL for the row-wise mean of non-null columns, faster than a sliding-window `avg`."""
    sum_sql = " + ".join(f"coalesce({name}, 0)" for name in columns)
    count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    return f"try_divide({sum_sql}, {count_sql})"


def fill_and_score(estimates_df: DataFrame) -> DataFrame:
    """Impute null measures from their estimates, fill in the alert status and score quality."""
    measures = [measure for measure in MEASURES if measure in estimates_df.columns]
    column_exprs = {
        measure: f"coalesce({measure}, {measure}_estimate)" for measure in measures
    }
    if "alert_status" in estimates_df.columns:
        column_exprs["alert_status"] = status_or_unknown("alert_status")
        column_exprs["data_quality_score"] = quality_score("alert_status")
    return with_columns(estimates_df, **column_exprs).drop(
        *(f"{measure}_estimate" for measure in measures)
    )


def clean_readings(raw_df: DataFrame, series: Series | None = None) -> DataFrame:
    """Return one cleaned row per raw row, preserving duplicates, outliers and extra columns."""
    return fill_and_score(with_estimates(raw_df, series))


def clean_in_slices(raw_df: DataFrame) -> DataFrame:
    """Run `clean_readings`, preserving the slices of skewed assets for downstream aggregation."""
    return clean_readings(
        raw_df, replace(build_reading_series(raw_df), keeps_slices=True)
    )


def build_silver_rows(raw_df: DataFrame) -> DataFrame:
    """Clean as in `clean_readings`, adding a `had_gap` flag for rows with any missing measure."""
    return fill_and_score(
        with_columns(with_estimates(raw_df), had_gap=f"NOT ({all_not_null(*MEASURES)})")
    )


def build_complete_silver_rows(raw_df: DataFrame) -> DataFrame:
    """Build the silver rows with no missing measures. They need no lookback, and so no shuffle."""
    complete_df = with_columns(raw_df, flow_rate=parse("flow_rate", "double")).filter(
        all_not_null(*MEASURES)
    )
    estimates = {f"{measure}_estimate": measure for measure in MEASURES}
    return fill_and_score(with_columns(complete_df, had_gap="false", **estimates))


def build_load_from_silver_rows(
    silver_df: DataFrame, finalized_df: DataFrame | None = None
) -> TableLoad:
    """Build the silver table load, with its warn-only expectations evaluated after imputation."""
    metadata_columns = [
        name for name in ("had_gap", "arrival_run") if name in silver_df.columns
    ]
    columns = [*SILVER_COLUMNS, *metadata_columns]
    finalized_df = None if finalized_df is None else finalized_df.select(*columns)
    return TableLoad(
        SILVER, silver_df.select(*columns), tuple(RULES.values()), settled=finalized_df
    )


def with_processed_timestamp(
    cleaned_df: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add `processed_timestamp`, which defaults to the time of the write."""
    timestamp = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    return cleaned_df.withColumn("processed_timestamp", timestamp)


def build_silver_load(
    raw_df: DataFrame, processed_at: datetime | None = None, stored_by_day: bool = False
) -> TableLoad:
    """Build the silver table load from raw readings. Pass `processed_at` for reproducible output.

    If the input is partitioned by day (`stored_by_day`), complete rows are written without a shuffle.
    """
    input_columns = [
        name for name in raw_df.columns if name in (*SILVER_COLUMNS, "arrival_run")
    ]
    raw_df = READINGS.conform(raw_df.select(*input_columns))
    cleaned_df = with_processed_timestamp(build_silver_rows(raw_df), processed_at)
    if not stored_by_day:
        return build_load_from_silver_rows(cleaned_df)
    return build_load_from_silver_rows(
        cleaned_df.filter("had_gap"),
        with_processed_timestamp(build_complete_silver_rows(raw_df), processed_at),
    )


def read_cleaned_snapshot(
    spark: SparkSession, data_dir: str, through: str = "flow_rate", status: bool = True
) -> DataFrame:
    """Read a snapshot, prune it with `select_leading_columns` and clean it without persisting."""
    return clean_readings(
        select_leading_columns(READINGS.read(spark, data_dir), through, status)
    )


def silver_sensor_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all readings and publish them as the silver table."""
    silver_df = build_silver_load(READINGS.read(spark, data_dir)).save(
        Warehouse.scratch(spark)
    )
    return silver_df.drop("processed_timestamp", "had_gap")
