"""Gold layer: the daily, monthly and trend reporting tables.

Each is computed from enriched aggregates at its own grain (see `plans.totals`). Null keys form
their own group, so no reading is dropped from a report.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import named
from plumeworks.functions.readings import CONDITIONS, GASES
from plumeworks.functions.utc import day_start, hour_start, month_start
from plumeworks.plans.datasets import QUALITY, RESET_ALLOWED, TableLoad
from plumeworks.plans.enriched import ASSET_ATTRIBUTES, SITE_ATTRIBUTES
from plumeworks.plans.totals import Grain, enrich_totals, mean_sql
from plumeworks.plans.trends import asset_trends, with_asset_labels
from plumeworks.sources.feeds import ASSETS
from plumeworks.storage.tables import Partitioning, TableSpec, by_day, by_month
from plumeworks.storage.warehouse import Warehouse

ASSET_DAYS = Grain(day_start, ("asset_id", *ASSET_ATTRIBUTES), through="nox_level")
SITE_MONTHS = Grain(month_start, ("site_id", *SITE_ATTRIBUTES))
ASSET_HOURS = Grain(hour_start, ("asset_id",), through="nox_level", status=False)

DAILY_KEY = ("date", *ASSET_DAYS.keys)
MONTHLY_KEY = ("month", *SITE_MONTHS.keys)


def daily_asset_emissions(
    daily_totals: DataFrame, gases: Sequence[str] = GASES
) -> DataFrame:
    """Aggregate gas levels, data quality and alert counts per day and asset."""
    level_metrics = {}
    for gas in gases:
        level_metrics[f"avg_{gas}"] = mean_sql(gas)
        level_metrics[f"max_{gas}"] = f"max(max_{gas})"
    metrics = named(
        **level_metrics,
        avg_data_quality="sum(sum_quality) / sum(n_readings)",
        measurement_count="sum(n_readings)",
        critical_alerts="sum(n_critical)",
        warning_alerts="sum(n_warning)",
    )
    return (
        daily_totals.withColumnRenamed("timestamp", "date")
        .groupBy(*DAILY_KEY)
        .agg(*metrics)
    )


def monthly_site_emissions(monthly_totals: DataFrame) -> DataFrame:
    """Aggregate gas levels, compliance counts and operating conditions per month and site."""
    metrics = named(
        **{f"avg_{gas}": mean_sql(gas) for gas in GASES},
        total_measurements="sum(n_readings)",
        high_quality_measurements="sum(n_high_quality)",
        total_alerts="sum(n_critical + n_warning)",
        **{f"avg_{condition}": mean_sql(condition) for condition in CONDITIONS},
        data_quality_percentage="CAST(sum(n_high_quality) / sum(n_readings) * 100 AS decimal(5,2))",
    )
    monthly_df = monthly_totals.withColumnRenamed("timestamp", "month")
    return monthly_df.groupBy(*MONTHLY_KEY).agg(*metrics)


@dataclass(frozen=True)
class GoldTable:
    """A reporting table: `summarize` rolls up aggregates and `label` may add asset attributes."""

    spec: TableSpec
    grain: Grain
    summarize: Callable[[DataFrame], DataFrame]
    label: Callable[[DataFrame, DataFrame], DataFrame] = lambda df, assets: df

    def load(self, enriched_df: DataFrame, assets: DataFrame) -> TableLoad:
        """Build the table load from enriched readings, which are scanned once."""
        summary_df = self.summarize(self.grain.of_enriched(enriched_df))
        return TableLoad(self.spec, self.label(summary_df, assets))

    def from_cleaned(
        self, cleaned_df: DataFrame, assets: DataFrame, sites: DataFrame
    ) -> DataFrame:
        """Compute the table from cleaned readings and the asset and site dimensions."""
        return self.label(
            self.summarize(self.grain.of_cleaned(cleaned_df, assets, sites)), assets
        )

    def from_totals(
        self, totals_df: DataFrame, assets: DataFrame, sites: DataFrame
    ) -> DataFrame:
        """Compute the table from `aggregate_readings` output at the same or a finer time grain."""
        truncated_df = totals_df.withColumn("timestamp", self.grain.period("timestamp"))
        enriched_df = enrich_totals(truncated_df, assets, sites, self.grain.keys)
        return self.label(self.summarize(enriched_df), assets)

    def from_snapshot(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Compute the table directly from raw snapshots, without storing intermediate tables."""
        summary_df = self.summarize(self.grain.of_snapshot(spark, data_dir))
        return self.label(summary_df, ASSETS.read(spark, data_dir))


def _make_gold_spec(
    name: str, comment: str, partitioning: Partitioning, reset_allowed: str = "false"
) -> TableSpec:
    return TableSpec(
        name, comment, {QUALITY: "gold", RESET_ALLOWED: reset_allowed}, partitioning
    )


DAILY = GoldTable(
    _make_gold_spec(
        "gold_daily_asset_emissions",
        "Levels, data quality and alerts per asset and day",
        by_day("date"),
    ),
    ASSET_DAYS,
    daily_asset_emissions,
)
MONTHLY = GoldTable(
    _make_gold_spec(
        "gold_monthly_site_emissions",
        "Levels, compliance and conditions per site and month",
        by_month("month"),
    ),
    SITE_MONTHS,
    monthly_site_emissions,
)
TRENDS = GoldTable(
    _make_gold_spec(
        "gold_asset_emissions_trends",
        "Hourly asset levels against their rolling means",
        by_day("timestamp_day"),
        reset_allowed="true",
    ),
    ASSET_HOURS,
    asset_trends,
    with_asset_labels,
)
GOLD_TABLES = (DAILY, MONTHLY, TRENDS)


def gold_daily_asset_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily asset table."""
    return Warehouse.scratch(spark).save(
        DAILY.spec, DAILY.from_snapshot(spark, data_dir)
    )


def gold_monthly_site_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly site table."""
    return Warehouse.scratch(spark).save(
        MONTHLY.spec, MONTHLY.from_snapshot(spark, data_dir)
    )


def gold_asset_emissions_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly trends table."""
    return Warehouse.scratch(spark).save(
        TRENDS.spec, TRENDS.from_snapshot(spark, data_dir)
    )


def gold_sql_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly site table and query it by its qualified name, as an analyst would."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save(MONTHLY.spec, MONTHLY.from_snapshot(spark, data_dir))
    return spark.sql(f"SELECT * FROM {warehouse.qualified(MONTHLY.spec.name)}")
