"""Validate cleaned readings against the silver table's warn-only expectations."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns
from plumeworks.functions.readings import MEASURES
from plumeworks.operators.expectations import expectation_report
from plumeworks.plans.silver import (
    RULES,
    SILVER,
    read_cleaned_snapshot,
    fill_and_score,
    select_leading_columns,
    with_estimates,
)
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.tables import TableSpec
from plumeworks.storage.warehouse import Warehouse

QUARANTINE = TableSpec(
    "silver_quarantine", "Cleaned readings that break a warning rule"
)


def find_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Return invalid cleaned readings, with the failed rules and whether an imputed value failed."""
    imputable_columns = [column for column in RULES if column in MEASURES]
    null_flags = {
        f"{column}_missing": f"{column} IS NULL" for column in imputable_columns
    }
    cleaned_df = fill_and_score(
        with_columns(with_estimates(select_leading_columns(raw_df)), **null_flags)
    )
    failed_rules_sql = ", ".join(
        f"if({rule.violated}, '{rule.name}', NULL)" for rule in RULES.values()
    )
    return with_columns(
        cleaned_df.filter(" OR ".join(rule.violated for rule in RULES.values())),
        failed_rules=f"concat_ws(',', {failed_rules_sql})",
        from_fill=" OR ".join(
            f"({name}_missing AND {RULES[name].violated})" for name in imputable_columns
        ),
    ).drop(*null_flags)


def silver_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned readings for which each expectation passes, fails or evaluates to null."""
    cleaned_df = read_cleaned_snapshot(spark, data_dir, through="pressure")
    return expectation_report(cleaned_df, SILVER.name, list(RULES.values()))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the readings that fail an expectation to the quarantine table for review."""
    return Warehouse.scratch(spark).save(
        QUARANTINE, find_rule_violations(READINGS.read(spark, data_dir))
    )
