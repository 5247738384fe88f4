"""Restatements of previously reported metrics caused by late-arriving readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import named
from plumeworks.functions.readings import TOLERANCE
from plumeworks.functions.utc import day_start
from plumeworks.operators.versions import join_snapshots
from plumeworks.plans.gold import ASSET_DAYS, DAILY_KEY, daily_asset_emissions
from plumeworks.plans.ledger import Touched
from plumeworks.plans.silver import clean_readings, select_leading_columns
from plumeworks.sources.arrivals import RUN_DEADLINES
from plumeworks.sources.feeds import ASSETS, READINGS, SITES
from plumeworks.storage.scratch import materialize
from plumeworks.storage.workspace import open_workspace

_METRIC_COLUMNS = ("measurement_count", "critical_alerts", "avg_methane_level")


def find_daily_restatements(
    raw_df: DataFrame, assets: DataFrame, sites: DataFrame, deadline: datetime
) -> DataFrame:
    """Return old and new metrics for asset-days before `deadline` added or changed by late data."""
    # Imputation only looks back and null timestamps sort first, so later days can be filtered out.
    in_scope_df = raw_df.filter(
        F.col("timestamp").isNull() | (F.col("timestamp") < deadline)
    )
    tagged_df = in_scope_df.withColumn(
        "arrival_run", (F.col("received_at") >= deadline).cast("int")
    )
    # Clean only the asset-days that late readings can affect, both with and without those readings.
    # Late data can mask the original lookback range, so assume each day starts with a missing value.
    by_asset_day = tagged_df.groupBy("asset_id", *named(day=day_start("timestamp")))
    ledger_df = by_asset_day.agg(
        *named(arrived_in="max(arrival_run)", n_readings="count(*)", first_gap="1")
    )
    columns = select_leading_columns(tagged_df, through="methane_level").columns
    with open_workspace(raw_df.sparkSession) as workspace:
        affected = Touched.find(workspace.store(ledger_df), 0, (), workspace)
        current_df = materialize(
            affected.needed(tagged_df.select(*columns, "arrival_run"))
        )
    previous_df = current_df.filter("arrival_run = 0")

    def build_daily_report(readings: DataFrame) -> DataFrame:
        cleaned_df = clean_readings(readings).filter(
            "is_revised AND timestamp IS NOT NULL"
        )
        totals = ASSET_DAYS.of_cleaned(cleaned_df, assets, sites)
        return daily_asset_emissions(totals, gases=["methane_level"])

    changed_df = join_snapshots(
        build_daily_report(previous_df),
        build_daily_report(current_df),
        DAILY_KEY,
        _METRIC_COLUMNS,
    ).filter(
        f"""old IS NULL
            OR old.measurement_count != new.measurement_count
            OR old.critical_alerts != new.critical_alerts
            OR (old.avg_methane_level IS NULL) != (new.avg_methane_level IS NULL)
            OR abs(old.avg_methane_level - new.avg_methane_level) > {TOLERANCE}"""
    )
    metric_exprs = {
        f"{version}_{name}": f"{version}.{name}"
        for name in _METRIC_COLUMNS
        for version in ("old", "new")
    }
    return changed_df.select(
        *DAILY_KEY,
        *named(change_type="if(old IS NULL, 'ADDED', 'RESTATED')", **metric_exprs),
    )


def gold_daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset-days restated by readings that arrived after the last run deadline."""
    tables = (feed.read(spark, data_dir) for feed in (READINGS, ASSETS, SITES))
    return find_daily_restatements(*tables, deadline=RUN_DEADLINES[-1])
