"""Propagation of dimension table restatements to the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.changes.current_state import IS_DELETE
from plumeworks.functions.columns import named, all_not_null, union_all
from plumeworks.plans import bronze
from plumeworks.plans.gold import DAILY, GOLD_TABLES, MONTHLY, TRENDS
from plumeworks.plans.refresh import ScheduledRefresh
from plumeworks.sources.arrivals import runs_with_retry
from plumeworks.sources.feeds import ASSET_RESTATEMENTS, READINGS, SITE_RESTATEMENTS
from plumeworks.storage.scratch import materialize
from plumeworks.storage.warehouse import Warehouse

_ASSET_COLUMNS = {
    "entity_id": "asset_id",
    "entity_name": "asset_name",
    "entity_type": "asset_type",
}
# Maps each gold table to a common schema so that all three can be unioned.
_COMMON_COLUMNS = {
    DAILY.spec.name: {
        "period": "date",
        **_ASSET_COLUMNS,
        "detail": "operational_status",
        "n_rows": "measurement_count",
        "methane_level": "avg_methane_level",
    },
    MONTHLY.spec.name: {
        "period": "month",
        "entity_id": "site_id",
        "entity_name": "site_name",
        "entity_type": "site_type",
        "detail": "location",
        "n_rows": "total_measurements",
        "methane_level": "avg_methane_level",
    },
    TRENDS.spec.name: {
        "period": "timestamp_hour",
        **_ASSET_COLUMNS,
        "methane_level": "hourly_methane_level",
        "weekly_avg_methane": "weekly_avg_methane",
    },
}


def apply_restatements(
    dimension_df: DataFrame, restatements_df: DataFrame, key: str
) -> DataFrame:
    """Replace each key's dimension rows with those of its latest restatement, if it has one.

    A restatement is all rows with the same key and `received_at`. DELETE rows are not inserted.
    """
    latest_df = (
        restatements_df.filter(all_not_null(key))
        .groupBy(key)
        .agg(*named(received_at="max(received_at)"))
    )
    latest_df = materialize(latest_df)
    upserts_df = restatements_df.join(
        latest_df, [key, "received_at"], "left_semi"
    ).filter(f"NOT {IS_DELETE}")
    return dimension_df.join(latest_df, key, "left_anti").unionByName(
        upserts_df.select(*dimension_df.columns)
    )


def gold_refresh_after_register_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three gold tables after each restatement run. Silver is written only once."""
    warehouse = Warehouse.scratch(spark)
    bronze.READINGS.take_in(warehouse, READINGS.read(spark, data_dir), run=1)

    def update_dimension(
        dimension: bronze.BronzeTable, key: str, run: int, restatements_df: DataFrame
    ) -> None:
        table = warehouse.table(dimension.spec)
        if run > table.last_batch():
            current_df = (
                table.read() if table.latest() else dimension.feed.read(spark, data_dir)
            )
            dimension.take_in(
                warehouse, apply_restatements(current_df, restatements_df, key), run
            )

    asset_runs, site_runs = (
        runs_with_retry(feed.read(spark, data_dir))
        for feed in (ASSET_RESTATEMENTS, SITE_RESTATEMENTS)
    )
    gold_snapshots = {}
    for (run, asset_restatements_df), (_, site_restatements_df) in zip(
        asset_runs, site_runs, strict=True
    ):
        update_dimension(bronze.ASSET_INFO, "asset_id", run, asset_restatements_df)
        update_dimension(bronze.SITE_INFO, "site_id", run, site_restatements_df)
        ScheduledRefresh(warehouse).catch_up()
        for spec in (table.spec for table in GOLD_TABLES):
            labels = {"run_number": F.lit(run), "dataset": F.lit(spec.name)}
            columns = named(**labels, **_COMMON_COLUMNS[spec.name])
            gold_snapshots[run, spec.name] = (
                warehouse.table(spec).read().select(*columns)
            )
    return union_all(gold_snapshots.values())
