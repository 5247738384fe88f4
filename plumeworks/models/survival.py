"""Survival analysis of the time between equipment repairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.utc import utc_date
from plumeworks.sources.feeds import ASSETS, MAINTENANCE


def estimate_survival_by_type(maintenance: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of repairs, in days, for each asset type.

    A repair with no later failure is right-censored at the last recorded job, since averaging over
    failures alone would underestimate survival. An asset's corrective jobs on the same day count
    as one repair, which limits it to one row per day.
    """
    dated_jobs = maintenance.filter(all_not_null("asset_id", "started_at")).withColumn(
        "day", utc_date("started_at")
    )
    repair_intervals = with_columns(
        dated_jobs.filter("maintenance_type = 'CORRECTIVE'")
        .select("asset_id", "day")
        .distinct(),
        next_day="lead(day) OVER (PARTITION BY asset_id ORDER BY day)",
        last_day=dated_jobs.selectExpr("max(day)").scalar(),
    )
    asset_types = assets.groupBy("asset_id").agg(*named(asset_type="min(asset_type)"))
    event_counts = (
        repair_intervals.join(asset_types, "asset_id", "left")
        .groupBy(
            "asset_type", *named(days="datediff(coalesce(next_day, last_day), day)")
        )
        .agg(
            *named(
                n_failed="count(next_day)", n_still_running="count_if(next_day IS NULL)"
            )
        )
    )
    at_risk_window = "OVER (PARTITION BY asset_type ORDER BY days DESC)"
    risk_table = with_columns(
        event_counts, n_at_risk=f"sum(n_failed + n_still_running) {at_risk_window}"
    )
    survival_window = Window.partitionBy("asset_type").orderBy("days")
    return with_columns(
        risk_table,
        survival=F.product(F.expr("1 - n_failed / n_at_risk")).over(survival_window),
    )


def repair_survival_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repair survival per asset type, for use in setting maintenance intervals."""
    return estimate_survival_by_type(
        MAINTENANCE.read(spark, data_dir), ASSETS.read(spark, data_dir)
    )
