"""Compliance reports: regulatory exceedances, idle equipment venting and the site scorecard."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.fleet import MEAN_LOAD
from plumeworks.changes.asset_config import build_config_history, with_config_as_of
from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import (
    METHANE_ERROR_CODE,
    METHANE_LIMIT,
    TOLERANCE,
    typed_readings,
)
from plumeworks.functions.utc import month_start, utc_date
from plumeworks.operators.joins import join_null_safe
from plumeworks.plans.enriched import get_primary_sites
from plumeworks.plans.gold import DAILY, DAILY_KEY
from plumeworks.sources import feeds
from plumeworks.storage.scratch import materialize

# Maps each regulated pollutant to the daily table column checked against its limit.
REGULATED_LEVELS = {
    "METHANE": "avg_methane_level",
    "CO2": "avg_co2_level",
    "NOX": "avg_nox_level",
}

OUT_OF_SERVICE = ("STANDBY", "RETIRED")


def find_exceedances(daily_stats: DataFrame, regulations: DataFrame) -> DataFrame:
    """Return one row per daily asset record and exceeded regulation in effect on that day."""
    stack_args = ", ".join(
        f"'{pollutant}', {level_col}"
        for pollutant, level_col in REGULATED_LEVELS.items()
    )
    # Explode the join key to match both type-specific rules and rules for all types (null type).
    pollutant_levels = with_columns(
        daily_stats.filter(all_not_null("date", "asset_id")),
        day=utc_date("date"),
        regulated_type="explode(array_distinct(array(asset_type, NULL)))",
    ).selectExpr(
        "*", f"stack({len(REGULATED_LEVELS)}, {stack_args}) AS (pollutant, daily_level)"
    )
    rules = regulations.distinct().withColumnRenamed("asset_type", "regulated_type")
    return (
        join_null_safe(pollutant_levels, rules, ["pollutant", "regulated_type"])
        .filter(
            f"""daily_level - daily_limit > {TOLERANCE}
                AND day BETWEEN coalesce(effective_from, day) AND coalesce(effective_to, day)"""
        )
        .select(*DAILY_KEY, "regulation_id", "pollutant", "daily_limit", "daily_level")
    )


def build_site_scorecard(
    readings: DataFrame,
    assets: DataFrame,
    alerts: DataFrame,
    valve_changes: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Aggregate reading, alert, valve and maintenance metrics by site and month.

    The feeds are unioned and aggregated to avoid join fan-out. An asset registered at multiple
    sites is assigned to the one with the smallest id.
    """

    def aggregate_monthly(
        df: DataFrame, time_col: str, *keys: str, **agg_exprs: str
    ) -> DataFrame:
        valid_rows = df.filter(all_not_null(keys[0], time_col))
        return valid_rows.groupBy(*named(month=month_start(time_col)), *keys).agg(
            *named(**agg_exprs)
        )

    findings = valve_changes.selectExpr(
        "asset_id",
        "changed_at",
        "if(compliance_status = 'NON_COMPLIANT', valve_id, NULL) AS valve",
    )
    asset_metrics = union_all(
        [
            aggregate_monthly(
                alerts.distinct(),
                "raised_at",
                "asset_id",
                n_alerts="count(*)",
                n_open_alerts="count_if(resolved_at IS NULL)",
            ),
            aggregate_monthly(
                findings, "changed_at", "asset_id", "valve", n_findings="count(*)"
            ),
            aggregate_monthly(
                jobs.distinct(),
                "started_at",
                "asset_id",
                n_corrective_jobs="count_if(maintenance_type = 'CORRECTIVE')",
                cost="sum(cost)",
            ),
        ]
    )
    site_metrics = aggregate_monthly(
        readings,
        "timestamp",
        "site_id",
        n_readings="count(*)",
        n_over_limit=f"count_if(methane_level > {METHANE_LIMIT})",
    )
    all_metrics = union_all(
        [site_metrics, asset_metrics.join(get_primary_sites(assets), "asset_id")]
    )

    def build_sum_exprs(*columns: str) -> dict[str, str]:
        return {column: f"coalesce(sum({column}), 0)" for column in columns}

    return all_metrics.groupBy("month", "site_id").agg(
        *named(
            **build_sum_exprs(
                "n_readings", "n_over_limit", "n_alerts", "n_open_alerts"
            ),
            n_failed_valves="count(DISTINCT valve)",
            **build_sum_exprs("n_corrective_jobs"),
            maintenance_cost="CAST(coalesce(sum(cost), 0) AS decimal(22,2))",
        )
    )


def find_idle_venting(readings: DataFrame, config_changes: DataFrame) -> DataFrame:
    """Summarize methane venting by asset and config version for standby or retired assets.

    Venting requires both a positive flow rate and a valid, positive methane level. It suggests a
    leaking valve or a stale configuration.
    """
    columns = ("asset_id", "timestamp", "methane_level", "flow_rate")
    venting_readings = typed_readings(readings.select(*columns)).filter(
        f"flow_rate > 0 AND methane_level > 0 AND methane_level != {METHANE_ERROR_CODE}D"
    )
    agg_exprs = named(
        first_seen_at="min(timestamp)",
        last_seen_at="max(timestamp)",
        n_readings="count(*)",
        n_over_limit="count_if(over_limit)",
        methane_load=MEAN_LOAD,
    )
    return (
        with_config_as_of(
            venting_readings, materialize(build_config_history(config_changes))
        )
        .filter(f"operational_status IN {OUT_OF_SERVICE}")
        .groupBy("asset_id", "config_id", "operational_status")
        .agg(*agg_exprs)
    )


def out_of_service_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that continued venting methane while on standby or retired."""
    config_changes = feeds.CONFIG_CHANGES.read(spark, data_dir)
    return find_idle_venting(feeds.READINGS.read(spark, data_dir), config_changes)


def regulation_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the asset-days on which mean methane, CO2 or NOx exceeded a regulatory limit."""
    daily_stats = DAILY.from_snapshot(spark, data_dir)
    return find_exceedances(daily_stats, feeds.REGULATIONS.read(spark, data_dir))


def site_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine readings, alerts, valve findings and maintenance into one row per site and month."""
    sources = (
        feeds.READINGS,
        feeds.ASSETS,
        feeds.ALERTS,
        feeds.VALVE_CHANGES,
        feeds.MAINTENANCE,
    )
    return build_site_scorecard(*(feed.read(spark, data_dir) for feed in sources))
