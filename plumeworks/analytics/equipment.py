"""Graph analytics on the asset hierarchy: upstream rollups and incident grouping."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import IS_CRITICAL
from plumeworks.functions.utc import MINUTE, period_number
from plumeworks.operators.graphs import connected_components, compute_upstream_sums
from plumeworks.operators.joins import join_summary
from plumeworks.sources.feeds import ALERTS, ASSETS, READINGS
from plumeworks.storage.scratch import materialize, materialize_parquet


def _get_parent_edges(assets: DataFrame) -> DataFrame:
    child_assets = assets.filter("asset_id != parent_asset_id")
    return child_assets.selectExpr(
        "asset_id AS source", "parent_asset_id AS target"
    ).distinct()


def compute_upstream_totals(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate readings over each registered asset and its upstream assets, counting each once.

    The hierarchy may contain cycles and assets with multiple parents.
    """
    asset_ids = assets.filter("asset_id IS NOT NULL").select("asset_id").distinct()
    asset_stats = readings.groupBy("asset_id").agg(
        *named(
            n_readings="count(*)",
            n_critical=f"count_if({IS_CRITICAL})",
            n_measured="count(methane_level)",
            methane_sum="sum(methane_level)",
        )
    )
    nodes = with_columns(asset_ids.join(asset_stats, "asset_id", "left"), n_assets="1L")
    edges = join_summary(
        _get_parent_edges(assets), asset_ids.toDF("target"), ["target"], "left_semi"
    )
    upstream_sums = compute_upstream_sums(
        materialize_parquet(nodes.withColumnRenamed("asset_id", "node")),
        materialize_parquet(edges),
    )
    return upstream_sums.selectExpr(
        "node AS asset_id",
        "n_assets",
        "depth",
        "coalesce(n_readings, 0) AS n_readings",
        "coalesce(n_critical, 0) AS n_critical",
        "try_divide(methane_sum, n_measured) AS avg_methane_level",
    )


def group_incidents(
    alerts: DataFrame, assets: DataFrame, max_gap: int = 15 * MINUTE
) -> DataFrame:
    """Assign each alert to an incident, defined as a connected component of the alert graph.

    Two alerts are connected if raised at most `max_gap` microseconds apart on the same asset, or
    on an asset and its parent. The incident id is the smallest alert id in the component.
    """
    columns = ("alert_id", "asset_id", "raised_at")
    bucketed_alerts = alerts.filter(all_not_null(*columns)).select(
        *columns, *named(slot=period_number("raised_at", max_gap))
    )
    buckets = materialize_parquet(
        _group_bursts_by_time_bucket(bucketed_alerts, max_gap)
    )
    burst_alerts = bucketed_alerts.join(
        buckets.select("asset_id", "slot", "burst"), ["asset_id", "slot"]
    )
    edges = _build_cascade_edges(buckets, assets, max_gap).unionByName(
        _build_shared_alert_edges(burst_alerts)
    )
    components = connected_components(edges).withColumnRenamed("node", "burst")
    with_components = join_summary(burst_alerts, components, ["burst"], "left")
    labelled_alerts = materialize(
        with_components.selectExpr(*columns, "coalesce(component, burst) AS component")
    )
    incidents = labelled_alerts.groupBy("component").agg(
        *named(
            incident_id="min(alert_id)",
            n_alerts="count(DISTINCT alert_id)",
            n_assets="count(DISTINCT asset_id)",
            started_at="min(raised_at)",
        )
    )
    memberships = labelled_alerts.select("alert_id", "component").distinct()
    return join_summary(memberships, incidents, ["component"]).drop("component")


def _group_bursts_by_time_bucket(bucketed_alerts: DataFrame, max_gap: int) -> DataFrame:
    """Return the first and last alert times and the `burst` id for each asset and time bucket.

    Buckets are `max_gap` wide, so all alerts in one are connected. This reduces an alarm flood to
    one row per bucket without generating pairs. A burst is a run of connected buckets on one asset,
    identified by the smallest alert id in its first bucket.
    """
    buckets = bucketed_alerts.groupBy("asset_id", "slot").agg(
        *named(
            alert_id="min(alert_id)",
            opens="unix_micros(min(raised_at))",
            closes="unix_micros(max(raised_at))",
        )
    )
    over_clause = "OVER (PARTITION BY asset_id ORDER BY slot)"
    with_burst_starts = with_columns(
        buckets,
        burst=f"if(opens - lag(closes) {over_clause} <= {max_gap}, NULL, alert_id)",
    )
    return with_columns(
        with_burst_starts, burst=f"last(burst) IGNORE NULLS {over_clause}"
    ).drop("alert_id")


def _build_cascade_edges(
    buckets: DataFrame, assets: DataFrame, max_gap: int
) -> DataFrame:
    """Build edges to bursts on parent assets. Only the same or adjacent time buckets can match."""
    parents = _get_parent_edges(assets).toDF("asset_id", "parent")
    candidates = buckets.join(parents, "asset_id").selectExpr(
        "parent AS asset_id",
        "explode(sequence(slot - 1, slot + 1)) AS slot",
        "burst AS source",
        f"opens - {max_gap} AS reach_from",
        f"closes + {max_gap} AS reach_to",
    )
    return (
        candidates.join(buckets, ["asset_id", "slot"])
        .filter("opens <= reach_to AND closes >= reach_from")
        .selectExpr("source", "burst AS target")
    )


def _build_shared_alert_edges(burst_alerts: DataFrame) -> DataFrame:
    """Build edges between bursts that share an alert id."""
    burst_id_bounds = burst_alerts.groupBy("alert_id").agg(
        *named(target="min(burst)", other="max(burst)")
    )
    shared_alerts = join_summary(
        burst_alerts, burst_id_bounds.filter("target != other"), ["alert_id"]
    )
    return shared_alerts.selectExpr("burst AS source", "target")


def asset_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings and methane over each asset and its upstream assets, at any depth."""
    return compute_upstream_totals(
        ASSETS.read(spark, data_dir), READINGS.read(spark, data_dir)
    )


def alert_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts that cascade through connected equipment into incidents."""
    return group_incidents(ALERTS.read(spark, data_dir), ASSETS.read(spark, data_dir))
