"""Fleet-wide emission rankings and rollups."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import GASES
from plumeworks.functions.utc import month_start
from plumeworks.operators.aggregates import Sum
from plumeworks.operators.series import Series
from plumeworks.plans.silver import read_cleaned_snapshot
from plumeworks.plans.totals import Grain, mean_sql
from plumeworks.storage.scratch import materialize

HAS_LOAD = "methane_level >= 0 AND flow_rate >= 0"
MEAN_LOAD = "avg(methane_level * flow_rate)"

# Each level of the drill-down groups by one more of these columns.
_ROLLUP_COLUMNS = ("location", "site_id", "asset_id")


def get_top_emitters(cleaned_readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` assets by mean methane per site and month, breaking ties by lowest id."""
    monthly_means = (
        cleaned_readings.filter(
            all_not_null("site_id", "asset_id", "timestamp", "methane_level")
        )
        .groupBy(*named(month=month_start("timestamp")), "site_id", "asset_id")
        .agg(*named(avg_methane_level="avg(methane_level)", n_readings="count(*)"))
    )
    rank_expr = """row_number() OVER (
        PARTITION BY month, site_id ORDER BY round(avg_methane_level, 6) DESC, asset_id)"""
    return (
        with_columns(monthly_means, position=rank_expr)
        .filter(f"position <= {top_n}")
        .select(
            "month",
            "site_id",
            "position",
            "asset_id",
            "avg_methane_level",
            "n_readings",
        )
    )


def rank_by_load(cleaned_readings: DataFrame, top_share: float = 0.5) -> DataFrame:
    """Rank emitters by flow-weighted methane, flagging those in the `top_share` of total load."""
    asset_loads = materialize(
        cleaned_readings.filter(f"asset_id IS NOT NULL AND {HAS_LOAD}")
        .groupBy("asset_id")
        .agg(*named(methane_load=MEAN_LOAD))
        .filter("methane_load > 0")
        .selectExpr("*", "0 AS fleet", "-round(methane_load, 4) AS heaviest_first")
    )
    # All rows share one partition key, which `Series` splits when it is too large for one task.
    ranked = Series.of(asset_loads, ["fleet"], ["heaviest_first", "asset_id"]).running(
        asset_loads,
        so_far={"position": Sum("1"), "load_so_far": Sum("methane_load")},
        overall={"fleet_load": Sum("methane_load")},
    )
    return ranked.selectExpr(
        "asset_id",
        "position",
        "methane_load",
        "methane_load / fleet_load AS share",
        "load_so_far / fleet_load AS cumulative_share",
        f"round((load_so_far - methane_load) / fleet_load, 12) < {top_share}"
        " AS is_super_emitter",
    )


def build_fleet_rollup(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly metrics at the fleet, location, site and asset levels into one table."""
    grouping_sets = [
        ["month", *_ROLLUP_COLUMNS[:depth]] for depth in range(len(_ROLLUP_COLUMNS) + 1)
    ]
    agg_exprs = {
        "n_readings": "sum(n_readings)",
        **{f"avg_{gas}": mean_sql(gas) for gas in GASES},
        "total_alerts": "sum(n_critical + n_warning)",
    }
    level_expr = """CASE WHEN grouping(location) = 1 THEN 'FLEET'
                    WHEN grouping(site_id) = 1 THEN 'LOCATION'
                    WHEN grouping(asset_id) = 1 THEN 'SITE'
                    ELSE 'ASSET' END"""
    return (
        monthly_totals.withColumnRenamed("timestamp", "month")
        .groupingSets(grouping_sets, "month", *_ROLLUP_COLUMNS)
        .agg(*named(level=level_expr, **agg_exprs))
        .select("month", "level", *_ROLLUP_COLUMNS, *agg_exprs)
    )


def top_emitters_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three assets by mean methane for each site and month."""
    return get_top_emitters(
        read_cleaned_snapshot(spark, data_dir, "methane_level", status=False)
    )


def super_emitter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fleet by methane load and flag the top assets that account for half of it."""
    return rank_by_load(read_cleaned_snapshot(spark, data_dir, status=False))


def emissions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly emissions for drill-down by fleet, location, site and asset."""
    grain = Grain(month_start, _ROLLUP_COLUMNS, through="nox_level")
    return build_fleet_rollup(grain.of_snapshot(spark, data_dir))
