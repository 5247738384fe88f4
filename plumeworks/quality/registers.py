"""Referential integrity checks between readings and the asset and site dimensions."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import named, union_all
from plumeworks.sources.feeds import ASSETS, READINGS, SITES


def find_key_violations(
    readings: DataFrame, assets: DataFrame, sites: DataFrame
) -> DataFrame:
    """Find null, orphaned, duplicate and unused keys, and count the rows added by join fan-out."""
    fact_keys_df = readings.selectExpr(
        "stack(2, 'asset', asset_id, 'site', site_id) AS (dimension, id)",
        "false AS listed",
    )
    dim_key_dfs = [
        dim_df.selectExpr(
            f"'{name}' AS dimension", f"{name}_id AS id", "true AS listed"
        )
        for name, dim_df in (("asset", assets), ("site", sites))
    ]
    return (
        union_all([fact_keys_df, *dim_key_dfs])
        .groupBy("dimension", "id")
        .agg(*named(n_listed="count_if(listed)", n_readings="count_if(NOT listed)"))
        .selectExpr(
            "dimension",
            "id",
            """CASE WHEN id IS NULL THEN 'NULL_ID'
                    WHEN n_listed = 0 THEN 'UNLISTED'
                    WHEN n_listed > 1 THEN 'REPEATED'
                    WHEN n_readings = 0 THEN 'UNUSED' END AS problem""",
            "n_listed",
            "n_readings",
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            "*",
            "if(problem = 'REPEATED', n_readings * (n_listed - 1), 0) AS n_extra_rows",
        )
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys that cause missing attributes or duplicate readings during enrichment."""
    return find_key_violations(
        *(feed.read(spark, data_dir) for feed in (READINGS, ASSETS, SITES))
    )
