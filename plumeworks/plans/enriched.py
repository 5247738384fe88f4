"""Readings enriched with the current attributes of their asset and site.

Unmatched readings get null attributes. A duplicate id in a dimension table duplicates its
readings in the join; `quality.registers.dimension_key_audit` reports these ids.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import named
from plumeworks.plans import bronze
from plumeworks.plans.silver import SILVER, SILVER_COLUMNS, build_silver_load
from plumeworks.session import run_jobs_concurrently
from plumeworks.sources.feeds import READINGS, Snapshots
from plumeworks.storage.tables import TableSpec
from plumeworks.storage.warehouse import Warehouse

ENRICHED = TableSpec(
    "enriched_sensor_emissions", "Cleaned readings with asset and site attributes"
)
ENRICHED_INPUTS = (SILVER, bronze.ASSET_INFO.spec, bronze.SITE_INFO.spec)

ASSET_ATTRIBUTES = ("asset_name", "asset_type", "operational_status")
SITE_ATTRIBUTES = ("site_name", "site_type", "location")


def enrich(df: DataFrame, assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Join asset and site attributes to readings. Reports enrich aggregates: see `plans.totals`."""
    with_asset_df = df.join(
        assets.select("asset_id", *ASSET_ATTRIBUTES), "asset_id", "left"
    )
    return with_asset_df.join(
        sites.select("site_id", *SITE_ATTRIBUTES), "site_id", "left"
    )


def get_primary_sites(assets: DataFrame) -> DataFrame:
    """Return the smallest non-null site id per asset, for feeds that do not specify a site."""
    with_site_df = assets.filter("site_id IS NOT NULL")
    return with_site_df.groupBy("asset_id").agg(*named(site_id="min(site_id)"))


def create_enriched_view(warehouse: Warehouse) -> DataFrame:
    """Create the view over the published silver and dimension tables."""
    silver, assets, sites = (warehouse.qualified(spec.name) for spec in ENRICHED_INPUTS)
    return warehouse.create_view(
        ENRICHED,
        f"""SELECT *
            FROM (SELECT {", ".join(SILVER_COLUMNS)} FROM {silver})
            LEFT JOIN (SELECT asset_id, {", ".join(ASSET_ATTRIBUTES)} FROM {assets})
                USING (asset_id)
            LEFT JOIN (SELECT site_id, {", ".join(SITE_ATTRIBUTES)} FROM {sites})
                USING (site_id)""",
    )


def enriched_sensor_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and both dimension tables, and read them through the enriched view."""
    warehouse = Warehouse.scratch(spark)
    source = Snapshots(spark, data_dir)
    run_jobs_concurrently(
        spark,
        lambda: build_silver_load(source.records(READINGS)).save(warehouse),
        lambda: bronze.ASSET_INFO.load(source).save(warehouse),
        lambda: bronze.SITE_INFO.load(source).save(warehouse),
    )
    return create_enriched_view(warehouse).drop("processed_timestamp")
