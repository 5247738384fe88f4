"""Stratified sampling of readings for manual audits."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.utc import month_start
from plumeworks.sources.feeds import READINGS

_STRATUM = ("month", "site_id")


def sample_by_site_and_month(
    raw_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` distinct readings per site and month, with sampling weights.

    Selecting the rows with the lowest hashes gives a uniform sample that does not depend on row
    order. Spark applies the per-stratum limit within each task before the shuffle.
    """
    population_df = (
        raw_df.filter(all_not_null("emission_id", "site_id", "timestamp"))
        .select(month_start("timestamp").alias("month"), "site_id", "emission_id")
        .distinct()
    )
    stratum_counts = population_df.groupBy(*_STRATUM).agg(*named(n_members="count(*)"))
    partition_clause = f"PARTITION BY {', '.join(_STRATUM)}"
    hash_sql = f"xxhash64(emission_id, site_id, month, {seed})"
    ranked_df = with_columns(
        population_df,
        rank=f"row_number() OVER ({partition_clause} ORDER BY {hash_sql}, emission_id)",
    )
    return (
        ranked_df.filter(f"rank <= {sample_size}")
        .join(stratum_counts, list(_STRATUM))
        .selectExpr(
            *_STRATUM,
            f"row_number() OVER ({partition_clause} ORDER BY emission_id) AS draw",
            "emission_id",
            "n_members",
            f"n_members / least(n_members, {sample_size}) AS weight",
        )
    )


def audit_sample_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 readings per site and month."""
    return sample_by_site_and_month(READINGS.read(spark, data_dir))
