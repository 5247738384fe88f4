"""Additive aggregates of cleaned readings, from which every gold table is derived.

Readings are first pre-aggregated to one row per period, asset and site. Because the totals are
additive, enriching them gives the same metrics as enriching each reading, and a high-volume asset
contributes only a few rows to the joins.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import (
    GASES,
    HIGH_QUALITY_SCORE,
    IS_CRITICAL,
    IS_WARNING,
    MEASURES,
)
from plumeworks.operators.slicing import SLICE_COLUMN
from plumeworks.plans.enriched import ASSET_ATTRIBUTES, SITE_ATTRIBUTES
from plumeworks.plans.silver import clean_in_slices, select_leading_columns
from plumeworks.sources.feeds import ASSETS, READINGS, SITES

Period = Callable[[str], Column]

_ADDITIVE_PREFIXES = ("n_", "sum_")
_STATUS_TOTALS = {
    "n_critical": f"count_if({IS_CRITICAL})",
    "n_warning": f"count_if({IS_WARNING})",
    "n_high_quality": f"count_if(data_quality_score >= {HIGH_QUALITY_SCORE}D)",
    "sum_quality": "sum(data_quality_score)",
}


def aggregate_readings(
    readings: DataFrame, period: Period, keys: Sequence[str] = ("asset_id", "site_id")
) -> DataFrame:
    """Compute counts, sums and maxima of cleaned readings, with the period start as `timestamp`."""
    columns = readings.columns
    agg_exprs = {
        "n_readings": "count(*)",
        **(_STATUS_TOTALS if "alert_status" in columns else {}),
    }
    for measure in (name for name in MEASURES if name in columns):
        agg_exprs[f"sum_{measure}"] = f"sum({measure})"
        agg_exprs[f"n_{measure}"] = f"count({measure})"
        if measure in GASES:
            agg_exprs[f"max_{measure}"] = f"max({measure})"
    return readings.groupBy(period("timestamp").alias("timestamp"), *keys).agg(
        *named(**agg_exprs)
    )


def enrich_totals(
    totals: DataFrame, assets: DataFrame, sites: DataFrame, attributes: Collection[str]
) -> DataFrame:
    """Join asset and site attributes to totals, giving the same metrics as a join per reading.

    Dimension rows are deduplicated by join key and selected attributes. The `n_` and `sum_` columns
    are then multiplied by the row counts to reproduce the join fan-out.
    """

    def count_dimension_rows(
        dim_df: DataFrame, dimension: str, available_attributes: Sequence[str]
    ) -> DataFrame:
        grouped = dim_df.groupBy(
            f"{dimension}_id",
            *(name for name in available_attributes if name in attributes),
        )
        return grouped.agg(*named(**{f"_{dimension}_copies": "count(*)"}))

    # No broadcast hint: dimensions grow with the fleet, and Spark auto-broadcasts them while small.
    joined_df = totals.join(
        count_dimension_rows(sites, "site", SITE_ATTRIBUTES), "site_id", "left"
    ).join(count_dimension_rows(assets, "asset", ASSET_ATTRIBUTES), "asset_id", "left")
    fanout_sql = "coalesce(_site_copies, 1) * coalesce(_asset_copies, 1)"
    scaled_exprs = {
        name: f"{name} * ({fanout_sql})"
        for name in totals.columns
        if name.startswith(_ADDITIVE_PREFIXES)
    }
    return with_columns(joined_df, **scaled_exprs).drop("_site_copies", "_asset_copies")


def combine_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll totals up to a coarser grain, or merge several batches at the same grain."""
    agg_exprs = {
        name: f"{'sum' if name.startswith(_ADDITIVE_PREFIXES) else 'max'}({name})"
        for name in totals.columns
        if name.startswith((*_ADDITIVE_PREFIXES, "max_"))
    }
    return totals.groupBy(*keys).agg(*named(**agg_exprs))


def mean_sql(measure: str, over_clause: str = "") -> str:
    """Return SQL for a measure's reading-level mean, computed from a group or window of totals."""
    return (
        f"try_divide(sum(sum_{measure}) {over_clause}, sum(n_{measure}) {over_clause})"
    )


@dataclass(frozen=True)
class Grain:
    """The grain of a report's enriched input totals: grouped by `period` and at least `keys`."""

    period: Period
    keys: tuple[str, ...]
    # The last measure the report needs, in schema order, and whether it needs `alert_status`.
    through: str = "flow_rate"
    status: bool = True

    def raw_columns(self, raw_df: DataFrame) -> DataFrame:
        """Prune the raw columns that cannot affect these totals."""
        return select_leading_columns(raw_df, self.through, self.status)

    def of_enriched(self, enriched_df: DataFrame) -> DataFrame:
        """Aggregate readings that already have their dimension attributes."""
        return aggregate_readings(enriched_df, self.period, self.keys)

    def of_cleaned(
        self, cleaned_df: DataFrame, assets: DataFrame, sites: DataFrame
    ) -> DataFrame:
        """Compute the same metrics as `of_enriched`, aggregating before the dimension joins.

        Readings that are still sliced are aggregated per slice, in the task that cleaned them.
        """
        keys = [
            name
            for name in ("asset_id", "site_id", SLICE_COLUMN)
            if name in cleaned_df.columns
        ]
        totals = aggregate_readings(cleaned_df, self.period, keys).drop(SLICE_COLUMN)
        return enrich_totals(totals, assets, sites, self.keys)

    def of_snapshot(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Compute totals directly from raw snapshots, without persisting intermediate results."""
        raw_df, assets, sites = (
            feed.read(spark, data_dir) for feed in (READINGS, ASSETS, SITES)
        )
        return self.of_cleaned(clean_in_slices(self.raw_columns(raw_df)), assets, sites)
