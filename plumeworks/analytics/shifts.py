"""Reading statistics per shift and for gaps in roster coverage."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import IS_CRITICAL
from plumeworks.functions.utc import HOUR, elapsed, later
from plumeworks.operators.aggregates import Max, Sum
from plumeworks.operators.intervals import aggregate_over_intervals
from plumeworks.operators.series import Series
from plumeworks.sources.feeds import READINGS, SHIFTS
from plumeworks.sources.landed import read_landed_files, typed_records
from plumeworks.storage.scratch import materialize, materialize_parquet

SHIFT_KEY = ("shift_id", "site_id", "starts_at", "ends_at", "crew")
_IS_VALID = "site_id IS NOT NULL AND starts_at < ends_at"


def compute_shift_emissions(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate site readings by shift. Where shifts overlap, a reading counts towards each."""
    shifts = materialize(roster.select(*SHIFT_KEY).filter(_IS_VALID).distinct())
    return _with_reading_stats(shifts, readings)


def find_unstaffed_periods(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Find gaps in shift coverage during each site's operating period and aggregate their readings.

    The operating period runs from a site's first reading until just after its last, so every
    timestamped reading falls in either a shift or a gap, even at sites without a roster.
    """
    site_spans = readings.filter(all_not_null("site_id", "timestamp")).groupBy(
        "site_id"
    )
    site_spans = materialize_parquet(
        site_spans.agg(
            *named(opens="min(timestamp)", closes=later("max(timestamp)", 1))
        )
    )
    # Add zero-length sentinel shifts at both ends to detect gaps before and after the roster.
    sentinels = site_spans.selectExpr(
        "site_id", "explode(array(opens, closes)) AS starts_at"
    )
    shifts = union_all(
        [roster.filter(_IS_VALID), with_columns(sentinels, ends_at="starts_at")]
    )
    shifts = materialize(
        shifts.groupBy("site_id", "starts_at").agg(*named(ends_at="max(ends_at)"))
    )
    series = Series.of(shifts, ["site_id"], ["starts_at"])
    # Use a running max of end times, since a long shift may outlast several that start after it.
    coverage = series.running(shifts, so_far={"staffed_until": Max("ends_at")})
    gap_bounds = named(
        starts_at="greatest(staffed_until, opens)", ends_at="least(next_start, closes)"
    )
    gaps = (
        series.following(coverage, next_start=("starts_at", 1))
        .join(site_spans, "site_id")
        .select("site_id", *gap_bounds)
        .filter(_IS_VALID)
    )
    hours_expr = elapsed("starts_at", "ends_at", HOUR)
    return with_columns(
        _with_reading_stats(materialize(gaps), readings), unstaffed_hours=hours_expr
    )


def _with_reading_stats(periods: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the site's reading statistics over the half-open interval [`starts_at`, `ends_at`)."""
    intervals = with_columns(
        periods,
        first_micros="unix_micros(starts_at)",
        last_micros="unix_micros(ends_at) - 1",
    )
    aggregates = {
        "n_readings": Sum("1"),
        "n_critical": Sum(f"int({IS_CRITICAL})"),
        "n_measured": Sum("int(methane_level IS NOT NULL)"),
        "methane_sum": Sum("methane_level"),
    }
    return aggregate_over_intervals(
        intervals, readings, "site_id", "timestamp", aggregates
    ).selectExpr(
        *periods.columns,
        "coalesce(n_readings, 0) AS n_readings",
        "coalesce(n_critical, 0) AS n_critical",
        "try_divide(methane_sum, n_measured) AS avg_methane_level",
    )


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_records(read_landed_files(spark, data_dir, SHIFTS), SHIFTS)


def emissions_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute readings and critical statuses to the shift and crew on duty."""
    return compute_shift_emissions(
        READINGS.read(spark, data_dir), _read_roster(spark, data_dir)
    )


def shift_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when no crew was rostered at a site and count the critical readings in each."""
    return find_unstaffed_periods(
        READINGS.read(spark, data_dir), _read_roster(spark, data_dir)
    )
