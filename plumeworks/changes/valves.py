"""Valve compliance: daily net changes and noncompliance periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.changes.current_state import IS_DELETE, ChangeFeed
from plumeworks.changes.net_changes import compute_net_changes
from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.utc import (
    DAY,
    HOUR,
    elapsed,
    later,
    midnight,
    month_number,
    month_start,
    utc_date,
)
from plumeworks.operators.aggregates import Max, Min, Sum
from plumeworks.operators.joins import join_summary
from plumeworks.operators.runs import find_runs
from plumeworks.plans.datasets import CHANGE_FEED
from plumeworks.plans.enriched import get_primary_sites
from plumeworks.sources.feeds import ASSETS, VALVE_CHANGES
from plumeworks.storage.tables import TableSpec, by_value
from plumeworks.storage.warehouse import Warehouse

VALVES = ChangeFeed(
    VALVE_CHANGES, key="valve_id", sequence="change_seq", state_name="valve_state"
)
FINDING_COLUMNS = ("asset_id", "compliance_status", "leak_rate")
IS_NONCOMPLIANT = f"compliance_status <=> 'NON_COMPLIANT' AND NOT {IS_DELETE}"

FEED = TableSpec(
    "valve_compliance_change_feed",
    "Each day's net changes to known valve compliance",
    {CHANGE_FEED: "true"},
    by_value("trunc(commit_date, 'week')"),
)


def compute_daily_valve_changes(changes: DataFrame) -> DataFrame:
    """Compute each valve's net changes per day, using the UTC arrival date as the commit date."""
    dated_df = changes.withColumn("commit_date", utc_date("received_at"))
    return compute_net_changes(VALVES, dated_df, "commit_date", FINDING_COLUMNS)


def read_valve_feed(warehouse: Warehouse, starting_date: date) -> DataFrame:
    """Read the published feed from `starting_date` onward, pruning older weekly partitions."""
    table = warehouse.table(FEED)
    week_start = starting_date - timedelta(days=starting_date.weekday())
    recent_df = table.read(
        {week for week in table.partitions() if week >= week_start.isoformat()}
    )
    return recent_df.filter(F.col("commit_date") >= starting_date)


def find_noncompliance_periods(changes: DataFrame) -> DataFrame:
    """Find each valve's periods of consecutive noncompliant findings, with their outcomes."""
    series, points = VALVES.timeline(changes)
    runs = find_runs(
        series,
        with_columns(points, failing=IS_NONCOMPLIANT),
        state=["failing"],
        totals={
            "opening": Min(f"struct(changed_at, asset_id, {IS_DELETE} AS removed)"),
            "n_findings": Sum("1"),
            "max_leak_rate": Max("leak_rate"),
        },
    )
    series, period_starts = series.derived(
        runs.select("valve_id", "opening.*", "failing", "n_findings", "max_leak_rate")
    )
    periods = series.following(
        period_starts, ended_at=("changed_at", 1), by_removal=("removed", 1)
    )
    return periods.filter("failing").selectExpr(
        "valve_id",
        "changed_at AS started_at",
        "asset_id",
        "ended_at",
        """CASE WHEN ended_at IS NULL THEN 'OPEN'
                WHEN by_removal THEN 'REMOVED'
                ELSE 'CLEARED' END AS outcome""",
        "n_findings",
        "max_leak_rate",
    )


def compute_repair_deadline_compliance(
    changes: DataFrame, assets: DataFrame, deadline_micros: int = 15 * DAY
) -> DataFrame:
    """Count the leaks resolved within `deadline_micros`, by site and month of detection.

    Open leaks are measured up to the feed's latest change. `max_leaked_kg` assumes that each
    leak ran at its highest recorded rate for its entire duration.
    """
    max_changed_at = (
        changes.filter(VALVES.usable).selectExpr("max(changed_at)").scalar()
    )
    leaks = with_columns(
        find_noncompliance_periods(changes).withColumn(
            "until", F.coalesce("ended_at", max_changed_at)
        ),
        hours=elapsed("started_at", "until", HOUR),
        past_due=f"until > {later('started_at', deadline_micros)}",
    )
    aggregations = {
        "n_leaks": "count(*)",
        "n_ended_in_time": "count_if(ended_at IS NOT NULL AND NOT past_due)",
        "n_ended_late": "count_if(ended_at IS NOT NULL AND past_due)",
        "n_overdue": "count_if(ended_at IS NULL AND past_due)",
        "max_leaked_kg": "sum(greatest(max_leak_rate, 0) * hours) / 1000",
    }
    return (
        leaks.groupBy(*named(month=month_start("started_at")), "asset_id")
        .agg(*named(**aggregations))
        .join(get_primary_sites(assets), "asset_id", "left")
        .groupBy("month", "site_id")
        .agg(*named(**{name: f"sum({name})" for name in aggregations}))
    )


def compute_fugitive_emissions(changes: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate installed valve hours and leaked gas by month and site.

    Each leak rate is carried forward to the valve's next change or, if there is none, to the
    feed's latest change.
    """
    series, points = VALVES.timeline(changes)
    max_changed_at = (
        changes.filter(VALVES.usable).selectExpr("max(changed_at)").scalar()
    )
    series, points = series.derived(points)
    intervals = series.following(points, until=("changed_at", 1))
    intervals = with_columns(intervals, until=F.coalesce("until", max_changed_at))
    intervals = intervals.filter(f"changed_at < until AND NOT {IS_DELETE}")
    months = F.sequence(month_number("changed_at"), month_number(later("until", -1)))
    first_day = "add_months(DATE '0001-01-01', number - 13)"
    monthly_df = with_columns(
        with_columns(intervals, number=F.explode(months)),
        month=midnight(first_day),
        month_end=midnight(f"add_months({first_day}, 1)"),
    )
    overlap_hours = elapsed(
        "greatest(changed_at, month)", "least(until, month_end)", HOUR
    )
    aggregations = named(
        n_valves="count(DISTINCT valve_id)",
        valve_hours="sum(hours)",
        unmeasured_hours="sum(if(leak_rate >= 0, 0, hours))",
        leaked_kg="sum(if(leak_rate >= 0, leak_rate * hours, NULL)) / 1000",
    )
    joined_df = join_summary(
        with_columns(monthly_df, hours=overlap_hours),
        get_primary_sites(assets),
        ["asset_id"],
        "left",
    )
    return joined_df.groupBy("month", "site_id").agg(*aggregations)


def valve_compliance_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's net valve changes, with before and after images."""
    table = Warehouse.scratch(spark).table(FEED)
    table.replace(compute_daily_valve_changes(VALVE_CHANGES.read(spark, data_dir)))
    return table.read()


def valve_noncompliance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all noncompliance periods for each valve."""
    return find_noncompliance_periods(VALVE_CHANGES.read(spark, data_dir))


def valve_repair_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's compliance with the 15-day deadline for repairing a leaking valve."""
    return compute_repair_deadline_compliance(
        VALVE_CHANGES.read(spark, data_dir), ASSETS.read(spark, data_dir)
    )


def valve_fugitive_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's monthly valve leakage in kilograms, along with unmeasured hours."""
    return compute_fugitive_emissions(
        VALVE_CHANGES.read(spark, data_dir), ASSETS.read(spark, data_dir)
    )
