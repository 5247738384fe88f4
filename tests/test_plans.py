"""Check the physical plan properties that determine how the jobs scale."""

import re

import pytest

from plumeworks.analytics.alerts import unalerted_critical_readings
from plumeworks.analytics.fleet import top_emitters_by_site
from plumeworks.operators.slicing import HOT_KEY_ROWS_SETTING
from plumeworks.plans.gold import DAILY, TRENDS
from plumeworks.plans.silver import read_cleaned_snapshot
from plumeworks.quality.calibration import calibration_corrected_readings
from plumeworks.sources.feeds import ASSETS
from tests.support import get_physical_plan, collect_sorted_rows


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"\b{operator}\b", plan))


def test_cleaning_scans_and_shuffles_once_with_or_without_hot_key(
    either_spark, hot_dir
):
    plan = get_physical_plan(read_cleaned_snapshot(either_spark, hot_dir))
    assert [count(plan, name) for name in ("FileScan", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]
    assert ("_slice" in plan) == (
        either_spark.conf.get(HOT_KEY_ROWS_SETTING, None) is not None
    )


def test_methane_report_prunes_unused_columns(spark, hot_dir):
    plan = get_physical_plan(top_emitters_by_site(spark, hot_dir))
    assert "methane_level" in plan
    assert not re.search("co2_level|pressure|flow_rate|alert_status", plan)


def test_dimension_joins_run_after_aggregation(splitting_spark, hot_dir):
    plan = get_physical_plan(DAILY.from_snapshot(splitting_spark, hot_dir))
    aggregate_index = plan.index("partial_max(methane_level")
    assert plan.rindex("SortMergeJoin") < aggregate_index < plan.index("Window")


def test_trend_windows_run_before_asset_join_fan_out(spark, hot_dir):
    lines = get_physical_plan(TRENDS.from_snapshot(spark, hot_dir)).splitlines()
    assert not [
        line for line in lines if "sum_methane_level" in line and "asset_name" in line
    ]
    assert sum("+- Sort [" in line for line in lines) == 2


@pytest.mark.parametrize(
    "job", [calibration_corrected_readings, unalerted_critical_readings]
)
def test_as_of_matching_uses_no_join_operator(spark, hot_dir, job):
    assert "Join" not in get_physical_plan(job(spark, hot_dir))
