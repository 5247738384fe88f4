"""Check that per-task memory use stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from plumeworks.analytics.maintenance import maintenance_effect
from plumeworks.models.soft_sensor import methane_soft_sensor
from plumeworks.operators.aggregates import Sum
from plumeworks.operators.runs import find_runs
from plumeworks.operators.series import Series
from plumeworks.operators.slicing import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from plumeworks.quality.sensors import stuck_sensor_runs
from tests.support import assert_matches_sql, get_physical_plan

ROWS_PER_TASK = 40


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(ROWS_PER_TASK))
    return session


def make_short_series(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id div 2 AS k", "timestamp_seconds(id) AS t", "id AS v"
    )
    return Series.of(df, ["k"], ["t"]), df


def get_max_partition_rows(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("n_rows", [800, 2400])
def test_runs_and_lag_bound_partition_size_with_one_shuffle(small_tasks, n_rows):
    series, df = make_short_series(small_tasks, n_rows)
    points_df = series.points(df, level="max(v)")
    for result_df in (
        find_runs(series, points_df, ["level"]),
        series.preceding(df, before=("v", 1)),
    ):
        assert get_physical_plan(result_df).count("Exchange") == 1
        assert get_max_partition_rows(result_df) <= 2 * ROWS_PER_TASK


def test_stuck_sensor_runs_match_sql_with_small_tasks(small_tasks, hot_dir):
    small_tasks.conf.set(HOT_KEY_ROWS_SETTING, "3")
    assert_matches_sql(small_tasks, stuck_sensor_runs, hot_dir)


@pytest.mark.parametrize("n_rows", [800, 2400])
def test_running_totals_bound_partition_size_with_one_shuffle(small_tasks, n_rows):
    series, df = make_short_series(small_tasks, n_rows)
    result_df = series.running(
        df, so_far={"head": Sum("v")}, from_here={"tail": Sum("v")}
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert get_max_partition_rows(result_df) <= 2 * ROWS_PER_TASK


def test_maintenance_effect_matches_sql_with_small_tasks(small_tasks, hot_dir):
    assert_matches_sql(small_tasks, maintenance_effect, hot_dir)


@pytest.mark.parametrize(
    ("threshold", "join"), [("10MB", "BroadcastHashJoin"), ("1k", "ShuffledHashJoin")]
)
def test_readings_join_asset_models_without_sorting(
    small_tasks, hot_dir, threshold, join
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = get_physical_plan(methane_soft_sensor(small_tasks, hot_dir))
    assert join in plan
    assert "Sort" not in plan
