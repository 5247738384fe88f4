"""Test silver cleaning and gold reporting rules on inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from plumeworks.functions.columns import with_columns
from plumeworks.plans.gold import DAILY, MONTHLY, TRENDS
from plumeworks.plans.silver import SILVER, clean_readings, build_silver_load
from plumeworks.sources.feeds import ASSETS, READINGS, SITES
from tests.support import at, create_feed_df, reading, collect_sorted_rows


@pytest.fixture
def report(spark):
    def build_report(gold, readings, assets=(), sites=()):
        cleaned_df = clean_readings(create_feed_df(spark, READINGS, readings))
        dimension_dfs = create_feed_df(spark, ASSETS, assets), create_feed_df(
            spark, SITES, sites
        )
        return gold.from_cleaned(cleaned_df, *dimension_dfs)

    return build_report


def column(df, name, by):
    return [value for _, value in collect_sorted_rows(df, by, name)]


def test_null_fill_uses_three_preceding_rows_and_does_not_cascade(either_spark):
    levels = [None, 10.0, None, None, None, None, 4.0, None]
    raw_df = create_feed_df(
        either_spark, READINGS, [reading(at(hours=h), v) for h, v in enumerate(levels)]
    )
    filled_levels = column(clean_readings(raw_df), "methane_level", by="timestamp")
    assert filled_levels == [None, 10, 10, 10, 10, None, 4, 4]


def test_null_timestamps_sort_first_and_ids_break_ties(spark):
    readings = [
        reading(at(), 99.0, emission_id=3, asset_id=None),
        reading(at(), None, emission_id=2, asset_id=None),
        reading(None, 6.0, emission_id=9, asset_id=None),
        reading(at(days=-1), 50.0, emission_id=1),
    ]
    cleaned_df = clean_readings(create_feed_df(spark, READINGS, readings))
    assert column(cleaned_df, "methane_level", by="emission_id") == [50, 6, 99, 6]


def test_silver_counts_violations_after_filling_and_keeps_invalid_rows(
    spark, warehouse
):
    readings = [
        reading(at(), 150.0, alert_status="normal"),
        reading(at(1), pressure=1000.0),
    ]
    version = build_silver_load(create_feed_df(spark, READINGS, readings)).publish(
        warehouse
    )
    assert version.notes["counts"] == {
        "n_rows": 2,
        "valid_methane_level": 2,
        "valid_pressure": 0,
        "valid_alert_status": 1,
    }
    assert (
        warehouse.table(SILVER).read().filter("processed_timestamp IS NOT NULL").count()
        == 2
    )


def test_silver_casts_inferred_bronze_types(spark, warehouse):
    raw_df = create_feed_df(
        spark, READINGS, [reading(at(), 2.5, flow_rate="4"), reading(at(1))]
    )
    inferred_df = with_columns(
        raw_df,
        asset_id="int(asset_id)",
        site_id="'12.7'",
        methane_level="coalesce(string(methane_level), 'ERR')",
        flow_rate="double(flow_rate)",
    )
    silver_df = build_silver_load(inferred_df, processed_at=at(9)).save(warehouse)
    assert silver_df.dtypes == build_silver_load(raw_df).save(warehouse).dtypes
    assert silver_df.columns[-3:] == [
        "processed_timestamp",
        "data_quality_score",
        "had_gap",
    ]
    values = collect_sorted_rows(
        silver_df, "site_id", "methane_level", "flow_rate", "processed_timestamp"
    )
    assert values == [(None, 2.5, 4, at(9))] * 2


def test_duplicate_dimension_keys_fan_out_readings(report):
    readings = [reading(at(), 1.0), reading(at(hours=1), 4.0, site_id=2)]
    daily_df = report(DAILY, readings, [{"asset_id": 1}] * 2, [{"site_id": 1}] * 2)
    assert collect_sorted_rows(daily_df, "measurement_count", "avg_methane_level") == [
        (6, 2.0)
    ]


def test_warning_counts_as_high_quality_and_null_status_does_not(report):
    readings = [
        reading(at(), alert_status=status) for status in ("WARNING", "NORMAL", None)
    ]
    metrics = collect_sorted_rows(
        report(MONTHLY, readings), "total_alerts", "data_quality_percentage"
    )
    assert metrics == [(1, Decimal("66.67"))]


def test_intraday_mean_spans_four_clock_hours_and_resets_at_midnight(report):
    hours = [0, 1, 2, 3, 4, 8, 23, 24]
    trends_df = report(TRENDS, [reading(at(hours=hour), float(hour)) for hour in hours])
    rolling_means = column(trends_df, "rolling_3hr_methane", by="timestamp_hour")
    assert rolling_means == [0, 0.5, 1, 1.5, 2.5, 8, 23, 24]


def test_weekly_mean_spans_eight_equally_weighted_days(report):
    readings = [reading(at(hours=h), 10.0) for h in range(5)]
    readings += [reading(at(7), 20.0), reading(at(8), 2.0)]
    trends_df = report(TRENDS, readings).dropDuplicates(["timestamp_day"])
    assert column(trends_df, "weekly_avg_methane", by="timestamp_day") == [10, 15, 11]
    labels = column(trends_df, "weekly_methane_trend", by="timestamp_day")
    assert labels == ["STABLE", "INCREASING", "DECREASING"]


def test_null_asset_or_timestamp_yields_hourly_but_not_daily_metrics(report):
    trends_df = report(TRENDS, [reading(at(), 5.0, asset_id=None), reading(None, 7.0)])
    metrics = collect_sorted_rows(
        trends_df, "rolling_3hr_methane", "daily_methane_level", "weekly_methane_trend"
    )
    assert metrics == [(5, None, "STABLE"), (7, None, "STABLE")]
