"""Check that loads avoid unnecessary shuffles and write compact output."""

from pathlib import Path

import pytest

from plumeworks.changes import corrections
from plumeworks.plans.enriched import enriched_sensor_emissions
from plumeworks.plans.gold import TRENDS
from plumeworks.plans.silver import build_silver_load
from plumeworks.sources.csv_folders import CsvFolders
from plumeworks.sources.feeds import ASSETS, READINGS, SITES
from plumeworks.storage.tables import TableSpec, by_value
from plumeworks.streaming.ingest import DISTINCT_READINGS, start_deduplication
from plumeworks.streaming.replay import Backlog, replay
from tests.support import (
    assert_same_rows,
    at,
    create_feed_df,
    get_physical_plan,
    plans_writing,
    reading,
    collect_sorted_rows,
)


def test_staging_shuffles_only_new_rows(spark, warehouse):
    numbers_table = warehouse.table(
        TableSpec("numbers", "", partitioning=by_value("id % 2"))
    )
    numbers_table.replace(spark.range(6000))
    with plans_writing("numbers") as plans:
        numbers_table.publish(
            numbers_table.stage(spark.range(6000, 6010), settled=numbers_table.read())
        )
    [plan] = plans
    assert plan.count("Exchange") == 1
    assert plan.index("Union") < plan.index("Exchange") < plan.index("Range")
    assert collect_sorted_rows(numbers_table.read()) == [(n,) for n in range(6010)]


def test_enriched_view_broadcasts_small_dimensions_without_shuffling_readings(
    spark, hot_dir
):
    plan = get_physical_plan(enriched_sensor_emissions(spark, hot_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan


def test_exported_timestamps_keep_precision_without_trailing_zeros(spark, tmp_path):
    timestamps = [
        at(),
        at(microseconds=120),
        at(38, 5, 45),
        at(-19755, milliseconds=500),
        None,
    ]
    raw_df = create_feed_df(spark, READINGS, map(reading, timestamps))
    folders = CsvFolders(spark, str(tmp_path))
    folders.write(raw_df, READINGS)
    csv_text = "".join(
        file.read_text() for file in Path(folders.folder(READINGS)).glob("*.csv")
    )
    assert ",2024-02-01T00:00:00Z," in csv_text
    assert ",2024-02-01T00:00:00.00012Z," in csv_text
    assert collect_sorted_rows(folders.records(READINGS)) == collect_sorted_rows(raw_df)


def test_upsert_deduplicates_only_affected_keys(spark, warehouse, monkeypatch):
    first_batch = [reading(at(), 1.0, emission_id=n) for n in range(50)]
    corrections.upsert_readings(
        warehouse, create_feed_df(spark, READINGS, first_batch), 1
    )
    original_fn = corrections._latest_deliveries
    input_counts = []
    monkeypatch.setattr(
        corrections,
        "_latest_deliveries",
        lambda df: input_counts.append(df.count()) or original_fn(df),
    )
    second_batch = [reading(at(1), 2.0, emission_id=n) for n in (49, 50)]
    corrections.upsert_readings(
        warehouse, create_feed_df(spark, READINGS, second_batch), 2
    )
    assert input_counts == [3]
    stored_df = warehouse.table(corrections.LATEST_READINGS).read()
    expected = [*((n, 1.0, 1) for n in range(49)), (49, 2.0, 2), (50, 2.0, 1)]
    assert (
        collect_sorted_rows(stored_df, "emission_id", "methane_level", "n_deliveries")
        == expected
    )


def test_complete_readings_load_into_silver_without_shuffle(spark, awkward_dir):
    raw_df = READINGS.read(spark, awkward_dir)
    load = build_silver_load(raw_df, at(), stored_by_day=True)
    assert "Exchange" not in get_physical_plan(load.settled)
    filled_rows = collect_sorted_rows(load.rows)
    complete_rows = collect_sorted_rows(load.settled)
    assert filled_rows and complete_rows
    assert_same_rows(
        filled_rows + complete_rows,
        collect_sorted_rows(build_silver_load(raw_df, at()).rows),
    )


def test_deduplication_shuffles_readings_without_digest_column(spark):
    records = [reading(at(), float(n % 7), received_at=at(n)) for n in range(10)]
    with plans_writing(DISTINCT_READINGS.name) as plans:
        output_warehouse = replay(
            start_deduplication,
            Backlog(create_feed_df(spark, READINGS, records)),
            deliveries=2,
        )
    shuffles = [
        line
        for line in plans[-1].splitlines()
        if "hashpartitioning(emission_id" in line
    ]
    assert ["digest" in line for line in shuffles] == [False]
    assert plans[-1].count("Scan ExistingRDD") == 1
    stored_df = output_warehouse.table(DISTINCT_READINGS).read()
    assert collect_sorted_rows(stored_df, "methane_level") == [
        (float(n),) for n in range(7)
    ]
