from datetime import date

import pytest

from plumeworks.changes import asset_config, corrections
from plumeworks.functions.readings import MEASURES
from plumeworks.plans.enriched import enrich
from plumeworks.plans.gold import DAILY, GOLD_TABLES, TRENDS
from plumeworks.plans.silver import SILVER, clean_readings
from plumeworks.sources.feeds import (
    ASSETS,
    CONFIG_CHANGES,
    READINGS,
    SITES,
    VALVE_CHANGES,
)
from tests.support import (
    assert_same_rows,
    at,
    create_feed_df,
    reading,
    collect_sorted_rows,
)

# Readings are ten days apart so that null filling spans many partitions.
HISTORICAL_READINGS = [
    reading(at(day), level) for day, level in enumerate([1.0, 2.0], start=-90)
] + [
    reading(at(10 * step), level)
    for step, level in enumerate([3.0, 9.0, None, None, None, 5.0])
]
LATE_READINGS = [reading(at(15), 100.0), reading(at(-3), 7.0, asset_id=None)]
OTHER_MEASURES = {**dict.fromkeys(MEASURES[1:], 1.0), "flow_rate": "1"}


@pytest.fixture
def registers(spark):
    return create_feed_df(
        spark, ASSETS, [{"asset_id": 1, "asset_name": "Hub"}]
    ), create_feed_df(spark, SITES)


def assert_matches_full_refresh(refresh, raw_df, dimension_dfs):
    cleaned_df = clean_readings(raw_df).drop("received_at")
    assert_same_rows(
        collect_sorted_rows(refresh.table(SILVER).read(), *cleaned_df.columns),
        collect_sorted_rows(cleaned_df),
    )
    for gold in GOLD_TABLES:
        rebuilt_df = gold.load(
            enrich(cleaned_df, *dimension_dfs), dimension_dfs[0]
        ).rows
        assert_same_rows(
            collect_sorted_rows(refresh.table(gold.spec).read()),
            collect_sorted_rows(rebuilt_df),
        )


def test_corrections_are_independent_of_run_order(spark, warehouse):
    newer = [reading(at(), None, emission_id=1, received_at=at(30)), reading(at(), 8.0)]
    older = [reading(at(), 5.0, emission_id=1)] * 2 + [
        reading(at(30), 6.0, emission_id=2)
    ]
    for run_id, records in ((1, newer), (2, older), (2, older)):
        corrections.upsert_readings(
            warehouse, create_feed_df(spark, READINGS, records), run_id
        )
    latest_df = warehouse.table(corrections.LATEST_READINGS).read()
    latest_rows = collect_sorted_rows(
        latest_df, "emission_id", "methane_level", "n_deliveries"
    )
    assert latest_rows == [(1, None, 3), (2, 6, 1)]
    assert warehouse.table(corrections.QUARANTINED_READINGS).read().count() == 1


def test_out_of_order_update_does_not_restore_deleted_asset(spark, warehouse):
    def make_change(asset_id, day, operation):
        return {"asset_id": asset_id, "changed_at": at(day), "operation": operation}

    batches = [
        [
            make_change(1, 5, "DELETE"),
            make_change(2, 5, "DELETE"),
            make_change(None, 5, "UPDATE"),
        ],
        [make_change(1, 4, "UPDATE"), make_change(2, 6, None)],
    ]
    for run_id, changes in enumerate(batches):
        asset_config.CONFIG.apply(
            warehouse, create_feed_df(spark, CONFIG_CHANGES, changes), run_id
        )
    assert collect_sorted_rows(
        asset_config.CONFIG.stored_state(warehouse), "asset_id"
    ) == [(2,)]
    assert asset_config.CONFIG.quarantine_table(warehouse).read().count() == 1
