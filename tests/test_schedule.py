"""Test scheduled runs after a full build, using synthetic files (some deliberately malformed)."""

import tempfile
from pathlib import Path

import pytest

from plumeworks.changes.reloads import CHANGE_FEED_TABLES, read_changes, reload
from plumeworks.operators.expectations import ExpectationError
from plumeworks.plans.inferred import RAGGED_RECORDS, ingest_inferred
from plumeworks.sources.csv_folders import CsvFolders
from plumeworks.sources.feeds import LANDED_FILES
from tests.support import (
    at,
    crash_before_publishing,
    create_feed_df,
    collect_sorted_rows,
)

ALERTS = "bronze_alert_history"
SILVER = "silver_sensor_emissions"
DAILY = "gold_daily_asset_emissions"
ENRICHED = "enriched_sensor_emissions"
REFERENCE_CSVS = {"asset": "asset_id,asset_name\n1,Hub\n", "site_info": "site_id\n"}
BUILT_TABLES = {ALERTS}


def make_readings_csv(*lines: str) -> dict[str, str]:
    return {"sensor_emissions": "\n".join(["asset_id,timestamp,methane_level", *lines])}


def make_alerts_csv(*lines: str, header: str = "alert_id,asset_id") -> dict[str, str]:
    return {"alert_history": "\n".join([header, *lines])}


def get_failed_datasets(report_df) -> set[str]:
    return {
        name
        for name, status in collect_sorted_rows(report_df, "dataset", "status")
        if status == "FAILED"
    }


@pytest.fixture
def files(spark, tmp_path):
    def write_csvs(csv_by_feed):
        base_dir = Path(tempfile.mkdtemp(dir=tmp_path))
        for feed, content in csv_by_feed.items():
            (base_dir / feed).mkdir()
            (base_dir / feed / "a.csv").write_text(content)
        return CsvFolders(spark, str(base_dir))

    return write_csvs


@pytest.fixture
def in_sql(spark, warehouse):
    return lambda name, *columns: collect_sorted_rows(
        spark.table(warehouse.qualified(name)), *columns
    )


def test_reloads_record_change_feed_across_crash(spark, warehouse):
    table = CHANGE_FEED_TABLES[0]

    def reload_csv(version, file_name, *lines):
        content = "\n".join(["config_id,asset_id", *lines])
        landed_files = [
            {"file_path": f"asset_config_changes/{file_name}", "content": content}
        ]
        reload(
            warehouse, table, create_feed_df(spark, LANDED_FILES, landed_files), version
        )

    reload_csv(1, "a.csv", "1,7", "2,7", "2,7")
    reload_csv(2, "renamed.csv", "2,7", " 1 ,7", "2,7")
    with pytest.raises(ExpectationError, match="valid_config_ids"):
        reload_csv(3, "a.csv", "9,")
    with crash_before_publishing(table.spec.name):
        reload_csv(4, "a.csv", "1,8", "2,7")
    reload_csv(4, "a.csv", "1,8", "2,7")
    reload_csv(1, "a.csv")
    expected = [(1, "insert", 1, 7), *[(1, "insert", 2, 7)] * 2]
    expected += [(4, "delete", 1, 7), (4, "delete", 2, 7), (4, "insert", 1, 8)]
    for start_version in (1, 4, 5):
        changes_df = read_changes(warehouse, table, start_version)
        columns = ("commit_version", "change_type", "config_id", "asset_id")
        assert collect_sorted_rows(changes_df, *columns) == [
            row for row in expected if row[0] >= start_version
        ]


def test_inferred_bronze_preserves_mixed_type_values_and_logs_ragged_records(
    spark, warehouse, in_sql
):
    csv_by_path = {
        "Lab Feed/a.csv": "id,level,_source\r\n1,<0.1,2024-02-01\n2, 5.0 \n",
        "Lab Feed/b.csv": "LEVEL,a.b\n7,1e2,surplus\n",
    }
    landed_df = create_feed_df(
        spark,
        LANDED_FILES,
        ({"file_path": p, "content": c} for p, c in csv_by_path.items()),
    )
    bronze_df = ingest_inferred(warehouse, landed_df)["Lab Feed"].drop("__source")
    assert dict(bronze_df.dtypes) == {
        "_source": "date",
        "a.b": "double",
        "id": "int",
        "level": "string",
    }
    values = collect_sorted_rows(bronze_df, "id", "level", "a.b")
    assert values == [(None, "7", 100), (1, "<0.1", None), (2, " 5.0 ", None)]
    ragged_records = in_sql(RAGGED_RECORDS.name, "record_number", "line")
    assert ragged_records == [(1, "7,1e2,surplus"), (2, "2, 5.0 ")]
