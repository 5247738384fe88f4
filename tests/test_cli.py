"""End-to-end tests for the CLI commands."""

import uuid
from pathlib import Path

import pytest

from plumeworks import cli
from plumeworks.jobs import discover_jobs
from plumeworks.plans.gold import DAILY, MONTHLY
from plumeworks.sources.csv_folders import CsvFolders
from plumeworks.sources.feeds import ASSETS, READINGS, SITES
from plumeworks.streaming.live import LIVE_JOBS
from tests.support import at, create_feed_df, reading, collect_sorted_rows


@pytest.fixture(autouse=True)
def borrowed_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture(scope="module")
def feeds_dir(spark, awkward_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exported") / "feeds"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        assert (
            cli.main(["export", "--snapshots", awkward_dir, "--feeds", str(export_dir)])
            == 0
        )
    return export_dir


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        warehouse_args = ["--warehouse", warehouse.root, "--schema", warehouse.schema]
        return cli.main([*map(str, args), *warehouse_args])

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_read_output(*args):
        output_path = tmp_path / uuid.uuid4().hex
        assert run(*args, "--output", output_path) == 0
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture
def deliver(spark, tmp_path):
    def write_feeds(feeds):
        source = CsvFolders(spark, str(tmp_path / uuid.uuid4().hex))
        for feed, rows in feeds:
            source.write(create_feed_df(spark, feed, rows), feed)
        return source.base_path

    return write_feeds


def test_scheduled_runs_update_imputed_values_and_work_after_compaction(
    run, result_of, warehouse, deliver
):
    def refresh(run_number, *new_readings):
        input_dir = deliver([(READINGS, new_readings), (ASSETS, []), (SITES, [])])
        assert run("refresh", "--feeds", input_dir, "--run", run_number) == 0

    refresh(1, reading(at(), 2.0), reading(at(2), None))
    refresh(2, reading(at(1), 6.0))
    assert run("compact") == 0
    refresh(3, reading(at(3), None))
    daily_df = result_of(
        "sql", f"FROM {warehouse.qualified('gold_daily_asset_emissions')}"
    )
    daily_metrics = collect_sorted_rows(
        daily_df, "date", "avg_methane_level", "measurement_count"
    )
    assert daily_metrics == [
        (at(day), level, 1) for day, level in enumerate([2, 6, 4, 4])
    ]


@pytest.mark.parametrize("name", [name for name in LIVE_JOBS if name != "file-ingest"])
def test_every_stream_runs_over_csv_folders(run, warehouse, feeds_dir, name):
    assert run("stream", name, "--feeds", feeds_dir) == 0
    assert any(table.read().count() for table in warehouse.tables())


def test_restarted_stream_ingests_only_new_files(run, warehouse, tmp_path):
    landing_dir = tmp_path / "feeds" / "field_readings"
    landing_dir.mkdir(parents=True)
    for name, text in [
        ("a.csv", "asset_id,methane_level\n1,5\n"),
        ("b.csv", "methane_level\n7\n"),
    ]:
        Path(landing_dir, name).write_text(text)
        Path(landing_dir, f"{name}.tmp").write_text(text)
        assert run("stream", "file-ingest", "--feeds", landing_dir.parent) == 0
    (output_table,) = warehouse.tables()
    assert collect_sorted_rows(
        output_table.read(), "file_path", "asset_id", "methane_level"
    ) == [
        ("field_readings/a.csv", 1, 5),
        ("field_readings/b.csv", None, 7),
    ]


def test_jobs_are_listed_with_descriptions_and_can_be_run(awkward_dir, capsys):
    assert cli.main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())
    assert cli.main(["job", "dimension_key_audit", "--snapshots", awkward_dir]) == 0
    assert "UNLISTED" in capsys.readouterr().out
