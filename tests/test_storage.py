from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from plumeworks.operators.versions import latest_per_key
from plumeworks.session import WRITE_SETTINGS, map_concurrently
from plumeworks.storage import merging
from plumeworks.storage.merging import upsert
from plumeworks.storage.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    temporary_folder,
)
from plumeworks.storage.tables import TableSpec, UnpublishedTableError, by_value
from plumeworks.storage.warehouse import Warehouse
from tests.support import table, collect_sorted_rows

UNPARTITIONED_SPEC = TableSpec(
    "whole", "It's a table \\ with quirks", {"quality": "gold"}
)
PARTITIONED_SPEC = TableSpec(
    "split", "Partitioned", {"quality": "silver"}, by_value("p")
)


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "p int, k int, v string", values)


def test_staged_rows_are_invisible_until_published(warehouse, rows):
    target = warehouse.table(UNPARTITIONED_SPEC)
    staged = target.stage(rows((1, 1, "a")))
    with pytest.raises(UnpublishedTableError):
        target.read()
    target.publish(staged)
    assert collect_sorted_rows(target.read()) == [(1, 1, "a")]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.save(UNPARTITIONED_SPEC, rows((1, 1, "a")))
    failing_df = warehouse.spark.range(9).selectExpr(
        "if(id = 8, raise_error('lost'), id) AS p"
    )
    with pytest.raises(PySparkException):
        warehouse.save(UNPARTITIONED_SPEC, failing_df)
    assert collect_sorted_rows(warehouse.table(UNPARTITIONED_SPEC).read()) == [
        (1, 1, "a")
    ]
    assert collect_sorted_rows(warehouse.spark.table(warehouse.qualified("whole"))) == [
        (1, 1, "a")
    ]


def test_overwrite_preserves_existing_reader_snapshot(warehouse, rows):
    snapshot_df = warehouse.save(UNPARTITIONED_SPEC, rows((1, 1, "a")))
    warehouse.save(UNPARTITIONED_SPEC, rows((2, 2, "b")))
    assert collect_sorted_rows(warehouse.spark.table(warehouse.qualified("whole"))) == [
        (2, 2, "b")
    ]
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "a")]


def test_batch_append_is_idempotent(warehouse, rows):
    target = warehouse.table(PARTITIONED_SPEC)
    for batch_id in (0, 1, 1, 0):
        target.append(rows((1, batch_id, "a")), batch_id)
    assert collect_sorted_rows(target.read(), "k") == [(0,), (1,)]
    assert collect_sorted_rows(target.read(version=target.written_after(0)), "k") == [
        (1,)
    ]


def test_finds_latest_of_many_versions(warehouse, rows):
    target = warehouse.table(UNPARTITIONED_SPEC)
    staged = target.stage(rows((1, 1, "a")))
    for batch_id in range(18):
        target.publish(staged, batch=batch_id)
        assert (target.latest().number, target.last_batch()) == (batch_id + 1, batch_id)
    assert [version.number for version in target.history()] == list(range(1, 19))


def test_compaction_preserves_rows_properties_and_batch_id(warehouse, rows):
    target = warehouse.table(PARTITIONED_SPEC)
    target.append(rows((1, 1, "a"), (None, 2, "b"), (2, 3, "c")), batch=0)
    target.append(rows((1, 4, "d"), (None, 5, "e")), batch=1)
    rows_before = collect_sorted_rows(target.read())
    unaffected_folders = target.latest().folders["2"]
    (discovered_table,) = warehouse.tables()
    assert (discovered_table.compact(), discovered_table.compact()) == (2, 0)
    latest = target.latest()
    assert collect_sorted_rows(target.read()) == rows_before
    assert (latest.batch, latest.properties) == (1, PARTITIONED_SPEC.properties)
    assert latest.folders["2"] == unaffected_folders
    assert len(target.paths(latest)) == 3


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    warehouse, rows
):
    target = warehouse.table(PARTITIONED_SPEC)
    upsert(
        target,
        rows((1, 1, "a"), (None, None, "b"), (None, 2, "c")),
        ["p", "k"],
        batch=0,
    )
    unaffected_folders = target.latest().folders["1"]
    upsert(target, rows((None, None, "new"), (3, 3, "d")), ["p", "k"], batch=1)
    upsert(target, rows((None, None, "replayed")), ["p", "k"], batch=1)
    assert collect_sorted_rows(target.read(), "v") == [("a",), ("c",), ("d",), ("new",)]
    assert target.latest().folders["1"] == unaffected_folders


def test_empty_overwrite_truncates_partition(warehouse, rows):
    target = warehouse.table(PARTITIONED_SPEC)
    target.replace(rows((1, 1, "a"), (2, 2, "b")))
    target.replace(rows(), partitions={"1"})
    assert collect_sorted_rows(target.read()) == [(2, 2, "b")]


def test_unpartitioned_table_rejects_partition_overwrite(warehouse, rows):
    warehouse.table(TableSpec("split", "Not yet partitioned")).replace(
        rows((1, 1, "a"))
    )
    with pytest.raises(ValueError, match="replace it whole"):
        warehouse.table(PARTITIONED_SPEC).replace(rows((1, 1, "b")), partitions={"1"})


def test_attach_registers_tables_with_comment_and_properties(spark, warehouse, rows):
    for spec in (UNPARTITIONED_SPEC, PARTITIONED_SPEC):
        warehouse.table(spec).replace(rows((1, 1, "a"), (2, 2, "b")))
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.schema}_again")
    other_warehouse.attach()
    other_warehouse.attach()
    for spec in (UNPARTITIONED_SPEC, PARTITIONED_SPEC):
        name = other_warehouse.qualified(spec.name)
        assert collect_sorted_rows(spark.sql(f"SELECT p, k, v FROM {name}")) == [
            (1, 1, "a"),
            (2, 2, "b"),
        ]
        assert spark.catalog.getTable(name).description == spec.comment
        assert spec.properties.items() <= set(
            collect_sorted_rows(spark.sql(f"SHOW TBLPROPERTIES {name}"))
        )


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_sql_reads_exactly_the_published_folders(spark, warehouse, rows, spec):
    target = warehouse.table(spec)
    target.replace(rows((1, 0, "replaced")))
    target.replace(rows())
    warehouse.attach()
    assert spark.table(warehouse.qualified(spec.name)).count() == 0
    target.append(rows((1, 1, "a"), (None, 2, "b")), batch=0)
    target.append(rows((1, 3, "c")), batch=1)
    target.stage(rows((1, 4, "unpublished")))
    warehouse.attach()
    assert collect_sorted_rows(spark.table(warehouse.qualified(spec.name)), "v") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_concurrent_writes_leave_session_config_unchanged(spark, warehouse, rows):
    map_concurrently(
        spark, lambda n: warehouse.save(TableSpec(f"t{n}", ""), rows()), range(4)
    )
    assert [spark.conf.get(key, None) for key in WRITE_SETTINGS] == [None] * len(
        WRITE_SETTINGS
    )


def test_save_does_not_drop_existing_managed_table(spark, warehouse, rows):
    spark.sql(f"CREATE SCHEMA {warehouse.schema}")
    rows((9, 9, "theirs")).write.saveAsTable(warehouse.qualified("whole"))
    with pytest.raises(ValueError, match="managed"):
        warehouse.save(UNPARTITIONED_SPEC, rows((1, 1, "ours")))
    assert collect_sorted_rows(spark.table(warehouse.qualified("whole"))) == [
        (9, 9, "theirs")
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_folder_is_removed_on_failure_without_affecting_siblings(spark):
    with temporary_folder(spark) as sibling_folder:
        with pytest.raises(OSError, match="full"), temporary_folder(spark) as folder:
            Path(folder, "rows.csv").write_text("1")
            raise OSError("disk full")
        assert not Path(folder).exists()
        assert Path(sibling_folder).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_sql_reads_see_consistent_snapshots_without_refresh(
    spark, warehouse, rows
):
    target = warehouse.table(PARTITIONED_SPEC)
    reader_session = spark.newSession()
    target.append(rows((1, 0, "a"), (2, 0, "a")), batch=0)
    with ThreadPoolExecutor(1) as pool:
        batches = {n: rows((1, n, "a"), (n, n, "a")) for n in range(1, 6)}
        futures = [
            pool.submit(target.append, batch_df, n) for n, batch_df in batches.items()
        ]
        row_counts = []
        while not futures[-1].done():
            row_counts.append(
                reader_session.table(warehouse.qualified("split")).count()
            )
    assert row_counts == sorted(row_counts) and set(row_counts) <= {2, 4, 6, 8, 10, 12}
    assert reader_session.table(warehouse.qualified("split")).count() == 12
    tables_df = spark.sql(f"SHOW TABLES IN {warehouse.schema}_files").filter(
        "NOT isTemporary"
    )
    assert tables_df.count() == 2


def test_appended_partial_aggregates_are_merged_periodically(
    warehouse, rows, monkeypatch
):
    def get_latest_records(df):
        return latest_per_key(df, ["p"], ["k"])

    monkeypatch.setattr(merging, "_FOLDERS_BETWEEN_FOLDS", 3)
    target = warehouse.table(UNPARTITIONED_SPEC)
    row_counts = []
    for batch_id in range(4):
        merging.append_partial_aggregates(
            target, rows((1, batch_id, "a"), (1, -1, "b")), get_latest_records, batch_id
        )
        row_counts.append(target.read().count())
    assert (row_counts, collect_sorted_rows(get_latest_records(target.read()))) == (
        [1, 2, 1, 2],
        [(1, 3, "a")],
    )
