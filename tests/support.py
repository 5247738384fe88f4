"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeworks.expected_sql import load_expected_sql
from plumeworks.functions.columns import create_report_df
from plumeworks.sources import feeds
from plumeworks.sources.feeds import Feed
from plumeworks.storage.tables import Table

SNAPSHOT_FEEDS = [
    feed
    for feed in vars(feeds).values()
    if isinstance(feed, Feed) and not feed.hand_kept
]


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(
    days: float = 0, hours: float = 0, minutes: float = 0, **kwargs: float
) -> datetime:
    """Return the timestamp at the given offset from 2024-02-01 00:00 UTC."""
    offset = timedelta(days=days, hours=hours, minutes=minutes, **kwargs)
    return datetime(2024, 2, 1, tzinfo=UTC) + offset


def reading(
    timestamp: datetime | None, methane_level: float | None = None, **others
) -> dict:
    """Build a raw reading, defaulting to asset 1, site 1 and no ingestion delay."""
    overrides = {"timestamp": timestamp, "methane_level": methane_level, **others}
    return {"asset_id": 1, "site_id": 1, "received_at": timestamp or at(), **overrides}


def create_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the feed's schema, filling missing columns with null."""
    return create_report_df(spark, records, feed.schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_report_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def write_snapshot(
    snapshot_dir: Path, records_by_feed: Mapping[str, list[dict]]
) -> str:
    """Write a Parquet file per snapshot feed, empty for feeds missing from `records_by_feed`."""
    for feed in SNAPSHOT_FEEDS:
        schema = to_arrow_schema(StructType.fromDDL(feed.schema))
        arrow_table = pa.Table.from_pylist(records_by_feed.get(feed.name, []), schema)
        pq.write_table(arrow_table, feed.snapshot_path(str(snapshot_dir)))
    return str(snapshot_dir)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in records(result)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring small floating-point differences."""

    def sort_key(row: tuple) -> list:
        # Scale by an arbitrary factor to keep short decimals away from rounding boundaries.
        rounded = (
            float(f"{v * 1.2345678:.7g}") if isinstance(v, float) else v for v in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = (
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-9)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}\nnot {expected_row}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_duckdb_query(snapshot_dir: str, sql: str) -> pa.Table:
    """Run SQL over a snapshot's tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in SNAPSHOT_FEEDS:
            connection.execute(
                f"CREATE VIEW {feed.name} AS FROM '{feed.snapshot_path(snapshot_dir)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(spark: SparkSession, job, snapshot_dir: str) -> None:
    """Assert that a job's columns, types and rows match the reference SQL of the same name."""
    actual = job(spark, snapshot_dir).toArrow()
    expected = run_duckdb_query(snapshot_dir, load_expected_sql(job.__name__))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@contextmanager
def rows_written() -> Iterator[list[int]]:
    """Capture the row count of each Parquet write in the context, including scratch writes."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(self, path, *args, **kwargs):
        original_write(self, path, *args, **kwargs)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        yield row_counts


@contextmanager
def plans_writing(table_name: str) -> Iterator[list[str]]:
    """Capture the physical plan of each write to `table_name` in the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(self, path, *args, **kwargs):
        if f"/{table_name}/" in path:
            plans.append(get_physical_plan(self._df))
        original_write(self, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def _crash(table_name: str, published: bool) -> Iterator[None]:
    """Simulate a crash before or after publishing `table_name` and assert that it propagates."""
    original_publish = Table.publish

    def publish_with_crash(self, *args, **kwargs):
        if self.spec.name != table_name:
            return original_publish(self, *args, **kwargs)
        if published:
            original_publish(self, *args, **kwargs)
        raise OSError("simulated crash")

    with patch.object(Table, "publish", publish_with_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


crash_before_publishing = partial(_crash, published=False)
crash_after_publishing = partial(_crash, published=True)
