"""Read and write feeds as directories of CSV files with headers: `BASE/FEED/*.csv`.

Exported feeds are parsed strictly. Mixed line endings are accepted and blank lines are skipped,
but a wrong field count, a type mismatch or an inconsistent header fails the load.
The result does not depend on file sizes or input splits.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import named, quoted
from plumeworks.session import default_settings, map_concurrently
from plumeworks.sources.arrivals import received_between
from plumeworks.sources.feeds import Feed, UnreadableFeedError
from plumeworks.sources.inference import as_inferred, inferred_type
from plumeworks.sources.landed import (
    header_names,
    read_landed_files,
    split_fields,
    text_records,
)
from plumeworks.sources.multiline import IS_WELL_QUOTED, record_texts
from plumeworks.storage.files import FileSystem
from plumeworks.storage.scratch import materialize, temporary_folder

# RFC 4180, with whitespace preserved. Timestamps without a time zone are treated as UTC.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # With pruning enabled, a query on a subset of columns would not detect shifted fields.
    "columnPruning": "false",
    "enforceSchema": "false",
    # By default, Spark also accepts a bare year, or a bare time that it assigns to today's date.
    "timestampFormat": "yyyy-MM-dd['T'][ ][HH:mm[:ss[.SSSSSSSSS]]][XXX][X]",
}

# Otherwise Spark treats the glob as a streaming sink directory and logs a long warning.
_IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

# Matches Spark's error messages for unparseable files and records.
_READ_FAILURE_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|MALFORMED_(?:CSV_)?RECORD).*|TextParsingE.*"
)

Period = tuple[datetime | None, datetime | None]


@contextmanager
def reading(feed: Feed) -> Iterator[None]:
    """Re-raise read failures, which surface only at execution time, as `UnreadableFeedError`."""
    try:
        yield
    except FileNotFoundError as error:
        raise UnreadableFeedError(str(error)) from error
    except (PySparkException, Py4JJavaError) as error:
        if not (reasons := dict.fromkeys(_READ_FAILURE_PATTERN.findall(str(error)))):
            raise
        raise UnreadableFeedError(
            f"feed {feed.name}: {' '.join(reasons)[:2000]}"
        ) from error


@dataclass(frozen=True)
class CsvFolders:
    """A feed source backed by CSV directories under `base_path`."""

    spark: SparkSession
    base_path: str

    def folder(self, feed: Feed) -> str:
        """Return the directory containing the feed's files."""
        return f"{self.base_path.rstrip('/')}/{feed.name}"

    def has_files(self, feed: Feed) -> bool:
        """Return whether the feed has any CSV files."""
        return FileSystem(self.spark).matches(self._pattern(feed))

    def records(self, feed: Feed) -> DataFrame:
        """Read the feed's `*.csv` files, with declared columns first and extra columns last.

        Empty fields and missing columns are null. A missing directory raises an error. Manually
        maintained feeds are read as strings, to be cast after ID validation; exported feeds are
        returned typed.
        """
        if not FileSystem(self.spark).exists(self.folder(feed)):
            raise FileNotFoundError(
                f"feed {feed.name} has no folder at {self.folder(feed)}"
            )
        if not self.has_files(feed):
            return _align_to_feed_schema(self.spark.range(0).select(), feed)
        pattern = self._pattern(feed)
        with default_settings(self.spark, _IGNORE_SINK_METADATA_SETTINGS):
            if not feed.hand_kept:
                read_fn = self._read_free_text if feed.free_text else self._read_lines
                return _infer_unknown_columns(
                    _align_to_feed_schema(read_fn(feed), feed), feed
                )
            files_df = self.spark.read.text(pattern, wholetext=True)
        return _read_strings_by_header(
            files_df.selectExpr("_metadata.file_path", "value AS content"), feed
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the feed's `*.csv` files. Each file must appear atomically, e.g. via a rename.

        Exported feeds yield typed rows and must have exactly their declared columns. Manually
        maintained feeds yield one row per file, in the format `sources.landed` expects.
        """
        if feed.free_text:
            raise ValueError(
                f"feed {feed.name} cannot be streamed: its records may span lines"
            )
        pattern = self._pattern(feed)
        with default_settings(self.spark, _IGNORE_SINK_METADATA_SETTINGS):
            if not feed.hand_kept:
                return self.spark.readStream.options(**_READ_OPTIONS).csv(
                    pattern, feed.schema
                )
            files_df = self.spark.readStream.text(pattern, wholetext=True)
        return files_df.selectExpr(
            f"concat('{feed.name}/', _metadata.file_name) AS file_path",
            "_metadata.file_modification_time AS received_at",
            "value AS content",
        )

    def write(self, rows: DataFrame, feed: Feed) -> None:
        """Write a new feed directory. Values round-trip, except that empty strings become null."""
        timestamp_cols = {
            name: _format_utc_timestamp(name)
            for name, dtype in rows.dtypes
            if dtype == "timestamp"
        }
        rows.withColumns(timestamp_cols).write.options(**_DIALECT).csv(
            self.folder(feed)
        )

    def _pattern(self, feed: Feed) -> str:
        return f"{self.folder(feed)}/*.csv"

    def _read_lines(self, feed: Feed) -> DataFrame:
        def read_csv(schema: str | None = None) -> DataFrame:
            return self.spark.read.options(**_READ_OPTIONS).csv(
                self._pattern(feed), schema
            )

        column_names = read_csv().columns
        return (
            read_csv(_schema(column_names, feed))
            if column_names
            else self.spark.range(0).select()
        )

    def _read_free_text(self, feed: Feed) -> DataFrame:
        records_df = materialize(record_texts(self.spark, self._pattern(feed)))
        files_df = records_df.groupBy("file").agg(
            *named(
                header="min(struct(place, text))", is_sound=f"every({IS_WELL_QUOTED})"
            )
        )
        header_expr = (
            f"transform({split_fields('header.text')}, name -> lower(trim(name)))"
        )
        header_groups = files_df.groupBy("is_sound", *named(names=header_expr)).agg(
            *named(file="min(file)")
        )
        header_groups = header_groups.orderBy("is_sound", "file").take(2)
        if not header_groups:
            return self.spark.range(0).select()
        if not header_groups[0].is_sound:
            raise UnreadableFeedError(
                f"{header_groups[0].file} has a stray quote or line end"
            )
        if len(header_groups) > 1:
            raise UnreadableFeedError(
                f"{header_groups[1].file} does not conform to {header_groups[0].file}"
            )
        header = header_groups[0].names
        column_names = [
            f"_c{i}" if name in ("", *header[:i]) else name
            for i, name in enumerate(header)
        ]
        data_df = records_df.join(
            files_df.select("file", "header.place"), ["file", "place"], "left_anti"
        )
        fields = F.from_csv("text", _schema(column_names, feed), _READ_OPTIONS)
        return data_df.select(F.inline(F.array(fields)))


def export_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    base_path: str,
    received: Period = (None, None),
) -> CsvFolders:
    """Export each feed's snapshot, with all its columns, to a directory of multiple CSV files.

    Only rows that arrived in the `received` period are exported. Feeds without arrival timestamps
    count as initial data and are exported only if the period has no lower bound.
    """
    csv_folders = CsvFolders(spark, base_path)
    parallelism = max(spark.sparkContext.defaultParallelism, 2)

    def export_feed(feed: Feed) -> None:
        if feed.hand_kept:
            files_df = received_between(
                read_landed_files(spark, data_dir, feed), *received
            )
            csv_folders.write(_read_strings_by_header(files_df, feed), feed)
        elif "received_at" in feed.columns or received[0] is None:
            df = spark.read.parquet(feed.snapshot_path(data_dir))
            # CSV is much larger than Parquet, so repartition snapshots that have few partitions.
            if (num_partitions := df.rdd.getNumPartitions()) < parallelism:
                df = df.repartition(parallelism if num_partitions > 1 else 2)
            has_received_at = "received_at" in feed.columns
            csv_folders.write(
                received_between(df, *received) if has_received_at else df, feed
            )

    map_concurrently(spark, export_feed, {feed.name: feed for feed in feeds}.values())
    return csv_folders


@contextmanager
def delivered_as_csv(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    received: Period = (None, None),
) -> Iterator[CsvFolders]:
    """Export snapshots to temporary CSV directories. Load them before the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield export_feeds(spark, data_dir, feeds, temp_dir, received)


def _format_utc_timestamp(name: str) -> Column:
    """Format a timestamp like `2024-02-01T09:30:00Z`, with fractional seconds only if nonzero."""
    utc_expr = f"timestampadd(MICROSECOND, unix_micros({quoted(name)}), TIMESTAMP_NTZ'1970-01-01')"
    return F.expr(f"concat(replace(string({utc_expr}), ' ', 'T'), 'Z')")


def _normalize_column_name(name: str) -> str:
    return name.strip().lower()


def _schema(names: Iterable[str], feed: Feed) -> str:
    return ", ".join(
        f"{quoted(name)} {feed.columns.get(_normalize_column_name(name), 'string')}"
        for name in names
    )


def _infer_unknown_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Cast undeclared columns to inferred types, skipping the extra scan if there are none."""
    if not (
        unknown_cols := [name for name in rows.columns if name not in feed.columns]
    ):
        return rows
    [dtypes] = rows.agg(
        *(inferred_type(quoted(name)) for name in unknown_cols)
    ).collect()
    column_types = zip(unknown_cols, dtypes, strict=True)
    return rows.withColumns(
        {name: as_inferred(quoted(name), dtype) for name, dtype in column_types}
    )


def _read_strings_by_header(files_df: DataFrame, feed: Feed) -> DataFrame:
    extra_cols = [name for name in header_names(files_df) if name not in feed.columns]
    return text_records(files_df, [*feed.columns, *extra_cols]).select("text.*")


def _align_to_feed_schema(rows: DataFrame, feed: Feed) -> DataFrame:
    null_defaults = {
        name: f"CAST(NULL AS {'string' if feed.hand_kept else dtype})"
        for name, dtype in feed.columns.items()
    }
    source_cols: dict[str, Column] = {}
    for name in rows.columns:
        source_cols.setdefault(_normalize_column_name(name), F.col(quoted(name)))
    return rows.select(*named(**{**null_defaults, **source_cols}))
