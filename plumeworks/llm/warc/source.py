"""The `warc` data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Each row is one WARC record. `file` and `offset` give its location and `headers` holds all its
headers. The content block is split into `http_headers` (for HTTP messages) and `payload`. Every
other column maps to one header, e.g. `target_uri` to `WARC-Target-URI` or `page_id` to `Page-Id`.
Filters on header columns can be evaluated before the block is read, and blocks are skipped when
the schema has no block columns.

Files are opened through `pyarrow.fs`, so a path may be local, HDFS, S3 or GCS.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from plumeworks.llm.warc.records import (
    BLANK_LINE,
    Record,
    WarcError,
    encode_record,
    gzip_member,
    read_records,
)

SCHEMA = """file string, offset long, record_type string, record_id string, date string,
    target_uri string, content_type string, content_length long, payload_digest string,
    refers_to string, headers map<string, string>, http_headers string, payload binary"""

# Standard WARC header names that cannot be derived from the column name.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
_BLOCK_COLUMNS = {"http_headers", "payload"}
_NON_HEADER_COLUMNS = {"file", "offset", "headers", *_BLOCK_COLUMNS}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
_SUFFIXES = (".warc", ".warc.gz")
# A sidecar index lists record offsets, about _INDEX_BYTES apart, where an archive can be split.
_INDEX_SUFFIX = ".offsets"
_INDEX_BYTES = 2**20
_BATCH_BYTES = 2**22
_BUFFER_BYTES = 2**20


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown."""
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    # Spark resolves formats through the calling thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """Reads one archive or a directory tree of archives, and appends archives to a directory.

    Options: `partitionBytes` for reads (default 128 MB) and `gzipLevel` for writes (0 disables
    compression). A corrupt record fails the read with an error giving its file and offset.

    With `pushDown` set to true, the reader evaluates filters on header columns. Use such a load for
    one query only: Spark 4.1 caches the filters last pushed down to a Python source and applies
    them to every other query on the same load. `pages.read_archives` guards against this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        push_down = self.options.get("pushDown", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, partition_bytes, push_down)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or choose a new folder"
            )
        return WarcWriter(self.options["path"], int(self.options.get("gzipLevel", 1)))


@dataclass
class WarcPartition(datasource.InputPartition):
    """The (path, start, end) byte ranges read by one task, aligned to record boundaries."""

    ranges: list[tuple[str, int, int]]


class WarcReader(datasource.DataSourceReader):
    """Plans partitions from file sizes and indexes, and streams them in batches of bounded size."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, push_down: bool
    ):
        self._path = _absolute_path(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._push_down = push_down
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        if not self._push_down:
            return filters
        self._filters = [
            predicate for predicate in filters if self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def _is_on_header(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._is_on_header(predicate.child)
        column = predicate.attribute[0]
        is_string = self._schema[column].dataType == StringType()
        return column == "content_length" or (
            is_string and column not in _NON_HEADER_COLUMNS
        )

    def partitions(self) -> list[WarcPartition]:
        """Pack small files into shared partitions and split large files that have an index."""
        partitions = [WarcPartition([])]
        remaining_bytes = self._partition_bytes
        for path, start, end in self._smallest_ranges():
            if partitions[-1].ranges and end - start > remaining_bytes:
                partitions.append(WarcPartition([]))
                remaining_bytes = self._partition_bytes
            remaining_bytes -= end - start
            ranges = partitions[-1].ranges
            if ranges and ranges[-1][0] == path:
                start = ranges.pop()[1]
            ranges.append((path, start, end))
        return partitions

    def _smallest_ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = _locate(self._path)
        if filesystem.get_file_info(root).is_file:
            entries = filesystem.get_file_info([root, root + _INDEX_SUFFIX])
        else:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        for path in sorted(
            path for path in sizes if path == root or path.endswith(_SUFFIXES)
        ):
            split_offsets = []
            if sizes[path] > self._partition_bytes and path + _INDEX_SUFFIX in sizes:
                with filesystem.open_input_file(path + _INDEX_SUFFIX) as index:
                    split_offsets = [int(offset) for offset in index.read().split()]
            yield from (
                (path, start, end)
                for start, end in pairwise([0, *split_offsets, sizes[path]])
            )

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        getters = [_make_column_getter(column) for column in schema.names]
        columns, batch_bytes = [[] for _ in getters], 0
        for path, record in self._records(partition):
            for column, getter in zip(columns, getters, strict=True):
                column.append(getter(path, record))
            batch_bytes += len(record.block or b"") + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(columns, schema=schema)
                columns, batch_bytes = [[] for _ in getters], 0
        if batch_bytes:
            yield pa.record_batch(columns, schema=schema)

    def _records(self, partition: WarcPartition) -> Iterator[tuple[str, Record]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)

        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                _evaluate_filter(predicate, headers) for predicate in self._filters
            )

        filesystem, _ = _locate(self._path)
        for path, start, end in partition.ranges:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as stream:
                records = read_records(
                    stream, start, end, lambda h: needs_block and matches_filters(h)
                )
                try:
                    for record in records:
                        if record.block is not None or matches_filters(record.headers):
                            yield path, record
                except WarcError as error:
                    raise WarcError(f"{path} is damaged {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The final paths of the files written by a successful task attempt."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one archive and its index per task.

    Files keep an `.open` suffix, which readers ignore, until the job commits. Output from failed or
    redundant speculative attempts is never renamed, so each record is published exactly once.
    """

    def __init__(self, path: str, gzip_level: int):
        self._path = _absolute_path(path)
        self._gzip_level = gzip_level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        if (first_record := next(records, None)) is None:
            return WarcCommitMessage([])
        filesystem, output_dir = _locate(self._path)
        filesystem.create_dir(output_dir)
        path = f"{output_dir}/{uuid.uuid4().hex}{_SUFFIXES[self._gzip_level > 0]}"
        offset, split_offsets = 0, [0]
        with filesystem.open_output_stream(
            f"{path}.open", None, _BUFFER_BYTES
        ) as archive:
            for record in chain([first_record], records):
                if offset >= split_offsets[-1] + _INDEX_BYTES:
                    split_offsets.append(offset)
                offset += archive.write(record)
        with filesystem.open_output_stream(f"{path}{_INDEX_SUFFIX}.open") as index:
            index.write(
                "".join(
                    f"{split_offset}\n" for split_offset in split_offsets[1:]
                ).encode()
            )
        return WarcCommitMessage([path + _INDEX_SUFFIX, path])

    def _encode(self, row: dict) -> bytes:
        column_headers = (
            (_header_name(name), row[name])
            for name in row
            if name not in _NON_HEADER_COLUMNS
        )
        headers = {
            name.lower(): (name, str(value))
            for name, value in chain(row.get("headers") or (), column_headers)
            if value is not None and name.lower() != "content-length"
        }
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = row["http_headers"].encode("latin-1") + BLANK_LINE + block
        record = encode_record(dict(headers.values()), block)
        return gzip_member(record, self._gzip_level) if self._gzip_level else record

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _locate(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.open", path)


def _absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _header_value(column: str, headers: dict[str, str]) -> str | int | None:
    value = headers.get(_header_name(column).lower())
    return int(value) if column == "content_length" else value


def _evaluate_filter(
    predicate: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a filter with SQL null semantics: comparing a missing header returns None."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(predicate.attribute[0], headers)
    if compare := _COMPARISONS.get(type(predicate)):
        return None if value is None else compare(value, predicate.value)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (value is None) == isinstance(predicate, datasource.IsNull)


def _make_column_getter(column: str) -> Callable[[str, Record], object]:
    non_header_getters = {
        "file": lambda path, _: path,
        "offset": lambda _, record: record.offset,
        "headers": lambda _, record: record.headers,
        "http_headers": lambda _, record: _split_block(record)[0],
        "payload": lambda _, record: _split_block(record)[1],
    }
    return non_header_getters.get(
        column, lambda _, record: _header_value(column, record.headers)
    )


def _split_block(record: Record) -> tuple[str | None, bytes]:
    if record.headers.get("content-type", "").startswith("application/http"):
        http_headers, separator, payload = record.block.partition(BLANK_LINE)
        if separator:
            return http_headers.decode("latin-1"), payload
    return None, record.block
