"""Versioned Parquet tables that use write-audit-publish, so readers never see partial writes.

Each load is staged in its own directory and becomes visible only when a small version manifest
lists it alongside the earlier directories that are still active. The manifest also records the
batch number, so data and progress are committed atomically and a failed job can simply be rerun.
A table supports one writer at a time, and nothing is ever deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeworks.functions.columns import union_all
from plumeworks.functions.utc import utc_date
from plumeworks.session import TABLE_SETTINGS, default_settings
from plumeworks.storage.files import FileSystem
from plumeworks.storage.parquet import write_parquet

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = "all"
_FEW_PARTITIONS = 16
# Below this average row count, small files cost more than the shuffle needed to combine them.
_MIN_FILE_ROWS = 2000
# Per-file overhead is roughly constant, so even small loads are spread across tasks.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Except on object stores, listing this many directories on the driver is faster than a Spark job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}

Partitioning = Callable[[], Column]


def by_day(timestamp_col: str) -> Partitioning:
    """Partition by UTC day, with names like `2024-02-01`."""
    return lambda: utc_date(timestamp_col)


def by_week(timestamp_col: str) -> Partitioning:
    """Partition by UTC week. Late data affects only a few partitions, however long the history."""
    return lambda: F.trunc(utc_date(timestamp_col), "week")


def by_month(timestamp_col: str) -> Partitioning:
    """Partition by UTC month."""
    return lambda: F.trunc(utc_date(timestamp_col), "month")


def by_range(key: str, width: int, num_partitions: int = 4096) -> Partitioning:
    """Partition time-ordered IDs into ranges of `width`.

    Ranges wrap around at `num_partitions`, so sparse IDs cannot create too many partitions.
    """
    return lambda: F.expr(f"pmod({key} div {width}, {num_partitions})")


def by_value(expression: str) -> Partitioning:
    """Partition by the value of a date or integer expression."""
    return lambda: F.expr(expression)


def partition_name(partitioning: Partitioning) -> Column:
    """Return a column expression for each row's partition name."""
    return F.coalesce(partitioning().cast("string"), F.lit(_NULL_PARTITION))


def month_of_day(partition: str) -> str:
    """Return the name of the monthly partition that contains a daily partition."""
    return partition if partition == _NULL_PARTITION else f"{partition[:-2]}01"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, metadata and partitioning. Data is rewritten at partition granularity.

    A job's internal state tables can set `listed=False` to skip SQL catalog registration.
    """

    name: str
    comment: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    listed: bool = True

    def in_one_piece(self) -> "TableSpec":
        """Return an unpartitioned spec, for a copy that is written once and read in full."""
        return replace(self, partitioning=None)


@dataclass(frozen=True)
class StagedWrite:
    """The schema and partition directories of data that is written but not yet published."""

    schema: StructType
    folders: dict[str, str]


@dataclass(frozen=True)
class Version:
    """The manifest of a published table version."""

    number: int
    batch: int | None
    comment: str
    properties: dict[str, str]
    schema: dict
    folders: dict[str, list[str]]
    notes: dict

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is partitioned."""
        return _UNPARTITIONED not in self.folders

    def without(self, other: "Version | None") -> "Version":
        """Return a copy of this version that excludes the directories in `other`."""
        other_folders = set().union(*other.folders.values()) if other else set()
        remaining = {
            name: sorted(set(folders) - other_folders)
            for name, folders in self.folders.items()
        }
        return replace(
            self,
            folders={name: folders for name, folders in remaining.items() if folders},
        )


class UnpublishedTableError(LookupError):
    """Raised when reading a table that has no published version."""


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_cols).limit(0)


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _has_enough_rows_per_file(df: DataFrame, partition_col: str) -> bool:
    """Return whether files written without a shuffle would average at least `_MIN_FILE_ROWS`."""
    file_groups = df.select(
        F.spark_partition_id().alias("task"), partition_col
    ).groupBy("task", partition_col)
    [(mean_rows,)] = file_groups.count().agg(F.avg("count")).collect()
    return (mean_rows or 0) >= _MIN_FILE_ROWS


class Table:
    """A stateless handle to the table under `folder`. Storage is the only source of truth."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        register_in_catalog: Callable[["Table", Version], None],
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._announce = register_in_catalog
        self._files = FileSystem(spark)

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        return next(self._newest_first(), None)

    def version(self, number: int) -> Version:
        """Load the published version with the given number."""
        return Version(**json.loads(self._files.read_text(self._version_path(number))))

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return list(self._newest_first())[::-1]

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1. Batch numbers increase monotonically."""
        latest = self.latest()
        return -1 if latest is None or latest.batch is None else latest.batch

    def paths(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a version's data directories, optionally limited to the given partitions."""
        return [
            f"{self.folder}/{folder}"
            for partition, folders in version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: Version | None = None,
        initially: DataFrame | None = None,
    ) -> DataFrame:
        """Read the published rows.

        If the table is unpublished, return an empty DataFrame with the schema of `initially`, or
        raise `UnpublishedTableError` if that is not given.
        """
        version = version or self.latest()
        if version is None:
            if initially is None:
                raise UnpublishedTableError(f"{self.spec.name} has not been published")
            return initially.limit(0)
        return self._scan(version, self.paths(version, partitions))

    def as_of(self, batch: int) -> Version | None:
        """Return the latest version whose batch number is at most `batch`, if any."""
        batch_versions = (
            version for version in self._newest_first() if version.batch is not None
        )
        return next(
            (version for version in batch_versions if version.batch <= batch), None
        )

    def written_after(self, batch: int) -> Version:
        """Return the current version, limited to directories written after `batch`."""
        return self.latest().without(self.as_of(batch))

    def partitions(self) -> set[str]:
        """Return the partition names in the current version."""
        latest = self.latest()
        return set(latest.folders) if latest else set()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        if self.spec.partitioning is None:
            return {_UNPARTITIONED}
        partitions_df = df.select(partition_name(self.spec.partitioning)).distinct()
        return {name for (name,) in partitions_df.collect()}

    def stage(
        self,
        df: DataFrame,
        expected_partitions: Collection[str] | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        settled: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> StagedWrite:
        """Write `df` to a new directory that is not yet visible to readers.

        Each task writes one file per table partition in its input. Unless `expected_partitions`
        lists only a few, rows are rebalanced first, which still splits large partitions.
        `finish` runs in the write tasks, so retries do not double-count its metrics.

        `settled` holds additional rows from files that probably contain few partitions each;
        `is_clustered` indicates the same for `df`. These inputs are counted by task and partition,
        and shuffled only if they would otherwise produce small files.
        """
        folder = _new_data_path()
        path = f"{self.folder}/{folder}"
        sources = [(df, is_clustered), *([] if settled is None else [(settled, True)])]
        if self.spec.partitioning is None:
            output_df = finish(union_all(source_df for source_df, _ in sources))
            with default_settings(df.sparkSession, TABLE_SETTINGS):
                write_parquet(output_df, path)
            return StagedWrite(output_df.schema, {_UNPARTITIONED: folder})
        partition_col = _PARTITION_COLUMN
        while partition_col in df.columns:
            partition_col += "_"
        has_few_partitions = (
            expected_partitions is not None
            and len(expected_partitions) <= _FEW_PARTITIONS
        )
        with default_settings(
            df.sparkSession, TABLE_SETTINGS | _PARALLEL_WRITE_SETTINGS
        ):
            dfs_to_write, dfs_to_rebalance = [], []
            for source_df, source_is_clustered in sources:
                keyed_df = source_df.withColumn(partition_col, self.spec.partitioning())
                skip_shuffle = has_few_partitions or (
                    source_is_clustered
                    and _has_enough_rows_per_file(keyed_df, partition_col)
                )
                (dfs_to_write if skip_shuffle else dfs_to_rebalance).append(keyed_df)
            if dfs_to_rebalance:
                dfs_to_write.insert(
                    0, union_all(dfs_to_rebalance).hint("rebalance", partition_col)
                )
            output_df = finish(union_all(dfs_to_write))
            write_parquet(output_df, path, partition_col)
        prefix = f"{partition_col}="
        partition_dirs = [
            name for name in self._files.names(path) if name.startswith(prefix)
        ]
        folders = {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }
        return StagedWrite(output_df.drop(partition_col).schema, folders)

    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        batch: int | None = None,
        notes: Mapping | None = None,
    ) -> Version:
        """Commit a staged write, overwriting the partitions in `replacing` (all of them if None).

        Existing notes are carried over unless `replacing` is None.
        """
        latest = self.latest()
        previous_notes = latest.notes if latest and replacing is not None else {}
        previous_folders = latest.folders if latest and replacing is not None else {}
        if previous_folders and (_UNPARTITIONED in previous_folders) != (
            self.spec.partitioning is None
        ):
            raise ValueError(
                f"{self.spec.name} is stored with other partitions; replace it whole"
            )
        folders = {
            name: list(paths)
            for name, paths in previous_folders.items()
            if name not in replacing
        }
        for partition, folder in staged.folders.items():
            folders.setdefault(partition, []).append(folder)
        version = Version(
            number=latest.number + 1 if latest else 1,
            batch=latest.batch if latest and batch is None else batch,
            comment=self.spec.comment,
            properties=dict(self.spec.properties),
            schema=staged.schema.jsonValue(),
            folders=folders,
            notes=previous_notes | dict(notes or {}),
        )
        return self._commit(version)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> Version:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        return self.publish(self.stage(df, partitions), partitions, batch)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch unless it has already been committed."""
        if batch > self.last_batch():
            self.publish(self.stage(df), replacing=(), batch=batch)

    def compact(self) -> int:
        """Compact partitions that span multiple directories and return how many were rewritten."""
        latest = self.latest()
        fragmented_partitions = [
            name for name, folders in latest.folders.items() if len(folders) > 1
        ]
        compacted_folders = {}
        for partition in fragmented_partitions:
            folder = _new_data_path()
            df = self.read({partition}, latest).hint("rebalance")
            with default_settings(self.spark, TABLE_SETTINGS):
                write_parquet(df, f"{self.folder}/{folder}")
            compacted_folders[partition] = [folder]
        if compacted_folders:
            folders = latest.folders | compacted_folders
            self._commit(replace(latest, number=latest.number + 1, folders=folders))
        return len(compacted_folders)

    def _commit(self, version: Version) -> Version:
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}.json"
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        self._files.make_folder(f"{self.folder}/versions")
        self._files.rename(temp_path, self._version_path(version.number))
        if self.spec.listed:
            self._announce(self, version)
        return version

    def _scan(self, version: Version, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not paths:
            return empty_frame(self.spark, schema)
        has_fast_listing = urlsplit(self.folder).scheme in ("", "file", "hdfs")
        with default_settings(
            self.spark, _DRIVER_LISTING_SETTINGS if has_fast_listing else {}
        ):
            return self.spark.read.schema(schema).parquet(*paths)

    def _version_path(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"

    def _newest_first(self) -> Iterator[Version]:
        def is_unpublished(number: int) -> bool:
            return not self._files.exists(self._version_path(number))

        # Streaming jobs publish too many versions to list. Version numbers are contiguous, so
        # find the latest with an exponential search.
        upper_bound = next(
            2**exponent for exponent in count() if is_unpublished(2**exponent)
        )
        for number in range(
            bisect_left(range(1, upper_bound), True, key=is_unpublished), 0, -1
        ):
            yield self.version(number)
