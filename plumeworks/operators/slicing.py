"""Range partitioning of hot keys into consecutive slices of roughly equal size.

Spark runs a window partition in one task, and adaptive query execution (AQE) does not split it.
One pass over the key columns detects skew that would cause a straggler. If there is any, a sample
provides boundaries along the sort order, so a key is split evenly even when its rows share one
hour, one timestamp or a null timestamp. Boundaries affect only task assignment, never the results.

Each boundary is an overlap region: a short range between two sampled rows that contains enough
sampled rows to guarantee a length of at least `OVERLAP_ROWS`. Replicating the region to both
adjacent slices lets a window lag or lead that far without data from another task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plumeworks.functions.columns import with_columns, named

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_lent"
OVERLAP_ROWS = 3

HOT_KEY_ROWS_SETTING = "spark.plumeworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.plumeworks.taskRows"
DEFAULT_TASK_ROWS = 500_000

_MAX_SKEW_RATIO = 1.5
_SLICES_PER_PARTITION = 16
_SLICES_PER_HOT_KEY = 4
_SLICES_PER_TASK = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 64
# Timestamp and id usually identify a row, so the first sample avoids reading other sort columns.
_LEADING_COLUMNS = 2
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points for hot keys: at most `_MAX_SLICES` overlap regions, for any input size."""

    keys: tuple[str, ...]
    # A row's keys and leading sort columns, as a struct.
    position: Column
    # The sorted start and end positions of the overlap regions.
    bounds: Column
    n_bounds: int
    is_hot: Column
    # Matches duplicate-heavy keys, if any: their equal rows fill whole slices and cannot be split.
    is_flooded: Column | None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id. An overlap region belongs to the preceding slice."""
        indexed_df = self._with_bounds_passed(df)
        return with_columns(indexed_df, **{SLICE_COLUMN: "int(_passed div 2)"}).drop(
            "_passed"
        )

    def overlap(self, df: DataFrame, ahead: bool) -> DataFrame:
        """Add slice ids like `assign`, but replicate overlap rows to both adjacent slices.

        `OVERLAP_COLUMN` flags the copy in the later slice, or in the earlier one if `ahead` is set.
        """
        slice_ids = "explode(sequence(int(_passed div 2), int((_passed + 1) div 2)))"
        primary_slice = "(_passed + 1) div 2" if ahead else "_passed div 2"
        replicated_df = with_columns(
            self._with_bounds_passed(df), **{SLICE_COLUMN: slice_ids}
        )
        return with_columns(
            replicated_df, **{OVERLAP_COLUMN: f"{SLICE_COLUMN} != {primary_slice}"}
        ).drop("_passed")

    def slices(self, spark: SparkSession) -> DataFrame:
        """Return the keys and slice id of every hot-key slice. Some slices appear twice."""
        bounds_df = spark.range(1, numPartitions=1).select(F.posexplode(self.bounds))
        return bounds_df.selectExpr(
            *(f"col.{key}" for key in self.keys),
            f"int((pos + 1) div 2) AS {SLICE_COLUMN}",
        )

    def _with_bounds_passed(self, df: DataFrame) -> DataFrame:
        """Count the bounds at or before each row, using a codegen-compatible binary search."""
        df = with_columns(df, _position=F.when(self.is_hot, self.position), _passed="0")
        position = F.col("_position")
        index = F.col("_passed")
        for power in reversed(range(self.n_bounds.bit_length())):
            next_index = index + 2**power
            is_at_or_after = position >= F.try_element_at(self.bounds, next_index)
            df = df.withColumn(
                "_passed", F.when(is_at_or_after, next_index).otherwise(index)
            )
        return df.drop("_position")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which splitting a key costs more than it saves."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of series rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data by key, so that AQE does not coalesce it."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def count_partition_rows(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the row count of each non-empty partition that a shuffle by `keys` would produce."""
    partition_id = F.expr(
        f"pmod(hash({', '.join(keys)}), {get_shuffle_partitions(df.sparkSession)})"
    )
    return [n_rows for _, n_rows in df.groupBy(partition_id).count().collect()]


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_sizes: Sequence[int] | None = None,
) -> SliceBoundaries | None:
    """Return slice boundaries for keys that are too large for one task, or None if there are none.

    Keys are split when the largest shuffle partition would exceed the average by 50% or by one
    task's target row count, and also by more than the hot-key threshold. Pass the result of
    `count_partition_rows` as `partition_sizes` if it is already available.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    hot_key_threshold = get_hot_key_threshold(spark)
    partition_sizes = (
        count_partition_rows(df, keys) if partition_sizes is None else partition_sizes
    )
    total_rows = sum(partition_sizes)
    rows_per_task = get_rows_per_task(spark)
    avg_size = total_rows / n_partitions
    skew_threshold = min(_MAX_SKEW_RATIO * avg_size, avg_size + rows_per_task)
    if max(partition_sizes, default=0) <= max(
        skew_threshold, avg_size + hot_key_threshold
    ):
        return None

    rows_per_slice = max(
        min(
            total_rows // (n_partitions * _SLICES_PER_PARTITION),
            rows_per_task // _SLICES_PER_TASK,
        ),
        total_rows // _MAX_SLICES,
        hot_key_threshold // _SLICES_PER_HOT_KEY,
        OVERLAP_ROWS + 1,
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_hash = F.expr(f"xxhash64({', '.join(keys)})")
    for sort_columns in dict.fromkeys([tuple(order[:_LEADING_COLUMNS]), tuple(order)]):
        position = F.struct(*keys, *sort_columns)
        positions_df = df.select(*keys, *named(_position=position, _key_hash=key_hash))
        slices = _find_full_slices(
            positions_df.sample(samples_per_slice / rows_per_slice, seed=0),
            keys,
            samples_per_slice,
        )
        duplicate_heavy_hashes = {
            row.key_hash for row in slices if row.n_samples > 2 * samples_per_slice
        }
        if not duplicate_heavy_hashes:
            break

    overlaps = [row for row in slices if row.seam_end is not None]
    if not overlaps and not duplicate_heavy_hashes:
        return None
    bounds = [bound for row in overlaps for bound in (row.seam_start, row.seam_end)]
    bounds_type = ArrayType(positions_df.schema["_position"].dataType)
    return SliceBoundaries(
        keys=tuple(keys),
        position=position,
        bounds=F.from_json(F.lit(f"[{','.join(bounds)}]"), bounds_type, _JSON_OPTIONS),
        n_bounds=len(bounds),
        is_hot=key_hash.isin(sorted({row.key_hash for row in overlaps})),
        is_flooded=(
            key_hash.isin(sorted(duplicate_heavy_hashes))
            if duplicate_heavy_hashes
            else None
        ),
    )


def _find_full_slices(
    sample_df: DataFrame, keys: Sequence[str], slice_size: int
) -> list[Row]:
    """Group each key's sample into slices of `slice_size` distinct positions.

    Each slice ends in an overlap region. Only slices with at least `slice_size` sampled rows are
    returned, which bounds the result size.
    """
    rank = f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY _position) - 1"

    def get_position_json(offset: int) -> Column:
        position = F.expr(f"max(if(_rank % {slice_size} = {offset}, _position, NULL))")
        return F.to_json(position, _JSON_OPTIONS)

    return (
        with_columns(sample_df, _rank=rank)
        .groupBy(*keys, *named(_number=f"_rank div {slice_size}"))
        .agg(
            *named(
                key_hash="max(_key_hash)",
                n_samples="count(*)",
                seam_start=get_position_json(slice_size - 1 - OVERLAP_ROWS),
                seam_end=get_position_json(slice_size - 1),
            )
        )
        .filter(f"n_samples >= {slice_size}")
        .orderBy(*keys, "_number")
        .select("key_hash", "n_samples", "seam_start", "seam_end")
        .take(2 * _MAX_SLICES)
    )
