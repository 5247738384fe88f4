"""Aggregate events over time intervals without a range join.

A range join scales with events times overlapping intervals, which explodes on a hot key. Instead,
time is split into blocks no longer than an interval. Each interval is then a suffix of one block
plus prefixes of the next few, so forward and backward running aggregates per block serve any number
of intervals. Nothing is subtracted, so an outlier outside an interval cannot affect its result.
"""

from pyspark.sql import DataFrame

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.utc import HOUR, MINUTE, floor_div
from plumeworks.operators.series import Aggregates, Series
from plumeworks.storage.scratch import materialize

_MAX_BLOCKS_PER_INTERVAL = 32
# Scheduled intervals, such as shifts, usually align with one of these bucket sizes.
_TIME_BUCKET_SIZES = (HOUR, 30 * MINUTE, 15 * MINUTE, 5 * MINUTE, MINUTE)


def aggregate_over_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    aggregates: Aggregates,
    length: int | None = None,
) -> DataFrame:
    """Add aggregates of the same key's events to each interval, or nulls if it contains none.

    `intervals` must have distinct rows and non-empty ranges from `first_micros` to `last_micros`
    (inclusive epoch microseconds). Both bounds are dropped from the result. Pass `length`, in
    microseconds, if all intervals are equally long. Both inputs are read more than once, so
    materialize expensive ones.
    """
    block_sizes, bucket_size = (
        ([length], None) if length else _choose_block_and_bucket_sizes(intervals)
    )
    block_sizes_sql = f"array({', '.join(f'{size}L' for size in block_sizes)})"
    value_exprs = {
        f"_of_{name}": aggregate.of for name, aggregate in aggregates.items()
    }
    event_values = events.filter(all_not_null(key, time_col)).select(
        key, *named(_at=f"unix_micros({time_col})", **value_exprs)
    )
    value_aggregates = {
        name: type(aggregate)(f"_of_{name}") for name, aggregate in aggregates.items()
    }
    if bucket_size:
        bucket_exprs = named(
            **{aggregate.of: aggregate.sql() for aggregate in value_aggregates.values()}
        )
        buckets = event_values.groupBy(
            key, *named(_at=f"_at - pmod(_at, {bucket_size})")
        )
        event_values = materialize(buckets.agg(*bucket_exprs))
    event_values = with_columns(event_values, _width=f"explode({block_sizes_sql})")
    event_values = with_columns(
        event_values, _block=floor_div("_at", "_width"), _place="0"
    )

    interval_cols = [
        name
        for name in intervals.columns
        if name not in ("first_micros", "last_micros")
    ]
    probes = _build_probe_rows(intervals, key, interval_cols, block_sizes_sql)
    timeline = event_values.unionByName(probes, allowMissingColumns=True)
    series = Series.of(
        timeline,
        [key, "_width", "_block"],
        ["_at", "_place", *value_exprs, "_interval"],
    )
    running_totals = series.running(
        timeline,
        so_far={
            f"_head_{name}": aggregate for name, aggregate in value_aggregates.items()
        },
        from_here={
            f"_tail_{name}": aggregate for name, aggregate in value_aggregates.items()
        },
    )
    merge_exprs = {
        name: aggregate.merge(f"if(_place < 0, _tail_{name}, _head_{name})")
        for name, aggregate in aggregates.items()
    }
    return (
        running_totals.filter("_place != 0")
        .groupBy(*named(**{name: f"_interval.{name}" for name in interval_cols}))
        .agg(*named(**merge_exprs))
    )


def _build_probe_rows(
    intervals: DataFrame, key: str, interval_cols: list[str], block_sizes_sql: str
) -> DataFrame:
    """Build one probe row per interval and block.

    A probe sorts before the interval's events in its first block, and after them in later blocks.
    """
    eligible_sizes = (
        f"filter({block_sizes_sql}, width -> width <= last_micros - first_micros + 1)"
    )
    sized_intervals = with_columns(intervals, _width=f"array_max({eligible_sizes})")
    block_ranges = with_columns(
        sized_intervals,
        _first_block=floor_div("first_micros", "_width"),
        _last_block=floor_div("last_micros", "_width"),
    )
    return with_columns(
        block_ranges, _block="explode(sequence(_first_block, _last_block))"
    ).select(
        key,
        "_width",
        "_block",
        *named(
            _at="if(_block = _first_block, first_micros, last_micros)",
            _place="if(_block = _first_block, -1, 1)",
            _interval=f"struct({', '.join(interval_cols)})",
        ),
    )


def _choose_block_and_bucket_sizes(
    intervals: DataFrame,
) -> tuple[list[int], int | None]:
    """Choose the fewest block sizes that suit all intervals, and the largest aligned bucket size.

    Events are sorted once per block size. Events in the same bucket belong to the same intervals,
    so they can be pre-aggregated before the shuffle.
    """
    alignment_checks = ", ".join(
        f"every(first_micros % {size} = 0 AND (last_micros + 1) % {size} = 0)"
        for size in _TIME_BUCKET_SIZES
    )
    by_magnitude = (
        with_columns(intervals, _length="last_micros - first_micros + 1")
        .groupBy(*named(magnitude="floor(log2(_length))"))
        .agg(*named(shortest="min(_length)", on_ticks=f"array({alignment_checks})"))
        .collect()
    )
    block_sizes: list[int] = []
    for length in sorted(row.shortest for row in by_magnitude):
        if not block_sizes or 2 * length > block_sizes[-1] * _MAX_BLOCKS_PER_INTERVAL:
            block_sizes.append(length)
    bucket_sizes = (
        size
        for i, size in enumerate(_TIME_BUCKET_SIZES)
        if all(row.on_ticks[i] for row in by_magnitude)
    )
    return block_sizes or [1], next(bucket_sizes, None)
