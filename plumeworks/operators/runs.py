"""Find runs of consecutive points in a series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.series import Aggregates, Series
from plumeworks.operators.slicing import SLICE_COLUMN


def find_runs(
    series: Series,
    points: DataFrame,
    state: Sequence[str] = (),
    max_gap: int | None = None,
    totals: Aggregates | None = None,
    keep: str = "true",
) -> DataFrame:
    """Return one row per maximal run of consecutive points, filtered by the `keep` predicate.

    The series must be ordered by a single timestamp, and `points` must be unique by key and time.
    A run ends when a `state` column changes (using null-safe equality) or at a gap of more than
    `max_gap` microseconds. Returns the keys, the state, `started_at`, `ended_at` and the totals.

    Runs are first found within each slice. Only a slice's first and last runs can cross its
    boundaries, so only those are merged in a second step, regardless of run length.
    """
    totals = totals or {}
    (time_col,) = series.order
    value_exprs = {name: aggregate.of for name, aggregate in totals.items()}
    merge_exprs = {name: aggregate.merge(name) for name, aggregate in totals.items()}
    spans = series.spread(series.sliced(points)).select(
        *series.partition,
        *state,
        *named(started_at=time_col, ended_at=time_col, **value_exprs),
    )
    runs = merge_spans(spans, series.partition, state, max_gap, merge_exprs)
    if series.cuts is not None:
        slice_window = (
            f"OVER (PARTITION BY {', '.join(series.partition)} ORDER BY started_at)"
        )
        is_interior = f"lag(true) {slice_window} AND lead(true) {slice_window}"
        flagged_runs = with_columns(
            runs, _alone=f"CASE WHEN {is_interior} THEN started_at END"
        )
        candidates = flagged_runs.filter(f"_alone IS NULL OR ({keep})")
        partition_cols = (*series.keys, "_alone")
        runs = merge_spans(
            candidates, partition_cols, state, max_gap, merge_exprs, across=SLICE_COLUMN
        )
    return runs.drop("_alone").filter(keep)


def merge_spans(
    spans: DataFrame,
    partition_cols: Sequence[str],
    state: Sequence[str],
    max_gap: int | None,
    aggregates: dict[str, str],
    across: str | None = None,
) -> DataFrame:
    """Merge consecutive, non-overlapping spans (`started_at` to `ended_at`) of the same run.

    Each partition is processed by a single task, so the caller must ensure it is small. If `across`
    is set, two spans are merged only if they differ in that column.
    """
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    merge_conditions = [
        "_before IS NOT NULL",
        *(f"_before.{name} <=> {name}" for name in state),
    ]
    lag_cols = ["ended_at", *state]
    if max_gap is not None:
        merge_conditions.append(
            f"unix_micros(started_at) - unix_micros(_before.ended_at) <= {max_gap}"
        )
    if across is not None:
        merge_conditions.append(f"_before.{across} != {across}")
        lag_cols.append(across)
    run_start_count = F.expr(f"count_if(NOT ({' AND '.join(merge_conditions)}))")
    return (
        spans.withColumn("_before", F.lag(F.struct(*lag_cols)).over(window))
        .withColumn(
            "_run",
            run_start_count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "_run", *state)
        .agg(
            *named(started_at="min(started_at)", ended_at="max(ended_at)", **aggregates)
        )
        .drop("_run")
    )
