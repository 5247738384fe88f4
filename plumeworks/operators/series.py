"""Ordered window functions that stay parallel under key skew.

Without hot keys, every method uses a plain Spark window. Hot keys are split into slices, and the
window runs on each slice with the context it needs from the others: overlapping rows or partial
aggregates. Each row is still shuffled only once. Only duplicate-heavy keys need an extra shuffle,
which counts their duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import Expression, with_columns, named, union_all
from plumeworks.operators.aggregates import Aggregate
from plumeworks.operators.copies import (
    DUPLICATE_COUNT_COLUMN,
    expand_first_duplicates,
    collapse_duplicates,
    expand_remaining_duplicates,
)
from plumeworks.operators.joins import join_null_safe
from plumeworks.operators.slicing import (
    OVERLAP_COLUMN,
    OVERLAP_ROWS,
    SLICE_COLUMN,
    SliceBoundaries,
    find_slice_boundaries,
    count_partition_rows,
    get_shuffle_partitions,
    get_rows_per_task,
)
from plumeworks.storage.scratch import materialize

Aggregates = Mapping[str, Aggregate]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, ascending with nulls first.

    Rows that tie on the sort order should be exact duplicates. The methods accept any DataFrame
    with these columns, so slice boundaries computed on a raw table can be reused on derived data.
    `preceding` and `following` also require every row the series was profiled on to be present.
    If `keeps_slices` is set, their results can be grouped by `partition` without a shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None = None
    n_rows: int = 0
    keeps_slices: bool = False

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Profile the key distribution of `rows` and compute slice boundaries for hot keys."""
        partition_sizes = count_partition_rows(rows, keys)
        return cls(
            tuple(keys),
            tuple(order),
            find_slice_boundaries(rows, keys, order, partition_sizes),
            sum(partition_sizes),
        )

    def derived(
        self, rows: DataFrame, order: Sequence[str] | None = None
    ) -> tuple["Series", DataFrame]:
        """Return a series and DataFrame for expensive derived rows, optionally in a new order.

        Derived rows can only have a hot key if this series has one, so they are materialized and
        profiled again only in that case.
        """
        order = tuple(order or self.order)
        if self.cuts is None:
            return Series(self.keys, order, n_rows=self.n_rows), rows
        rows = materialize(rows.drop(SLICE_COLUMN))
        return Series.of(rows, self.keys, order), rows

    @property
    def partition(self) -> tuple[str, ...]:
        """The window partition columns: the keys, plus the slice id if there are hot keys."""
        return (*self.keys, SLICE_COLUMN) if self.cuts else self.keys

    @property
    def _is_flooded(self) -> Column | None:
        return self.cuts.is_flooded if self.cuts else None

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice id column if `partition` requires it and it is missing."""
        return (
            self.cuts.assign(rows)
            if self.cuts and SLICE_COLUMN not in rows.columns
            else rows
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition the `sliced` rows of a large series based on its row count.

        Adaptive query execution (AQE) sizes tasks by compressed bytes, so one task can end up
        sorting millions of narrow rows. Only series that fit in one task per core are left to AQE.
        """
        spark = rows.sparkSession
        n_tasks = -(-self.n_rows // get_rows_per_task(spark))
        if n_tasks <= min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        ):
            return rows
        return rows.repartition(n_tasks, *self.partition)

    def points(self, rows: DataFrame, **aggregates: Expression) -> DataFrame:
        """Aggregate to one row per key and sort position, partitioned for the next window."""
        rows = self.sliced(rows)
        if self._is_flooded is None:
            rows = self.spread(rows.repartition(*self.partition))
        return rows.groupBy(*self.partition, *self.order).agg(*named(**aggregates))

    def preceding(self, rows: DataFrame, **offsets: tuple[str, int]) -> DataFrame:
        """Add lag columns, e.g. `before=("level", 1)`; null if there is no such row."""
        return self._neighbours(rows, offsets, ahead=False)

    def following(self, rows: DataFrame, **offsets: tuple[str, int]) -> DataFrame:
        """Add lead columns, e.g. `after=("level", 1)`; null if there is no such row."""
        return self._neighbours(rows, offsets, ahead=True)

    def running(
        self,
        rows: DataFrame,
        so_far: Aggregates | None = None,
        from_here: Aggregates | None = None,
        overall: Aggregates | None = None,
    ) -> DataFrame:
        """Add cumulative (`so_far`), reverse cumulative (`from_here`) and `overall` aggregates.

        All are computed per key. The first two include the current row and its ties.
        """
        so_far = so_far or {}
        from_here = from_here or {}
        overall = overall or {}
        count_column = None if self._is_flooded is None else DUPLICATE_COUNT_COLUMN
        if count_column:
            deduplicated_df = materialize(
                collapse_duplicates(rows.filter(self._is_flooded))
            )
            rows = with_columns(
                rows.filter(~self._is_flooded), **{DUPLICATE_COUNT_COLUMN: "1L"}
            ).unionByName(deduplicated_df)
        rows = self.sliced(rows)
        windows = (
            (so_far, _over_clause(self.partition, self.order)),
            (overall, _over_clause(self.partition)),
            (from_here, _over_clause(self.partition, self.order, descending=True)),
        )
        windowed_df = with_columns(
            self.spread(rows),
            **{
                name: f"{aggregate.sql(count_column)} {window}"
                for aggregates, window in windows
                for name, aggregate in aggregates.items()
            },
        )
        if self.cuts is None:
            return windowed_df

        all_aggregates = {**so_far, **from_here, **overall}
        cross_slice_exprs = {
            **self._from_other_slices(
                {**so_far, **overall}, "_before", descending=False
            ),
            **self._from_other_slices(
                {**from_here, **overall}, "_after", descending=True
            ),
        }
        totals_df = self._slice_totals(rows, all_aggregates, count_column)
        # Safe to broadcast: at most two rows per overlap region, and the region count is bounded.
        cross_slice_df = F.broadcast(
            totals_df.select(*self.partition, *named(**cross_slice_exprs))
        )
        combined_exprs = {name: name for name in all_aggregates}
        for name, aggregate in all_aggregates.items():
            for partial_column in (f"_before_{name}", f"_after_{name}"):
                if partial_column in cross_slice_exprs:
                    combined_exprs[name] = aggregate.combine(
                        combined_exprs[name], partial_column
                    )
        joined_df = join_null_safe(windowed_df, cross_slice_df, self.partition, "left")
        result_df = with_columns(joined_df, **combined_exprs).drop(
            SLICE_COLUMN, *cross_slice_exprs
        )
        return (
            result_df.drop(DUPLICATE_COUNT_COLUMN).unionByName(
                expand_remaining_duplicates(result_df, after=1)
            )
            if count_column
            else result_df
        )

    def _neighbours(
        self, rows: DataFrame, offsets: Mapping[str, tuple[str, int]], ahead: bool
    ) -> DataFrame:
        max_offset = max(offset for _, offset in offsets.values())
        if max_offset > OVERLAP_ROWS:
            raise ValueError(f"a series cannot look further than {OVERLAP_ROWS} rows")
        if self._is_flooded is None:
            return self._shifted(rows, offsets, ahead)
        # Duplicates beyond the first `max_offset` only see identical rows, so they skip the window.
        deduplicated_df = collapse_duplicates(rows.filter(self._is_flooded))
        window_input_df = rows.filter(~self._is_flooded).unionByName(
            expand_first_duplicates(deduplicated_df, max_offset)
        )
        current_row_exprs = {name: expr for name, (expr, _) in offsets.items()}
        remaining_df = with_columns(
            expand_remaining_duplicates(deduplicated_df, after=max_offset),
            **current_row_exprs,
        )
        return union_all([self._shifted(window_input_df, offsets, ahead), remaining_df])

    def _shifted(
        self, rows: DataFrame, offsets: Mapping[str, tuple[str, int]], ahead: bool
    ) -> DataFrame:
        function = "lead" if ahead else "lag"
        window = _over_clause(self.partition, self.order)
        offset_exprs = {
            name: f"{function}({expr}, {offset}) {window}"
            for name, (expr, offset) in offsets.items()
        }
        if self.cuts is None:
            return with_columns(self.spread(rows), **offset_exprs)
        overlapping_df = with_columns(
            self.spread(self.cuts.overlap(rows, ahead)), **offset_exprs
        )
        result_df = overlapping_df.filter(f"NOT {OVERLAP_COLUMN}").drop(OVERLAP_COLUMN)
        return result_df if self.keeps_slices else result_df.drop(SLICE_COLUMN)

    def _slice_totals(
        self, rows: DataFrame, aggregates: Aggregates, count_column: str | None
    ) -> DataFrame:
        """Return one row of partial aggregates per hot-key slice, even if it has no values."""
        has_value = " OR ".join(
            f"({aggregate.of}) IS NOT NULL" for aggregate in aggregates.values()
        )
        grouped = (
            rows.filter(self.cuts.is_hot).filter(has_value).groupBy(*self.partition)
        )
        totals_df = grouped.agg(
            *named(
                **{
                    name: aggregate.sql(count_column)
                    for name, aggregate in aggregates.items()
                }
            )
        )
        all_slices = union_all(
            [totals_df, self.cuts.slices(rows.sparkSession)]
        ).groupBy(*self.partition)
        return all_slices.agg(
            *named(
                **{
                    name: aggregate.merge(name)
                    for name, aggregate in aggregates.items()
                }
            )
        )

    def _from_other_slices(
        self, aggregates: Aggregates, prefix: str, descending: bool
    ) -> dict[str, str]:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = _over_clause(self.keys, [SLICE_COLUMN], descending, frame)
        return {
            f"{prefix}_{name}": f"{aggregate.merge(name)} {window}"
            for name, aggregate in aggregates.items()
        }


def _over_clause(
    partition_columns: Sequence[str],
    order: Sequence[str] = (),
    descending: bool = False,
    frame: str = "",
) -> str:
    sort_columns = ", ".join(f"{name} DESC" if descending else name for name in order)
    order_clause = f"ORDER BY {sort_columns}" if sort_columns else ""
    return f"OVER (PARTITION BY {', '.join(partition_columns)} {order_clause} {frame})"
