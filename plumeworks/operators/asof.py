"""As-of (point-in-time) join that avoids generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.operators.aggregates import Max, Min
from plumeworks.operators.series import Series


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    latest: str | None = None,
    upcoming: str | None = None,
) -> DataFrame:
    """Join each left row to the previous and next right records for its key, as struct columns.

    `latest` names the column for the last record at or before the row's time, and `upcoming` the
    column for the first record after it. Ties are broken by the remaining columns in order:
    `latest` takes the greatest and `upcoming` the least. Null keys and times never match. Every
    left row is returned exactly once.

    Both sides are sorted into one timeline per key, so the cost does not depend on how many
    records a key has. Both are read more than once, so materialize expensive inputs.
    """
    right_value_cols = [
        name for name in right.columns if name not in (*keys, right_time_col)
    ]
    records = right.filter(all_not_null(*keys, right_time_col)).select(
        *keys,
        *named(
            **{left_time_col: right_time_col},
            _record=F.struct(right_time_col, *right_value_cols),
        ),
    )
    timeline = with_columns(
        left.unionByName(records, allowMissingColumns=True), _is_row="_record IS NULL"
    )
    left_value_cols = [
        name for name in left.columns if name not in (*keys, left_time_col)
    ]
    matched_df = Series.of(
        timeline, keys, [left_time_col, "_is_row", *left_value_cols, "_record"]
    ).running(
        timeline,
        so_far={latest: Max("_record")} if latest else None,
        from_here={upcoming: Min("_record")} if upcoming else None,
    )
    if upcoming:
        matched_df = with_columns(
            matched_df, **{upcoming: f"if({left_time_col} IS NULL, NULL, {upcoming})"}
        )
    return matched_df.filter("_is_row").drop("_is_row", "_record")
