"""Latest-record deduplication, snapshot comparison and change feed generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumeworks.functions.columns import (
    Expression,
    with_columns,
    named,
    quoted,
    union_all,
)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Expression
) -> DataFrame:
    """Return each key's latest row by `order`, breaking ties on other columns; nulls sort lowest.

    Columns named in `totals` are aggregated over all the key's rows instead. Partial aggregation
    reduces a key with many versions to one row per task before the shuffle. Reapplying the function
    to its own results is equivalent to a single pass over all rows.
    """
    tiebreakers = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    latest_expr = f"max(struct({', '.join([*order, *tiebreakers])}))"
    latest_df = rows.groupBy(*keys).agg(*named(_latest=latest_expr, **totals))
    return latest_df.select(*keys, "_latest.*", *totals).select(*rows.columns)


def build_change_feed(
    pairs_df: DataFrame, keys: Sequence[str], before: str, after: str
) -> DataFrame:
    """Convert before/after states (structs, null when absent) into change feed rows.

    Inserts and deletes emit one row, updates a preimage and a postimage, and unchanged pairs none.
    """

    def build_image_expr(change_type: str, state: str) -> str:
        return f"struct('{change_type}' AS change_type, {state} AS state)"

    images_expr = f"""
        CASE WHEN {before} IS NULL THEN array({build_image_expr("insert", after)})
             WHEN {after} IS NULL THEN array({build_image_expr("delete", before)})
             ELSE array({build_image_expr("update_preimage", before)}, {build_image_expr("update_postimage", after)})
        END"""
    changed_df = pairs_df.filter(f"NOT ({before} <=> {after})")
    return changed_df.selectExpr(*keys, f"inline({images_expr})").select(
        *keys, "change_type", "state.*"
    )


def join_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Pair two snapshots by key, returning values as `old` and `new` structs (null when absent).

    Keys must be unique within each snapshot. Key matching is null-safe.
    """
    state_expr = f"struct({', '.join(value_columns)})"
    combined_df = old_df.selectExpr(*keys, f"{state_expr} AS old").unionByName(
        new_df.selectExpr(*keys, f"{state_expr} AS new"), allowMissingColumns=True
    )
    return combined_df.groupBy(*keys).agg(*named(old="max(old)", new="max(new)"))


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with `_gain` as new count minus old count."""
    signed_df = union_all(
        [with_columns(new_df, _gain="1"), with_columns(old_df, _gain="-1")]
    )
    group_columns = [quoted(name) for name in signed_df.columns if name != "_gain"]
    return (
        signed_df.groupBy(*group_columns)
        .agg(*named(_gain="sum(_gain)"))
        .filter("_gain != 0")
    )
