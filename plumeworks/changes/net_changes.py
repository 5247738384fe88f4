"""Compute per-commit net changes to current state from a raw change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumeworks.changes.current_state import IS_DELETE, ChangeFeed
from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.versions import build_change_feed


def compute_net_changes(
    feed: ChangeFeed, changes: DataFrame, commit_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and update pre/post-images of `value_cols` for each commit.

    `commit_col` identifies the commit in which a change arrived. Duplicates, stale late-arriving
    changes and changes reverted within a commit produce no output. No snapshot is built: each
    key has at most one row per commit that touched it, which also bounds its window size.
    """
    latest_per_commit = (
        changes.filter(feed.usable)
        .groupBy(commit_col, feed.key)
        .agg(*named(change=f"max(struct({', '.join(feed.order)}))"))
    )

    def latest_change_sql(frame_end: str) -> str:
        frame = (
            f"ORDER BY {commit_col} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
        return f"max(change) OVER (PARTITION BY {feed.key} {frame})"

    def state_sql(change_col: str) -> str:
        fields = ", ".join(f"{change_col}.{name}" for name in value_cols)
        return f"if({change_col} IS NULL OR {change_col}.{IS_DELETE}, NULL, struct({fields}))"

    change_pairs = with_columns(
        latest_per_commit,
        old=latest_change_sql("1 PRECEDING"),
        new=latest_change_sql("CURRENT ROW"),
    )
    states = with_columns(change_pairs, old=state_sql("old"), new=state_sql("new"))
    return build_change_feed(states, [commit_col, feed.key], "old", "new")
