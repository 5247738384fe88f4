"""Throttling to at most one row per key within a cooldown interval."""

from pyspark.sql import DataFrame

from plumeworks.functions.columns import named
from plumeworks.functions.utc import later
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.salting import split_by_key_size
from plumeworks.storage.scratch import materialize_parquet


def throttle(
    df: DataFrame, key: str, time_column: str, cooldown_micros: int
) -> DataFrame:
    """Keep each key's first row, then each row at least `cooldown_micros` after the last one kept.

    Key and timestamp must be non-null and unique together. Whether a row is kept depends on all
    earlier decisions, so small keys are scanned sequentially and hot keys use pointer doubling.
    """
    small_key_df, hot_key_df = split_by_key_size(df, key)
    accepted_df = _walk(small_key_df, key, time_column, cooldown_micros)
    return (
        accepted_df
        if hot_key_df is None
        else accepted_df.unionByName(
            _throttle_by_pointer_doubling(hot_key_df, key, time_column, cooldown_micros)
        )
    )


def _walk(df: DataFrame, key: str, time_column: str, cooldown_micros: int) -> DataFrame:
    fields = ", ".join(
        [time_column, *(name for name in df.columns if name not in (key, time_column))]
    )
    cooldown_elapsed = f"unix_micros(next.{time_column}) - unix_micros(element_at(passed, -1).{time_column}) >= {cooldown_micros}"
    scan_expr = f"""aggregate(
        queue, slice(queue, 1, 1),
        (passed, next) -> if({cooldown_elapsed}, concat(passed, array(next)), passed))"""
    collected_df = df.groupBy(key).agg(
        *named(queue=f"sort_array(collect_list(struct({fields})))")
    )
    return collected_df.selectExpr(key, f"inline({scan_expr})").select(*df.columns)


def _throttle_by_pointer_doubling(
    df: DataFrame, key: str, time_column: str, cooldown_micros: int
) -> DataFrame:
    """Link each row to the first row after its cooldown, then double the jump length each round."""
    timestamps_df = materialize_parquet(df.select(key, time_column))
    cooldowns_df = timestamps_df.selectExpr(
        "*", f"{later(time_column, cooldown_micros - 1)} AS _blocked_until"
    )
    successors_df = join_as_of(
        cooldowns_df,
        timestamps_df,
        [key],
        "_blocked_until",
        time_column,
        upcoming="_next",
    )
    pointers_df = successors_df.filter("_next IS NOT NULL").selectExpr(
        key, time_column, f"_next.{time_column} AS _lands_at"
    )
    accepted_df = materialize_parquet(
        timestamps_df.groupBy(key).agg(*named(**{time_column: f"min({time_column})"}))
    )
    while not (pointers_df := materialize_parquet(pointers_df)).isEmpty():
        reachable_df = accepted_df.join(pointers_df, [key, time_column]).selectExpr(
            key, f"_lands_at AS {time_column}"
        )
        accepted_df = materialize_parquet(accepted_df.unionByName(reachable_df))
        next_hop_df = pointers_df.selectExpr(
            key, f"{time_column} AS _lands_at", "_lands_at AS _beyond"
        )
        pointers_df = pointers_df.join(next_hop_df, [key, "_lands_at"]).selectExpr(
            key, time_column, "_beyond AS _lands_at"
        )
    return df.join(accepted_df, [key, time_column], "left_semi")
