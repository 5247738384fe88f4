"""Exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from plumeworks.functions.columns import Expression, named
from plumeworks.operators.aggregates import Sum
from plumeworks.operators.series import Series


def exact_percentiles(
    series: Series,
    rows: DataFrame,
    percentiles: Mapping[str, int],
    **aggregates: Expression,
) -> DataFrame:
    """Compute exact discrete percentiles of the series' first order column for each key.

    Each is the smallest value whose cumulative share reaches the given percentage; nulls are
    ignored. Additional per-key `aggregates` are computed in the same pass. Values are ranked
    because Spark's `percentile_disc` holds a whole group in one task's memory.
    """
    value_col = series.order[0]
    non_null_count = Sum(f"int({value_col} IS NOT NULL)")
    ranked_df = series.running(
        rows, so_far={"_rank": non_null_count}, overall={"_known": non_null_count}
    )
    percentile_exprs = {
        name: f"min(CASE WHEN _rank * 100 >= _known * {percent} THEN {value_col} END)"
        for name, percent in percentiles.items()
    }
    return ranked_df.groupBy(*series.keys).agg(*named(**aggregates, **percentile_exprs))
