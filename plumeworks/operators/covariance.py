"""Small per-group covariance matrices, stored and solved as DataFrame columns.

The matrices come from a regular aggregation, so fitting a model per group takes one pass and never
collects a group's rows into a single task.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.joins import join_null_safe
from plumeworks.storage.scratch import materialize_parquet


def matrix_entry_column(first: str, second: str) -> str:
    """Return the column name of the symmetric matrix entry for two variables."""
    return "_cell_" + "__".join(sorted((first, second)))


def upper_triangle_pairs(variables: Sequence[str]) -> list[tuple[str, str]]:
    """Return the variable pairs in a symmetric matrix's upper triangle, including the diagonal."""
    return list(combinations_with_replacement(variables, 2))


def build_moment_aggregates(variables: Sequence[str]) -> dict[str, str]:
    """Build aggregate expressions for `mean_<variable>` and the population covariance matrix."""
    means = {f"mean_{name}": f"avg({name})" for name in variables}
    return means | {
        matrix_entry_column(a, b): f"covar_pop({a}, {b})"
        for a, b in upper_triangle_pairs(variables)
    }


def pool_moments(
    partials_df: DataFrame, key: str, variables: Sequence[str], count_col: str
) -> DataFrame:
    """Pool subgroup means, covariances and counts into one row per key.

    Between-subgroup covariance is centred on the pooled means to avoid catastrophic cancellation.
    `partials_df` is read twice.
    """

    def weighted_mean_sql(value: str) -> str:
        return f"sum({count_col} * ({value})) / sum({count_col})"

    pooled_means = {
        f"_centre_{name}": weighted_mean_sql(f"mean_{name}") for name in variables
    }
    joined_df = join_null_safe(
        partials_df,
        materialize_parquet(partials_df.groupBy(key).agg(*named(**pooled_means))),
        [key],
    )
    deviations = {name: f"(mean_{name} - _centre_{name})" for name in variables}
    means = {f"mean_{name}": f"max(_centre_{name})" for name in variables}
    covariances = {
        matrix_entry_column(a, b): weighted_mean_sql(
            f"{matrix_entry_column(a, b)} + {deviations[a]} * {deviations[b]}"
        )
        for a, b in upper_triangle_pairs(variables)
    }
    return joined_df.groupBy(key).agg(
        *named(**{count_col: f"sum({count_col})"}, **means, **covariances)
    )


def sweep(
    matrices: DataFrame, variables: Sequence[str], pivots: Sequence[str]
) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) for each of `pivots`.

    In the result, the pivot block holds its negated inverse. Entries between a pivot and a
    non-pivot variable are least-squares coefficients, and the rest are residual covariances.
    `pivot_<variable>` is the variance left unexplained by earlier pivots; zero yields nulls.
    """
    for pivot in pivots:
        variance = matrix_entry_column(pivot, pivot)
        other_variables = [name for name in variables if name != pivot]
        updates = {f"pivot_{pivot}": variance, variance: f"try_divide(-1, {variance})"}
        for name in other_variables:
            updates[matrix_entry_column(name, pivot)] = (
                f"try_divide({matrix_entry_column(name, pivot)}, {variance})"
            )
        for a, b in upper_triangle_pairs(other_variables):
            explained = f"try_divide({matrix_entry_column(a, pivot)} * {matrix_entry_column(b, pivot)}, {variance})"
            updates[matrix_entry_column(a, b)] = (
                f"{matrix_entry_column(a, b)} - {explained}"
            )
        matrices = with_columns(matrices, **updates)
    return matrices
