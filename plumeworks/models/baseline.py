"""Per-asset methane baselines estimated by sigma clipping.

Each iteration drops values more than three standard deviations from the mean of the remaining
values, until none are dropped. Small assets run all iterations on an array in a single row. Assets
too large for that stay distributed and need one aggregation per iteration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import TOLERANCE
from plumeworks.operators.salting import LargeKeys, split_by_key_size
from plumeworks.sources.feeds import READINGS
from plumeworks.storage.scratch import materialize_parquet, materialize_with_metric

CLIP_SIGMAS = 3
MAX_CLIP_ITERATIONS = 20


def compute_sigma_clipped_baseline(readings: DataFrame) -> DataFrame:
    """Compute each asset's methane mean and standard deviation after removing outliers."""
    levels = readings.filter(all_not_null("asset_id", "methane_level")).selectExpr(
        "asset_id", "methane_level AS level"
    )
    small_groups, large_groups = split_by_key_size(levels, "asset_id")
    baselines = [
        _clip_in_arrays(small_groups),
        *([] if large_groups is None else _clip_by_aggregation(large_groups)),
    ]
    return union_all(baselines).selectExpr(
        "asset_id",
        "n_values",
        "n_kept",
        "n_rounds",
        "mean AS baseline_mean",
        f"if(stddev < {TOLERANCE}, 0, stddev) AS baseline_stddev",
    )


def _is_inlier(level: str) -> str:
    return f"abs({level} - mean) <= {CLIP_SIGMAS} * stddev + {TOLERANCE}"


def _with_mean_stddev_sql(array_sql: str, result_sql: str) -> str:
    """Build SQL evaluating `result_sql` with the `mean` and `stddev` of `array_sql` in scope."""
    mean_sql = (
        f"aggregate({array_sql}, 0D, (total, x) -> total + x) / size({array_sql})"
    )
    sum_squares_sql = (
        f"aggregate({array_sql}, 0D, (total, x) -> total + (x - mean) * (x - mean))"
    )
    # SQL has no let binding, so name intermediate values with a lambda over a one-element array.
    inner_sql = f"transform(array(sqrt({sum_squares_sql} / size({array_sql}))), stddev -> {result_sql})[0]"
    return f"transform(array({mean_sql}), mean -> {inner_sql})[0]"


def _clip_in_arrays(levels: DataFrame) -> DataFrame:
    inliers_sql = _with_mean_stddev_sql(
        "state.kept", f"filter(state.kept, x -> {_is_inlier('x')})"
    )
    clip_sql = f"""aggregate(
        sequence(1, {MAX_CLIP_ITERATIONS}),
        struct(levels AS kept, -1 AS size_before, 0 AS tried),
        (state, attempt) -> if(
            size(state.kept) = state.size_before,
            state,
            struct({inliers_sql} AS kept, size(state.kept) AS size_before, attempt AS tried)))"""
    level_arrays = levels.groupBy("asset_id").agg(
        *named(levels="sort_array(collect_list(level))")
    )
    return with_columns(level_arrays, last=clip_sql).selectExpr(
        "asset_id",
        "bigint(size(levels)) AS n_values",
        "bigint(size(last.kept)) AS n_kept",
        "last.tried - int(size(last.kept) = last.size_before) AS n_rounds",
        f"inline(array({_with_mean_stddev_sql('last.kept', 'struct(mean AS mean, stddev AS stddev)')}))",
    )


def _clip_by_aggregation(levels: DataFrame) -> list[DataFrame]:
    """Sigma-clip large assets. Inliers always form a range, so tracking its bounds is enough."""
    levels = materialize_parquet(levels)
    aggregates = named(
        n_kept="count(*)",
        mean="avg(level)",
        stddev="stddev_pop(level)",
        lowest="min(level)",
        highest="max(level)",
    )
    stop_condition = f"{_is_inlier('lowest')} AND {_is_inlier('highest')} OR n_rounds = {MAX_CLIP_ITERATIONS}"
    state = with_columns(
        levels.groupBy("asset_id").agg(*aggregates), n_values="n_kept", n_rounds="0"
    )
    results = []
    while True:
        state, n_unconverged = materialize_with_metric(
            state, F.expr(f"count_if(NOT ({stop_condition}))")
        )
        results.append(state.filter(stop_condition))
        if not n_unconverged:
            return results
        state = (
            LargeKeys(state.filter(f"NOT ({stop_condition})"), n_unconverged)
            .join_to(levels, "asset_id")
            .filter(f"level BETWEEN lowest AND highest AND {_is_inlier('level')}")
            .groupBy("asset_id", "n_values", *named(n_rounds="n_rounds + 1"))
            .agg(*aggregates)
        )


def robust_methane_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's baseline methane level by iteratively removing outliers."""
    return compute_sigma_clipped_baseline(READINGS.read(spark, data_dir))
