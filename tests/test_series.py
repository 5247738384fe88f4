"""Compare skew-resistant operators to brute-force results, with and without hot key splitting."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from plumeworks.functions.utc import MINUTE
from plumeworks.operators.aggregates import Max, Min, Sum
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.intervals import aggregate_over_intervals
from plumeworks.operators.quantiles import exact_percentiles
from plumeworks.operators.runs import find_runs
from plumeworks.operators.salting import LargeKeys
from plumeworks.operators.series import Series
from plumeworks.operators.throttle import throttle
from tests.support import (
    assert_same_rows,
    at,
    sort_rows,
    get_physical_plan,
    table,
    collect_sorted_rows,
)

SCHEMA = "k int, t int, v int"


@pytest.fixture(params=[0, 120], ids=["hot_key", "flood_of_copies"])
def rows(request):
    choice = random.Random(7).choice
    random_rows = [
        (
            choice([1] * 6 + [2, 3, None, None]),
            choice([None, *range(40)]),
            choice([None, *range(-5, 9)]),
        )
        for _ in range(240)
    ]
    return random_rows + [(1, 20, 3)] * request.param


def group_by_key(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def total(agg_fn, rows):
    values = [row[-1] for row in rows if row[-1] is not None]
    return agg_fn(values) if values else None


def test_small_or_uniform_keys_are_not_split(spark, splitting_spark, rows):
    assert Series.of(table(spark, SCHEMA, rows), ["k"], ["t"]).cuts is None
    uniform_df = splitting_spark.range(1000).selectExpr("id % 50 AS k", "id AS t")
    assert Series.of(uniform_df, ["k"], ["t"]).cuts is None


@pytest.mark.parametrize(
    "time", ["id", "0", "int(NULL)"], ids=["spread", "tied", "null"]
)
def test_hot_key_is_split_evenly(splitting_spark, time):
    skewed_df = splitting_spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS k", f"{time} AS t", "id"
    )
    series = Series.of(skewed_df, ["k"], ["t", "id"])
    slice_sizes_df = series.sliced(skewed_df).groupBy(*series.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 16


@pytest.mark.parametrize("direction", ["preceding", "following"])
def test_lag_and_lead(either_spark, rows, direction):
    df = table(either_spark, SCHEMA, rows)
    offset_fn = getattr(Series.of(df, ["k"], ["t", "v"]), direction)
    result_df = offset_fn(df, near=("v", 1), far=("t", 3))
    expected = []
    for group in group_by_key(rows):
        padded = [(None, None, None)] * 3 + (
            group if direction == "preceding" else group[::-1]
        )
        for i in range(3, len(padded)):
            expected.append((*padded[i], padded[i - 1][2], padded[i - 3][1]))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_lag_and_lead_cross_sparsely_sampled_slice_boundaries(splitting_spark):
    df = splitting_spark.range(90_000).selectExpr(
        "id % 3 = 0 AS k", "id div 2 AS t", "id"
    )
    series = Series.of(df, ["k"], ["t", "id"])
    assert series.cuts.n_bounds > 100
    lag_df = series.preceding(df, other=("id", 3)).filter("k")
    lead_df = series.following(df, other=("id", 3)).filter("k")
    assert collect_sorted_rows(
        lag_df.filter("other IS DISTINCT FROM id - 9"), "id"
    ) == [(0,), (3,), (6,)]
    assert lead_df.filter("other = id + 9").count() == 30_000 - 3


def test_series_rejects_offset_above_maximum(spark, rows):
    with pytest.raises(ValueError, match="further than 3 rows"):
        Series(("k",), ("t",)).preceding(table(spark, SCHEMA, rows), v4=("v", 4))


def test_lead_on_derived_rows_skips_empty_slices(splitting_spark, rows):
    series = Series.of(table(splitting_spark, SCHEMA, rows), ["k"], ["t", "v"])
    sparse_rows = [(1, 0, 1), (1, 19, 2), (1, 39, 3), (2, 5, 4)]
    series, derived_df = series.derived(table(splitting_spark, SCHEMA, sparse_rows))
    result_df = series.following(derived_df, next_v=("v", 1))
    assert collect_sorted_rows(result_df, "v", "next_v") == [
        (1, 2),
        (2, 3),
        (3, None),
        (4, None),
    ]


def test_running_aggregates(either_spark, rows):
    df = table(either_spark, SCHEMA, rows)
    result_df = Series.of(df, ["k"], ["t", "v"]).running(
        df, so_far={"a": Sum("v")}, from_here={"b": Min("v")}, overall={"c": Sum("v")}
    )
    expected = []
    for group in group_by_key(rows):
        for row in group:
            first_index = group.index(row)
            cumulative_rows = group[: first_index + group.count(row)]
            aggregates = (
                total(sum, cumulative_rows),
                total(min, group[first_index:]),
                total(sum, group),
            )
            expected.append((*row, *aggregates))
    assert_same_rows(collect_sorted_rows(result_df, *"ktvabc"), expected)


def test_exact_percentiles(either_spark, rows):
    df = table(either_spark, SCHEMA, rows).drop("t")
    result_df = exact_percentiles(
        Series.of(df, ["k"], ["v"]), df, {"p50": 50, "p95": 95}
    )
    expected = []
    for group in group_by_key(rows):
        values = total(sorted, group)
        expected.append(
            (group[0][0], *(values[-(-len(values) * p // 100) - 1] for p in (50, 95)))
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("flip_chance", [0, 0.03, 0.5])
def test_find_runs_splits_on_gaps_and_state_changes(either_spark, flip_chance):
    rng, points, runs = random.Random(3), [], []
    for key, count in ((1, 300), (2, 20)):
        minute, state = 0, None
        for _ in range(count):
            gap = rng.choices([1, 5, 6], [50, 10, 1])[0]
            minute += gap
            if rng.random() < flip_chance:
                state = rng.choice([None, 1, 2])
            if not runs or gap > 5 or runs[-1][0] != (key, state):
                runs.append(((key, state), []))
            runs[-1][1].append(at(minutes=minute))
            points.append((key, at(minutes=minute), state))
    df = table(either_spark, "k int, t timestamp, state int", points)
    series = Series.of(df, ["k"], ["t"])
    result_df = find_runs(
        series, df, ["state"], 5 * MINUTE, {"n": Sum("1")}, keep="n > 1"
    )
    expected = [
        (*run, times[0], times[-1], len(times)) for run, times in runs if len(times) > 1
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_as_of_join(either_spark, rows):
    choice = random.Random(5).choice
    right_rows = [
        (choice([1, 1, 2, None]), choice([None, *range(3, 35)]), choice([None, 1, 2]))
        for _ in rows
    ]
    right_rows = right_rows[:60]
    left_df = table(either_spark, SCHEMA, rows)
    right_df = table(either_spark, "k int, s int, x int", right_rows)
    joined_df = join_as_of(left_df, right_df, ["k"], "t", "s", "old", "new")
    expected = []
    for key, time, value in rows:
        candidates = sort_rows(
            row[1:]
            for row in right_rows
            if row[0] == key and None not in (key, time, row[1])
        )
        earlier = [(None, None), *(row for row in candidates if row[0] <= time)]
        later = [*(row for row in candidates if row[0] > time), (None, None)]
        expected.append((key, time, value, *earlier[-1], *later[0]))
    flattened_df = joined_df.select("k", "t", "v", "old.*", "new.*").toDF(*"ktvabcd")
    assert_same_rows(collect_sorted_rows(flattened_df), expected)


def test_aggregates_over_intervals_of_widely_varying_length(either_spark, rows):
    choice = random.Random(9).choice
    starts = [(choice([1, 1, 2, 4]), choice(range(-30, 25))) for _ in range(80)]
    intervals = sorted(
        {(key, start, start + choice([0, 1, 6, 7, 30, 5000])) for key, start in starts}
    )
    intervals_df = table(
        either_spark, "k int, a bigint, b bigint", intervals
    ).selectExpr("*", "a AS first_micros", "b AS last_micros")
    events_df = table(either_spark, SCHEMA, rows).selectExpr(
        "k", "timestamp_micros(t - 20) AS t", "v"
    )
    result_df = aggregate_over_intervals(
        intervals_df, events_df, "k", "t", {"total": Sum("v"), "top": Max("v")}
    )
    expected = []
    for key, first, last in intervals:
        in_range = [
            r for r in rows if r[0] == key and r[1] in range(first + 20, last + 21)
        ]
        expected.append((key, first, last, total(sum, in_range), total(max, in_range)))
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("step", [60, 5])
def test_minute_aligned_intervals_keep_exact_boundaries(either_spark, step):
    intervals = [
        (1, start * step, end * step)
        for start, end in ((-3, 1), (0, 1), (1, 90), (2, 7))
    ]
    event_micros = [
        n * step * MINUTE + offset for n in range(-4, 9) for offset in (-1, 0, 1, 1)
    ]
    intervals_df = table(
        either_spark, "k int, a bigint, b bigint", intervals
    ).selectExpr(
        "*", f"a * {MINUTE} AS first_micros", f"b * {MINUTE} - 1 AS last_micros"
    )
    events_df = table(
        either_spark, "k int, v bigint", [(1, micros) for micros in event_micros]
    )
    timestamped_df = events_df.withColumn("t", F.timestamp_micros("v"))
    result_df = aggregate_over_intervals(
        intervals_df, timestamped_df, "k", "t", {"n": Sum("1"), "last": Max("v")}
    )
    expected = []
    for key, start, end in intervals:
        in_range = [
            micros for micros in event_micros if start * MINUTE <= micros < end * MINUTE
        ]
        expected.append((key, start, end, len(in_range), max(in_range)))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_outlier_does_not_reduce_precision_of_later_intervals(spark):
    events_df = table(
        spark, "k int, t int, v double", [(1, 0, 1e300), (1, 5, 0.25), (1, 11, 0.5)]
    )
    interval_df = table(
        spark, "k int, first_micros bigint, last_micros bigint", [(1, 2, 11)]
    )
    timestamped_df = events_df.withColumn("t", F.timestamp_micros("t"))
    assert collect_sorted_rows(
        aggregate_over_intervals(interval_df, timestamped_df, "k", "t", {"s": Sum("v")})
    ) == [(1, 0.75)]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_many_large_keys_use_salted_join_instead_of_broadcast(splitting_spark, how):
    df = splitting_spark.range(90, numPartitions=5).selectExpr("id % 9 AS k", "id")
    large_keys = LargeKeys(splitting_spark.range(6).toDF("k"), size=6)
    joined_df = large_keys.join_to(df, "k", how)
    expected = [(n % 9, n) for n in range(90) if (n % 9 < 6) != (how == "left_anti")]
    assert collect_sorted_rows(joined_df) == sorted(expected)
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_throttle(either_spark):
    rng = random.Random(2)
    minutes_by_key = {1: rng.sample(range(400), 150), 2: [0, 9, 10], 3: [7]}
    expected = []
    for key, times in minutes_by_key.items():
        emitted = []
        for minute in sorted(times):
            if not emitted or minute - emitted[-1] >= 10:
                emitted.append(minute)
        assert all(later - earlier >= 10 for earlier, later in pairwise(emitted))
        expected += [(key, minute) for minute in emitted]
    events = [
        (key, at(minutes=m), m) for key, times in minutes_by_key.items() for m in times
    ]
    df = table(either_spark, "k int, t timestamp, minute int", events)
    assert (
        collect_sorted_rows(throttle(df, "k", "t", 10 * MINUTE), "k", "minute")
        == expected
    )
