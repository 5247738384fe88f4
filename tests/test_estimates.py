"""Test that sketches and samples stay within their stated error bounds."""

import numpy as np
import pytest

from plumeworks.analytics import sketches
from plumeworks.expected_sql import load_expected_sql
from plumeworks.functions.readings import MEASURES
from plumeworks.quality.arrivals import approx_reading_profile
from plumeworks.quality.sampling import audit_sample_by_site, sample_by_site_and_month
from plumeworks.sources.feeds import READINGS
from tests.support import data_dir, run_duckdb_query, records, collect_sorted_rows


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "supplied" else awkward_dir


def query_exact_values(folder, sql):
    """Run a DuckDB query and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in records(run_duckdb_query(folder, sql)))
    return {row[:-1]: row[-1] for row in rows}


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    groups = query_exact_values(
        folder,
        """SELECT date_trunc('month', timestamp), site_id, list(methane_level) FROM sensor_emissions
           WHERE timestamp IS NOT NULL AND methane_level IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted_rows(sketches.approx_site_methane_quantiles(spark, folder))
    assert len(result) == len(groups)
    for month, site_id, n_values, *estimates in result:
        values = np.array(groups[month, site_id])
        assert n_values == len(values)
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (q + 0.002) * n_values + 1
            assert (values <= estimate).sum() >= (q - 0.002) * n_values - 1


def test_distinct_assets_per_day_and_week(spark, folder):
    rows_by_day = query_exact_values(
        folder,
        """SELECT timestamp::DATE,
                  list({'id': asset_id, 'alarm': alert_status IN ('WARNING', 'CRITICAL')})
           FROM sensor_emissions WHERE asset_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1""",
    )
    result = collect_sorted_rows(sketches.approx_reporting_assets(spark, folder))
    assert len(result) == len(rows_by_day)
    for day, n_readings, *estimates in result:
        week_rows = [
            r
            for (other_day,), rows in rows_by_day.items()
            if 0 <= (day - other_day).days <= 7
            for r in rows
        ]
        assert n_readings == len(rows_by_day[day,])
        row_groups = (
            rows_by_day[day,],
            week_rows,
            [row for row in week_rows if row["alarm"]],
        )
        for estimate, rows in zip(estimates, row_groups, strict=True):
            assert estimate == pytest.approx(
                len({row["id"] for row in rows}), rel=0.05, abs=1
            )


def assert_frequent_assets(result, counts):
    total = sum(counts.values())
    estimates = {asset: estimate for asset, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {
        asset for asset, n in counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for asset, estimate in estimates.items():
        assert counts[asset] >= 0.001 * total
        assert abs(estimate - counts[asset]) <= 0.001 * total


def test_frequent_assets(spark, folder):
    counts = query_exact_values(
        folder,
        """SELECT asset_id, count(*) FROM sensor_emissions
           WHERE asset_id IS NOT NULL AND alert_status IN ('WARNING', 'CRITICAL') GROUP BY 1""",
    )
    result = collect_sorted_rows(sketches.approx_frequent_alarm_assets(spark, folder))
    assert_frequent_assets(result, {asset: n for (asset,), n in counts.items()})


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    alarms_df = spark.range(600_000, numPartitions=12).selectExpr(
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 - id div 10 % 32
                WHEN id < 2100 THEN -99 ELSE id END AS asset_id""",
        "'WARNING' AS alert_status",
        "timestamp_seconds(0) AS timestamp",
    )
    counts = dict(collect_sorted_rows(alarms_df.groupBy("asset_id").count()))
    assert_frequent_assets(
        collect_sorted_rows(sketches.find_frequent_alarm_assets(alarms_df)), counts
    )
    ((_, _, *estimates),) = collect_sorted_rows(
        sketches.estimate_reporting_assets(alarms_df)
    )
    assert estimates == pytest.approx([len(counts)] * 3, rel=0.05)


def test_measure_profile(spark, folder):
    columns = ", ".join(MEASURES).replace("flow_rate", "flow")
    groups = query_exact_values(
        folder,
        f"""SELECT received_day, measure, list(v) FROM (
                SELECT received_at::DATE AS received_day, unnest({list(MEASURES)}) AS measure,
                       unnest([{columns}]) AS v
                FROM ({load_expected_sql("typed_readings")})) GROUP BY ALL""",
    )
    result = collect_sorted_rows(approx_reading_profile(spark, folder))
    assert len(result) == len(groups)
    for (
        day,
        measure,
        n_rows,
        n_null,
        min_value,
        max_value,
        n_distinct,
        median,
    ) in result:
        values = [value for value in groups[day, measure] if value is not None]
        assert (n_rows, n_null) == (len(groups[day, measure]), n_rows - len(values))
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert n_distinct == pytest.approx(
            len(set(values)), rel=0.1, abs=2 if values else 0
        )
        assert median in (values or [None])
        assert sum(value < median for value in values) <= 0.51 * len(values) + 1
        assert sum(value > median for value in values) <= 0.51 * len(values) + 1


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, folder
):
    strata = query_exact_values(
        folder,
        """SELECT date_trunc('month', timestamp), site_id, list_sort(list(DISTINCT emission_id))
           FROM sensor_emissions
           WHERE emission_id IS NOT NULL AND site_id IS NOT NULL AND timestamp IS NOT NULL
           GROUP BY ALL""",
    )
    sample = collect_sorted_rows(audit_sample_by_site(spark, folder))
    relative_ranks = []
    for stratum, population in strata.items():
        sample_size = min(20, len(population))
        sampled_ids = sorted(
            {row[3] for row in sample if row[:2] == stratum} & set(population)
        )
        expected = [
            (n, emission_id, len(population), len(population) / sample_size)
            for n, emission_id in enumerate(sampled_ids, 1)
        ]
        assert len(sampled_ids) == sample_size
        assert [row[2:] for row in sample if row[:2] == stratum] == expected
        if sample_size < len(population):
            relative_ranks += [
                (population.index(emission_id) + 0.5) / len(population)
                for emission_id in sampled_ids
            ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 2 / np.sqrt(len(relative_ranks))
    repartitioned_df = READINGS.read(spark, folder).repartition(5, "methane_level")
    assert collect_sorted_rows(sample_by_site_and_month(repartitioned_df)) == sample
