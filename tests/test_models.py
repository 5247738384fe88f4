"""Test statistical models against NumPy references and ML models against held-out days."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeworks.expected_sql import load_expected_sql
from plumeworks.models import causes
from plumeworks.models.anomalies import PATTERN_MEASURES, multivariate_reading_anomalies
from plumeworks.models.baseline import compute_sigma_clipped_baseline
from plumeworks.models.forecast import daily_methane_forecast, forecast_daily_means
from plumeworks.models.level_shifts import methane_change_points
from plumeworks.models.peer_groups import (
    PROFILE_AGGREGATES,
    asset_profile_clusters,
    cluster_profiles,
)
from plumeworks.models.regression import fit_by_asset_type, methane_driver_regression
from plumeworks.models.repair_risk import corrective_maintenance_risk, score_repair_risk
from plumeworks.models.soft_sensor import estimate_methane, methane_soft_sensor
from plumeworks.models.status import alert_status_classifier, predict_statuses
from plumeworks.sources.feeds import ASSETS, MAINTENANCE, READINGS, SITES
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    run_duckdb_query,
    create_feed_df,
    reading,
    table,
    collect_sorted_rows,
    write_snapshot,
)


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "supplied" else awkward_dir


def query_as_pandas(folder, sql):
    return run_duckdb_query(folder, sql).to_pandas()


def perturb_readings_from(raw_df, cutoff, **column_exprs):
    """Override the given columns with SQL expressions for readings at or after the cutoff."""
    should_perturb = F.col("timestamp") >= cutoff
    return raw_df.withColumns(
        {
            name: F.when(should_perturb, F.expr(expr)).otherwise(raw_df[name])
            for name, expr in column_exprs.items()
        }
    )


def test_baseline_matches_reference_sigma_clipping(either_spark):
    rng = np.random.default_rng(0)
    levels = {
        1: rng.lognormal(3, 1, 400).round(1),
        2: np.array([0.1] * 30 + [999.9]),
        3: np.array([7.0]),
        # Each iteration clips only the largest value, so the iteration limit is reached.
        4: np.array([0.0] * 20 + [10.0**power for power in range(25)]),
    }
    expected = []
    for asset_id, values in levels.items():
        inliers, iterations = values, 0
        while (
            iterations < 20
            and not (
                is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
            ).all()
        ):
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        expected.append(
            (
                asset_id,
                len(values),
                len(inliers),
                iterations,
                inliers.mean(),
                inliers.std(),
            )
        )
    assert expected[-1][3] == 20
    readings = [
        reading(None, float(v), asset_id=a)
        for a, values in levels.items()
        for v in values
    ]
    readings += [reading(at(), None, asset_id=5), reading(at(), 1.0, asset_id=None)]
    assert_same_rows(
        collect_sorted_rows(
            compute_sigma_clipped_baseline(
                create_feed_df(either_spark, READINGS, readings)
            )
        ),
        expected,
    )


def compute_min_segmentation_cost(levels, penalty):
    @cache
    def compute_suffix_cost(start):
        ends = range(start + 2, len(levels) + 1)
        costs = (
            np.var(levels[start:e]) * (e - start) + penalty + compute_suffix_cost(e)
            for e in ends
        )
        return 0 if start == len(levels) else min(costs, default=np.inf)

    return compute_suffix_cost(0)


def test_change_points_minimise_segmentation_cost(spark, folder):
    result = methane_change_points(spark, folder).toArrow()
    daily_means_sql = f"""SELECT asset_id, measured_at::DATE, avg(methane_level)
               FROM ({load_expected_sql("measured_methane")}) GROUP BY ALL"""
    actual_means = collect_sorted_rows(result, "asset_id", "day", "daily_level")
    assert_same_rows(
        actual_means, collect_sorted_rows(run_duckdb_query(folder, daily_means_sql))
    )
    for _, asset_pdf in result.to_pandas().sort_values("day").groupby("asset_id"):
        levels = asset_pdf.daily_level.to_numpy()
        segments = asset_pdf.groupby("segment").daily_level
        assert set(np.diff([0, *asset_pdf.segment])) <= {0, 1}
        assert np.allclose(asset_pdf.segment_mean, segments.transform("mean"))
        if len(levels) < 4 or np.ptp(levels) <= 1e-9:
            assert set(asset_pdf.segment) == {1}
            continue
        penalty = np.log(len(levels)) * levels.var()
        cost = ((levels - asset_pdf.segment_mean) ** 2).sum() + penalty * len(segments)
        assert segments.size().min() >= 2
        assert cost == pytest.approx(
            compute_min_segmentation_cost(levels, penalty), rel=1e-9
        )


def test_regression_without_unique_solution_returns_nulls(spark):
    asset_types = ["constant", "collinear", "few"]
    rows = [(n % 2, n % 7 * 1.0, 0.1, n * 3.0, n % 5 * 1.0) for n in range(30)]
    rows += [
        (2 + n % 2, n % 7 * 1.0, n * 0.1, n * 0.3 + 9, n % 5 * 1.0) for n in range(30)
    ]
    rows += [
        (4 + n % 2, n % 7 * 1.0, n % 3 * 1.0, n * 3.0, n % 5 * 1.0) for n in range(29)
    ]
    columns = (
        "methane_level double, temperature double, pressure double, flow_rate double"
    )
    cleaned_df = table(spark, f"asset_id bigint, {columns}", rows).withColumn(
        "site_id", F.lit(1)
    )
    assets_df = create_feed_df(
        spark,
        ASSETS,
        [{"asset_id": n, "asset_type": asset_types[n // 2]} for n in range(6)],
    )
    fits_df = fit_by_asset_type(cleaned_df, assets_df, create_feed_df(spark, SITES))
    assert collect_sorted_rows(fits_df) == [
        (name, 30, *[None] * 5) for name in ("collinear", "constant")
    ]


@pytest.fixture
def constant_channel_dir(tmp_path):
    constant_measures = {"temperature": 0.1, "pressure": 500.0}
    readings = [
        reading(at(hours=n), float(n), co2_level=2.0 * n, **constant_measures)
        for n in range(60)
    ]
    # Multivariate outlier: each value is in its normal range, but the combination is anomalous.
    readings.append(
        reading(at(9), 5.0, co2_level=110.0, emission_id=7, **constant_measures)
    )
    return write_snapshot(tmp_path, {"sensor_emissions": readings})


def test_anomalies_match_mahalanobis_distance(spark, folder, constant_channel_dir):
    for source in (folder, constant_channel_dir):
        complete_rows_sql = f"FROM sensor_emissions WHERE asset_id + {' + '.join(PATTERN_MEASURES)} IS NOT NULL"
        expected = []
        for asset_id, asset_pdf in query_as_pandas(source, complete_rows_sql).groupby(
            "asset_id"
        ):
            values = asset_pdf[list(PATTERN_MEASURES)].to_numpy()
            scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
            z = (values - values.mean(axis=0)) / scale
            scores = (z @ np.linalg.inv(z.T @ z / len(z) + 0.01 * np.eye(4)) * z).sum(
                axis=1
            )
            expected += [
                (asset_id, score) for score in scores if score > 25 and len(z) >= 50
            ]
        result_df = multivariate_reading_anomalies(spark, source)
        assert_same_rows(
            collect_sorted_rows(result_df, "asset_id", "anomaly_score"), expected
        )
    assert collect_sorted_rows(result_df, "emission_id") == [(7,)]


def compute_min_k_means_cost(points, n_init=60):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        for _ in range(5):
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    schema = ", ".join(
        ["asset_id bigint", *(f"{name} double" for name in PROFILE_AGGREGATES)]
    )
    rows = [(n, level, 0.1, 0.1, 0.1, 0.1) for n, level in enumerate([9.0, 1.0, 9.0])]
    clusters_df = cluster_profiles(table(spark, schema, rows))
    assert collect_sorted_rows(clusters_df, "asset_id", "cluster_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_classifier_meets_macro_recall_threshold_on_test_set(spark):
    result_pdf = (
        alert_status_classifier(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    assert len(result_pdf) == READINGS.read(spark, data_dir("sf0.01")).count()
    assert result_pdf.predicted_status.notna().all()
    test_pdf = result_pdf[result_pdf.role == "TEST"]
    recalls = (
        (test_pdf.predicted_status == test_pdf.alert_status)
        .groupby(test_pdf.alert_status)
        .mean()
    )
    assert len(recalls) == 3
    assert recalls.mean() >= 0.8


def test_classifier_is_independent_of_test_labels_and_row_order(spark, awkward_dir):
    raw_df = READINGS.read(spark, awkward_dir)
    relabelled_df = perturb_readings_from(
        raw_df, at(29), alert_status="'CRITICAL'"
    ).repartition(3)
    before, after = (
        collect_sorted_rows(
            predict_statuses(df), "emission_id", "timestamp", "predicted_status"
        )
        for df in (raw_df, relabelled_df)
    )
    assert before == after


@pytest.mark.parametrize("status", ["NORMAL", "CRITICAL", None])
def test_classifier_handles_single_class_or_no_labels(spark, status):
    readings = [
        reading(at(), 1.0, alert_status=status),
        reading(None, alert_status="NORMAL"),
    ]
    predicted = collect_sorted_rows(
        predict_statuses(create_feed_df(spark, READINGS, readings)),
        "role",
        "predicted_status",
    )
    assert predicted == [
        ("TRAIN" if status else "UNLABELLED", status),
        ("UNLABELLED", status),
    ]


def test_soft_sensor_outperforms_asset_median_baseline_on_test_set(spark):
    result_pdf = methane_soft_sensor(spark, data_dir("sf0.01")).toArrow().to_pandas()
    assert result_pdf.estimated_methane_level.between(0, 100).all()
    train_pdf = result_pdf[result_pdf.role == "TRAIN"]
    test_pdf = result_pdf[result_pdf.role == "TEST"]
    medians = test_pdf.asset_id.map(
        train_pdf.groupby("asset_id").methane_level.median()
    )
    baseline_predictions = medians.fillna(train_pdf.methane_level.median())
    baseline_mae = (baseline_predictions - test_pdf.methane_level).abs().mean()
    assert (
        test_pdf.estimated_methane_level - test_pdf.methane_level
    ).abs().mean() <= 0.9 * baseline_mae


def test_soft_sensor_has_no_target_leakage(spark, awkward_dir):
    raw_df = READINGS.read(spark, awkward_dir)
    before, after = (
        collect_sorted_rows(
            estimate_methane(df), "emission_id", "timestamp", "estimated_methane_level"
        )
        for df in (raw_df, perturb_readings_from(raw_df, at(29), methane_level="42"))
    )
    assert all(0 <= estimate <= 100 for _, _, estimate in before)
    assert_same_rows(before, after)


def test_soft_sensor_handles_unseen_assets_and_empty_training_set(spark):
    unseen_reading = reading(at(40), 1.0, asset_id=2)
    for readings, expected in (
        ([unseen_reading], None),
        ([unseen_reading, reading(at(), 12.0)], 12.0),
    ):
        result_df = estimate_methane(create_feed_df(spark, READINGS, readings)).where(
            "asset_id = 2"
        )
        assert collect_sorted_rows(result_df, "estimated_methane_level") == [
            (expected,)
        ]


def test_forecast_outperforms_historical_mean_baseline(spark, folder):
    result = daily_methane_forecast(spark, folder).toArrow()
    baseline_sql = f"""SELECT asset_id, measured_at::DATE AS day, avg(methane_level) AS actual,
                      avg(actual) OVER (PARTITION BY asset_id ORDER BY day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline
               FROM ({load_expected_sql("measured_methane")}) GROUP BY 1, 2
               QUALIFY baseline IS NOT NULL AND day >= '2024-03-01'"""
    assert_same_rows(
        [row[:4] for row in collect_sorted_rows(result)],
        collect_sorted_rows(run_duckdb_query(folder, baseline_sql)),
    )
    result_pdf = result.to_pandas()
    assert np.isfinite(result_pdf.forecast_level).all()
    if len(result_pdf) >= 500:
        errors_pdf = (
            result_pdf[["forecast_level", "baseline_level"]]
            .sub(result_pdf.actual_level, axis=0)
            .abs()
        )
        assert errors_pdf.forecast_level.mean() < 0.9 * errors_pdf.baseline_level.mean()


def test_forecast_has_no_same_day_leakage(spark, awkward_dir):
    raw_df = READINGS.read(spark, awkward_dir)
    columns = ("asset_id", "day", "forecast_level")
    before, after = (
        collect_sorted_rows(
            forecast_daily_means(df).where("day <= '2024-03-02'"), *columns
        )
        for df in (
            raw_df,
            perturb_readings_from(raw_df, at(30), methane_level="methane_level * 9"),
        )
    )
    assert before
    assert_same_rows(before, after)


def test_repair_risk_meets_roc_auc_threshold(spark):
    result = corrective_maintenance_risk(spark, data_dir("sf0.01")).toArrow()
    labels_sql = """SELECT DISTINCT asset_id, timestamp::DATE AS day, EXISTS (
                      FROM maintenance_record j
                      WHERE j.asset_id = r.asset_id AND maintenance_type = 'CORRECTIVE'
                        AND started_at::DATE - r.timestamp::DATE BETWEEN 1 AND 7)
                  FROM sensor_emissions r
                  WHERE asset_id IS NOT NULL AND day BETWEEN '2024-02-23' AND '2024-03-07'"""
    expected = collect_sorted_rows(run_duckdb_query(data_dir("sf0.01"), labels_sql))
    assert [row[:3] for row in collect_sorted_rows(result)] == expected
    result_pdf = result.to_pandas()
    assert result_pdf.risk.between(0, 1).all()
    labels = result_pdf.needs_repair
    roc_auc = (result_pdf.risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.72


def test_repair_risk_has_no_future_data_leakage(spark, awkward_dir):
    raw_df = READINGS.read(spark, awkward_dir)
    maintenance_df = MAINTENANCE.read(spark, awkward_dir)
    past_maintenance_df = maintenance_df.where(maintenance_df.started_at < at(25))
    perturbed_inputs = (
        perturb_readings_from(raw_df, at(25), methane_level="0"),
        past_maintenance_df,
    )
    before, after = (
        collect_sorted_rows(
            score_repair_risk(*inputs).where("day <= '2024-02-25'"),
            "asset_id",
            "day",
            "risk",
        )
        for inputs in ((raw_df, maintenance_df), perturbed_inputs)
    )
    assert before
    assert_same_rows(before, after)


def test_every_episode_has_complete_cause_ranking(spark, folder):
    ranking_pdf = causes.emission_cause_ranking(spark, folder).toArrow().to_pandas()
    episodes = ranking_pdf.sort_values("position").groupby(["asset_id", "started_at"])
    assert len(episodes) == len(
        query_as_pandas(folder, load_expected_sql("emission_episodes"))
    )
    assert np.allclose(episodes.likelihood.sum(), 1)
    assert (
        (episodes.cumcount() + 1)
        .sort_index()
        .equals(ranking_pdf.position.astype("int64"))
    )
    assert (episodes.odds_ratio.diff().dropna() <= 0).all()
    assert not (ranking_pdf.evidence_at > ranking_pdf.started_at).any()


def test_predictive_evidence_outranks_uninformative_evidence(spark, tmp_path):
    leaking_ids = range(0, 60, 6)
    fault_fields = {"changed_at": at(hours=-5), "compliance_status": "NON_COMPLIANT"}
    snapshot = {
        "sensor_emissions": [
            reading(at(), 150.0 if n in leaking_ids else 20.0, asset_id=n)
            for n in range(60)
        ],
        "valve_compliance_changes": [
            {"valve_id": n, "asset_id": n, **fault_fields} for n in leaking_ids
        ],
        "maintenance_record": [
            {"asset_id": n, "started_at": at(hours=-1)} for n in range(30)
        ],
    }
    ranking_df = causes.emission_cause_ranking(
        spark, write_snapshot(tmp_path, snapshot)
    )
    top_causes = collect_sorted_rows(
        ranking_df.where("position = 1"), "asset_id", "cause", "evidence"
    )
    assert top_causes == [
        (n, "VALVE_FAULT", f"valve {n} non-compliant") for n in leaking_ids
    ]


def test_injected_causes_rank_first_and_stale_evidence_is_excluded(spark, tmp_path):
    expected_causes = [*causes.LOOKBACK_DAYS, "UNEXPLAINED"]
    (
        valve_assets,
        config_assets,
        maintenance_assets,
        drift_assets,
        low_wind_assets,
        stale_assets,
    ) = (range(4 * n, 4 * n + 4) for n in range(6))

    def make_finding(asset_id, valve_id, hours, status):
        ids = {"valve_id": valve_id, "asset_id": asset_id}
        return ids | {"changed_at": at(hours=hours), "compliance_status": status}

    def make_config_record(asset_id, days, limit):
        return {"asset_id": asset_id, "changed_at": at(days), "methane_limit": limit}

    snapshot = {
        "sensor_emissions": [
            reading(at(hours=6), 150.0 if n < 24 else 20.0, asset_id=n, site_id=n)
            for n in range(80)
        ],
        # A newer fault that was cleared must not hide an older one that is still open.
        "valve_compliance_changes": [
            *(make_finding(n, n, -9, "NON_COMPLIANT") for n in valve_assets),
            *(
                make_finding(n, 100 + n, -5, "NON_COMPLIANT")
                for n in (*valve_assets, *stale_assets)
            ),
            *(
                make_finding(n, 100 + n, -2, "COMPLIANT")
                for n in (*valve_assets, *stale_assets)
            ),
        ],
        "asset_config_changes": [
            *(make_config_record(n, -40, 100.0) for n in range(80)),
            *(make_config_record(n, -1, 50.0) for n in config_assets),
            *(make_config_record(n, -1, 100.0) for n in stale_assets),
        ],
        "maintenance_record": [
            {"asset_id": n, "started_at": at()} for n in maintenance_assets
        ],
        "calibration_records": [
            {
                "asset_id": n,
                "calibrated_at": at(),
                "reference_value": 50.0,
                "measured_value": 60.0,
            }
            for n in drift_assets
        ],
        "daily_weather": [
            {"site_id": n, "weather_date": at().date(), "wind_speed": 1.0}
            for n in low_wind_assets
        ],
    }
    ranking = causes.emission_cause_ranking(
        spark, write_snapshot(tmp_path, snapshot)
    ).toArrow()
    rows = collect_sorted_rows(ranking, "asset_id", "position", "cause", "evidence")
    top_causes = [cause for _, position, cause, _ in rows if position == 1]
    assert top_causes == [expected_causes[n // 4] for n in range(24)]
    assert {cause for asset_id, _, cause, _ in rows if asset_id in stale_assets} == {
        "UNEXPLAINED"
    }
    assert rows[0] == (0, 1, "VALVE_FAULT", "valve 0 non-compliant")
