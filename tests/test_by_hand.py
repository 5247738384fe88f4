"""Test jobs on small inputs against expected results calculated by hand from their requirements."""

from datetime import date
from decimal import Decimal

import pytest

from plumeworks.jobs import discover_jobs
from tests.support import (
    assert_same_rows,
    at,
    reading,
    collect_sorted_rows,
    write_snapshot,
)

FEBRUARY, MARCH = at(), at(29)
# Gas densities in kilograms per cubic metre.
METHANE_DENSITY = 16.043 / 23.645
CO2_DENSITY = 44.009 / 23.645


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **feeds):
        assert_same_rows(
            collect_sorted_rows(
                discover_jobs()[job_name](spark, write_snapshot(tmp_path, feeds))
            ),
            expected,
        )

    return assert_job_output


def make_landed_files(**contents):
    return [
        {"file_path": path, "received_at": at(n), "content": text}
        for n, (path, text) in enumerate(contents.items())
    ]


def make_finding(valve_id, day, status=None, **others):
    fields = {"valve_id": valve_id, "changed_at": at(day), "compliance_status": status}
    return {"asset_id": 1, "received_at": at(day), **fields, **others}


def make_config_record(config_id, day, status, limit=None, **others):
    fields = {
        "config_id": config_id,
        "operational_status": status,
        "methane_limit": limit,
    }
    return {
        "asset_id": 1,
        "changed_at": at(day),
        "received_at": at(day),
        **fields,
        **others,
    }


def job(day, kind="CORRECTIVE", **others):
    return {"asset_id": 1, "started_at": at(day), "maintenance_type": kind, **others}


def test_readings_outside_shifts_are_reported_as_coverage_gaps(check):
    shifts = [("02", "04"), ("03", "05"), ("07", "08")]
    lines = (
        f"1,2024-02-01 {start}:00:00,2024-02-01 {end}:00:00" for start, end in shifts
    )
    check(
        "shift_coverage_gaps",
        [
            (1, at(hours=1), at(hours=2), 1, 1, 1.0, 1.0),
            (1, at(hours=5), at(hours=7), 2, 2, 5.5, 2.0),
            (1, at(hours=8), at(hours=9, microseconds=1), 1, 1, 9.0, 1.0),
            (2, at(), at(microseconds=1), 1, 0, None, 0.0),
        ],
        sensor_emissions=[
            *(
                reading(at(hours=h), float(h), alert_status="CRITICAL")
                for h in (1, 2, 5, 6, 7, 9)
            ),
            reading(at(), site_id=2),
        ],
        landing_files=make_landed_files(
            **{"shift_schedule/a.csv": "\n".join(["site_id,starts_at,ends_at", *lines])}
        ),
    )


def test_inventory_apportions_hours_and_distinguishes_null_from_zero(check):
    # 1,000 ppm at a flow of 1,000 cubic metres per hour equals one cubic metre per hour.
    flow = {"flow_rate": "1000"}
    methane = 1.5 * METHANE_DENSITY
    co2 = 3 * CO2_DENSITY
    check(
        "site_greenhouse_inventory",
        [
            (
                FEBRUARY,
                1,
                1.5,
                1 / 3,
                methane,
                co2,
                None,
                co2 + 29.8 * methane,
                0,
                None,
            ),
            (
                FEBRUARY,
                2,
                0.5,
                1,
                METHANE_DENSITY,
                None,
                None,
                29.8 * METHANE_DENSITY,
                0,
                None,
            ),
            (FEBRUARY, 3, 1, 0, None, None, None, None, 0, None),
            (FEBRUARY, 4, 0, None, None, None, None, None, 1, 29.8 * METHANE_DENSITY),
        ],
        sensor_emissions=[
            reading(at(), 1000.0, co2_level=2000.0, **flow),
            reading(at(minutes=30), 2000.0, site_id=2, **flow),
            reading(at(hours=1), 999.9, **flow),
            reading(at(), 1000.0, asset_id=2, site_id=3, flow_rate="ERR"),
            reading(at(), 1000.0, asset_id=None, site_id=4, **flow),
        ],
    )


def test_availability_counts_hours_with_valid_values(check):
    missing_measures = ("nox_level", "temperature", "pressure", "flow_rate")
    levels = {0: 5.0, 0.5: None, 1: 999.9, 2: -999.0, 3: 0.0}
    check(
        "sensor_data_availability",
        [
            (FEBRUARY, 1, 4, "methane_level", 2, 0.5, False),
            (FEBRUARY, 1, 4, "co2_level", 4, 1.0, True),
            *((FEBRUARY, 1, 4, measure, 0, 0.0, False) for measure in missing_measures),
        ],
        sensor_emissions=[
            reading(at(hours=h), levels[h], co2_level=1.0) for h in levels
        ],
    )


def test_calibration_lapse_spans_expiry_to_next_calibration(check):
    calibration = {"asset_id": 1, "reference_value": 50.0, "measured_value": 50.0}
    check(
        "calibration_lapses",
        [(1, 7, at(2), at(5), 2, at(4), 4.0)],
        sensor_emissions=[reading(at(day), float(day)) for day in (-1, 2, 3, 4, 5)],
        calibration_records=[
            {
                **calibration,
                "calibration_id": 7,
                "calibrated_at": at(),
                "valid_until": at(2),
            },
            {
                **calibration,
                "calibration_id": 8,
                "calibrated_at": at(5),
                "valid_until": at(9),
            },
        ],
    )


def test_episodes_match_only_alerts_and_repairs_within_response_window(check):
    levels = {at(): 150.0, at(minutes=10): 170.0, at(hours=1): 5.0, at(20): 120.0}
    alert_times = (at(minutes=-1), at(minutes=25), at(20, minutes=16))
    check(
        "episode_response_times",
        [
            (1, at(), at(minutes=10), 170, at(minutes=25), at(2), 25, 48),
            (1, at(20), at(20), 120, None, None, None, None),
        ],
        sensor_emissions=[reading(*item) for item in levels.items()],
        alert_history=[
            {"asset_id": 1, "raised_at": timestamp} for timestamp in alert_times
        ],
        maintenance_record=[job(1, "INSPECTION"), job(2), job(28)],
    )


def test_leaks_are_checked_against_fifteen_day_repair_deadline(check):
    leak_start_days = {1: 0, 2: 0, 3: 0, 4: 10}
    check(
        "valve_repair_deadlines",
        [(FEBRUARY, 5, 4, 1, 1, 1, (15 + 20 + 20 + 10) * 24 * 0.1)],
        valve_compliance_changes=[
            *(
                make_finding(*item, "NON_COMPLIANT", leak_rate=100.0)
                for item in leak_start_days.items()
            ),
            make_finding(1, 15, "COMPLIANT"),
            make_finding(2, 20, "COMPLIANT"),
        ],
        asset=[{"asset_id": 1, "site_id": 5}],
    )


def test_valve_hours_are_split_by_month_and_end_on_delete(check):
    check(
        "valve_fugitive_emissions",
        [
            (FEBRUARY, 5, 1, 24, 0, 2.4),
            (MARCH, 5, 1, 48, 24, 2.4),
            (MARCH, None, 1, 24, 24, None),
        ],
        valve_compliance_changes=[
            *[make_finding(1, 28, leak_rate=100.0)] * 2,
            make_finding(1, 30, leak_rate=-1.0),
            make_finding(1, 31, operation="DELETE", leak_rate=100.0),
            make_finding(2, 39, asset_id=2),
            make_finding(3, 40, leak_rate=100.0),
        ],
        asset=[{"asset_id": 1, "site_id": 6}, {"asset_id": 1, "site_id": 5}],
    )


def test_repair_without_subsequent_failure_is_right_censored(check):
    check(
        "repair_survival_by_type",
        [
            ("Pump", 2, 1, 1, 4, 0.75),
            ("Pump", 6, 1, 0, 2, 0.375),
            ("Pump", 10, 0, 1, 1, 0.375),
        ],
        maintenance_record=[
            *map(job, (0, 2, 2, 8)),
            job(0, asset_id=2),
            job(10, "PREVENTIVE"),
        ],
        asset=[{"asset_id": n, "asset_type": "Pump"} for n in (1, 2)],
    )


def test_error_codes_and_imputation_each_bias_the_mean(check):
    levels = [10.0, 20.0, -999.0, 33.0, None]
    raw_mean = -936 / 4
    reported_mean = (-936 + (20 - 999 + 33) / 3) / 5
    check(
        "reported_methane_bias",
        [
            (
                FEBRUARY,
                1,
                3,
                1,
                1,
                21,
                reported_mean,
                raw_mean - 21,
                reported_mean - raw_mean,
            )
        ],
        sensor_emissions=[
            reading(at(hours=n), level) for n, level in enumerate(levels)
        ],
    )


def test_standby_venting_requires_positive_flow(check):
    readings = [
        (0.5, 90.0, "2"),
        (1, 60.0, "2"),
        (1.5, 90.0, "0"),
        (2, 20.0, "4"),
        (3, 90.0, "2"),
    ]
    check(
        "out_of_service_emissions",
        [(1, 2, "STANDBY", at(1), at(2), 2, 1, 100)],
        sensor_emissions=[
            reading(at(day), level, flow_rate=flow) for day, level, flow in readings
        ],
        asset_config_changes=[
            make_config_record(1, 0, "ACTIVE"),
            make_config_record(2, 1, "STANDBY", 50.0),
            make_config_record(3, 3, "ACTIVE"),
        ],
    )


def test_cusum_accumulates_excess_over_median_and_resets_after_alarm(check):
    levels = [10, 10, 40, 40, 16, 10, 10, 70, 10]
    check(
        "methane_drift_cusum",
        [(1, at(hours=4), 1, 10, 51), (1, at(hours=7), 2, 10, 55)],
        sensor_emissions=[
            reading(at(hours=n), float(level)) for n, level in enumerate(levels)
        ],
    )


def test_spike_detection_requires_twelve_baseline_hours(check):
    levels = [9.0, 11.0] * 6 + [20.0]
    stddev = (12 / 11) ** 0.5
    hourly_readings = [reading(at(hours=n), level) for n, level in enumerate(levels)]
    check(
        "hourly_methane_spikes",
        [(1, at(hours=12), 20, 12, 10, stddev, 10 / stddev)],
        sensor_emissions=[
            *hourly_readings,
            *(row | {"asset_id": 2} for row in hourly_readings[1:]),
        ],
    )


def test_day_without_readings_ends_rising_streak(check):
    levels = {0: 1.0, 1: 2.0, 2: 9.0, 3: 8.0, 5: 20.0, 6: 30.0, 7: 1.0}
    check(
        "rising_trend_streaks",
        [(1, date(2024, 2, 2), date(2024, 2, 4), 3, 2, 8, 9)],
        sensor_emissions=[reading(at(day), level) for day, level in levels.items()],
    )


def test_reports_closed_and_ongoing_sensor_gaps_longer_than_one_day(check):
    check(
        "sensor_silences",
        [(1, at(1), at(3), 48), (2, at(0.5), None, 60)],
        sensor_emissions=[
            *(reading(at(day)) for day in (0, 1, 3)),
            reading(at(0.5), asset_id=2),
        ],
    )


def test_regulations_match_asset_type_and_include_end_date(check):
    def make_regulation(regulation_id, limit, **others):
        return dict(
            regulation_id=regulation_id,
            pollutant="METHANE",
            daily_limit=limit,
            **others,
        )

    check(
        "regulation_exceedances",
        [(at(), 1, None, "Pump", None, 1, "METHANE", 10, 15)],
        sensor_emissions=[
            reading(at(), 10.0),
            reading(at(0.5), 20.0),
            reading(at(1), 15.0),
        ],
        asset=[{"asset_id": 1, "asset_type": "Pump"}],
        compliance_regulations=[
            *[make_regulation(1, 10.0, effective_to=date(2024, 2, 1))] * 2,
            make_regulation(2, 15.0),
            make_regulation(3, 1.0, asset_type="pump"),
        ],
    )


def test_scorecard_joins_do_not_fan_out(check):
    alert = {"asset_id": 1, "raised_at": at()}
    check(
        "site_compliance_scorecard",
        [
            (FEBRUARY, 1, 3, 2, 2, 1, 1, 1, Decimal("7.50")),
            (MARCH, 1, 0, 0, 0, 0, 0, 1, 0),
        ],
        sensor_emissions=[reading(at(), level) for level in (100.0, 101.0, 101.0)],
        asset=[{"asset_id": 1, "site_id": 1}, {"asset_id": 1, "site_id": 2}],
        alert_history=[alert, alert, alert | {"resolved_at": at(1)}],
        valve_compliance_changes=[
            make_finding(1, day, "NON_COMPLIANT") for day in (0, 1)
        ],
        maintenance_record=[
            job(0, cost=Decimal(5)),
            job(1, None, cost=Decimal("2.5")),
            job(29),
        ],
    )


def test_file_audit_compares_against_most_common_header(check):
    files = {
        "f/z.csv": "a,b\n1,2\n \n3\n",
        "f/copy.csv": "a,b\n1,2\n \n3\n",
        "f/turned.csv": ' B ,a\n"1,2",3',
        "f/other.csv": "a,c",
        "f/blank.csv": "\n",
        "f/old/z.csv": "a,b",
    }
    check(
        "csv_file_audit",
        [
            ("f/z.csv", "USUAL", "a,b", 2, 1, None),
            ("f/copy.csv", "USUAL", "a,b", 2, 1, "f/z.csv"),
            ("f/turned.csv", "REORDERED", "b,a", 1, 0, None),
            ("f/other.csv", "DIFFERENT", "a,c", 0, 0, None),
            ("f/blank.csv", "EMPTY", None, 0, 0, None),
            ("f/old/z.csv", "IGNORED", None, None, None, None),
        ],
        landing_files=make_landed_files(**files),
    )


def test_single_value_widens_inferred_type_across_files(check):
    files = {
        "f/a.csv": "n,big,x,day,at,bad,void\n 1 ,1,1,2024-02-29,2024-02-01,2024-02-01,",
        "f/b.csv": "BAD,at,x,big\n2024-02-30,2024-02-01T10:00:00,1e3,2147483648",
    }
    widened_types = {"big": "bigint", "x": "double", "at": "timestamp", "bad": "string"}
    check(
        "csv_schema_inference",
        [
            ("f", "n", "int", 1, 1),
            ("f", "day", "date", 1, 1),
            ("f", "void", "string", 1, 0),
            *(
                ("f", name, data_type, 2, 2)
                for name, data_type in widened_types.items()
            ),
        ],
        landing_files=make_landed_files(**files),
    )


def test_alerts_are_grouped_through_parent_assets_but_not_siblings(check):
    alerts = [(5, 1, 0), (4, 9, 15), (3, 2, 30), (2, 1, 31), (1, 2, 46)]
    check(
        "alert_incident_groups",
        [
            *((alert_id, 3, 3, 3, at()) for alert_id in (3, 4, 5)),
            (2, 2, 1, 1, at(minutes=31)),
            (1, 1, 1, 1, at(minutes=46)),
        ],
        alert_history=[
            {
                "alert_id": alert_id,
                "asset_id": asset_id,
                "raised_at": at(minutes=minute),
            }
            for alert_id, asset_id, minute in alerts
        ],
        asset=[{"asset_id": n, "parent_asset_id": 9} for n in (1, 2)],
    )


def test_config_history_adds_version_only_when_values_change(check):
    check(
        "asset_config_history",
        [
            (1, 1, 1, "ACTIVE", None, at(), at(2), False),
            (1, 2, 4, "STANDBY", None, at(2), at(3), False),
            (1, 3, 6, "STANDBY", None, at(5), None, True),
        ],
        asset_config_changes=[
            make_config_record(1, 0, "ACTIVE"),
            make_config_record(2, 1, "ACTIVE"),
            make_config_record(4, 2, "STANDBY"),
            make_config_record(3, 2, "RETIRED"),
            make_config_record(5, 3, None, operation="DELETE"),
            make_config_record(6, 5, "STANDBY"),
        ],
    )


def test_late_readings_add_daily_row_and_restate_later_imputed_value(check):
    late_readings = [reading(at(1, hour), 8.0, received_at=MARCH) for hour in range(3)]
    check(
        "gold_daily_restatements",
        [
            (at(1), 1, None, None, None, "ADDED", None, 3, None, 0, None, 8),
            (at(2), 1, None, None, None, "RESTATED", 1, 1, 0, 0, 2, 8),
        ],
        sensor_emissions=[
            reading(at(), 2.0),
            *late_readings,
            reading(at(2)),
            reading(at(3), 5.0),
        ],
    )


def test_status_board_handles_late_rows_and_reassigned_valves(check):
    check(
        "stream_asset_status_board",
        [(1, at(5), 60, "ACTIVE", 50, True, 2, 1)],
        sensor_emissions=[
            reading(at(5), 60.0),
            reading(at(6)),
            reading(at(4), 10.0, received_at=at(9)),
        ],
        asset_config_changes=[make_config_record(1, 0, "ACTIVE", 50.0)],
        valve_compliance_changes=[
            make_finding(1, 0, "NON_COMPLIANT", asset_id=2),
            make_finding(2, 1, "COMPLIANT"),
            make_finding(1, 2, "NON_COMPLIANT"),
        ],
    )
