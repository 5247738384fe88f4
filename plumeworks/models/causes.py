"""Rank the likely causes of emission episodes using a case-control study.

A signal that is always present is uninformative, so each signal type is weighted by how much more
often it precedes an episode (case) than an asset day within the limit (control). The ranking can
guide an investigation, but it shows association, not causation.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.exposure import find_exceedance_episodes
from plumeworks.analytics.sites import daily_weather
from plumeworks.changes.asset_config import build_config_history
from plumeworks.changes.valves import find_noncompliance_periods
from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import METHANE_LIMIT
from plumeworks.functions.utc import DAY, elapsed, midnight, utc_date
from plumeworks.operators.aggregates import Max
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.series import Series
from plumeworks.quality.calibration import IS_USABLE
from plumeworks.sources import feeds
from plumeworks.storage.scratch import materialize

# Days that a signal stays relevant, by cause. It counts as fresh in the first third of the window.
# A valve fault stays relevant beyond the window until it is cleared.
LOOKBACK_DAYS = {
    "VALVE_FAULT": 9,
    "SETTING_CHANGE": 3,
    "MAINTENANCE": 3,
    "PROBE_DRIFT": 30,
    "WEATHER": 1,
}
PROBE_DRIFT_RATIO = 1.05
CALM_WIND_SPEED = 2.5

_EPISODE_COLUMNS = ("asset_id", "started_at", "ended_at", "peak_level")


def summarize_asset_days(readings: DataFrame) -> DataFrame:
    """Return the site, peak level and midpoint timestamp of methane readings per asset and day."""
    midpoint_sql = "(unix_micros(min(timestamp)) + unix_micros(max(timestamp))) div 2"
    return (
        readings.filter(all_not_null("asset_id", "timestamp", "methane_level"))
        .groupBy("asset_id", *named(day=utc_date("timestamp")))
        .agg(
            *named(
                site_id="mode(site_id, true)",
                day_peak="max(methane_level)",
                midway=f"timestamp_micros({midpoint_sql})",
            )
        )
    )


def build_cause_signals(
    asset_days: DataFrame,
    valve_changes: DataFrame,
    config_changes: DataFrame,
    maintenance_jobs: DataFrame,
    calibrations: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Union all signals that could explain high methane at an asset, with time and description.

    A signal is valid from `since`. A valve fault expires at `until`, when the fault is cleared.
    """

    def to_signals(
        df: DataFrame, cause: str, time_column: str, *evidence_parts: str
    ) -> DataFrame:
        evidence_sql = f"concat_ws(' ', {', '.join(evidence_parts)})"
        signal_columns = named(
            cause=f"'{cause}'",
            since=time_column,
            evidence_at=time_column,
            evidence=evidence_sql,
        )
        return df.select("asset_id", *signal_columns)

    config_history = build_config_history(config_changes)
    drift_condition = f"measured_value > {PROBE_DRIFT_RATIO} * reference_value"
    probe_drifts = calibrations.filter(f"{IS_USABLE} AND {drift_condition}")
    calm_weather = daily_weather(weather).filter(f"wind_speed < {CALM_WIND_SPEED}")
    calm_days = with_columns(
        asset_days.join(calm_weather, ["site_id", "day"]), since=midnight("day")
    )
    return union_all(
        [
            _find_valve_faults(valve_changes),
            to_signals(
                config_history, "SETTING_CHANGE", "valid_from", "'change'", "config_id"
            ),
            to_signals(
                maintenance_jobs,
                "MAINTENANCE",
                "started_at",
                "maintenance_type",
                "'job'",
                "maintenance_id",
            ),
            to_signals(
                probe_drifts,
                "PROBE_DRIFT",
                "calibrated_at",
                "'read high in test'",
                "calibration_id",
            ),
            to_signals(
                calm_days, "WEATHER", "since", "'wind'", "round(wind_speed, 1)", "'m/s'"
            ),
        ]
    )


def _find_valve_faults(valve_changes: DataFrame) -> DataFrame:
    """Emit a signal at each fault's start, referencing the asset's latest-ending fault so far."""
    faults = materialize(
        find_noncompliance_periods(valve_changes).filter(all_not_null("asset_id"))
    )
    latest_ending_fault = {
        "fault": Max("struct(ended_at IS NULL, ended_at, started_at, valve_id)")
    }
    series = Series.of(faults, ["asset_id"], ["started_at", "valve_id"])
    signal_columns = named(
        cause="'VALVE_FAULT'",
        since="started_at",
        is_open="fault.ended_at IS NULL",
        until="fault.ended_at",
        evidence_at="fault.started_at",
        evidence="concat_ws(' ', 'valve', fault.valve_id, 'non-compliant')",
    )
    return series.running(faults, so_far=latest_ending_fault).select(
        "asset_id", *signal_columns
    )


def rank_causes(
    episodes: DataFrame, asset_days: DataFrame, signals: DataFrame
) -> DataFrame:
    """For each episode, rank the causes that have a recent signal by descending odds ratio.

    Every episode also gets an UNEXPLAINED candidate with odds ratio 1, so a signal ranks first only
    if it is more common before episodes than before controls. `likelihood` sums to 1 per episode.
    """
    controls = asset_days.filter(f"day_peak <= {METHANE_LIMIT}").selectExpr(
        "asset_id", "midway AS started_at"
    )
    observations = union_all([episodes.select(*_EPISODE_COLUMNS), controls]).selectExpr(
        "*",
        "ended_at IS NOT NULL AS is_episode",
        f"explode(array{tuple(LOOKBACK_DAYS)}) AS cause",
    )
    join_keys = ["asset_id", "cause"]
    joined = join_as_of(
        materialize(observations),
        materialize(signals),
        join_keys,
        "started_at",
        "since",
        latest="sign",
    )
    lookback_sql = " ".join(
        f"WHEN '{cause}' THEN {days}" for cause, days in LOOKBACK_DAYS.items()
    )
    with_signal_age = with_columns(
        joined,
        age=elapsed("sign.evidence_at", "started_at", DAY),
        reach=f"CASE cause {lookback_sql} END",
    )
    recency_sql = """CASE WHEN sign.until <= started_at THEN NULL
                      WHEN age < reach / 3 THEN 'fresh'
                      WHEN age < reach THEN 'older'
                      WHEN sign.is_open OR sign.until IS NOT NULL THEN 'lingering' END"""
    exposures = materialize(with_columns(with_signal_age, recency=recency_sql))

    cases = exposures.filter("is_episode")
    explained = with_columns(
        cases.filter("recency IS NOT NULL"), odds_ratio=_odds_ratio_sql(exposures)
    )
    explained = explained.select(*_EPISODE_COLUMNS, "cause", "sign.*", "odds_ratio")
    unexplained = cases.select(
        *_EPISODE_COLUMNS, *named(cause="'UNEXPLAINED'", odds_ratio="1D")
    ).distinct()
    episode_window = "PARTITION BY asset_id, started_at"
    return union_all([explained, unexplained]).selectExpr(
        *_EPISODE_COLUMNS,
        f"row_number() OVER ({episode_window} ORDER BY odds_ratio DESC, cause) AS position",
        "cause",
        "odds_ratio",
        f"odds_ratio / sum(odds_ratio) OVER ({episode_window}) AS likelihood",
        "evidence_at",
        "evidence",
    )


def _odds_ratio_sql(exposures: DataFrame) -> str:
    """Build SQL for the episode odds ratio by cause and recency, relative to having no signal."""
    contingency_table = exposures.groupBy("cause", "recency").agg(
        *named(episodes="count_if(is_episode)", controls="count_if(NOT is_episode)")
    )
    counts = {
        (row.cause, row.recency): (row.episodes, row.controls)
        for row in contingency_table.collect()
    }
    when_clauses = ["WHEN recency IS NULL THEN 1D"]
    for (cause, recency), (exposed_cases, exposed_controls) in counts.items():
        if recency is not None:
            unexposed_cases, unexposed_controls = counts.get((cause, None), (0, 0))
            expected_cases = (
                exposed_controls * (unexposed_cases + 1) / (unexposed_controls + 1)
            )
            # Add-one smoothing shrinks the odds ratio of a rare signal toward 1.
            odds_ratio = (exposed_cases + 1) / (expected_cases + 1)
            when_clauses.append(
                f"WHEN cause = '{cause}' AND recency = '{recency}' THEN {odds_ratio}D"
            )
    return f"CASE {' '.join(when_clauses)} END"


def emission_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valve faults, setting changes, maintenance, probe drift and weather for each episode."""
    readings = feeds.READINGS.read(spark, data_dir)
    signal_feeds = (
        feeds.VALVE_CHANGES,
        feeds.CONFIG_CHANGES,
        feeds.MAINTENANCE,
        feeds.CALIBRATIONS,
        feeds.WEATHER,
    )
    asset_days = materialize(summarize_asset_days(readings))
    signals = build_cause_signals(
        asset_days, *(feed.read(spark, data_dir) for feed in signal_feeds)
    )
    return rank_causes(find_exceedance_episodes(readings), asset_days, signals)
