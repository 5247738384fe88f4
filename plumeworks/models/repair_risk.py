"""Predict which assets will need corrective maintenance within a week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null, union_all
from plumeworks.functions.readings import IS_ALARMING
from plumeworks.functions.utc import utc_date
from plumeworks.sources.feeds import MAINTENANCE, READINGS
from plumeworks.storage.scratch import materialize

HORIZON_DAYS = 7
SCORED_FROM = date(2024, 2, 23)
SCORED_TO = date(2024, 3, 7)

_HISTORY_DAYS = 28
_LOG_METHANE = "ln(1 + if(methane_level < 0, 0, methane_level))"


def _ramp_sql(value: str, low: float, high: float) -> str:
    """Return SQL that scales `value` from [low, high] to [0, 1], with clamping. Null maps to 0."""
    return f"least(greatest(({value} - {low}D) / {high - low}D, 0D), 1D)"


# Levels are log-scaled, so a difference is a ratio to the asset's own baseline. Ramp features let
# a linear model learn that a moderate, sustained rise is more predictive than an extreme one.
FEATURES = {
    "raised": _ramp_sql("level - quiet_level", 0.2, 0.7),
    "closes_raised": _ramp_sql("closing_level - quiet_level", 0.2, 0.7),
    "closes_far_out": _ramp_sql("closing_level - quiet_level", 1, 2),
    "climbing": _ramp_sql("level - last_level", -0.5, 0.5),
    "high": _ramp_sql("level", 2, 5),
    "alarming": "coalesce(alarm_share, 0)",
    "repaired_today": "double(days_since_repair <=> 0)",
    "repaired_lately": _ramp_sql("-days_since_repair", -_HISTORY_DAYS, 0),
}


def build_risk_examples(raw_readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Build one labelled example per asset and day with readings.

    Features use only data available by the end of that day. The `needs_repair` label indicates
    whether a repair followed within `HORIZON_DAYS`.
    """
    readings = raw_readings.filter(all_not_null("asset_id", "timestamp")).select(
        "asset_id",
        "timestamp",
        "methane_level",
        "alert_status",
        *named(day=utc_date("timestamp")),
    )
    repairs = maintenance.filter(
        f"maintenance_type = 'CORRECTIVE' AND {all_not_null('asset_id', 'started_at')}"
    )
    repair_days = repairs.select(
        "asset_id", *named(day=utc_date("started_at"), repair="true")
    )
    timestamped_level = (
        f"if(methane_level IS NULL, NULL, struct(timestamp, {_LOG_METHANE} AS level))"
    )
    daily_stats = (
        union_all([readings, repair_days])
        .groupBy("asset_id", "day")
        .agg(
            *named(
                n_readings="count(timestamp)",
                level=f"avg({_LOG_METHANE})",
                closing_level=f"max({timestamped_level}).level",
                alarm_share=f"avg(int({IS_ALARMING}))",
                repaired_on="max(if(repair, day, NULL))",
            )
        )
    )

    def window_sql(frame: str) -> str:
        return f"OVER (PARTITION BY asset_id ORDER BY day {frame})"

    label_window = window_sql(f"RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING")
    windowed_stats = with_columns(
        daily_stats,
        quiet_level=f"percentile(level, 0.35) {window_sql(f'ROWS {_HISTORY_DAYS} PRECEDING')}",
        last_level=f"coalesce(lag(level) IGNORE NULLS {window_sql('')}, level)",
        days_since_repair=f"datediff(day, max(repaired_on) {window_sql('')})",
        needs_repair=f"count(repaired_on) {label_window} > 0",
    )
    return windowed_stats.filter("n_readings > 0").select(
        "asset_id", "day", "needs_repair", *named(**FEATURES)
    )


def fit_risk_model(train_df: DataFrame) -> str:
    """Fit a logistic regression on the features and return its SQL scoring expression."""
    (positive_rate,) = train_df.selectExpr("avg(int(needs_repair))").collect()[0]
    if positive_rate in (None, 0, 1):
        return f"{positive_rate or 0}D"
    features_df = train_df.select(
        *named(
            features=array_to_vector(F.array(*FEATURES)), label="double(needs_repair)"
        )
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-5).fit(features_df)
    terms = (
        f"{float(w)}D * {name}"
        for name, w in zip(FEATURES, model.coefficients, strict=True)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def score_repair_risk(
    raw_readings: DataFrame,
    maintenance: DataFrame,
    start_date: date = SCORED_FROM,
    end_date: date = SCORED_TO,
) -> DataFrame:
    """Score each asset day in a date range, training only on label windows that end before it."""
    examples = materialize(build_risk_examples(raw_readings, maintenance))
    day = examples["day"]
    risk_sql = fit_risk_model(
        examples.filter(day < start_date - timedelta(days=HORIZON_DAYS))
    )
    return examples.filter(day.between(start_date, end_date)).selectExpr(
        "asset_id", "day", "needs_repair", f"{risk_sql} AS risk"
    )


def corrective_maintenance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-week repair risk and the actual outcome for each held-out asset day."""
    return score_repair_risk(
        READINGS.read(spark, data_dir), MAINTENANCE.read(spark, data_dir)
    )
