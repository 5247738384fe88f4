"""Predict the alert status of readings whose status is missing or unrecognized.

A device escalates its status when any single measure crosses a threshold. Each measure therefore
votes independently for the most likely status given its value, and the most confident vote wins
(the max rule of Kittler et al., 1998). Training counts all labelled readings in one pass, so the
model does not depend on row order or partitioning.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.functions.readings import MEASURES, typed_readings
from plumeworks.models.holdout import TEST_FROM, day_start_sql
from plumeworks.sources.feeds import READINGS

STATUSES = ("NORMAL", "WARNING", "CRITICAL")

# Log-scale bins about 3% wide cover positive and negative values up to about a million. Bin 0 is
# reserved for nulls. The bin count is fixed, so the model size is constant.
_BINS_PER_LOG_UNIT = 32
_BINS_PER_SIGN = 14 * _BINS_PER_LOG_UNIT
_N_BINS = 2 * _BINS_PER_SIGN + 2

# Additive smoothing for each bin and status, so that sparse bins have low confidence.
_PRIOR_PSEUDOCOUNT = 0.5

# Maps each measure to a confidence matrix with one row per bin and one column per status.
StatusModel = Mapping[str, np.ndarray]


def _bin_index_sql(measure: str) -> str:
    bin_offset = (
        f"least(floor(log1p(abs({measure})) * {_BINS_PER_LOG_UNIT}), {_BINS_PER_SIGN})"
    )
    return f"if({measure} IS NULL, 0, int(signum({measure}) * {bin_offset}) + {_BINS_PER_SIGN + 1})"


def fit_status_model(train_df: DataFrame) -> StatusModel | None:
    """Fit the model on typed readings with a valid status. Return None if the input is empty.

    Classes are weighted equally; otherwise the rare CRITICAL class would be ignored.
    """
    bin_exprs = ", ".join(map(_bin_index_sql, MEASURES))
    binned_df = train_df.selectExpr(
        f"posexplode(array({bin_exprs})) AS (measure, band)",
        f"int(array_position(array{STATUSES}, alert_status)) - 1 AS status",
    )
    counts = np.zeros((len(MEASURES), _N_BINS, len(STATUSES)))
    for measure, bin_index, status, n in (
        binned_df.groupBy("measure", "band", "status").count().collect()
    ):
        counts[measure, bin_index, status] = n
    class_counts = counts[0].sum(axis=0)
    if not class_counts.any():
        return None
    is_observed = class_counts > 0
    balanced = (
        counts * class_counts[is_observed].min() / np.maximum(class_counts, 1)
        + _PRIOR_PSEUDOCOUNT
    ) * is_observed
    return dict(
        zip(MEASURES, balanced / balanced.sum(axis=2, keepdims=True), strict=True)
    )


def predicted_status(model: StatusModel | None) -> Column:
    """Return a column that predicts a typed reading's status from its most confident measure."""
    if model is None:
        return F.lit(None).cast("string")
    votes = []
    for measure, confidence in model.items():
        # Encode each vote as an integer that sorts by confidence, with the status as last digit.
        encoded_votes = np.rint(confidence.max(axis=1) * 1e6) * 10 + confidence.argmax(
            axis=1
        )
        votes_csv = ",".join(map(str, encoded_votes.astype(int)))
        votes.append(
            f"from_json('[{votes_csv}]', 'array<int>')[{_bin_index_sql(measure)}]"
        )
    return F.expr(f"array{STATUSES}[greatest({', '.join(votes)}) % 10]")


def predict_statuses(raw_readings: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Predict a status for every reading, training on labelled readings before `test_from`."""
    readings = with_columns(
        typed_readings(raw_readings),
        role=f"""CASE WHEN (alert_status IN {STATUSES}) IS NOT TRUE OR timestamp IS NULL
                          THEN 'UNLABELLED'
                      WHEN timestamp < {day_start_sql(test_from)} THEN 'TRAIN'
                      ELSE 'TEST' END""",
    )
    model = fit_status_model(readings.filter("role = 'TRAIN'"))
    return readings.select(
        "emission_id",
        "asset_id",
        "timestamp",
        "alert_status",
        "role",
        *named(predicted_status=predicted_status(model)),
    )


def alert_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every reading's status, recording the train/test split in `role`."""
    return predict_statuses(READINGS.read(spark, data_dir))
