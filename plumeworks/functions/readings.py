"""Constants and column helpers for sensor readings: measures, statuses and limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.parsing import parse

GASES = ("methane_level", "co2_level", "nox_level")
CONDITIONS = ("temperature", "pressure", "flow_rate")
MEASURES = GASES + CONDITIONS

# Upper bounds of the valid ranges, in ppm and psi. Both lower bounds are zero.
METHANE_LIMIT = 100
PRESSURE_LIMIT = 1000

# Sentinel values sent by a faulty device (for any measure) and by a saturated methane probe.
ERROR_CODE = -999
METHANE_ERROR_CODE = 999.9

# Reading quality scores by device-reported status.
QUALITY_SCORES = {"NORMAL": 1.0, "WARNING": 0.7, "CRITICAL": 0.3}
OTHER_STATUS_SCORE = 0.5
HIGH_QUALITY_SCORE = 0.7
MISSING_STATUS = "UNKNOWN"

IS_WARNING = "alert_status = 'WARNING'"
IS_CRITICAL = "alert_status = 'CRITICAL'"
IS_ALARMING = "alert_status IN ('WARNING', 'CRITICAL')"

# Tolerance for comparing means: floating-point rounding depends on the order of a distributed sum.
TOLERANCE = 1e-9


def typed_readings(raw_readings: DataFrame) -> DataFrame:
    """Parse `flow_rate`, which loggers send as a string, into a double."""
    return raw_readings.withColumn("flow_rate", parse("flow_rate", "double"))


def status_or_unknown(status_col: str) -> Column:
    """Return the status, defaulting to UNKNOWN if it is null or empty."""
    return F.expr(f"coalesce(nullif({status_col}, ''), '{MISSING_STATUS}')")


def quality_score(status_col: str) -> Column:
    """Map a reading's status to a quality score between 0 and 1."""
    cases = " ".join(
        f"WHEN '{label}' THEN {score}D" for label, score in QUALITY_SCORES.items()
    )
    return F.expr(f"CASE {status_col} {cases} ELSE {OTHER_STATUS_SCORE}D END")
