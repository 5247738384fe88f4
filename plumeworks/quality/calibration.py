"""Apply methane probe calibrations to readings and audit inspector certifications."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.methane import measured_methane
from plumeworks.functions.columns import named
from plumeworks.functions.utc import utc_date
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.joins import join_null_safe
from plumeworks.sources.feeds import CALIBRATIONS, INSPECTORS, READINGS
from plumeworks.sources.landed import read_landed_files, typed_records

IS_USABLE = "reference_value > 0 AND measured_value > 0"


def with_calibration(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Correct methane with the latest usable calibration as of each reading, and flag its validity."""
    usable_calibrations = calibrations.filter(IS_USABLE).drop("inspector_id")
    joined_df = join_as_of(
        readings,
        usable_calibrations,
        ["asset_id"],
        "timestamp",
        "calibrated_at",
        latest="test",
    )
    return joined_df.selectExpr(
        *readings.columns,
        "test.calibration_id",
        """CASE WHEN test IS NULL THEN 'NONE'
                WHEN timestamp > test.valid_until THEN 'EXPIRED'
                ELSE 'VALID' END AS calibration_state""",
        "methane_level * test.reference_value / test.measured_value AS corrected_methane_level",
    )


def find_calibration_lapses(raw_df: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Summarize the readings taken between each calibration's expiry and the next calibration."""
    usable_calibrations = calibrations.filter(IS_USABLE).drop("inspector_id")
    readings = measured_methane(raw_df)
    joined_df = join_as_of(
        readings,
        usable_calibrations,
        ["asset_id"],
        "timestamp",
        "calibrated_at",
        "test",
        "next_test",
    )
    lapse_keys = named(
        calibration_id="test.calibration_id",
        lapsed_at="test.valid_until",
        recalibrated_at="next_test.calibrated_at",
    )
    agg_exprs = named(
        n_readings="count(*)",
        last_reading_at="max(timestamp)",
        peak_methane_level="max(methane_level)",
    )
    return (
        joined_df.filter("timestamp > test.valid_until")
        .groupBy("asset_id", *lapse_keys)
        .agg(*agg_exprs)
    )


def audit_inspectors(calibrations: DataFrame, inspectors: DataFrame) -> DataFrame:
    """Count calibrations per inspector, and how many were performed without a valid certificate."""
    certificates = (
        inspectors.filter("inspector_id IS NOT NULL")
        .groupBy("inspector_id")
        .agg(*named(listed="true", certified_until="max(certified_until)"))
    )
    distinct_calibrations = calibrations.distinct()
    # Pre-aggregate so the join gets one row per inspector and day, regardless of calibration volume.
    daily_counts = distinct_calibrations.groupBy(
        "inspector_id", utc_date("calibrated_at").alias("day")
    ).count()
    is_uncertified = "certified_until IS NULL OR day > certified_until"
    calibration_counts = (
        daily_counts.join(certificates, "inspector_id", "left")
        .groupBy(
            "inspector_id", *named(is_listed="listed IS NOT NULL"), "certified_until"
        )
        .agg(
            *named(
                n_calibrations="sum(count)",
                n_uncertified=f"sum(if({is_uncertified}, count, 0))",
            )
        )
    )
    asset_counts = calibrations.groupBy("inspector_id").agg(
        *named(n_assets="count(DISTINCT asset_id)")
    )
    return join_null_safe(calibration_counts, asset_counts, ["inspector_id"]).select(
        "inspector_id",
        "is_listed",
        "certified_until",
        "n_calibrations",
        "n_assets",
        "n_uncertified",
    )


def calibration_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each methane reading, and flag those taken without a valid calibration."""
    readings = READINGS.read(spark, data_dir)
    return with_calibration(
        readings.select("emission_id", "asset_id", "timestamp", "methane_level"),
        CALIBRATIONS.read(spark, data_dir),
    )


def calibration_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a probe took readings with an expired calibration."""
    return find_calibration_lapses(
        READINGS.read(spark, data_dir), CALIBRATIONS.read(spark, data_dir)
    )


def inspector_calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspectors who calibrated probes while unregistered or with an expired certificate."""
    inspectors = typed_records(
        read_landed_files(spark, data_dir, INSPECTORS), INSPECTORS
    )
    return audit_inspectors(CALIBRATIONS.read(spark, data_dir), inspectors)
