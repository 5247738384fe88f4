"""Unit conversions for the DataFrame API and SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KM_PER_MILE = 1.60934


def _miles_to_km_sql(miles: str) -> str:
    return f"float(double({miles}) * {KM_PER_MILE}D)"


def distance_km(miles: str) -> Column:
    """Convert miles to kilometres and cast the result to a 32-bit float."""
    return F.expr(_miles_to_km_sql(miles))


def register_sql_functions(spark: SparkSession) -> None:
    """Register `distance_km` as a SQL UDF. Spark inlines it, so no Python worker is needed."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION distance_km(miles DOUBLE) RETURNS FLOAT "
        f"COMMENT 'Miles as kilometres' RETURN {_miles_to_km_sql('miles')}"
    )
