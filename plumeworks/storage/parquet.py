"""Shared Parquet writer that applies consistent write settings."""

from pyspark.sql import DataFrame

from plumeworks.session import WRITE_SETTINGS, default_settings

# Dictionary encoding is not worth the cost for files read only once or twice. Small row groups
# let many tasks read a few files in parallel.
_TEMP_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
}


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, short_lived: bool = False
) -> None:
    """Write Parquet files to a new directory, raising an error if it already exists."""
    writer = df.write.options(**(_TEMP_WRITE_OPTIONS if short_lived else {}))
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        writer.parquet(path, partitionBy=partition_by)
