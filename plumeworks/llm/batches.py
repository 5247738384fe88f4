"""Limit the size of the Arrow batches that transfer text from the JVM to Python workers."""

from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MB to 4 MB, unless the session already sets it.

    The JVM and Python each hold several off-heap copies of a batch and retain that memory.
    The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
