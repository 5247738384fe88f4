"""Spark session creation, scoped configuration and concurrent job execution."""

import os
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The settings in this module only affect performance and display: every job returns the same rows
# without them.
WRITE_SETTINGS = {
    # Otherwise AQE skips skew join optimization when the next operator could reuse the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, is slower to write and has no statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets successive runs hit the codegen cache even when their codegen stage IDs differ.
    "spark.sql.codegen.useIdInClassName": "false",
}
TABLE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Write tasks sort rows by partition, and rows are many times larger in memory than on disk.
    "spark.sql.files.maxPartitionBytes": "48m",
    "spark.sql.files.openCostInBytes": "1m",
}
STREAM_SETTINGS = {
    # State is unbounded without a watermark, so it must be kept off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
RECOMMENDED_SETTINGS = {
    **WRITE_SETTINGS,
    **STREAM_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
}
# These are read at Spark startup. With `spark-submit`, the caller must supply them.
LAUNCH_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A scheduled run or a batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 8


def build_session(app_name: str = "plumeworks") -> SparkSession:
    """Return a session with the recommended settings, without overriding the cluster's config."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={} if is_spark_submit else LAUNCH_SETTINGS).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_byte_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as `10MB` or `256k`, in bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted across threads; the last context to exit restores the session.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            k
            for k in settings
            if _setting_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument jobs with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so small jobs do not underuse the cluster.

    All jobs run to completion, then the first failure in input order is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
