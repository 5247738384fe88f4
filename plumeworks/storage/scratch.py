"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumeworks.storage.files import FileSystem
from plumeworks.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plumeworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a scratch directory that is deleted on exit. Results must not depend on its files."""
    return FileSystem(spark).temporary_folder(get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is slower than `materialize` but gives Spark the actual size.

    Iterative algorithms must use this. A checkpoint inherits its plan's size estimate, which each
    join multiplies. After a dozen iterations the estimate is so large that planning takes minutes.
    """
    return _materialize_in_folder(new_scratch_path(df.sparkSession, "rows"), df)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as Parquet and return it with its size on disk in bytes."""
    path = new_scratch_path(df.sparkSession, "rows")
    return _materialize_in_folder(path, df), FileSystem(df.sparkSession).size(path)


def _materialize_in_folder(path: str, df: DataFrame) -> DataFrame:
    write_parquet(df, path, short_lived=True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize as Parquet and also return a small aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize_parquet(
        df.observe(observation, metric.alias("value"))
    )
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as Parquet and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))
