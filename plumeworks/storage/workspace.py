"""Intermediate tables that survive executor loss and are deleted when their job finishes."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from plumeworks.storage.parquet import write_parquet
from plumeworks.storage.scratch import temporary_folder


class Workspace:
    """A folder under `spark.checkpoint.dir`. A result that outlives it must be stored elsewhere."""

    def __init__(self, folder: str):
        self._folder = folder
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder}/{next(self._numbers)}"
        write_parquet(df, path, short_lived=True)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `store`, but also return a small aggregate metric observed in the same pass."""
        observation = Observation()
        materialized = self.store(df.observe(observation, metric.alias("value")))
        return materialized, observation.get["value"]


@contextmanager
def open_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new workspace and delete it on exit."""
    with temporary_folder(spark) as folder:
        yield Workspace(folder)
