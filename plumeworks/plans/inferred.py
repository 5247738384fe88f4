"""Bronze ingestion with schema inference, for feeds that have no declared schema.

A column with even one nonconforming value stays a string, so no data is lost before a downstream
step decides how to cast it.
"""

import re
import zlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeworks.functions.columns import named, quoted, union_all
from plumeworks.functions.utc import midnight
from plumeworks.plans.datasets import QUALITY
from plumeworks.quality.files import infer_column_types
from plumeworks.session import map_concurrently
from plumeworks.sources.inference import as_inferred
from plumeworks.sources.landed import (
    IS_FEED_FILE,
    read_landed_files,
    split_fields,
    split_files,
    text_records,
)
from plumeworks.storage.tables import TableSpec, empty_frame
from plumeworks.storage.warehouse import Warehouse

RAGGED_RECORDS = TableSpec(
    "ragged_records",
    "Raw lines with more or fewer fields than their header, for review",
)

# Exceeding this many column names across all feeds means some files have no header line.
_MAX_COLUMNS = 100_000
_VALUES_SCHEMA = """feed string, file_path string, record_number int, column_name string,
    stored_type string, whole_value bigint, double_value double, time_value timestamp,
    text_value string"""


def ingest_inferred(warehouse: Warehouse, files_df: DataFrame) -> dict[str, DataFrame]:
    """Publish one bronze table per top-level folder and return the DataFrames keyed by feed.

    Each row's `_source` struct holds its file path and record number. Records whose field count
    differs from the header are also copied to `RAGGED_RECORDS` for review.
    """
    files_df = files_df.filter(IS_FEED_FILE)
    inferred_columns = (
        infer_column_types(files_df)
        .orderBy("feed", "column_name")
        .take(_MAX_COLUMNS + 1)
    )
    if len(inferred_columns) > _MAX_COLUMNS:
        raise ValueError(
            f"over {_MAX_COLUMNS} column names: some files must lack a header line"
        )
    schemas: dict[str, dict[str, str]] = defaultdict(dict)
    for column in inferred_columns:
        schemas[column.feed][column.column_name] = column.inferred_type

    def ingest_feed(feed: str) -> DataFrame:
        records_df = text_records(
            files_df.filter(F.col("file_path").startswith(f"{feed}/")), schemas[feed]
        )
        typed_columns = [
            as_inferred(f"text.{quoted(name)}", data_type).alias(name)
            for name, data_type in schemas[feed].items()
        ]
        source_column = "_source"
        while source_column in schemas[feed]:
            source_column = f"_{source_column}"
        typed_df = records_df.select(
            F.struct("file_path", "record_number").alias(source_column), *typed_columns
        )
        spec = TableSpec(
            _table_name(feed), f"The records of {feed}/*.csv", {QUALITY: "bronze"}
        )
        return warehouse.save(spec, typed_df)

    warehouse.save(RAGGED_RECORDS, _find_ragged_records(files_df))
    return dict(
        zip(
            schemas,
            map_concurrently(warehouse.spark, ingest_feed, schemas),
            strict=True,
        )
    )


def _table_name(feed: str) -> str:
    """Return a catalog-safe table name. Sanitized names get a checksum to avoid collisions."""
    sanitized = re.sub("[^a-z0-9_]", "_", feed.lower())
    return (
        f"bronze_{sanitized}"
        if sanitized == feed
        else f"bronze_{sanitized}_{zlib.crc32(feed.encode()):08x}"
    )


def _find_ragged_records(files_df: DataFrame) -> DataFrame:
    lines_df = split_files(files_df).selectExpr(
        "feed",
        "file_path",
        "size(names) AS n_names",
        "posexplode(lines) AS (index, line)",
    )
    ragged_df = lines_df.filter(f"size({split_fields('line')}) != n_names")
    return ragged_df.selectExpr(
        "feed", "file_path", "index + 1 AS record_number", "line"
    )


def _unpivot_stored_values(feed: str, df: DataFrame) -> DataFrame:
    """Unpivot a feed's table to one row per non-null value, placed in the column for its type."""
    (source_column, _), *columns = df.dtypes

    def build_value_struct(name: str, data_type: str) -> Column:
        value = midnight(quoted(name)) if data_type == "date" else F.col(quoted(name))
        types_by_column = {
            "whole_value": ("bigint", "int"),
            "double_value": ("double",),
            "time_value": ("timestamp", "date"),
            "text_value": ("string",),
        }
        values = {
            column: (value if data_type in accepted_types else F.lit(None)).cast(
                accepted_types[0]
            )
            for column, accepted_types in types_by_column.items()
        }
        fields = named(column_name=F.lit(name), stored_type=F.lit(data_type), **values)
        return F.when(value.isNotNull(), F.struct(*fields))

    value_structs = F.array_compact(
        F.array(*(build_value_struct(*column) for column in columns))
    )
    return df.select(
        F.lit(feed).alias("feed"), f"{source_column}.*", F.inline(value_structs)
    )


def bronze_inferred_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed feed with an inferred schema and return one row per stored value."""
    tables = ingest_inferred(
        Warehouse.scratch(spark), read_landed_files(spark, data_dir)
    )
    empty_df = empty_frame(spark, StructType.fromDDL(_VALUES_SCHEMA))
    return union_all(
        [empty_df, *(_unpivot_stored_values(feed, df) for feed, df in tables.items())]
    )
