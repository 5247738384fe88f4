"""Helpers for building Columns and DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression or column name to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Escape and backtick-quote a data-derived name so that Spark parses it as one identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(**expressions: Expression) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` or `agg`.

    Example: `named(n="count(*)", top="max(level)")`.
    """
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns(
        {name: as_column(value) for name, value in expressions.items()}
    )


def all_not_null(*columns: str) -> str:
    """Build an IS NOT NULL predicate on all columns. Unlike `dropna`, it supports pushdown."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job status records without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
