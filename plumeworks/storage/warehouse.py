"""A directory of tables and the catalog schema that exposes them to SQL.

Each table is exposed as a view over an external table that references its current directories.
Publishing creates a new external table and then repoints the view in a single catalog update, so
readers see either the old or the new version, never a missing or partially registered table.
"""

import json
import uuid
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumeworks.functions.columns import quoted
from plumeworks.storage.files import FileSystem
from plumeworks.storage.scratch import new_scratch_path
from plumeworks.storage.tables import Table, TableSpec, Version


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )


def _metadata_clauses(comment: str, properties: Mapping[str, str]) -> str:
    properties_clause = (
        f" TBLPROPERTIES ({_format_properties(properties)})" if properties else ""
    )
    return f"COMMENT {_sql_literal(comment)}{properties_clause}"


class Warehouse:
    """The tables under `root`. The catalog only references them and can always be rebuilt."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "emissions"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"emissions_{uuid.uuid4().hex[:12]}",
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been published."""
        return Table(self.spark, f"{self.root}/tables/{spec.name}", spec, self.register)

    def tables(self) -> list[Table]:
        """Return all published tables, for reading or compaction."""
        names = FileSystem(self.spark).names(f"{self.root}/tables")
        candidates = (self.table(TableSpec(name, comment="")) for name in names)
        return [table for table in candidates if table.latest()]

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quoted(self.schema)}.{quoted(name)}"

    def save(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Publish a one-off result as an unpartitioned table and return the stored rows."""
        table = self.table(spec.in_one_piece())
        return table.read(version=table.replace(df))

    def attach(self) -> None:
        """Register all published tables, to populate a new catalog or repair one after a crash."""
        for table in self.tables():
            self.register(table, table.latest())

    def register(self, table: Table, version: Version) -> None:
        """Point the table's catalog view at `version`.

        Partitioned tables expose an extra `_partition` column. Filter on it for partition pruning.
        """
        schema = StructType.fromJson(version.schema)
        view_columns = [
            *schema.names,
            *(["_partition"] if version.is_partitioned else []),
        ]
        external_table = self._list_folders(table, version)
        view_spec = TableSpec(table.spec.name, version.comment, version.properties)
        self._point_view(
            view_spec,
            f"SELECT {', '.join(map(quoted, view_columns))} FROM {external_table}",
        )
        if version.number > 2:
            self._forget_listings(table, before=version.number - 1)

    def create_view(self, spec: TableSpec, query: str) -> DataFrame:
        """Create or update a catalog view for `query` and return it as a DataFrame."""
        self._point_view(spec, query)
        return self.spark.table(self.qualified(spec.name))

    @property
    def _listings(self) -> str:
        return quoted(f"{self.schema}_files")

    def _create_schema(self, name: str) -> None:
        location = _sql_literal(f"{self.root}/tables")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")

    def _list_folders(self, table: Table, version: Version) -> str:
        """Ensure a version's external table and partitions exist, and return the table's name."""
        checksum = zlib.crc32(
            json.dumps([table.paths(version), version.schema]).encode()
        )
        name = f"{self._listings}.{quoted(f'{table.spec.name}_{version.number}_{checksum:08x}')}"
        columns = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in StructType.fromJson(version.schema)
        )
        self._create_schema(self._listings)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY (_partition string, _load int) LOCATION {_sql_literal(table.folder)}"
        )
        partition_clauses = [
            f"PARTITION (_partition = {_sql_literal(partition)}, _load = {load}) "
            f"LOCATION {_sql_literal(f'{table.folder}/{folder}')}"
            for partition, loads in version.folders.items()
            for load, folder in enumerate(loads)
        ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        if len(partition_clauses) == 1:
            # Without size statistics, Spark assumes the table is huge and plans shuffle joins.
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
        return name

    def _forget_listings(self, table: Table, before: int) -> None:
        """Drop the external tables of versions older than `before`, keeping their data files."""
        pattern = _sql_literal(f"{table.spec.name}_*")
        for row in self.spark.sql(
            f"SHOW TABLES IN {self._listings} LIKE {pattern}"
        ).collect():
            name, version_number, _ = row.tableName.rsplit("_", 2)
            if name == table.spec.name and int(version_number) < before:
                self.spark.sql(f"DROP TABLE {self._listings}.{quoted(row.tableName)}")

    def _point_view(self, spec: TableSpec, query: str) -> None:
        name = self.qualified(spec.name)
        self._create_schema(quoted(self.schema))
        if not self._has("TABLES", spec.name):
            metadata = _metadata_clauses(spec.comment, spec.properties)
            self.spark.sql(f"CREATE VIEW {name} {metadata} AS {query}")
        elif self._has("VIEWS", spec.name):
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
            if spec.properties:
                self.spark.sql(
                    f"ALTER VIEW {name} SET TBLPROPERTIES ({_format_properties(spec.properties)})"
                )
        else:
            raise ValueError(f"{name} is a table that is managed elsewhere")

    def _has(self, object_type: str, name: str) -> bool:
        matches = self.spark.sql(
            f"SHOW {object_type} IN {quoted(self.schema)} LIKE {_sql_literal(name)}"
        )
        return any(not row.isTemporary for row in matches.collect())
