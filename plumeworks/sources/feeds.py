"""Schemas and Parquet snapshots of the raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.parsing import parse


@dataclass(frozen=True)
class Feed:
    """A source of raw records, with the SQL type of each declared column in table order.

    A `hand_kept` feed consists of small, manually maintained files whose headers vary. Other feeds
    are exported by programs. Only `free_text` feeds may contain multiline fields. Feeds with
    `is_register` set are delivered as full snapshots; all others are incremental.
    """

    name: str
    columns: Mapping[str, str]
    hand_kept: bool = False
    free_text: bool = False
    is_register: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def snapshot_path(self, data_dir: str) -> str:
        """Return the path of the feed's Parquet snapshot."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns from the feed's snapshot in `data_dir`."""
        return spark.read.schema(self.schema).parquet(self.snapshot_path(data_dir))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast known columns to their declared types, e.g. after a load with schema inference.

        Values that cannot be cast become null.
        """
        casts = {}
        for name, actual_type in rows.dtypes:
            if (declared_type := self.columns.get(name, actual_type)) != actual_type:
                is_string = actual_type == "string"
                casts[name] = (
                    parse(name, declared_type)
                    if is_string
                    else rows[name].try_cast(declared_type)
                )
        return rows.withColumns(casts)


class UnreadableFeedError(ValueError):
    """Raised when a feed's files are missing or contain malformed records."""


class FeedSource(Protocol):
    """A source for bronze tables. Validation rules run on the records before type casting."""

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's raw records."""


@dataclass(frozen=True)
class Snapshots:
    """A source that reads exported feeds from already typed Parquet snapshots."""

    spark: SparkSession
    data_dir: str

    def records(self, feed: Feed) -> DataFrame:
        return feed.read(self.spark, self.data_dir)


_READING_COLUMNS = {
    "emission_id": "bigint",
    "asset_id": "bigint",
    "site_id": "bigint",
    "timestamp": "timestamp",
    "methane_level": "double",
    "co2_level": "double",
    "nox_level": "double",
    "temperature": "double",
    "pressure": "double",
    "flow_rate": "double",
    "alert_status": "string",
}

READINGS = Feed(
    "sensor_emissions",
    {**_READING_COLUMNS, "flow_rate": "string", "received_at": "timestamp"},
)
ASSETS = Feed(
    "asset",
    {
        "asset_id": "bigint",
        "asset_name": "string",
        "asset_type": "string",
        "operational_status": "string",
        "site_id": "bigint",
        "parent_asset_id": "bigint",
    },
    free_text=True,
    is_register=True,
)
SITES = Feed(
    "site_info",
    {
        "site_id": "bigint",
        "site_name": "string",
        "site_type": "string",
        "location": "string",
    },
    free_text=True,
    is_register=True,
)
_STATEMENT_COLUMNS = {"operation": "string", "received_at": "timestamp"}
ASSET_RESTATEMENTS = Feed(
    "asset_restatements", ASSETS.columns | _STATEMENT_COLUMNS, free_text=True
)
SITE_RESTATEMENTS = Feed(
    "site_restatements", SITES.columns | _STATEMENT_COLUMNS, free_text=True
)
WEATHER = Feed(
    "daily_weather",
    {
        "site_id": "bigint",
        "weather_date": "date",
        "air_temperature": "double",
        "wind_speed": "double",
        "precipitation": "double",
    },
)
PRODUCTION = Feed(
    "gas_production",
    {
        "production_id": "bigint",
        "site_id": "bigint",
        "production_date": "date",
        "gas_volume": "double",
    },
)
MAINTENANCE = Feed(
    "maintenance_record",
    {
        "maintenance_id": "bigint",
        "asset_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "maintenance_type": "string",
        "cost": "decimal(12,2)",
        "travel_miles": "double",
        "notes": "string",
    },
    free_text=True,
)
CONFIG_CHANGES = Feed(
    "asset_config_changes",
    {
        "config_id": "bigint",
        "asset_id": "bigint",
        "changed_at": "timestamp",
        "operation": "string",
        "operational_status": "string",
        "methane_limit": "double",
        "received_at": "timestamp",
    },
)
VALVE_CHANGES = Feed(
    "valve_compliance_changes",
    {
        "valve_id": "bigint",
        "change_seq": "bigint",
        "asset_id": "bigint",
        "changed_at": "timestamp",
        "operation": "string",
        "compliance_status": "string",
        "leak_rate": "double",
        "received_at": "timestamp",
    },
)
ALERTS = Feed(
    "alert_history",
    {
        "alert_id": "bigint",
        "asset_id": "bigint",
        "raised_at": "timestamp",
        "resolved_at": "timestamp",
        "severity": "string",
        "alert_type": "string",
    },
)
CALIBRATIONS = Feed(
    "calibration_records",
    {
        "calibration_id": "bigint",
        "asset_id": "bigint",
        "calibrated_at": "timestamp",
        "valid_until": "timestamp",
        "reference_value": "double",
        "measured_value": "double",
        "inspector_id": "bigint",
    },
)
REGULATIONS = Feed(
    "compliance_regulations",
    {
        "regulation_id": "bigint",
        "title": "string",
        "pollutant": "string",
        "asset_type": "string",
        "daily_limit": "double",
        "effective_from": "date",
        "effective_to": "date",
    },
    free_text=True,
)
LANDED_FILES = Feed(
    "landing_files",
    {"file_path": "string", "received_at": "timestamp", "content": "string"},
)
FILE_DELIVERIES = Feed(
    "change_feed_files", {"delivery_id": "bigint", **LANDED_FILES.columns}
)

FIELD_READINGS = Feed("field_readings", _READING_COLUMNS, hand_kept=True)
SHIFTS = Feed(
    "shift_schedule",
    {
        "shift_id": "bigint",
        "site_id": "bigint",
        "shift_name": "string",
        "starts_at": "timestamp",
        "ends_at": "timestamp",
        "crew": "string",
        "headcount": "int",
    },
    hand_kept=True,
)
INSPECTORS = Feed(
    "inspectors",
    {"inspector_id": "bigint", "inspector_name": "string", "certified_until": "date"},
    hand_kept=True,
)
