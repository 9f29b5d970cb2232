"""The source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.config import CLOCK_SHIFT_HOURS, DECIMALS, FALLBACK_VALUE, SOIL_RANGES
from tilth.files import Location
from tilth.functions.clock import timestamp_ntz_literal
from tilth.operators.joins import skew_join

SCHEMAS = {
    "devices": "deviceid bigint, devicename string",
    "sensors": "sensorid bigint, sensordescription string",
    "range_rules": "sensordescription string, lo double, hi double",
    "devicedata": "dataid bigint, deviceid bigint, devicetimestamp timestamp_ntz",
    "sensordata": "seq bigint, dataid bigint, sensorid bigint, value double",
    "reading_feed": (
        "seq bigint, deviceid bigint, sensorid bigint, value double, "
        "devicetimestamp timestamp_ntz, receivedat timestamp_ntz"
    ),
    "raw_export": (
        "lineid bigint, devicename string, deviceid bigint, sensordescription string, "
        "value string, devicetimestamp string"
    ),
    "stored_tree": "nodename string, body string",
    "stored_documents": "path string, body string",
}
# Later full snapshots of the devices and range rules.
SCHEMAS |= {f"{table}_next": SCHEMAS[table] for table in ("devices", "range_rules")}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has a different type."""


def get_declared_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(","))


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Location(spark, f"{data_dir}/{table}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/TABLE.parquet`` with its declared schema.

    The stored schema is validated first because Spark would silently read a missing column as nulls,
    making the table appear to have no data.
    """
    path = f"{data_dir}/{table}.parquet"
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    stored_types = _read_stored_types(spark, path, location.modified_at())
    for column, expected_type in get_declared_types(table).items():
        actual_type = stored_types.get(column, "missing")
        if actual_type != expected_type and (actual_type, expected_type) != (
            "timestamp",
            "timestamp_ntz",
        ):
            raise SchemaMismatchError(
                f"{table}.{column} must be {expected_type} but is {actual_type}"
            )
    return spark.read.schema(SCHEMAS[table]).parquet(path)


@lru_cache(maxsize=64)
def _read_stored_types(
    spark: SparkSession, path: str, modified_at: int
) -> dict[str, str]:
    """Read column types from a Parquet footer, cached by path and modification time."""
    return dict(spark.read.parquet(path).dtypes)


def default_range_rules(spark: SparkSession) -> DataFrame:
    rules = [
        {"sensordescription": name, "lo": lo, "hi": hi}
        for name, (lo, hi) in SOIL_RANGES.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rules), SCHEMAS["range_rules"])


@dataclass(frozen=True)
class Fleet:
    """Reference data for readings: devices, sensors, valid ranges and deployment settings."""

    devices: DataFrame
    sensors: DataFrame
    range_rules: DataFrame
    shift_hours: int = CLOCK_SHIFT_HOURS
    fallback: float = FALLBACK_VALUE
    decimals: int = DECIMALS

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        default_rules: bool = False,
        **settings: float,
    ) -> Fleet:
        """Load the fleet. ``range_rules`` must exist unless ``default_rules`` selects the default soil ranges."""
        return cls(
            read_table(spark, data_dir, "devices"),
            read_table(spark, data_dir, "sensors"),
            (
                default_range_rules(spark)
                if default_rules
                else read_table(spark, data_dir, "range_rules")
            ),
            **settings,
        )

    @property
    def spark(self) -> SparkSession:
        return self.devices.sparkSession

    @property
    def named_devices(self) -> DataFrame:
        return self.devices.filter("devicename IS NOT NULL")

    @property
    def described_sensors(self) -> DataFrame:
        return self.sensors.filter("sensordescription IS NOT NULL")

    def of_named_devices(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``deviceid`` is registered and has a name."""
        return skew_join(df, self.named_devices, ["deviceid"], "left_semi")

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``devicename``, dropping rows from unregistered or unnamed devices."""
        return skew_join(df, self.named_devices, ["deviceid"])


@dataclass(frozen=True)
class Telemetry:
    """A fleet with its messages (``devicedata``) and their readings (``sensordata``)."""

    fleet: Fleet
    devicedata: DataFrame
    sensordata: DataFrame

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, **fleet_options: float
    ) -> Telemetry:
        return cls(
            Fleet.from_parquet(spark, data_dir, **fleet_options),
            read_table(spark, data_dir, "devicedata"),
            read_table(spark, data_dir, "sensordata"),
        )

    def only_devices(self, device_ids: Iterable[int] | None) -> Telemetry:
        """Filter messages to the given devices, or keep all of them if ``device_ids`` is None."""
        if device_ids is None:
            return self
        device_filter = col("deviceid").isin(list(device_ids))
        return replace(self, devicedata=self.devicedata.filter(device_filter))

    def after(self, since: datetime | None) -> Telemetry:
        """Filter to messages strictly after ``since``, compared in unshifted device time."""
        if since is None:
            return self
        time_filter = col("devicetimestamp") > timestamp_ntz_literal(since)
        return replace(self, devicedata=self.devicedata.filter(time_filter))
