"""Bulk exports as JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    struct,
)

from tilth.config import DECIMALS
from tilth.functions.clock import iso_timestamp
from tilth.functions.json_text import (
    build_json_object,
    serialize_payload,
    quote_json_string,
    serialize_readings,
)
from tilth.operators.documents import build_documents, build_device_trees
from tilth.operators.wide import WideFrame, pivot_all_readings, pivot_device_readings
from tilth.scratch import new_scratch_path, scratch_scope
from tilth.sinks.json_lines import write_json_lines
from tilth.sources.tables import Telemetry


def build_raw_documents(pivoted: WideFrame) -> DataFrame:
    """Build one JSON document per device and timestamp, with its ISO time and readings rounded to one decimal."""
    readings = serialize_readings(
        [sensor.description for sensor in pivoted.sensors], pivoted.values()
    )
    body = build_json_object(
        {"readings": readings, "time": quote_json_string(col("iso_time"))}
    )
    with_iso_time = pivoted.rows.withColumn(
        "iso_time", iso_timestamp(col("devicetimestamp"))
    )
    return with_iso_time.select("deviceid", "iso_time", body.alias("body"))


def instant_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw readings as one JSON document per device and timestamp."""
    documents = build_raw_documents(
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
    )
    return write_json_lines(documents, output or new_scratch_path(spark, "instants"))


def build_device_statuses(telemetry: Telemetry) -> DataFrame:
    """Build a nested ``status`` per device with its last-seen time and per-sensor statistics.

    ``silent`` lists the sensors that have a range rule but no readings from the device.
    """
    device_stats = pivot_all_readings(telemetry).aggregate(
        ["deviceid"],
        "count({s}) AS {s}_readings",
        "count({s}) - count({s.valid}) AS {s}_rejected",
        "max(devicetimestamp) FILTER (WHERE {s.valid} IS NOT NULL) AS {s}_at",
        "max_by({s}, devicetimestamp) FILTER (WHERE {s.valid} IS NOT NULL) AS {s}",
        also="max(devicetimestamp) AS last_seen",
    )
    last_valid = (
        "IF({s} IS NULL, NULL, struct({s}_at AS time, {s} AS value)) AS last_valid"
    )
    stats_exprs = device_stats.each(
        f"struct({last_valid}, {{s}}_readings AS readings, {{s}}_rejected AS rejected)"
    )
    descriptions = lit([sensor.description for sensor in device_stats.sensors])
    sensor_map = map_from_arrays(descriptions, expr(f"array({', '.join(stats_exprs)})"))
    sensors_with_rules = lit(
        [sensor.description for sensor in device_stats.sensors if sensor.ruled]
    ).cast("array<string>")
    status = struct(
        expr("struct(deviceid AS id, devicename AS name) AS device"),
        "last_seen",
        "sensors",
        array_except(sensors_with_rules, map_keys("sensors")).alias("silent"),
    )
    with_sensors = device_stats.rows.withColumn(
        "sensors", map_filter(sensor_map, lambda _, stats: stats["readings"] > 0)
    )
    return telemetry.fleet.with_names(with_sensors).select(
        "deviceid", status.alias("status")
    )


def device_status_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Export one nested status document per device, with its timestamps, counts and last valid readings."""
    statuses = build_device_statuses(Telemetry.from_parquet(spark, data_dir))
    body = serialize_payload(
        col("status"), statuses.schema["status"].dataType, decimals
    )
    return write_json_lines(
        statuses.select("deviceid", body.alias("body")),
        output or new_scratch_path(spark, "statuses"),
    )


@scratch_scope()
def device_tree_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each device name's hourly and live documents as one nested tree for bulk import."""
    trees = build_device_trees(build_documents(Telemetry.from_parquet(spark, data_dir)))
    return write_json_lines(trees, output or new_scratch_path(spark, "trees"))
