"""Readings in long format: one row per measurement.

These joins use no broadcast hints. Spark broadcasts a side it knows to be small and shuffles it
otherwise, and adaptive query execution splits partitions skewed by a device or message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tilth.functions.clock import shift_time
from tilth.operators.joins import skew_join
from tilth.scratch import materialize
from tilth.sources.tables import Fleet, Telemetry

INSTANT_KEY = ("deviceid", "devicetimestamp")
SERIES_KEY = ("deviceid", "sensordescription")
READING_KEY = (*INSTANT_KEY, "sensordescription")

HAS_VALUE = "value IS NOT NULL AND NOT isnan(value)"
HAS_KEY = "devicename IS NOT NULL AND sensordescription IS NOT NULL AND devicetimestamp IS NOT NULL"

# These predicates require the columns added by `with_range_rules`.
IN_RANGE = "(lo IS NULL OR value >= lo AND value <= hi)"
IS_VALID = f"(abs(value) < double('inf') AND {IN_RANGE})"


def to_report_time(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Shift ``devicetimestamp`` from device time to report time."""
    shifted = shift_time(col("devicetimestamp"), fleet.shift_hours)
    return df.withColumn("devicetimestamp", shifted)


def join_readings(telemetry: Telemetry) -> DataFrame:
    """Join raw readings to their sensor, message and device, dropping unmatched rows."""
    messages_df = telemetry.devicedata.join(telemetry.fleet.devices, "deviceid")
    return (
        telemetry.sensordata.join(messages_df, "dataid")
        .join(telemetry.fleet.sensors, "sensorid")
        .select(
            "seq",
            "devicename",
            "deviceid",
            "sensordescription",
            "value",
            "devicetimestamp",
        )
    )


def usable_readings(telemetry: Telemetry) -> DataFrame:
    """Return joined readings with a complete key and a value, in report time. Does not deduplicate."""
    usable_df = join_readings(telemetry).filter(f"{HAS_KEY} AND {HAS_VALUE}")
    return to_report_time(usable_df, telemetry.fleet)


def get_usable_messages(telemetry: Telemetry) -> DataFrame:
    """Return the device id and report time of each message with a usable reading, including unnamed devices."""
    sensors_df = telemetry.fleet.described_sensors
    readings_df = telemetry.sensordata.filter(HAS_VALUE).join(
        sensors_df, "sensorid", "left_semi"
    )
    timestamped_df = telemetry.devicedata.dropna(subset=INSTANT_KEY)
    messages_df = timestamped_df.join(
        readings_df.select("dataid").distinct(), "dataid", "left_semi"
    )
    return to_report_time(messages_df, telemetry.fleet).select(*INSTANT_KEY)


def get_known_device_feed(feed_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return delivery feed rows that have a named device and a timestamp, in report time."""
    return fleet.of_named_devices(
        to_report_time(feed_df.filter("devicetimestamp IS NOT NULL"), fleet)
    )


def get_usable_feed(feed_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return complete delivery feed rows with their sensor descriptions. Does not deduplicate."""
    enriched_df = get_known_device_feed(feed_df.filter(HAS_VALUE), fleet).join(
        fleet.described_sensors, "sensorid"
    )
    return enriched_df.select("seq", *READING_KEY, "value")


def first_readings(usable_df: DataFrame) -> DataFrame:
    """Keep the reading with the lowest ``seq`` for each device, timestamp and sensor description."""
    return usable_df.groupBy(*READING_KEY).agg(
        expr("min(seq) AS seq"), expr("min_by(value, seq) AS value")
    )


def with_range_rules(readings_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Add the bounds ``lo`` and ``hi``, which are null for descriptions without a range rule."""
    return skew_join(readings_df, fleet.range_rules, ["sensordescription"], "left")


def validate_readings(telemetry: Telemetry) -> DataFrame:
    """Return every ``sensordata`` row with its first failed check as ``reason``, or null if it is usable."""
    fleet = telemetry.fleet
    devices_df = fleet.devices.selectExpr("*", "true AS has_device")
    messages_df = to_report_time(telemetry.devicedata, fleet).join(
        devices_df, "deviceid", "left"
    )
    reason_expr = f"""CASE
        WHEN has_sensor IS NULL THEN 'no_sensor'
        WHEN has_message IS NULL THEN 'no_message'
        WHEN has_device IS NULL THEN 'no_device'
        WHEN NOT ({HAS_KEY}) THEN 'null_key'
        WHEN NOT ({HAS_VALUE}) THEN 'no_value'
    END AS reason"""
    return (
        telemetry.sensordata.join(
            messages_df.selectExpr("*", "true AS has_message"), "dataid", "left"
        )
        .join(fleet.sensors.selectExpr("*", "true AS has_sensor"), "sensorid", "left")
        .selectExpr(
            "seq",
            "dataid",
            "sensorid",
            "devicename",
            *READING_KEY,
            "value",
            reason_expr,
        )
    )


def classify_readings(telemetry: Telemetry) -> DataFrame:
    """Run `validate_readings` and label each usable row as ``used`` or ``repeat``.

    Only duplicate keys are joined back, so the right side of the join is usually small.
    """
    validated_df = validate_readings(telemetry)
    duplicate_keys_df = (
        validated_df.filter("reason IS NULL")
        .groupBy(*READING_KEY)
        .agg(expr("min(seq) AS winner"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    reason_expr = expr("coalesce(reason, IF(seq > winner, 'repeat', 'used'))")
    return (
        validated_df.join(materialize(duplicate_keys_df), list(READING_KEY), "left")
        .withColumn("reason", reason_expr)
        .drop("winner", "copies")
    )
