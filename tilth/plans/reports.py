"""Build tables for the cleaned series and its two reports: hourly means and live readings.

Each has two variants. The default fills gaps across devices, ordered by device name.
The ``_device`` variant fills gaps per device and is recommended for new use cases.
``since`` (in device time) and ``devices`` filter the messages before gap filling.

Rows are repartitioned by day before unpivoting, so the long format is written without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.config import CLOCK_SHIFT_HOURS, FALLBACK_VALUE
from tilth.functions.clock import hour_label
from tilth.operators.cleaning import (
    NAMED_DEVICE_KEY,
    FillScope,
    clean,
    get_latest_cleaned,
)
from tilth.operators.documents import deduplicate_by_name, readings_map
from tilth.operators.wide import HOUR, pivot_readings_with_names
from tilth.scratch import new_scratch_path, scratch_scope
from tilth.sinks.tables import DAY, repartition_by_day, write_table
from tilth.sources.tables import Telemetry

_CELL_KEYS = ("deviceid", "devicename", "devicetimestamp")


def build_cleaned_cells_report(telemetry: Telemetry, scope: FillScope) -> DataFrame:
    """Return the cleaned value and its origin for each device, timestamp and sensor description."""
    cleaned = clean(pivot_readings_with_names(telemetry).settled(), scope)
    by_day = cleaned.with_rows(repartition_by_day(cleaned.rows, "devicetimestamp"))
    return by_day.unpivot((*_CELL_KEYS, DAY), value="{s}", origin="{s}_origin")


def hourly_means(telemetry: Telemetry, scope: FillScope) -> DataFrame:
    """Return the mean of the cleaned values for each device, hour and sensor description."""
    hourly = clean(pivot_readings_with_names(telemetry).settled(), scope).hourly_means(
        NAMED_DEVICE_KEY
    )
    by_day = repartition_by_day(hourly.rows, HOUR).withColumn(
        "hour_label", hour_label(col(HOUR))
    )
    keys = ("deviceid", "devicename", HOUR, "hour_label", DAY)
    return hourly.with_rows(by_day).unpivot(keys, mean_value="{s}")


def build_live_readings_report(telemetry: Telemetry, scope: FillScope) -> DataFrame:
    """Return the cleaned value for each device and sensor description at the device's latest timestamp."""
    return get_latest_cleaned(telemetry, scope).unpivot(_CELL_KEYS, value="{s}")


@scratch_scope()
def clean_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: FillScope = FillScope.GLOBAL,
) -> DataFrame:
    """Write the cleaned series and the origin of each value, partitioned by day."""
    cells = build_cleaned_cells_report(Telemetry.from_parquet(spark, data_dir), scope)
    return write_table(
        cells, output or new_scratch_path(spark, "cleaned"), (DAY,)
    ).drop(DAY)


def clean_readings_device(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned series with per-device gap filling."""
    return clean_readings(spark, data_dir, output, FillScope.DEVICE)


@scratch_scope()
def hourly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: FillScope = FillScope.GLOBAL,
    since: datetime | None = None,
    devices: Iterable[int] | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
    fallback: float = FALLBACK_VALUE,
) -> DataFrame:
    """Write the cleaned hourly means for each device and sensor, partitioned by day."""
    telemetry = Telemetry.from_parquet(
        spark, data_dir, shift_hours=shift_hours, fallback=fallback
    )
    means = hourly_means(telemetry.only_devices(devices).after(since), scope)
    return write_table(
        means, output or new_scratch_path(spark, "hourly-report"), (DAY,)
    ).drop(DAY)


def hourly_report_device(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime | None = None,
    devices: Iterable[int] | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
    fallback: float = FALLBACK_VALUE,
) -> DataFrame:
    """Write the cleaned hourly means with per-device gap filling."""
    return hourly_report(
        spark, data_dir, output, FillScope.DEVICE, since, devices, shift_hours, fallback
    )


@scratch_scope()
def live_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: FillScope = FillScope.GLOBAL,
    since: datetime | None = None,
    devices: Iterable[int] | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
    fallback: float = FALLBACK_VALUE,
) -> DataFrame:
    """Write each device's latest cleaned readings."""
    telemetry = Telemetry.from_parquet(
        spark, data_dir, shift_hours=shift_hours, fallback=fallback
    )
    live = build_live_readings_report(
        telemetry.only_devices(devices).after(since), scope
    )
    return write_table(live, output or new_scratch_path(spark, "live-report"))


def live_report_device(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime | None = None,
    devices: Iterable[int] | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
    fallback: float = FALLBACK_VALUE,
) -> DataFrame:
    """Write each device's latest cleaned readings with per-device gap filling."""
    return live_report(
        spark, data_dir, output, FillScope.DEVICE, since, devices, shift_hours, fallback
    )


def nest_hourly(
    spark: SparkSession, data_dir: str, scope: FillScope = FillScope.GLOBAL
) -> DataFrame:
    """Return the hourly documents as typed rows: device name, hour label and a map of rounded readings."""
    pivoted = pivot_readings_with_names(
        Telemetry.from_parquet(spark, data_dir)
    ).settled()
    hourly = deduplicate_by_name(
        clean(pivoted, scope).hourly_means(NAMED_DEVICE_KEY), HOUR
    )
    label = hour_label(col(HOUR)).alias("hour_label")
    return hourly.rows.select(
        "devicename", label, readings_map(hourly).alias("readings")
    )


def nest_live(
    spark: SparkSession, data_dir: str, scope: FillScope = FillScope.GLOBAL
) -> DataFrame:
    """Return the live documents as typed rows: device name and a map of rounded readings."""
    live = deduplicate_by_name(
        get_latest_cleaned(Telemetry.from_parquet(spark, data_dir), scope)
    )
    return live.rows.select("devicename", readings_map(live).alias("readings"))
