"""Audits of how much published data was imputed during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tilth.functions.numbers import means_differ
from tilth.operators.cleaning import FillScope, clean
from tilth.operators.readings import SERIES_KEY
from tilth.operators.timeline import following
from tilth.operators.wide import (
    DEVICE_HOUR_KEY,
    WideFrame,
    pivot_device_readings,
    build_device_timeline,
    pivot_readings_with_names,
)
from tilth.sinks.tables import DAY, with_day
from tilth.sources.tables import Telemetry

_ORIGIN_COUNTS = {
    "measured": "measured",
    "next": "from_next",
    "previous": "from_previous",
    "zero": "zeroed",
    "empty": "still_empty",
}


def daily_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured, filled, repaired and empty cells per device, day and sensor."""
    cleaned = clean(
        pivot_readings_with_names(Telemetry.from_parquet(spark, data_dir)).settled(),
        FillScope.DEVICE,
    )
    origin_count_exprs = [
        f"count_if(origin = '{origin}') AS {name}"
        for origin, name in _ORIGIN_COUNTS.items()
    ]
    return (
        cleaned.with_rows(with_day(cleaned.rows, "devicetimestamp"))
        .unpivot(["deviceid", DAY], origin="{s}_origin", rejected="{s}_rejected")
        .groupBy("deviceid", DAY, "sensordescription")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS cells",
                    *origin_count_exprs,
                    "count_if(rejected) AS rejected",
                ],
            )
        )
    )


def fill_scope_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means that differ between global fills, which leak across devices, and per-device fills."""
    pivoted = pivot_readings_with_names(
        Telemetry.from_parquet(spark, data_dir)
    ).settled()
    global_means, device_means = (
        clean(pivoted, scope)
        .with_hour()
        .aggregate(DEVICE_HOUR_KEY, f"avg({{s}}) AS {{s}}_{scope}")
        for scope in (FillScope.GLOBAL, FillScope.DEVICE)
    )
    return (
        pivoted.with_rows(
            global_means.rows.join(device_means.rows, list(DEVICE_HOUR_KEY))
        )
        .unpivot(DEVICE_HOUR_KEY, global_mean="{s}_global", device_mean="{s}_device")
        .filter(means_differ("global_mean", "device_mean"))
    )


def stale_live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors with a validation rule whose last valid reading predates the live time or is missing."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    pivoted = pivot_device_readings(telemetry)
    with_rules = WideFrame(
        pivoted.rows, [sensor for sensor in pivoted.sensors if sensor.ruled]
    )
    if not with_rules.sensors:
        with_rules = pivoted.with_rows(pivoted.rows.filter("false"))
    device_stats = with_rules.scan(
        build_device_timeline(telemetry), recovery=following("{s.accepted}")
    ).aggregate(
        ["deviceid"],
        "max(devicetimestamp) FILTER (WHERE {s.accepted} IS NOT NULL) AS {s}_at",
        "max_by({s}, devicetimestamp) FILTER (WHERE {s.accepted} IS NOT NULL) AS {s}_value",
        "count({s.rejected}) FILTER (WHERE {s}_recovery IS NULL) AS {s}_since",
        also="max(devicetimestamp) AS live_time",
    )
    fields = {
        "last_valid_time": "{s}_at",
        "last_valid_value": "{s}_value",
        "rejected_since": "{s}_since",
    }
    return (
        device_stats.unpivot(["deviceid", "live_time"], **fields)
        .filter("last_valid_time IS NULL OR last_valid_time < live_time")
        .select(*SERIES_KEY, "live_time", *fields)
    )
