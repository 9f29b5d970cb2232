"""Tiered retention: limit history size by rolling up older readings into hourly, then daily, aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tilth.functions.clock import floor_day, floor_hour
from tilth.operators.readings import INSTANT_KEY, SERIES_KEY
from tilth.operators.wide import pivot_device_readings
from tilth.scratch import new_scratch_path
from tilth.sinks.tables import DAY, Table, repartition_by_day
from tilth.sources.tables import Telemetry

RAW_RETENTION_DAYS = 3
HOURLY_RETENTION_DAYS = 7


def tiered_table(spark: SparkSession, path: str) -> Table:
    """Return the table of raw readings and rollups, partitioned by day.

    A raw reading is stored as a single-reading aggregate, so the same aggregation works on every tier.
    """
    schema = (
        "tier string, deviceid bigint, sensordescription string, period_start timestamp_ntz, raw_value double, "
        f"readings bigint, valid_readings bigint, mean_value double, min_value double, max_value double, {DAY} date"
    )
    return Table(spark, path, schema, (DAY,))


def build_raw_tier(telemetry: Telemetry) -> DataFrame:
    """Convert readings to raw-tier rows of the `tiered_table`, repartitioned by day."""
    pivoted = pivot_device_readings(telemetry)
    by_day = pivoted.with_rows(repartition_by_day(pivoted.rows, "devicetimestamp"))
    return by_day.readings([*INSTANT_KEY, DAY], valid="{s.valid}").selectExpr(
        "'raw' AS tier",
        *SERIES_KEY,
        "devicetimestamp AS period_start",
        "value AS raw_value",
        "1L AS readings",
        "bigint(valid IS NOT NULL) AS valid_readings",
        *(f"valid AS {statistic}_value" for statistic in ("mean", "min", "max")),
        DAY,
    )


def apply_retention(
    table: Table,
    run_date: date,
    raw_days: int = RAW_RETENTION_DAYS,
    hourly_days: int = HOURLY_RETENTION_DAYS,
) -> None:
    """Roll up data older than ``raw_days`` by hour, and data older than ``hourly_days`` by day.

    Only day partitions whose tier changes are rewritten, and their rollups are fully staged before
    being swapped in. A run can therefore safely be interrupted and retried at any point.
    """
    if not 0 <= raw_days <= hourly_days:
        raise ValueError("raw_days must be from 0 to hourly_days")
    raw_expired, hourly_expired = (
        col(DAY) < run_date - timedelta(days) for days in (raw_days, hourly_days)
    )
    period_start = col("period_start")
    expired_rows = table.read_for_update().filter(
        raw_expired & (col("tier") == "raw") | hourly_expired & (col("tier") == "hour")
    )
    if expired_rows.isEmpty():
        return
    rollups = expired_rows.groupBy(
        DAY,
        *SERIES_KEY,
        when(hourly_expired, "day").otherwise("hour").alias("tier"),
        when(hourly_expired, floor_day(period_start))
        .otherwise(floor_hour(period_start))
        .alias("period_start"),
    ).agg(
        expr("double(NULL) AS raw_value"),
        expr("sum(readings) AS readings"),
        expr("sum(valid_readings) AS valid_readings"),
        expr(
            "try_divide(sum(mean_value * valid_readings), sum(valid_readings)) AS mean_value"
        ),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
    )
    table.swap_partitions(rollups)


def age_out_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Iterable[date] = (date(2024, 3, 9), date(2024, 3, 11)),
    raw_days: int = RAW_RETENTION_DAYS,
    hourly_days: int = HOURLY_RETENTION_DAYS,
) -> DataFrame:
    """Write the raw readings, then apply the retention policy as of each date in ``dates``."""
    table = tiered_table(spark, output or new_scratch_path(spark, "tiered-history"))
    table.replace(
        build_raw_tier(Telemetry.from_parquet(spark, data_dir)), rebalance=False
    )
    for run_date in dates:
        apply_retention(table, run_date, raw_days, hourly_days)
    return table.read().drop(DAY)
