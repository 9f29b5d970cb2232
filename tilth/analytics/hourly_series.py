"""Hourly time series of valid readings, with no fill applied to the input.

Readings are aggregated by hour before any window function runs over a full series. This limits each
series to 8,784 rows per year, regardless of the device's message volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tilth.functions.clock import MICROS_PER_HOUR, epoch_micros, hours, duration_seconds
from tilth.operators.catalogue import get_sensors_by_description
from tilth.operators.readings import SERIES_KEY
from tilth.operators.timeline import following
from tilth.operators.wide import (
    DEVICE_HOUR_KEY,
    HOUR,
    WideFrame,
    pivot_device_readings,
    build_device_timeline,
)
from tilth.sources.tables import Telemetry

MOISTURE = "Soil - Moisture"


def valid_hourly_means(wide: WideFrame) -> DataFrame:
    """Return the ``mean_value`` of valid readings per device, sensor and hour, omitting empty hours."""
    means_df = wide.valid().hourly_means().readings(DEVICE_HOUR_KEY)
    return means_df.selectExpr(*SERIES_KEY, HOUR, "value AS mean_value")


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly mean with the trailing 24-hour mean and the hourly mean 24 hours earlier."""
    means_df = valid_hourly_means(
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("clock")
    trailing_24h_window = series_window.rangeBetween(-23 * MICROS_PER_HOUR, 0)
    lag_24h_window = series_window.rangeBetween(
        -24 * MICROS_PER_HOUR, -24 * MICROS_PER_HOUR
    )
    return means_df.withColumn("clock", epoch_micros(col(HOUR))).select(
        *means_df.columns,
        avg("mean_value").over(trailing_24h_window).alias("rolling_mean"),
        count("mean_value").over(trailing_24h_window).alias("hours_present"),
        F.max("mean_value").over(lag_24h_window).alias("day_before"),
    )


def time_weighted_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted hourly means, so that bursts of readings don't dominate.

    Each value applies until the next reading, capped at one hour, so it overlaps at most two hourly buckets.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    wide = pivot_device_readings(telemetry).valid().with_hour()
    epoch_columns = {
        "since": epoch_micros(col("devicetimestamp")),
        "turn": epoch_micros(col(HOUR)) + MICROS_PER_HOUR,
    }
    intervals_df = (
        wide.with_rows(wide.rows.withColumns(epoch_columns))
        .scan(
            build_device_timeline(telemetry),
            next=following("IF({s} IS NULL, NULL, since)"),
        )
        .readings(
            [*DEVICE_HOUR_KEY, *epoch_columns],
            until=f"least({{s}}_next, since + {MICROS_PER_HOUR})",
        )
    )
    split_by_hour_sql = f"""stack(2,
        {HOUR}, least(until, turn) - since,
        {HOUR} + INTERVAL 1 HOUR, until - turn) AS ({HOUR}, held)"""
    return (
        intervals_df.selectExpr(*SERIES_KEY, "value", split_by_hour_sql)
        .filter("held > 0")
        .groupBy(*SERIES_KEY, HOUR)
        .agg(
            F.expr("sum(held) / 1e6 AS covered_seconds"),
            F.expr("sum(value * held) / sum(held) AS weighted_mean"),
        )
    )


def interpolated_hourly_series(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample to an hourly grid, linearly interpolating gaps of up to ``max_gap_hours``.

    Each grid point lies between the last reading of one hour and the first reading of a later one, so
    only the first and last readings of each hour are needed.
    """
    wide = (
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
        .valid()
        .with_hour()
    )
    endpoint_exprs = {
        "value": "min_by({s}, devicetimestamp)",
        "first_at": "min(devicetimestamp)",
        "last_value": "max_by({s}, devicetimestamp)",
        "last_at": "max(devicetimestamp)",
    }
    endpoints_df = wide.aggregate(
        DEVICE_HOUR_KEY,
        *(
            f"{expr} FILTER (WHERE {{s}} IS NOT NULL) AS {{s}}_{name}"
            for name, expr in endpoint_exprs.items()
        ),
    ).readings(DEVICE_HOUR_KEY, **{name: f"{{s}}_{name}" for name in endpoint_exprs})

    series_window = Window.partitionBy(*SERIES_KEY).orderBy(HOUR)
    gaps_df = endpoints_df.withColumns(
        {
            f"from_{name}": lag(name).over(series_window)
            for name in (HOUR, "last_at", "last_value")
        }
    )
    gap = F.expr("first_at - from_last_at")
    hours_crossed = when(
        gap <= hours(max_gap_hours), F.expr(f"int({HOUR} - from_{HOUR}) DIV 3600")
    )
    grid_point_count = coalesce(hours_crossed, when(F.expr(f"first_at = {HOUR}"), 1))
    fraction = duration_seconds(F.expr("grid_time - from_last_at")) / duration_seconds(
        gap
    )
    interpolated_value = (
        col("from_last_value") + F.expr("value - from_last_value") * fraction
    )
    is_measured = F.expr("grid_time = first_at")
    return (
        gaps_df.withColumn("back", explode(sequence(lit(0), grid_point_count - 1)))
        .withColumn("grid_time", col(HOUR) - col("back") * hours(1))
        .select(
            *SERIES_KEY,
            "grid_time",
            when(is_measured, col("value"))
            .otherwise(interpolated_value)
            .alias("value"),
            is_measured.alias("measured"),
        )
    )


def watering_cycles(
    spark: SparkSession, data_dir: str, min_rise: float = 10
) -> DataFrame:
    """Detect each tank's watering cycles and return their prior, peak and lowest moisture.

    A cycle starts at the first of consecutive hours whose mean moisture rises by more than ``min_rise``.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    means_df = valid_hourly_means(
        pivot_device_readings(
            telemetry, get_sensors_by_description(telemetry.fleet, [MOISTURE])
        )
    )
    device_window = Window.partitionBy("deviceid").orderBy(HOUR)
    is_consecutive = lag(HOUR).over(device_window) == col(HOUR) - hours(1)
    is_rising = (F.expr("round(mean_value - mean_before, 9)") > min_rise).eqNullSafe(
        True
    )
    is_cycle_start = col("rising") & ~lag("rising", default=False).over(device_window)
    next_watering = lead("watered_at").over(
        Window.partitionBy("deviceid").orderBy("watered_at")
    )
    return (
        means_df.withColumn(
            "mean_before", when(is_consecutive, lag("mean_value").over(device_window))
        )
        .withColumn("rising", is_rising)
        .withColumn("watered", is_cycle_start)
        .withColumn(
            "watered_at",
            F.max(F.expr(f"IF(watered, {HOUR}, NULL)")).over(device_window),
        )
        .filter("watered_at IS NOT NULL")
        .groupBy("deviceid", "watered_at")
        .agg(
            F.expr(f"min_by(mean_before, {HOUR}) AS moisture_before"),
            F.expr("max(mean_value) AS peak_moisture"),
            F.expr("min(mean_value) AS lowest_moisture"),
        )
        .select(
            "deviceid",
            "watered_at",
            next_watering.alias("next_watered_at"),
            "moisture_before",
            "peak_moisture",
            "lowest_moisture",
        )
    )
