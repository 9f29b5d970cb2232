"""Short-range soil temperature forecasting.

Soil temperature follows a daily cycle, so the fleet's mean change by hour of day carries most of the
signal. A per-device gain captures how strongly each tank follows that cycle. Gains are shrunk
towards one, so a device with little history gets the fleet-wide forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour

from tilth.analytics.hourly_series import valid_hourly_means
from tilth.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    hours,
    timestamp_ntz_literal,
)
from tilth.models.features import TRAINING_CUTOFF
from tilth.operators.catalogue import get_sensors_by_description
from tilth.operators.wide import DEVICE_HOUR_KEY, HOUR, pivot_device_readings
from tilth.scratch import materialize, new_scratch_path
from tilth.sinks.tables import write_table
from tilth.sources.tables import Telemetry

TEMPERATURE = "Soil - Temperature"

# Hours of history at which a device's fitted gain and the prior of 1 are weighted equally.
_PRIOR_HOURS = 48


def build_forecast_targets(hourly_means_df: DataFrame, horizon_hours: int) -> DataFrame:
    """Add ``base_value``, the device's mean exactly ``horizon_hours`` earlier, and drop hours without one."""
    offset_micros = -horizon_hours * MICROS_PER_HOUR
    base_window = (
        Window.partitionBy("deviceid")
        .orderBy(epoch_micros(col(HOUR)))
        .rangeBetween(offset_micros, offset_micros)
    )
    return hourly_means_df.select(
        *DEVICE_HOUR_KEY,
        hour(HOUR).alias("hour_of_day"),
        F.max("mean_value").over(base_window).alias("base_value"),
        col("mean_value").alias("actual"),
    ).filter("base_value IS NOT NULL")


def fit_forecast(training_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Fit, write and return the model: ``usual_change`` by hour of day and ``gain`` by device."""
    changes_df = training_df.selectExpr(
        "deviceid", "hour_of_day", "actual - base_value AS change"
    )
    profile_df = changes_df.groupBy("hour_of_day").agg(
        expr("avg(change) AS usual_change")
    )
    profile_df = write_table(profile_df, f"{output}/profile")
    raw_gain = "coalesce(try_divide(sum(change * usual_change), sum(usual_change * usual_change)), 1)"
    device_weight = f"count(*) / (count(*) + {_PRIOR_HOURS})"
    gain = expr(
        f"1 + {device_weight} * (least(greatest({raw_gain}, 0), 2) - 1) AS gain"
    )
    gains_df = changes_df.join(profile_df, "hour_of_day").groupBy("deviceid").agg(gain)
    return profile_df, write_table(gains_df, f"{output}/gains")


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_ends: datetime = TRAINING_CUTOFF,
    horizon_hours: int = 3,
) -> DataFrame:
    """Forecast each device's hourly soil temperature from every base hour at or after the training cutoff."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    readings = pivot_device_readings(
        telemetry, get_sensors_by_description(telemetry.fleet, [TEMPERATURE])
    )
    targets_df = materialize(
        build_forecast_targets(valid_hourly_means(readings), horizon_hours)
    )
    cutoff = timestamp_ntz_literal(training_ends)
    profile_df, gains_df = fit_forecast(
        targets_df.filter(col(HOUR) < cutoff),
        output or new_scratch_path(spark, "forecast-model"),
    )
    prediction_expr = (
        "base_value + coalesce(gain, 1) * coalesce(usual_change, 0) AS predicted"
    )
    return (
        targets_df.filter(col(HOUR) >= cutoff + hours(horizon_hours))
        .join(profile_df, "hour_of_day", "left")
        .join(gains_df, "deviceid", "left")
        .selectExpr(*DEVICE_HOUR_KEY, "base_value", "actual", prediction_expr)
    )
