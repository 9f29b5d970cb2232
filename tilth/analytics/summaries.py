"""Exact summaries of the valid readings by day and by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, hour, row_number

from tilth.functions.clock import day_of
from tilth.operators.joins import skew_join
from tilth.operators.quantiles import exact_quantiles
from tilth.operators.readings import SERIES_KEY
from tilth.operators.wide import WideFrame, pivot_device_readings
from tilth.scratch import materialize
from tilth.sinks.tables import DAY
from tilth.sources.tables import Telemetry


def aggregate_daily_stats(wide: WideFrame) -> DataFrame:
    """Compute the count, sum, min and max of valid values per device, day and sensor description."""
    aggregations = {
        "readings": "count",
        "total": "sum",
        "min_value": "min",
        "max_value": "max",
    }
    daily = wide.valid().aggregate(
        ["deviceid", day_of(col("devicetimestamp")).alias(DAY)],
        *(
            f"{function}({{s}}) AS {{s}}_{name}"
            for name, function in aggregations.items()
        ),
    )
    stats_df = daily.unpivot(
        ["deviceid", DAY], **{name: f"{{s}}_{name}" for name in aggregations}
    )
    return stats_df.filter("readings > 0")


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count, mean, min and max by device and day, by device, by day and overall."""
    stats_df = aggregate_daily_stats(
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
    )
    keys = ("sensordescription", "deviceid", DAY)
    grouping_sets = [
        ("sensordescription", *dims)
        for dims in (("deviceid", DAY), ("deviceid",), (DAY,), ())
    ]
    return (
        stats_df.groupingSets(grouping_sets, *keys)
        .agg(
            expr("array('device_day', 'device', 'day', 'all')[grouping_id()] AS grain"),
            expr("sum(readings) AS readings"),
            expr("sum(total) / sum(readings) AS mean_value"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )
        .select("grain", *keys, "readings", "mean_value", "min_value", "max_value")
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p10, p50 and p90 per device, sensor and hour of day in report time."""
    readings_df = (
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
        .valid()
        .readings()
    )
    return exact_quantiles(
        readings_df.withColumn("hour_of_day", hour("devicetimestamp")),
        [*SERIES_KEY, "hour_of_day"],
        "value",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    ).withColumnRenamed("n", "readings")


def fleet_outlier_devices(
    spark: SparkSession, data_dir: str, places: int = 5, min_devices: int = 3
) -> DataFrame:
    """Return the devices whose mean deviates most from the exact fleet median, per sensor and day."""
    keys = ["sensordescription", DAY]
    stats_df = aggregate_daily_stats(
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
    )
    means_df = materialize(
        stats_df.selectExpr(*keys, "deviceid", "total / readings AS daily_mean")
    )
    medians_df = exact_quantiles(means_df, keys, "daily_mean", {"fleet_median": 0.5})
    medians_df = materialize(medians_df.filter(col("n") >= min_devices))
    deviation = expr("round(abs(daily_mean - fleet_median), 9)")
    # Spark applies the rank filter in every task before the shuffle, so full groups are never shuffled.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(deviation.desc(), "deviceid")
    )
    return (
        skew_join(means_df, medians_df, keys)
        .select(*keys, rank.alias("place"), "deviceid", "daily_mean", "fleet_median")
        .filter(col("place") <= places)
    )
