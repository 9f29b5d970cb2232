"""Approximate fleet-wide summaries in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx, xxhash64

from tilth.operators.catalogue import get_sensors_with_rules
from tilth.operators.wide import DEVICE_HOUR_KEY, HOUR, pivot_device_readings
from tilth.scratch import new_scratch_path
from tilth.sinks.tables import DAY, with_day, write_table
from tilth.sources.tables import Telemetry

_IS_FINITE_SQL = "abs(value) < double('inf')"

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
# 2**14 registers: 16 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The count error is at most 3.5 * rejected readings / _MAX_TRACKED_VALUES.
_MAX_TRACKED_VALUES = 4_000
_FREQUENT_VALUE_THRESHOLD = 0.015


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each sensor's raw values, for reviewing the range rules."""
    readings_df = (
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir))
        .readings()
        .filter(_IS_FINITE_SQL)
    )
    return (
        with_day(readings_df, "devicetimestamp")
        .groupBy("sensordescription", DAY)
        .agg(
            expr("count(*) AS readings"),
            percentile_approx("value", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "sensordescription",
            DAY,
            "readings",
            "q[0] AS p01",
            "q[1] AS p50",
            "q[2] AS p99",
        )
    )


def approx_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify probe error codes from each sensor's most frequent rejected values."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    max_frequent_values = int(1 / _FREQUENT_VALUE_THRESHOLD) + 1
    return (
        pivot_device_readings(telemetry, get_sensors_with_rules(telemetry.fleet))
        .readings(value="{s.rejected} + 0D")
        .filter(_IS_FINITE_SQL)
        .groupBy("sensordescription")
        .agg(
            expr(
                f"approx_top_k(value, {max_frequent_values}, {_MAX_TRACKED_VALUES}) AS frequent"
            ),
            expr("count(*) AS rejected"),
        )
        .selectExpr(
            "sensordescription", "inline(frequent) AS (value, occurrences)", "rejected"
        )
        .filter(f"occurrences >= {_FREQUENT_VALUE_THRESHOLD} * rejected")
    )


def build_coverage_sketches(telemetry: Telemetry) -> DataFrame:
    """Build mergeable HyperLogLog sketches of devices and device-hours per sensor description and day."""
    hourly = (
        pivot_device_readings(telemetry)
        .with_hour()
        .aggregate(DEVICE_HOUR_KEY, "max({s}) AS {s}")
    )
    return (
        with_day(hourly.readings(DEVICE_HOUR_KEY), HOUR)
        .groupBy("sensordescription", DAY)
        .agg(
            hll_sketch_agg("deviceid", _SKETCH_BITS).alias("devices"),
            hll_sketch_agg(xxhash64(*DEVICE_HOUR_KEY), _SKETCH_BITS).alias(
                "device_hours"
            ),
        )
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct devices and device-hours per day and for ``all`` days, using only the daily sketches."""
    return (
        sketches_df.selectExpr("*", f"explode(array(string({DAY}), 'all')) AS period")
        .groupBy("sensordescription", "period")
        .agg(
            expr("hll_sketch_estimate(hll_union_agg(devices)) AS device_count"),
            expr("hll_sketch_estimate(hll_union_agg(device_hours)) AS device_hours"),
        )
    )


def approx_reporting_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate the distinct devices and device-hours reporting each sensor."""
    sketches_df = build_coverage_sketches(Telemetry.from_parquet(spark, data_dir))
    return estimate_coverage(
        write_table(sketches_df, output or new_scratch_path(spark, "coverage"))
    )
