"""Detect sensor faults: reporting gaps, stuck values, out-of-range readings and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tilth.functions.clock import duration_seconds
from tilth.operators.catalogue import get_sensors_with_rules
from tilth.operators.readings import INSTANT_KEY, READING_KEY, SERIES_KEY
from tilth.operators.timeline import following, previous, sum_before
from tilth.operators.wide import pivot_device_readings, build_device_timeline
from tilth.sources.tables import Telemetry

# Readings per window partition when computing the rolling median.
_READINGS_PER_SEGMENT = 4_096


def reporting_gaps(
    spark: SparkSession, data_dir: str, longer_than_hours: int = 2
) -> DataFrame:
    """Find periods with no readings from a sensor, which gap filling would mask.

    ``device_instants`` counts the timestamps within the gap at which the device reported other data.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    return (
        pivot_device_readings(telemetry)
        .scan(
            build_device_timeline(telemetry),
            {"position": sum_before("1")},
            last_at=previous("IF({s} IS NULL, NULL, devicetimestamp)"),
            last_position=previous("IF({s} IS NULL, NULL, position)"),
        )
        .readings(
            gap_start="{s}_last_at", device_instants="position - {s}_last_position - 1"
        )
        .filter(f"devicetimestamp - gap_start > INTERVAL {longer_than_hours:d} HOURS")
        .select(
            *SERIES_KEY,
            "gap_start",
            col("devicetimestamp").alias("gap_end"),
            duration_seconds(expr("devicetimestamp - gap_start")).alias("gap_seconds"),
            "device_instants",
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 12
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical values, which range rules cannot detect."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    pivoted = pivot_device_readings(telemetry)
    timeline = build_device_timeline(telemetry)
    changed_at_sql = "IF({s} IS NULL OR {s} = {s}_before, NULL, devicetimestamp)"
    runs = pivoted.scan(
        timeline, pivoted.scans(before=previous("{s}")), start=previous(changed_at_sql)
    )
    repeated_readings = runs.readings(
        value="IF({s} = {s}_before, {s}, NULL)", run_start="{s}_start"
    )
    return (
        repeated_readings.groupBy(*SERIES_KEY, "run_start")
        .agg(
            expr("max(devicetimestamp) AS run_end"),
            expr("count(*) + 1 AS readings"),
            expr("max(value) AS value"),
        )
        .filter(col("readings") >= min_readings)
    )


def out_of_range_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-range readings into fault episodes, each with its recovery time.

    Readings belong to the same episode if they have the same next valid reading.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    valid_at_sql = "IF({s.accepted} IS NULL, NULL, devicetimestamp)"
    return (
        pivot_device_readings(telemetry, get_sensors_with_rules(telemetry.fleet))
        .scan(build_device_timeline(telemetry), recovery=following(valid_at_sql))
        .readings(
            value="{s.rejected}",
            low="{s} < double('{s.lo}')",
            recovered_at="{s}_recovery",
        )
        .groupBy(*SERIES_KEY, "recovered_at")
        .agg(
            expr("min(devicetimestamp) AS episode_start"),
            expr("max(devicetimestamp) AS episode_end"),
            expr("count(*) AS readings"),
            expr("count_if(low) AS too_low"),
        )
        .select(
            *SERIES_KEY,
            "episode_start",
            "episode_end",
            "readings",
            "too_low",
            "recovered_at",
        )
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings rejected by the range rules, each with the last valid value before it."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    return (
        pivot_device_readings(
            telemetry, get_sensors_with_rules(telemetry.fleet), with_seq=True
        )
        .scan(build_device_timeline(telemetry), last_valid=previous("{s.accepted}"))
        .readings(
            value="{s.rejected}",
            seq="{s}_seq",
            side="IF({s} < double('{s.lo}'), 'low', 'high')",
            last_valid="{s}_last_valid",
        )
        .select("seq", *READING_KEY, "value", "side", "last_valid")
    )


def spike_readings(
    spark: SparkSession, data_dir: str, reach: int = 5, range_divisor: float = 20
) -> DataFrame:
    """Find outliers that pass the range rules but deviate from the rolling median.

    The window covers a reading and ``reach`` valid readings on each side. The deviation threshold is
    the width of the valid range divided by ``range_divisor``. Each series is numbered and split into
    segments, and readings near a boundary are replicated into the adjacent segment, so no window
    partition has to hold a whole series.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    numbered = (
        pivot_device_readings(telemetry, get_sensors_with_rules(telemetry.fleet))
        .scan(
            build_device_timeline(telemetry),
            position=sum_before("int({s.accepted} IS NOT NULL)"),
        )
        .readings(
            INSTANT_KEY,
            value="{s.accepted}",
            position="{s}_position",
            span="double('{s.span}')",
        )
    )
    first_segment, current_segment, last_segment = (
        f"(position + {offset:d}) DIV {_READINGS_PER_SEGMENT}"
        for offset in (-reach, 0, reach)
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, stretch ORDER BY position)"
    )
    window_values_sql = ", ".join(
        f"lead(value, {offset}) {over_clause}" for offset in range(-reach, reach + 1)
    )
    return (
        numbered.selectExpr(
            "*", f"explode(sequence({first_segment}, {last_segment})) AS stretch"
        )
        .selectExpr("*", f"sort_array(array({window_values_sql})) AS around")
        .filter(f"stretch = {current_segment} AND around[0] IS NOT NULL")
        .selectExpr("*", f"around[{reach:d}] AS local_median")
        .filter(expr("abs(value - local_median)") > col("span") / range_divisor)
        .select(*READING_KEY, "value", "local_median")
    )
