"""Correlation and linear regression of valid readings, each computed in one pass using mergeable moments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tilth.analytics.kernels import compute_pairwise_moments
from tilth.functions.clock import MICROS_PER_DAY, epoch_micros
from tilth.operators.readings import SERIES_KEY
from tilth.operators.timeline import BLOCK, Timeline
from tilth.operators.wide import WideFrame, pivot_device_readings, build_device_timeline
from tilth.sources.tables import Telemetry

_PAIR_KEYS = ("deviceid", "sensor_a", "sensor_b")

# Aggregate expressions for the summary statistics of (x, y) points, excluding the count `n`.
_MOMENT_EXPRS = {
    "x": "avg(x)",
    "least_x": "min(x)",
    "most_x": "max(x)",
    "y": "avg(y)",
    "least_y": "min(y)",
    "most_y": "max(y)",
    "sxx": "regr_sxx(y, x)",
    "sxy": "regr_sxy(y, x)",
    "syy": "regr_syy(y, x)",
}


def merge_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's partial moments, centring on the pooled mean to preserve precision."""
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    mean_exprs = [
        f"sum(n * {axis}) {window} / sum(n) {window} AS mean_{axis}" for axis in "xy"
    ]
    products = ("xx", "xy", "yy")
    pooled_exprs = [
        "sum(n) AS n",
        *(f"min(least_{axis}) < max(most_{axis}) AS {axis}_varies" for axis in "xy"),
        *(
            f"sum(s{a}{b} + n * ({a} - mean_{a}) * ({b} - mean_{b})) AS s{a}{b}"
            for a, b in products
        ),
    ]
    return (
        partials_df.selectExpr("*", *mean_exprs)
        .groupBy(*keys, "mean_x", "mean_y")
        .agg(*map(expr, pooled_exprs))
    )


def compute_sensor_pair_moments(wide: WideFrame, timeline: Timeline) -> DataFrame:
    """Compute partial moments for each sensor pair, per device and Arrow batch.

    Products are computed column-wise in memory to avoid creating a row per pair of readings.
    """
    columns = wide.each("{s}")
    descriptions = np.array(
        [sensor.description for sensor in wide.sensors], dtype=object
    )

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            device_ids, group_starts = np.unique(
                batch["deviceid"].to_numpy(), return_index=True
            )
            values = np.array(
                [batch[column].to_numpy(zero_copy_only=False) for column in columns]
            )
            for sensor_index in range(len(columns) - 1):
                moments = compute_pairwise_moments(
                    values[sensor_index], values[sensor_index + 1 :], group_starts
                )
                pair_indices, group_indices = np.nonzero(moments["n"])
                keys = {
                    "deviceid": device_ids[group_indices],
                    "sensor_a": pa.repeat(
                        descriptions[sensor_index], len(group_indices)
                    ),
                    "sensor_b": pa.array(
                        descriptions[sensor_index + 1 + pair_indices], pa.string()
                    ),
                }
                yield pa.record_batch(
                    keys
                    | {
                        name: moments[name][pair_indices, group_indices]
                        for name in ("n", *_MOMENT_EXPRS)
                    }
                )

    schema = "deviceid bigint, sensor_a string, sensor_b string, n bigint, "
    return (
        timeline.with_block(wide.rows)
        .repartition("deviceid", BLOCK)
        .sortWithinPartitions("deviceid")
        .mapInArrow(
            compute_batch_moments,
            schema + ", ".join(f"{name} double" for name in _MOMENT_EXPRS),
        )
    )


def sensor_correlations(
    spark: SparkSession, data_dir: str, min_instants: int = 3
) -> DataFrame:
    """Compute the Pearson correlation per device and sensor pair, over timestamps where both are valid.

    The correlation is null if either sensor is constant over those timestamps.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    partials_df = compute_sensor_pair_moments(
        pivot_device_readings(telemetry).valid(), build_device_timeline(telemetry)
    )
    correlation_sql = "IF(x_varies AND y_varies, try_divide(sxy, sqrt(sxx) * sqrt(syy)), NULL) AS correlation"
    pairs_df = merge_moments(partials_df, _PAIR_KEYS).filter(col("n") >= min_instants)
    return pairs_df.selectExpr(*_PAIR_KEYS, "n AS instants", correlation_sql)


def sensor_drift(
    spark: SparkSession, data_dir: str, min_readings: int = 3
) -> DataFrame:
    """Fit a least-squares trend per device and sensor to find probes that need calibration.

    Epoch timestamps are too large for the moments to retain precision, so each day's moments are
    computed relative to midnight and then merged relative to the series' last reading.
    """
    wide = pivot_device_readings(Telemetry.from_parquet(spark, data_dir)).valid()
    epoch_df = wide.rows.withColumn("clock", epoch_micros(col("devicetimestamp")))
    time_of_day_sql = f"pmod(clock, {MICROS_PER_DAY})"
    daily_moments_df = (
        wide.with_rows(epoch_df)
        .readings(["deviceid", "clock"])
        .selectExpr(
            "*",
            f"clock - {time_of_day_sql} AS midnight",
            f"double({time_of_day_sql}) AS x",
            "value AS y",
        )
        .groupBy(*SERIES_KEY, "midnight")
        .agg(
            expr("count(*) AS n"),
            expr("max(clock) AS last_clock"),
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in _MOMENT_EXPRS.items()
            ),
        )
    )
    offset_from_last = expr(
        f"midnight - max(last_clock) OVER (PARTITION BY {', '.join(SERIES_KEY)}) + x"
    )
    return (
        merge_moments(daily_moments_df.withColumn("x", offset_from_last), SERIES_KEY)
        .filter(col("n") >= min_readings)
        .selectExpr("*", "IF(y_varies, try_divide(sxy, sxx), 0) AS slope")
        .selectExpr(
            *SERIES_KEY,
            "n AS readings",
            f"slope * {MICROS_PER_DAY} AS slope_per_day",
            "mean_y - slope * mean_x AS fitted_last",
        )
    )
