"""Per-device multivariate anomaly detection for soil readings."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from tilth.models.features import get_valid_soil_readings
from tilth.operators.readings import INSTANT_KEY
from tilth.operators.wide import WideFrame
from tilth.scratch import materialize, new_scratch_path
from tilth.sinks.tables import write_table
from tilth.sources.tables import Telemetry

# Added to the variances to keep the covariance matrix invertible when a probe reports a constant value.
_VARIANCE_FLOOR = 0.001
# The 99.9th percentile of the chi-squared distribution with seven degrees of freedom.
ANOMALY_THRESHOLD = 24.32


def fit_device_profiles(readings: WideFrame, min_instants: int) -> DataFrame:
    """Compute each device's ``mean`` vector and its row-major ``covariance`` and ``precision`` matrices."""
    columns = readings.each("{s}")
    num_sensors = len(columns)
    covariance_exprs = [
        (
            f"var_pop({a}) + {_VARIANCE_FLOOR}D"
            if a == b
            else f"covar_pop({min(a, b)}, {max(a, b)})"
        )
        for a in columns
        for b in columns
    ]

    @arrow_udf("array<double>")
    def invert_matrices(matrices: pa.Array) -> pa.Array:
        stacked = matrices.flatten().to_numpy().reshape(-1, num_sensors, num_sensors)
        offsets = (
            np.arange(len(stacked) + 1, dtype=np.int32) * num_sensors * num_sensors
        )
        return pa.ListArray.from_arrays(offsets, np.linalg.inv(stacked).ravel())

    return (
        readings.rows.groupBy("deviceid")
        .agg(
            expr("count(*) AS instants"),
            expr(f"array({', '.join(readings.each('avg({s})'))}) AS mean"),
            expr(f"array({', '.join(covariance_exprs)}) AS covariance"),
        )
        .filter(col("instants") >= min_instants)
        .withColumn("precision", invert_matrices("covariance"))
    )


def compute_mahalanobis_scores(
    readings: WideFrame, profiles_df: DataFrame
) -> DataFrame:
    """Compute the squared Mahalanobis distance of each instant from its device's profile."""
    deltas = [
        f"({sensor} - get(mean, {i}))" for i, sensor in enumerate(readings.sensors)
    ]
    score_expr = " + ".join(
        f"{1 if i == j else 2} * get(precision, {i * len(deltas) + j}) * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(len(deltas)), 2)
    )
    joined_df = readings.rows.join(profiles_df, "deviceid")
    return joined_df.selectExpr(*INSTANT_KEY, f"greatest({score_expr}, 0) AS score")


def soil_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_instants: int = 30,
) -> DataFrame:
    """Fit and save a profile per device, and score every instant that has all seven soil readings."""
    readings = get_valid_soil_readings(
        Telemetry.from_parquet(spark, data_dir)
    ).complete()
    readings = readings.with_rows(materialize(readings.rows))
    profiles_df = fit_device_profiles(readings, min_instants)
    profiles_df = write_table(
        profiles_df, output or new_scratch_path(spark, "soil-profiles")
    )
    scores_df = compute_mahalanobis_scores(readings, profiles_df)
    return scores_df.withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
