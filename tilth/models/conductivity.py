"""Soft sensor that estimates soil conductivity when a probe fails."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.functions.clock import timestamp_ntz_literal
from tilth.models.features import TRAINING_CUTOFF, get_valid_soil_readings
from tilth.operators.readings import INSTANT_KEY
from tilth.scratch import materialize_with_metrics, new_scratch_path
from tilth.sources.tables import Telemetry

_TARGET_COLUMN = "soil_ec"
# Too small to affect a well-posed fit, but keeps the regression solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-9


def ec_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_ends: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Regress conductivity on the other six soil sensors, and predict it from ``training_ends`` onwards.

    The linear model is saved as a Spark ML pipeline. If there are no training rows, no model is saved
    and the predictions are null.
    """
    readings = get_valid_soil_readings(
        Telemetry.from_parquet(spark, data_dir)
    ).complete()
    renamed_df = readings.rows.selectExpr(
        *INSTANT_KEY, *readings.each("{s} AS {s.slug}")
    )
    readings_df, metrics = materialize_with_metrics(
        renamed_df.withColumn(
            "training", col("devicetimestamp") < timestamp_ntz_literal(training_ends)
        ),
        examples="count_if(training)",
    )
    scoring_df = readings_df.filter("NOT training")
    if metrics["examples"]:
        feature_cols = [
            sensor.slug for sensor in readings.sensors if sensor.slug != _TARGET_COLUMN
        ]
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LinearRegression(
                labelCol=_TARGET_COLUMN,
                predictionCol="predicted",
                regParam=_RIDGE_PENALTY,
            ),
        ]
        model = Pipeline(stages=stages).fit(readings_df.filter("training"))
        model.write().overwrite().save(output or new_scratch_path(spark, "ec-model"))
        scoring_df = model.transform(scoring_df)
    else:
        scoring_df = scoring_df.selectExpr("*", "double(NULL) AS predicted")
    return scoring_df.selectExpr(
        *INSTANT_KEY, f"{_TARGET_COLUMN} AS actual", "predicted"
    )
