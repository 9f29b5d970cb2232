"""Audits of source rows before cleaning: dropped readings, conflicts and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tilth.functions.clock import duration_seconds
from tilth.operators.quantiles import exact_quantiles
from tilth.operators.readings import (
    INSTANT_KEY,
    READING_KEY,
    classify_readings,
    usable_readings,
)
from tilth.operators.timeline import Timeline, max_before
from tilth.sources.tables import Telemetry, read_table

_READINGS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 100


def dropped_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all source readings, used or dropped, per sensor and reason."""
    return (
        classify_readings(Telemetry.from_parquet(spark, data_dir))
        .groupBy("sensorid", "reason")
        .agg(expr("count(*) AS readings"), expr("min(seq) AS first_seq"))
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device, timestamp and sensor keys with multiple distinct values, where deduplication order matters.

    The grouping key is nearly unique, so a task's sort or hash table is as large as its input. The partition
    count of each stage therefore scales with the row count, and hot keys are salted by a hash of the value.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    tasks = max(
        spark.sparkContext.defaultParallelism,
        -(-telemetry.sensordata.count() // _READINGS_PER_TASK),
    )
    return (
        _get_partitioned_usable_readings(telemetry, tasks)
        .withColumn("value_share", pmod(F.hash("value"), lit(tasks)))
        .repartition(tasks, *READING_KEY, "value_share")
        .groupBy(*READING_KEY, "value_share", "value")
        .agg(expr("count(*) AS copies"), expr("min(seq) AS seq"))
        .groupBy(*READING_KEY, "value_share")
        .agg(
            expr("sum(copies) AS readings"),
            expr("count(*) AS distinct_values"),
            expr("min(seq) AS first_seq"),
            expr("min_by(value, seq) AS winning_value"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
        .repartition(tasks, *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            expr("sum(readings) AS readings"),
            expr("sum(distinct_values) AS distinct_values"),
            expr("min_by(winning_value, first_seq) AS winning_value"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )
        .filter("distinct_values > 1")
    )


def _get_partitioned_usable_readings(telemetry: Telemetry, tasks: int) -> DataFrame:
    """Run `usable_readings` with ``tasks`` join partitions, leaving hot keys to Spark's skew handling.

    Hot keys are messages large enough to fill a task. They are detected by sampling, which affects
    only load balancing, not the result.
    """
    skew_threshold = min(_SAMPLES_PER_TASK, _READINGS_PER_TASK)
    sample_df = (
        telemetry.sensordata.select("dataid")
        .dropna()
        .sample(skew_threshold / _READINGS_PER_TASK, seed=0)
    )
    hot_keys = [
        row.dataid
        for row in sample_df.groupBy("dataid")
        .count()
        .filter(col("count") >= skew_threshold)
        .collect()
    ]
    tables = (telemetry.devicedata, telemetry.sensordata)
    is_hot_key = col("dataid").isin(hot_keys)
    repartitioned_tables = (
        table.filter(~is_hot_key).repartition(tasks, "dataid") for table in tables
    )
    skewed_tables = (table.filter(is_hot_key) for table in tables)
    return usable_readings(Telemetry(telemetry.fleet, *repartitioned_tables)).union(
        usable_readings(Telemetry(telemetry.fleet, *skewed_tables))
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and maximum lag of out-of-order messages per device.

    Lag is measured against the maximum event time of the messages received earlier from the same
    device. Use the result to choose the allowed lateness for streaming jobs.
    """
    messages_df = read_table(spark, data_dir, "devicedata").dropna(subset=INSTANT_KEY)
    arrival_timeline = Timeline.fit(messages_df, ["deviceid"], "dataid")
    return (
        arrival_timeline.scan(messages_df, {"mark": max_before("devicetimestamp")})
        .withColumn("lag", duration_seconds(expr("mark - devicetimestamp")))
        .groupBy("deviceid")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(lag > 0) AS late"),
            expr("count_if(lag = 0) AS tied"),
            expr("count_if(lag > 3600) AS late_over_hour"),
            expr("greatest(max(lag), 0) AS max_lag_seconds"),
        )
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of delivery delay per device, in seconds.

    A negative delay means the device clock runs ahead; a delay of years means it was reset.
    """
    feed_df = read_table(spark, data_dir, "reading_feed").dropna(subset=INSTANT_KEY)
    delay = duration_seconds(expr("receivedat - devicetimestamp")).alias("delay")
    quantiles = {
        "min_seconds": 0,
        "p50_seconds": 0.5,
        "p99_seconds": 0.99,
        "max_seconds": 1,
    }
    delays_df = feed_df.select("seq", "deviceid", delay).distinct()
    return exact_quantiles(
        delays_df, ["deviceid"], "delay", quantiles
    ).withColumnRenamed("n", "readings")
