"""Exactly-once streaming ingestion."""

from __future__ import annotations

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilth.functions.numbers import nan_to_null
from tilth.operators.readings import to_report_time
from tilth.scratch import materialize, new_scratch_path
from tilth.sinks.logs import PART, AppendLog
from tilth.sinks.state import TOMBSTONE, StateTable
from tilth.sources.tables import SCHEMAS, Fleet, read_table
from tilth.streaming.jobs import (
    QUARANTINE_SCHEMA,
    MicroBatchJob,
    FleetSource,
    current,
    delivered_table,
    deduplicate_batch,
    read_stream,
    validate_feed,
)
from tilth.streaming.replay import split_into_deliveries, new_inbox, replay_feed


class IngestJob(MicroBatchJob):
    """Appends each feed row exactly once to ``readings``, enriched with names, or quarantines it in ``set_aside``."""

    def __init__(self, fleet: FleetSource, folder: str) -> None:
        super().__init__(current(fleet).spark, folder)
        self.fleet = fleet
        output_schema = (
            "seq bigint, deviceid bigint, devicename string, sensordescription string, "
            "value double, devicetimestamp timestamp_ntz, receivedat timestamp_ntz"
        )
        self.readings = AppendLog(self.spark, f"{folder}/readings", output_schema)
        self.set_aside = AppendLog(self.spark, f"{folder}/set_aside", QUARANTINE_SCHEMA)
        self.delivered = delivered_table(self.spark, f"{folder}/delivered")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fleet = current(self.fleet)
        validated_df = materialize(
            validate_feed(deduplicate_batch(batch_df, batch_id, self.delivered), fleet)
        )
        accepted_df = validated_df.filter("reason IS NULL").withColumn(
            "value", nan_to_null(col("value"))
        )
        self.readings.part(batch_id).replace(to_report_time(accepted_df, fleet))
        self.set_aside.part(batch_id).replace(validated_df.filter("reason IS NOT NULL"))
        self.delivered.save(batch_id, validated_df)

    def result(self) -> DataFrame:
        return self.readings.read().drop(PART)


class MessageJoinJob(MicroBatchJob):
    """Joins readings to their messages and appends them to ``matches``, however far apart they arrive.

    Without a time bound, a stream-stream join would keep every reading in state indefinitely. Each
    reading has only one message, so this job buffers only the unmatched readings and looks them up
    when new messages arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        output_schema = (
            "seq bigint, dataid bigint, deviceid bigint, sensorid bigint, value double, "
            "devicetimestamp timestamp_ntz"
        )
        self.matches = AppendLog(spark, f"{folder}/matches", output_schema)
        self.messages = StateTable(
            spark, f"{folder}/messages", SCHEMAS["devicedata"], "dataid"
        )
        self.waiting = StateTable(
            spark, f"{folder}/waiting", SCHEMAS["sensordata"], "dataid", ("seq",)
        )

    @staticmethod
    def interleave(readings: DataFrame, messages: DataFrame) -> DataFrame:
        """Union both streams into this job's input. Rows with a null ``seq`` are messages."""
        return readings.unionByName(messages, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.save(
            batch_id, batch_df.filter("seq IS NULL AND dataid IS NOT NULL")
        )
        new_messages = self.messages.changes(batch_id)
        buffered_readings = self.waiting.lookup(batch_id, new_messages, ["dataid"])
        new_readings = batch_df.dropna(subset=["seq", "dataid"]).select(
            *buffered_readings.columns
        )
        messages = new_messages.union(
            self.messages.near(batch_id, new_readings).select(*new_messages.columns)
        )
        readings = new_readings.withColumn(TOMBSTONE, lit(False)).union(
            buffered_readings.withColumn(TOMBSTONE, lit(True))
        )
        joined_df = readings.join(
            messages.selectExpr("*", "true AS found"), "dataid", "left"
        )
        joined_df = materialize(
            joined_df.withColumn("value", nan_to_null(col("value")))
        )
        self.matches.part(batch_id).replace(joined_df.filter("found"))
        self.waiting.save(batch_id, joined_df.filter(f"{TOMBSTONE} OR found IS NULL"))

    def result(self) -> DataFrame:
        return self.matches.read().drop(PART)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivery feed exactly once across restarts, adding device and sensor names."""
    job = IngestJob(
        partial(Fleet.from_parquet, spark, data_dir),
        output or new_scratch_path(spark, "ingest"),
    )
    return replay_feed(job, data_dir)


def stream_join_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay readings and messages as two streams and join them regardless of arrival order."""
    job = MessageJoinJob(spark, output or new_scratch_path(spark, "message-join"))
    order_keys = {"sensordata": "seq", "devicedata": "dataid"}
    input_dirs = {table: f"{new_inbox(job)}/{table}" for table in order_keys}
    table_batches = [
        split_into_deliveries(read_table(spark, data_dir, t), col(key))
        for t, key in order_keys.items()
    ]
    for batch_pair in zip_longest(*table_batches):
        for input_dir, batch_df in zip(input_dirs.values(), batch_pair):
            if batch_df is not None:
                batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(
            job.interleave(
                *(
                    read_stream(spark, input_dirs[t], t, batch_bytes=None)
                    for t in order_keys
                )
            )
        )
    return job.result()
