"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tilth.operators.joins import skew_join
from tilth.operators.readings import get_usable_feed
from tilth.scratch import scratch_scope
from tilth.sinks.logs import AppendLog
from tilth.sinks.state import StateTable
from tilth.sources.tables import SCHEMAS, Fleet

MAX_BATCH_BYTES = 32 << 30
QUARANTINE_SCHEMA = f"{SCHEMAS['reading_feed']}, reason string"

# A static fleet, or a callable that reloads it for every batch.
FleetSource = Fleet | Callable[[], Fleet]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str = "reading_feed",
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema.

    If ``batch_bytes`` is set, each micro-batch reads the oldest files up to that size and defers the rest.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_dir)


def current(fleet: FleetSource) -> Fleet:
    return fleet() if callable(fleet) else fleet


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints, state and output in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint folder name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job with the given trigger, such as ``processingTime="1 minute"``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, **trigger: str | bool) -> None:
        """Start the job and block until all queries terminate. If one fails, stop the others."""
        active_queries = self.start(stream, **trigger)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(stream, availableNow=True)


class MicroBatchJob(StreamJob):
    """Base class for ``foreachBatch`` jobs that use batch DataFrame operations and store state in tables.

    This avoids skew: a keyed state function would send all rows of a hot device to one task, as would
    streaming deduplication with all copies of a row. Here they are pre-aggregated or split into blocks.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since the last batch is replayed after a failure."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "checkpoint": stream.writeStream.foreachBatch(scratch_scope()(self.process))
        }


class FleetJob(MicroBatchJob):
    """Base class for jobs on fleet readings. Quarantines rows from unregistered sensors or devices in ``unknown``."""

    def __init__(self, fleet: FleetSource, folder: str) -> None:
        super().__init__(current(fleet).spark, folder)
        self.fleet = fleet
        self.unknown = AppendLog(self.spark, f"{folder}/unknown", QUARANTINE_SCHEMA)

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, Fleet]:
        """Quarantine unmatched rows, then return the deduplicated usable rows and the current fleet."""
        fleet = current(self.fleet)
        self.unknown.part(batch_id).replace(
            validate_feed(batch_df, fleet).filter("reason IS NOT NULL")
        )
        return get_usable_feed(batch_df.distinct(), fleet), fleet


def validate_feed(feed: DataFrame, fleet: Fleet) -> DataFrame:
    """Add sensor and device names to feed rows, with a rejection ``reason`` if either is unregistered."""
    with_sensors = skew_join(
        feed, fleet.sensors.selectExpr("*", "true AS has_sensor"), ["sensorid"], "left"
    )
    with_devices = skew_join(
        with_sensors,
        fleet.devices.selectExpr("*", "true AS has_device"),
        ["deviceid"],
        "left",
    )
    reason_expr = "CASE WHEN has_sensor IS NULL THEN 'no_sensor' WHEN has_device IS NULL THEN 'no_device' END"
    return with_devices.withColumn("reason", expr(reason_expr))


def delivered_table(spark: SparkSession, path: str) -> StateTable:
    """Return the state table that tracks delivered ``seq`` values for deduplication."""
    return StateTable(spark, path, "seq bigint", "seq")


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, delivered: StateTable
) -> DataFrame:
    """Deduplicate the batch on ``seq`` and drop rows that earlier batches recorded in ``delivered``."""
    return batch_df.dropDuplicates(["seq"]).join(
        delivered.near(batch_id, batch_df), "seq", "left_anti"
    )
