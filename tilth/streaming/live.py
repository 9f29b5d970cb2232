"""Streaming updates to the live table and the published documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tilth.config import DOCUMENT_ROOT
from tilth.functions.clock import epoch_micros
from tilth.functions.numbers import sql_double
from tilth.operators.readings import (
    IN_RANGE,
    SERIES_KEY,
    first_readings,
    with_range_rules,
)
from tilth.plans.history import History, prepare_feed_readings
from tilth.scratch import materialize, new_scratch_path
from tilth.sinks.state import StateTable
from tilth.sinks.store import DocumentStore
from tilth.sources.tables import Fleet
from tilth.streaming.jobs import MicroBatchJob, FleetJob, FleetSource, current
from tilth.streaming.replay import replay_feed


class LatestReadingsJob(FleetJob):
    """Upserts the latest readings for the devices in each batch into the ``live`` table.

    Each row also stores its series' latest valid reading as state for the next batch. Rejected readings
    are persisted and looked up, so a duplicate with the same timestamp isn't treated as a new reading.
    """

    def __init__(self, fleet: FleetSource, folder: str) -> None:
        super().__init__(fleet, folder)
        reading_fields = (
            "sensordescription string, devicetimestamp timestamp_ntz, value double"
        )
        last_valid_field = (
            "valid struct<devicetimestamp: timestamp_ntz, seq: bigint, value: double>"
        )
        live_schema = (
            f"deviceid bigint, devicename string, {reading_fields}, {last_valid_field}"
        )
        rejected_schema = f"clock bigint, seq bigint, deviceid bigint, {reading_fields}"
        self.live = StateTable(
            self.spark, f"{folder}/live", live_schema, "deviceid", ("deviceid",)
        )
        self.rejected = StateTable(
            self.spark, f"{folder}/rejected", rejected_schema, "clock"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        usable_df, fleet = self.admit(batch_df, batch_id)
        new_df = materialize(
            first_readings(usable_df).withColumn(
                "clock", epoch_micros(col("devicetimestamp"))
            )
        )
        state_df = self.live.lookup(batch_id, new_df, ["deviceid"])
        prev_rejected_df = self.rejected.lookup(
            batch_id, new_df, ["clock", *SERIES_KEY]
        )
        prev_valid_df = state_df.filter("valid IS NOT NULL").select(
            *SERIES_KEY, "valid.*"
        )
        deduped_df = first_readings(
            new_df.unionByName(prev_rejected_df).unionByName(
                prev_valid_df, allowMissingColumns=True
            )
        )
        candidates = with_range_rules(deduped_df, fleet).selectExpr(
            *SERIES_KEY,
            "devicetimestamp",
            f"IF({IN_RANGE}, struct(devicetimestamp, seq, value), NULL) AS valid",
        )
        latest_df = (
            candidates.union(
                state_df.selectExpr(*SERIES_KEY, "devicetimestamp", "NULL")
            )
            .groupBy(*SERIES_KEY)
            .agg(expr("max(devicetimestamp) AS last_at"), expr("max(valid) AS valid"))
            .withColumn(
                "devicetimestamp", expr("max(last_at) OVER (PARTITION BY deviceid)")
            )
        )
        value_expr = f"""CASE
            WHEN lo IS NOT NULL THEN coalesce(valid.value, {sql_double(fleet.fallback)})
            WHEN valid.devicetimestamp = devicetimestamp THEN valid.value
        END"""
        self.live.save(
            batch_id,
            with_range_rules(fleet.with_names(latest_df), fleet).withColumn(
                "value", expr(value_expr)
            ),
        )
        self.rejected.save(
            batch_id, with_range_rules(new_df, fleet).filter(f"NOT {IN_RANGE}")
        )

    def result(self) -> DataFrame:
        return self.live.read().drop("valid")


class DocumentRefreshJob(MicroBatchJob):
    """Upserts the hourly and live documents affected by each batch, with no limit on lateness.

    Each batch also picks up changes to the fleet. Rows from an unregistered device or sensor are
    retained in the history and published once it is registered.
    """

    def __init__(
        self,
        fleet: FleetSource,
        folder: str,
        store: DocumentStore,
        root: str = DOCUMENT_ROOT,
    ) -> None:
        super().__init__(store.spark, folder)
        self.fleet = fleet
        self.store = store
        self.root = root

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        history = History(current(self.fleet), f"{self.folder}/history")
        if revision := history.revise(prepare_feed_readings(batch_df, history.fleet)):
            self.store.upsert(revision.documents(self.root))
            history.commit(revision)

    def result(self) -> DataFrame:
        return self.store.read(self.root)


def stream_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and return each device's latest readings. Late rows never overwrite newer ones."""
    job = LatestReadingsJob(
        partial(Fleet.from_parquet, spark, data_dir),
        output or new_scratch_path(spark, "latest"),
    )
    return replay_feed(job, data_dir)


def stream_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline as a stream, publishing the feed's hourly and live documents to a folder store."""
    output = output or new_scratch_path(spark, "stream-refresh")
    store = DocumentStore.in_folder(spark, f"{output}/store")
    return replay_feed(
        DocumentRefreshJob(partial(Fleet.from_parquet, spark, data_dir), output, store),
        data_dir,
    )
