"""Streaming aggregation of valid readings into hourly means."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when, window
from pyspark.sql.streaming import DataStreamWriter

from tilth.functions.clock import epoch_micros, floor_hour
from tilth.operators.readings import (
    HAS_VALUE,
    INSTANT_KEY,
    IS_VALID,
    READING_KEY,
    SERIES_KEY,
    first_readings,
    to_report_time,
    with_range_rules,
)
from tilth.operators.wide import HOUR
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.sinks.logs import PART, AppendLog
from tilth.sinks.state import StateTable
from tilth.sources.tables import SCHEMAS, Fleet
from tilth.streaming.jobs import (
    QUARANTINE_SCHEMA,
    FleetJob,
    FleetSource,
    StreamJob,
    current,
    validate_feed,
)
from tilth.streaming.replay import replay_feed

ALLOWED_LATENESS = timedelta(hours=2)

_SERIES_HOUR_SCHEMA = f"deviceid bigint, sensordescription string, {HOUR} timestamp_ntz"
_MEAN_SCHEMA = "readings bigint, mean_value double"


def off_schedule(lateness: timedelta) -> Column:
    """Check whether event time and arrival time differ by more than ``lateness`` in either direction."""
    return (F.abs(expr("devicetimestamp - receivedat")) > lit(lateness)).eqNullSafe(
        True
    )


class HourlyMeansJob(FleetJob):
    """Upserts hourly ``means``, including open hours, and quarantines early or late rows in ``set_aside``.

    Each batch recomputes the affected hours from their stored readings, so deduplication picks the right
    row even when duplicates arrive out of order. The allowed lateness limits how far back it recomputes.
    """

    def __init__(
        self, fleet: FleetSource, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        super().__init__(fleet, folder)
        self.lateness = lateness
        reading_schema = f"{_SERIES_HOUR_SCHEMA}, clock bigint, seq bigint, devicetimestamp timestamp_ntz, value double"
        self.set_aside = AppendLog(
            self.spark, f"{folder}/set_aside", SCHEMAS["reading_feed"]
        )
        self.readings = StateTable(
            self.spark, f"{folder}/readings", reading_schema, "clock"
        )
        self.means = StateTable(
            self.spark,
            f"{folder}/means",
            f"{_SERIES_HOUR_SCHEMA}, {_MEAN_SCHEMA}",
            "deviceid",
            (*SERIES_KEY, HOUR),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        early_or_late = off_schedule(self.lateness)
        self.set_aside.part(batch_id).replace(batch_df.filter(early_or_late))
        usable_df, fleet = self.admit(batch_df.filter(~early_or_late), batch_id)
        usable_df = usable_df.withColumn(HOUR, floor_hour(col("devicetimestamp")))
        self.readings.save(
            batch_id, usable_df.withColumn("clock", epoch_micros(col(HOUR)))
        )

        affected_df = self.readings.lookup(
            batch_id + 1, self.readings.changes(batch_id), ["clock", *SERIES_KEY]
        )
        validated_df = with_range_rules(first_readings(affected_df), fleet).withColumn(
            "value", expr(f"IF({IS_VALID}, value, NULL)")
        )
        self.means.save(batch_id, _compute_hourly_means(validated_df))

    def result(self) -> DataFrame:
        """Return the means, excluding hours with no valid readings, which are stored with a count of 0."""
        return self.means.read().filter("readings > 0")


class ClosedHoursJob(StreamJob):
    """Appends each hour's means to ``closed`` exactly once, when on-time rows can no longer change them.

    This suits consumers that can't handle updates, and Spark evicts an hour's state when its window
    closes. One device may be ahead by ``lateness`` while another is equally far behind, so the watermark
    delay is twice the allowed lateness. Rows must arrive in ``receivedat`` order.

    A second query quarantines early, late and unmatched rows in ``set_aside``. Devices are looked up
    when an hour closes; sensors and rules are loaded when the job starts.
    """

    def __init__(
        self, fleet: FleetSource, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        super().__init__(current(fleet).spark, folder)
        self.fleet = fleet
        self.lateness = lateness
        self.closed = AppendLog(
            self.spark, f"{folder}/closed", f"{_SERIES_HOUR_SCHEMA}, {_MEAN_SCHEMA}"
        )
        self.set_aside = AppendLog(self.spark, f"{folder}/set_aside", QUARANTINE_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        watermark_delay = 2 * self.lateness + timedelta(seconds=1)
        fleet = current(self.fleet)
        on_time_df = (
            stream.filter(~off_schedule(self.lateness))
            .filter(HAS_VALUE)
            .dropna(subset=INSTANT_KEY)
        )
        deduped_df = (
            with_range_rules(
                to_report_time(on_time_df, fleet).join(
                    fleet.described_sensors, "sensorid"
                ),
                fleet,
            )
            .withColumn(
                "event_time", timestamp_micros(epoch_micros(col("devicetimestamp")))
            )
            .withWatermark(
                "event_time", f"{watermark_delay // timedelta(seconds=1)} seconds"
            )
            .groupBy(window("event_time", "1 hour"), *READING_KEY)
            .agg(expr(f"min_by(IF({IS_VALID}, value, NULL), seq) AS value"))
        )
        means = (
            _compute_hourly_means(deduped_df, "window")
            .filter("readings > 0")
            .drop("window")
        )
        write_quarantine = partial(self._set_aside, fleet.sensors)
        return {
            "checkpoint": means.writeStream.foreachBatch(self._close),
            "set_aside_checkpoint": stream.writeStream.foreachBatch(write_quarantine),
        }

    def result(self) -> DataFrame:
        return self.closed.read().drop(PART)

    @scratch_scope()
    def _close(self, means: DataFrame, batch_id: int) -> None:
        self.closed.part(batch_id).replace(
            current(self.fleet).of_named_devices(materialize(means))
        )

    @scratch_scope()
    def _set_aside(
        self, sensors: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        reason = when(off_schedule(self.lateness), "off_schedule").otherwise(
            col("reason")
        )
        validated_df = validate_feed(
            batch_df, replace(current(self.fleet), sensors=sensors)
        ).withColumn("reason", reason)
        self.set_aside.part(batch_id).replace(validated_df.filter("reason IS NOT NULL"))


def _compute_hourly_means(readings: DataFrame, *group_cols: str) -> DataFrame:
    return readings.groupBy(
        *group_cols, *SERIES_KEY, floor_hour(col("devicetimestamp")).alias(HOUR)
    ).agg(expr("count(value) AS readings"), expr("avg(value) AS mean_value"))


def stream_hourly_mean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Replay the feed in arrival order and average its valid readings over one-hour tumbling windows."""
    load_fleet = partial(Fleet.from_parquet, spark, data_dir)
    job = HourlyMeansJob(
        load_fleet, output or new_scratch_path(spark, "hourly-means"), lateness
    )
    return replay_feed(job, data_dir, epoch_micros(col("receivedat")))


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Replay the feed and return the final hourly means, each appended once as the watermark passes it."""
    load_fleet = partial(Fleet.from_parquet, spark, data_dir)
    job = ClosedHoursJob(
        load_fleet, output or new_scratch_path(spark, "closed-hours"), lateness
    )
    return replay_feed(job, data_dir, epoch_micros(col("receivedat")))
