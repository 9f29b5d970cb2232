"""Sessionize readings into the periods when each device was online."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_date,
)

from tilth.config import CLOCK_SHIFT_HOURS
from tilth.functions.clock import epoch_micros, shift_time
from tilth.operators.readings import INSTANT_KEY
from tilth.scratch import materialize, materialize_with_metrics, new_scratch_path
from tilth.sinks.state import TOMBSTONE, StateTable
from tilth.streaming.jobs import MicroBatchJob, delivered_table, deduplicate_batch
from tilth.streaming.replay import replay_feed

SESSION_GAP = timedelta(minutes=45)

_MAX_DAY_RANGES = 32


def aggregate_to_spans(readings_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate readings into one span per device and time bucket.

    Buckets have length ``gap``, so all readings in a span belong to the same session.
    """
    event_micros = epoch_micros(col("devicetimestamp"))
    bucket_start = (
        event_micros - pmod(event_micros, lit(gap // timedelta(microseconds=1)))
    ).alias("slot")
    return (
        readings_df.groupBy("deviceid", bucket_start)
        .agg(
            expr("min(devicetimestamp) AS session_start"),
            expr("max(devicetimestamp) AS session_end"),
            expr("count(*) AS readings"),
        )
        .drop("slot")
    )


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each device's spans that overlap or are at most ``gap`` apart."""
    device_window = Window.partitionBy("deviceid").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", col("session_start") - max_previous_end > lit(gap))
        .withColumn("session", count_if("opens").over(device_window))
        .groupBy("deviceid", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(readings) AS readings"),
        )
        .drop("session")
    )


class DeviceSessionsJob(MicroBatchJob):
    """Maintain the ``sessions`` table. Each batch replaces only the sessions that its rows extend or merge."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        shift_hours: int = CLOCK_SHIFT_HOURS,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.shift_hours = shift_hours
        schema = (
            "deviceid bigint, session_start timestamp_ntz, session_end timestamp_ntz, readings bigint, "
            "first_day int, last_day int"
        )
        self.delivered = delivered_table(spark, f"{folder}/delivered")
        self.sessions = StateTable(
            spark,
            f"{folder}/sessions",
            schema,
            "last_day",
            ("deviceid", "session_start"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        shifted_timestamp = shift_time(col("devicetimestamp"), self.shift_hours).alias(
            "devicetimestamp"
        )
        readings_df = batch_df.dropna(subset=INSTANT_KEY).select(
            "seq", "deviceid", shifted_timestamp
        )
        readings_df = materialize(
            deduplicate_batch(readings_df, batch_id, self.delivered)
        )
        self.delivered.save(batch_id, readings_df)

        new_spans_df = aggregate_to_spans(readings_df, self.gap)
        gap = lit(self.gap)
        padded_spans_df = new_spans_df.select(
            "deviceid", col("session_start") - gap, col("session_end") + gap
        )
        days = explode(sequence(_epoch_day("since"), _epoch_day("until")))
        padded_spans_df = padded_spans_df.toDF("sender", "since", "until").withColumn(
            "day", days
        )
        padded_spans_df, metrics = materialize_with_metrics(
            padded_spans_df, days="collect_set(day)"
        )
        overlap_condition = expr(
            "deviceid = sender AND session_end >= since AND session_start <= until"
        )
        versions_df = (
            self.sessions.versions(batch_id)
            .filter(_overlap_filter_sql(metrics["days"]))
            .join(padded_spans_df, overlap_condition, "left_semi")
        )
        existing_df = materialize(
            self.sessions.current(versions_df, batch_id).select(*new_spans_df.columns)
        )

        merged_df = materialize(merge_spans(new_spans_df.union(existing_df), self.gap))
        tombstones_df = existing_df.join(
            merged_df, list(self.sessions.key), "left_anti"
        ).withColumn(TOMBSTONE, lit(True))
        changes_df = merged_df.unionByName(tombstones_df, allowMissingColumns=True)
        day_bounds = {
            "first_day": _epoch_day("session_start"),
            "last_day": _epoch_day("session_end"),
        }
        self.sessions.save(batch_id, changes_df.withColumns(day_bounds))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("first_day", "last_day")


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))


def _overlap_filter_sql(days: Iterable[int]) -> str:
    """Build a SQL predicate, for Parquet data skipping, that matches sessions overlapping any of ``days``.

    Consecutive days are grouped into ranges. All but the latest ``_MAX_DAY_RANGES`` ranges are
    collapsed into one, so sessions in the gaps between those older ranges also match.
    """
    day_ranges = [
        [day for _, day in group]
        for _, group in groupby(enumerate(sorted(days)), lambda pair: pair[1] - pair[0])
    ]
    if len(day_ranges) > _MAX_DAY_RANGES:
        day_ranges[:-_MAX_DAY_RANGES] = [
            [day_ranges[0][0], day_ranges[-_MAX_DAY_RANGES - 1][-1]]
        ]
    return " OR ".join(
        [
            "false",
            *(
                f"last_day >= {day_range[0]} AND first_day <= {day_range[-1]}"
                for day_range in day_ranges
            ),
        ]
    )


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap: timedelta = SESSION_GAP,
    shift_hours: int = CLOCK_SHIFT_HOURS,
) -> DataFrame:
    """Build each device's online sessions from the feed, merging sessions when late rows close a gap."""
    return replay_feed(
        DeviceSessionsJob(
            spark, output or new_scratch_path(spark, "sessions"), gap, shift_hours
        ),
        data_dir,
    )
