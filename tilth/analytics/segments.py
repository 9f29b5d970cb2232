"""Piecewise-linear downsampling and level-shift segmentation of time series."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tilth.analytics.kernels import select_douglas_peucker_points, find_segment_starts
from tilth.operators.catalogue import get_sensors_with_rules
from tilth.operators.groups import map_sorted_groups
from tilth.operators.joins import skew_join
from tilth.operators.readings import INSTANT_KEY, SERIES_KEY
from tilth.operators.timeline import Timeline, sum_before
from tilth.operators.wide import DEVICE_HOUR_KEY, HOUR, WideFrame, pivot_device_readings
from tilth.scratch import materialize, materialize_with_metrics
from tilth.sources.tables import Telemetry

_POINT_SCHEMA = "deviceid bigint, sensordescription string, devicetimestamp timestamp_ntz, value double"


def compress_series(
    spark: SparkSession,
    data_dir: str,
    range_divisor: float = 100,
    chunk_rows: int = 16_384,
) -> DataFrame:
    """Downsample each series that has a range rule, for charting and archiving.

    Douglas-Peucker recursively splits a series at the reading farthest from the line between its endpoints,
    until no valid reading deviates by more than the valid range divided by ``range_divisor``. Devices with
    more than ``chunk_rows`` messages are distributed across tasks, with identical results.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    raw = pivot_device_readings(telemetry, get_sensors_with_rules(telemetry.fleet))
    accepted = raw.with_rows(
        raw.rows.selectExpr(*INSTANT_KEY, *raw.each("{s.accepted} AS {s}"))
    )
    tolerances = {
        sensor.description: sensor.span / range_divisor for sensor in raw.sensors
    }
    message_counts_df = (
        telemetry.devicedata.dropna(subset=INSTANT_KEY).groupBy("deviceid").count()
    )
    hot_keys_df, metrics = materialize_with_metrics(
        message_counts_df.filter(col("count") > chunk_rows), devices="count(*)"
    )
    if not metrics["devices"]:
        return _downsample_per_device(accepted, tolerances)
    accepted_df = materialize(accepted.rows)
    short_series, long_series = (
        raw.with_rows(skew_join(accepted_df, hot_keys_df, ["deviceid"], how))
        for how in ("anti", "semi")
    )
    return reduce(
        DataFrame.union,
        _downsample_iteratively(long_series, tolerances, chunk_rows),
        _downsample_per_device(short_series, tolerances),
    )


def _downsample_per_device(
    wide: WideFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    sensor_columns = [(str(sensor), sensor.description) for sensor in wide.sensors]

    def downsample_batch(batch: pa.Table, group_starts: np.ndarray) -> pa.Table:
        downsampled = []
        for column, description in sensor_columns:
            non_null_indices = np.flatnonzero(batch[column].is_valid())
            points = (
                batch.select([*INSTANT_KEY, column])
                .rename_columns([*INSTANT_KEY, "value"])
                .take(non_null_indices)
            )
            times = points["devicetimestamp"].cast(pa.int64()).to_numpy()
            values = points["value"].to_numpy()
            retained_indices = select_douglas_peucker_points(
                times,
                values,
                tolerances[description],
                np.searchsorted(non_null_indices, group_starts),
            )
            downsampled.append(
                points.take(retained_indices).add_column(
                    1,
                    "sensordescription",
                    pa.repeat(description, len(retained_indices)),
                )
            )
        return pa.concat_tables(downsampled)

    return map_sorted_groups(
        wide.rows, ["deviceid"], "devicetimestamp", downsample_batch, _POINT_SCHEMA
    )


def _downsample_iteratively(
    wide: WideFrame, tolerances: Mapping[str, float], chunk_rows: int
) -> Iterator[DataFrame]:
    """Yield the retained readings of long series: the endpoints, then each iteration's split points.

    A task receives a pending span's two boundary chunks and only the ``outline`` of its interior chunks.
    That suffices until a split falls in an interior chunk; its halves are processed in the next iteration.
    """

    def split_spans(points: pa.Table, group_starts: np.ndarray) -> pa.Table:
        span_tolerances = [
            tolerances[description]
            for description in points["sensordescription"]
            .take(group_starts)
            .to_pylist()
        ]
        times = points["devicetimestamp"].cast(pa.int64()).to_numpy()
        values = points["value"].to_numpy()
        tolerance = np.repeat(span_tolerances, np.diff(group_starts, append=len(times)))
        return points.take(
            select_douglas_peucker_points(
                times, values, tolerance, group_starts, points["outlined"].to_numpy()
            )
        )

    reading_columns = (*SERIES_KEY, "devicetimestamp", "value")
    points_df = _assign_point_chunks(wide, chunk_rows)
    spans_df = materialize(
        points_df.groupBy(*SERIES_KEY).agg(
            F.min("point").alias("first"), F.max("point").alias("last")
        )
    )
    endpoints_df = spans_df.selectExpr(
        *SERIES_KEY, "inline(array_distinct(array(first, last)))"
    )
    yield endpoints_df.select(*reading_columns)
    spans_df = spans_df.selectExpr(
        *SERIES_KEY, "first.place AS first", "last.place AS last"
    )
    schema = f"{_POINT_SCHEMA}, first bigint, place bigint, outlined boolean"
    span_window = (
        "OVER (PARTITION BY deviceid, sensordescription, first ORDER BY place)"
    )
    while True:
        candidates_df = _select_split_candidates(
            points_df, spans_df, chunk_rows
        ).select(*reading_columns, "first", "place", "outlined")
        retained_df = map_sorted_groups(
            candidates_df, [*SERIES_KEY, "first"], "place", split_spans, schema
        )
        retained_df = retained_df.selectExpr(
            "*",
            f"lag(place) {span_window} AS before",
            f"lead(place) {span_window} AS after",
        )
        splits_df, metrics = materialize_with_metrics(
            retained_df.dropna(subset=["before", "after"]), open="count_if(outlined)"
        )
        yield splits_df.select(*reading_columns)
        if not metrics["open"]:
            return
        spans_df = splits_df.filter("outlined").selectExpr(
            *SERIES_KEY, "stack(2, before, place, place, after) AS (first, last)"
        )


def _assign_point_chunks(wide: WideFrame, chunk_rows: int) -> DataFrame:
    """Return each reading as a ``point`` struct with its ``chunk`` and an ``outline`` flag.

    The flag marks new running minima and maxima from either end of a chunk. These always include
    the reading farthest from a line, regardless of its slope.
    """
    timeline = Timeline.fit(wide.rows, ["deviceid"], "devicetimestamp")
    numbered = wide.with_rows(timeline.scan(wide.rows, {"place": sum_before("1")}))
    windows = [
        f"OVER (PARTITION BY deviceid, sensordescription, chunk ORDER BY place {direction} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    ]
    within_bounds_sql = " AND ".join(
        f"value >= min(value) {window} AND value <= max(value) {window}"
        for window in windows
    )
    points_df = numbered.readings([*INSTANT_KEY, "place"]).selectExpr(
        "*", f"place DIV {chunk_rows:d} AS chunk"
    )
    point_sql = "struct(place, devicetimestamp, value) AS point"
    return materialize(
        points_df.selectExpr(
            *SERIES_KEY,
            "chunk",
            point_sql,
            f"({within_bounds_sql}) IS NOT TRUE AS outline",
        )
    )


def _select_split_candidates(
    points_df: DataFrame, spans_df: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return each span's boundary-chunk readings and the first and last interior ``outline`` point per value."""
    first_chunk = f"first DIV {chunk_rows:d}"
    last_chunk = f"last DIV {chunk_rows:d}"
    chunks_df = spans_df.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk"
    )
    is_interior = expr(f"chunk > {first_chunk} AND chunk < {last_chunk}")
    boundary_df = points_df.join(
        chunks_df.filter(~is_interior), [*SERIES_KEY, "chunk"]
    ).filter("point.place BETWEEN first AND last")
    interior_df = (
        points_df.filter("outline")
        .join(chunks_df.filter(is_interior), [*SERIES_KEY, "chunk"])
        .groupBy(*SERIES_KEY, "first", col("point.value").alias("level"))
        .agg(expr("array_distinct(array(min(point), max(point))) AS extremes"))
        .selectExpr(*SERIES_KEY, "first", "true AS outlined", "inline(extremes)")
    )
    return interior_df.union(
        boundary_df.selectExpr(*SERIES_KEY, "first", "false", "point.*")
    )


def level_shift_segments(
    spark: SparkSession, data_dir: str, min_hours: int = 12, range_divisor: float = 30
) -> DataFrame:
    """Segment each series that has a range rule at sustained level shifts, e.g. after feeding or a probe swap.

    A shift must exceed the valid range divided by ``range_divisor`` and have at least ``min_hours``
    hourly means on each side. Each series is loaded fully into memory, but with only one mean per hour.
    """
    telemetry = Telemetry.from_parquet(spark, data_dir)
    wide = pivot_device_readings(telemetry, get_sensors_with_rules(telemetry.fleet))
    min_shifts = {
        sensor.description: sensor.span / range_divisor for sensor in wide.sensors
    }

    def segment_batch(batch: pa.Table, group_starts: np.ndarray) -> pa.Table:
        means = batch["value"].to_numpy()
        descriptions = batch["sensordescription"].take(group_starts).to_pylist()
        segment_starts = np.concatenate(
            [
                offset + find_segment_starts(values, min_shifts[description], min_hours)
                for offset, description, values in zip(
                    group_starts, descriptions, np.split(means, group_starts[1:])
                )
            ]
        )
        lengths = np.diff(segment_starts, append=len(means))
        return pa.table(
            {
                **{key: batch[key].take(segment_starts) for key in SERIES_KEY},
                "first_hour": batch[HOUR].take(segment_starts),
                "last_hour": batch[HOUR].take(segment_starts + lengths - 1),
                "hours": lengths,
                "mean_value": np.add.reduceat(means, segment_starts) / lengths,
            }
        )

    schema = (
        "deviceid bigint, sensordescription string, first_hour timestamp_ntz, "
        "last_hour timestamp_ntz, hours bigint, mean_value double"
    )
    hourly = wide.with_hour().aggregate(DEVICE_HOUR_KEY, "avg({s.accepted}) AS {s}")
    return map_sorted_groups(
        hourly.readings(DEVICE_HOUR_KEY), SERIES_KEY, HOUR, segment_batch, schema
    )
