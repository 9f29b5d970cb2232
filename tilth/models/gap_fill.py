"""Model-based imputation of missing and rejected cells, instead of filling with copied values or zeros.

A cell's baseline estimate is the linear interpolation between the sensor's trusted readings on either
side. A reading is trusted if it is valid and not an outlier for its device. A regression per sensor,
fitted on the whole fleet, then corrects the interpolated value using three groups of features:

* device history: the difference between the device's mean and the interpolated value;
* time of day: the part of the fleet-wide daily cycle that linear interpolation misses;
* other sensors: their own interpolation residuals at the same instant.

Interpolation never uses the cell itself, so every trusted reading is a leakage-free training example for
a short gap. Outages have separate weights, trained by masking and interpolating whole intervals.
A quarter of the device-days is held out, and a correction is kept only if it reduces the held-out error.

The neighbours of all cells would be ten times the size of the readings, so they are never materialized.
Instead, instants are packed into small chunks. Window functions over the chunks find the nearest trusted
readings outside each chunk, and each task finds those within a chunk locally.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.files import Location
from tilth.functions.clock import MICROS_PER_HOUR, epoch_micros
from tilth.models.regression import (
    compute_absolute_errors,
    means,
    fit_robust_regressions,
)
from tilth.operators.joins import skew_join
from tilth.operators.readings import INSTANT_KEY
from tilth.operators.timeline import Timeline, following, previous
from tilth.operators.wide import WideFrame, pivot_device_readings
from tilth.scratch import materialize, materialize_and_clean_up, new_scratch_path
from tilth.session import register_pickle_by_value
from tilth.sources.tables import Telemetry

register_pickle_by_value(__name__)

_MAX_TRUSTED_DEVIATIONS = 3
# Distance from the nearest reading at which the device mean gets half its full weight.
_HALF_WEIGHT_HOURS = 6
# A gap longer than this is an outage. Training masks a third of the intervals by hash, so some may be adjacent.
_OUTAGE_HOURS = 2
_MASKED_INTERVAL_HOURS = 5
# Minimum relative reduction in held-out error required to keep a correction.
_MIN_GAIN = 0.01
# A cell's feature vector is these features followed by each sensor's interpolation residual.
_BASE_FEATURES = ("sin 24h", "cos 24h", "sin 12h", "cos 12h", "history")

_CHUNK_INSTANTS = 128
# Number of instants unpacked at a time, chosen so that their matrices fit in the CPU cache.
_BATCH_INSTANTS = 2_048
_NEIGHBOUR_COLUMNS = ("before", "after", "far_before", "far_after")
_CHUNK_SCHEMA = (
    "deviceid bigint, devicetimestamp timestamp_ntz, size bigint, instants binary"
)
_CELL_SCHEMA = "deviceid bigint, devicetimestamp timestamp_ntz, sensordescription string, value double, state string, basis string"

Bounds = Sequence[tuple[float, float] | None]


@dataclass(frozen=True)
class GapModel:
    """Per-sensor imputation parameters: fleet mean, clipping bounds, and weights for short gaps and outages."""

    sensors: list[str]
    inputs: list[str]
    levels: list[float]
    bounds: list[tuple[float, float] | None]
    weights: list[list[list[float]]]


def build_context_chunks(telemetry: Telemetry) -> WideFrame:
    """Pack each device's consecutive instants into chunks, with the nearest trusted readings on either side."""
    raw = pivot_device_readings(telemetry).settled("{s.valid}")
    return raw.with_rows(materialize_and_clean_up(_chunk_with_neighbours, raw))


def _chunk_with_neighbours(raw: WideFrame) -> DataFrame:
    stats = raw.valid().aggregate(
        ["deviceid"], "avg({s}) AS {s}_usual", "stddev_pop({s}) AS {s}_spread"
    )
    stat_exprs = [
        f"array({', '.join(raw.each(f'{{s}}_{name}'))}) AS {name}"
        for name in ("usual", "spread")
    ]
    chunks_df = skew_join(
        _chunks(raw),
        materialize(stats.rows.selectExpr("deviceid", *stat_exprs)),
        ["deviceid"],
    )
    bounds = _bounds(raw)
    names = {
        side: raw.each(f"{{s}}_{side}_hour", f"{{s}}_{side}")
        for side in _NEIGHBOUR_COLUMNS
    }

    def add_edge_readings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.hstack(
                [
                    np.vstack([*map(cells.offer, _NEIGHBOUR_COLUMNS)])
                    for cells in _unpack_chunks(batch, bounds)
                ]
            )
            yield pa.record_batch(
                [*batch.columns, pa.array(list(edges.T))],
                [*batch.schema.names, "offers"],
            )

    schema = f"{_CHUNK_SCHEMA}, usual array<double>, spread array<double>, offers array<double>"
    edges_df = materialize(chunks_df.mapInArrow(add_edge_readings, schema))
    scan_specs = [
        (name, previous if side.endswith("before") else following)
        for side in _NEIGHBOUR_COLUMNS
        for name in names[side]
    ]
    scans = {
        name: scan(f"nanvl(offers[{i}], NULL)")
        for i, (name, scan) in enumerate(scan_specs)
    }
    scanned_df = Timeline.fit(edges_df, ["deviceid"], "devicetimestamp").scan(
        edges_df, scans
    )
    return scanned_df.selectExpr(
        *chunks_df.columns,
        *(f"array({', '.join(names[side])}) AS {side}" for side in _NEIGHBOUR_COLUMNS),
    )


def _bounds(readings: WideFrame) -> list[tuple[float, float] | None]:
    return [
        (sensor.lo, sensor.hi) if sensor.ruled else None for sensor in readings.sensors
    ]


def _build_instant_dtype(num_sensors: int) -> np.dtype:
    sensor_fields = [("raw", "<f8", (num_sensors,)), ("visible", "?", (num_sensors,))]
    return np.dtype(
        [
            ("devicetimestamp", "<M8[us]"),
            ("hour", "<f8"),
            *sensor_fields,
            ("held_out", "?"),
        ]
    )


def _chunks(raw: WideFrame) -> DataFrame:
    """Pack each device's consecutive instants into binary chunks.

    Range partitioning splits high-volume devices. Chunk boundaries do not affect the estimates.
    """
    columns = {name: [name] for name in ("devicetimestamp", "hour", "held_out")}
    columns |= {"raw": raw.each("{s}"), "visible": raw.each("{s}_visible")}

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            instants = np.empty(
                batch.num_rows, _build_instant_dtype(len(columns["raw"]))
            )
            for field, names in columns.items():
                values = np.column_stack(
                    [batch[name].to_numpy(zero_copy_only=False) for name in names]
                )
                instants[field] = values.reshape(instants[field].shape)
            device_ids = batch["deviceid"].to_numpy()
            is_chunk_start = np.append(True, device_ids[1:] != device_ids[:-1])
            is_chunk_start[::_CHUNK_INSTANTS] = True
            starts = np.flatnonzero(is_chunk_start)
            chunks = np.split(instants, starts[1:])
            chunk_batch = (
                batch.select(INSTANT_KEY)
                .take(starts)
                .append_column("size", pa.array(map(len, chunks)))
            )
            yield chunk_batch.append_column(
                "instants", pa.array(chunk.tobytes() for chunk in chunks)
            )

    hour = epoch_micros(col("devicetimestamp")) / MICROS_PER_HOUR
    sorted_df = (
        raw.rows.repartitionByRange(*INSTANT_KEY)
        .sortWithinPartitions(*INSTANT_KEY)
        .withColumn("hour", hour)
    )
    visible = f"pmod(hash(deviceid, floor(hour / {_MASKED_INTERVAL_HOURS}), '{{s}}'), 3) > 0 AS {{s}}_visible"
    held_out = "pmod(hash(deviceid, floor(hour / 24)), 4) = 0 AS held_out"
    return sorted_df.selectExpr(
        *INSTANT_KEY, "hour", held_out, *raw.each("{s}", visible)
    ).mapInArrow(pack_chunks, _CHUNK_SCHEMA)


def _compute_daily_harmonics(hours: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * (hours % 24) / 24
    return np.array(
        [
            trig_fn(frequency * angle)
            for frequency in (1, 2)
            for trig_fn in (np.sin, np.cos)
        ]
    )


class _CellMatrices:
    """A batch of chunks unpacked into (sensor, instant) matrices, with NaN for missing values."""

    def __init__(self, chunks: pa.RecordBatch, bounds: Bounds) -> None:
        self._chunks = chunks
        sizes = chunks["size"].to_numpy()
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self._chunk = np.repeat(np.arange(len(sizes)), sizes)
        instants = np.frombuffer(
            b"".join(chunks["instants"].to_pylist()), _build_instant_dtype(len(bounds))
        )
        self.device = chunks["deviceid"].to_numpy()[self._chunk]
        self.time, self.hour, self.raw, self._visible, self.held_out = (
            np.ascontiguousarray(instants[field].T) for field in instants.dtype.names
        )
        lo, hi = np.array(
            [valid_range or (-np.inf, np.inf) for valid_range in bounds]
        ).T[:, :, None]
        self.valid = np.isfinite(self.raw) & (self.raw >= lo) & ~(self.raw > hi)
        self.usual, stddev = (
            self._per_chunk(name).take(self._chunk, axis=1)
            for name in ("usual", "spread")
        )
        is_outlier = (
            np.abs(self.raw - self.usual) > _MAX_TRUSTED_DEVIATIONS * stddev + 1e-9
        )
        self.trusted = np.where(self.valid & ~is_outlier, self.raw, np.nan)

    def offer(self, side: str) -> np.ndarray:
        """Return the hours, then the values, of each chunk's edge readings, for use by neighbouring chunks.

        These are the last trusted readings for a "before" side and the first for an "after" side.
        """
        indices = self._nearest(side)[
            :, self._ends - 1 if side.endswith("before") else self._starts
        ]
        in_chunk = (indices >= self._starts) & (indices < self._ends)
        indices = np.where(in_chunk, indices, 0)
        return np.vstack(
            np.where(
                in_chunk,
                [self.hour[indices], np.take_along_axis(self.trusted, indices, 1)],
                np.nan,
            )
        )

    def neighbours(
        self, side: str, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hour, value and daily harmonics of the nearest trusted reading on ``side`` of each given index."""
        (num_sensors, num_instants), chunk_idx = self.raw.shape, self._chunk[wanted]
        adjacent_idx = wanted + (-1 if side.endswith("before") else 1)
        indices = self._nearest(side).take(adjacent_idx, axis=1, mode="clip")
        in_chunk = (
            (indices >= self._starts[chunk_idx])
            & (indices < self._ends[chunk_idx])
            & (indices != wanted)
        )
        outer_hours, outer_values = np.vsplit(self._per_chunk(side), 2)
        hours = np.append(outer_hours, self.hour)
        values = np.append(outer_values, self.trusted)
        sensor = np.arange(num_sensors)[:, None]
        inner = indices + outer_hours.size
        outer = sensor * len(self._starts) + chunk_idx
        hour_idx = np.where(in_chunk, inner, outer)
        value_idx = np.where(in_chunk, inner + sensor * num_instants, outer)
        return (
            hours[hour_idx],
            values[value_idx],
            _compute_daily_harmonics(hours).take(hour_idx, axis=1),
        )

    def _nearest(self, side: str) -> np.ndarray:
        """Return the index of the nearest trusted reading at or on ``side`` of each cell, ignoring chunk boundaries."""
        is_usable = ~np.isnan(self.trusted)
        num_instants = len(self.hour)
        if side.startswith("far"):
            is_usable &= self._visible
        if side.endswith("before"):
            return np.maximum.accumulate(
                np.where(is_usable, np.arange(num_instants), -1), axis=1
            )
        return np.minimum.accumulate(
            np.where(is_usable, np.arange(num_instants), num_instants)[:, ::-1], axis=1
        )[:, ::-1]

    def _per_chunk(self, name: str) -> np.ndarray:
        return (
            self._chunks[name]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(self._starts), -1)
            .T
        )


def _unpack_chunks(batch: pa.RecordBatch, bounds: Bounds) -> Iterator[_CellMatrices]:
    sub_batch_ids = np.cumsum(batch["size"].to_numpy()) // _BATCH_INSTANTS
    for start, end in pairwise(
        [*np.unique(sub_batch_ids, return_index=True)[1], batch.num_rows]
    ):
        yield _CellMatrices(batch.slice(start, end - start), bounds)


class _GapFeatures:
    """Regression features for the instants indexed by ``wanted``, as (sensor, instant) matrices.

    ``bridge`` holds the interpolated values and ``surprise`` their residuals. If ``hiding`` is set,
    interpolation ignores readings in masked intervals.
    """

    def __init__(
        self, cells: _CellMatrices, wanted: np.ndarray, hiding: bool = False
    ) -> None:
        def interpolate(before: np.ndarray, after: np.ndarray) -> np.ndarray:
            interpolated = before + (after - before) * elapsed / gap_hours
            return np.fmax(
                before, after, out=interpolated, where=np.isnan(interpolated)
            )

        self.hour = cells.hour[wanted]
        sides = ("far_before", "far_after") if hiding else ("before", "after")
        (prev_hour, next_hour), values, harmonics = zip(
            *(cells.neighbours(side, wanted) for side in sides)
        )
        elapsed = self.hour - prev_hour
        gap_hours = np.maximum(next_hour - prev_hour, 1e-9)
        self.bridge = interpolate(*values)
        self.outage = ~(next_hour - prev_hour <= _OUTAGE_HOURS)
        self.surprise = cells.trusted.take(wanted, axis=1) - self.bridge
        distance = np.fmin(elapsed, next_hour - self.hour)
        history = (
            (cells.usual.take(wanted, axis=1) - self.bridge)
            * distance
            / (distance + _HALF_WEIGHT_HOURS)
        )
        harmonic_residuals = _compute_daily_harmonics(self.hour)[:, None] - interpolate(
            *harmonics
        )
        self._own = np.array([*harmonic_residuals, history])
        self._others = np.nan_to_num(self.surprise)

    def examples(self, sensor: int, outage: bool) -> np.ndarray:
        is_example = ~np.isnan(self.surprise[sensor]) & (self.outage[sensor] == outage)
        return self._labelled_inputs(sensor).compress(is_example, axis=1).T

    def estimates(self, model: GapModel) -> Iterator[np.ndarray]:
        """Yield each sensor's corrected interpolation, falling back to the fleet mean adjusted for time of day."""
        harmonics = _compute_daily_harmonics(self.hour).T
        for sensor, (level, bounds, weights) in enumerate(
            zip(model.levels, model.bounds, model.weights)
        ):
            gap_correction, outage_correction = (
                np.array(weights) @ self._labelled_inputs(sensor)[:-1]
            )
            corrected = self.bridge[sensor] + np.where(
                self.outage[sensor], outage_correction, gap_correction
            )
            fallback = level + harmonics @ weights[1][: harmonics.shape[1]]
            yield np.clip(
                np.where(np.isnan(corrected), fallback, corrected),
                *(bounds or (-np.inf, np.inf)),
            )

    def _labelled_inputs(self, sensor: int) -> np.ndarray:
        inputs = np.vstack([self._own[:, sensor], self._others, self.surprise[sensor]])
        inputs[len(self._own) + sensor] = 0
        return inputs


def _iter_training_examples(
    batch: pa.RecordBatch, bounds: Bounds, held_out: bool
) -> Iterator[Iterator[np.ndarray]]:
    """For each sub-batch, yield the short-gap and outage examples of each sensor in turn."""
    for cells in _unpack_chunks(batch, bounds):
        indices = np.flatnonzero(cells.held_out == held_out)
        features = {
            outage: _GapFeatures(cells, indices, hiding=outage)
            for outage in (False, True)
        }
        yield (
            features[outage].examples(sensor, outage)
            for sensor in range(len(bounds))
            for outage in features
        )


def _iter_levels_and_deltas(
    batch: pa.RecordBatch, bounds: Bounds
) -> Iterator[list[np.ndarray]]:
    """For each sub-batch, yield per-sensor device means, then absolute deltas between consecutive trusted readings."""
    for cells in _unpack_chunks(batch, bounds):
        _, prev_values, _ = cells.neighbours("before", np.arange(len(cells.hour)))
        yield [*cells.usual, *np.abs(cells.trusted - prev_values)]


def fit_gap_model(chunks: WideFrame) -> GapModel:
    """Fit per-sensor regressions of the interpolation residual, using the output of `build_context_chunks`."""
    descriptions = [sensor.description for sensor in chunks.sensors]
    bounds = _bounds(chunks)
    feature_names = [*_BASE_FEATURES, *descriptions]
    levels, deltas = means(
        chunks.rows, partial(_iter_levels_and_deltas, bounds=bounds), 2 * len(bounds)
    ).reshape(2, -1)
    noise_scales = np.repeat([delta / 2 or 1.0 for delta in deltas], 2)
    training, held_out = (
        partial(_iter_training_examples, bounds=bounds, held_out=flag)
        for flag in (False, True)
    )
    weights = fit_robust_regressions(
        chunks.rows, training, len(feature_names), noise_scales
    )
    model_errors, baseline_errors = compute_absolute_errors(
        chunks.rows, held_out, weights
    )
    weights[model_errors >= (1 - _MIN_GAIN) * baseline_errors] = 0
    return GapModel(
        descriptions,
        feature_names,
        levels.tolist(),
        bounds,
        weights.reshape(len(bounds), 2, -1).tolist(),
    )


def impute_cells(chunks: WideFrame, model: GapModel) -> DataFrame:
    """Return one row per instant and sensor description, with its ``value``, ``state`` and ``basis``.

    ``state`` is measured, missing or rejected. ``basis`` is ``reading`` for a measured cell, ``device``
    for a corrected interpolation, and ``fleet`` if the device has no valid readings for that sensor.
    """
    descriptions = [sensor.description for sensor in chunks.sensors]
    bounds = _bounds(chunks)

    def build_imputed_batch(cells: _CellMatrices) -> pa.RecordBatch:
        def label_cells(
            if_valid: str, condition: np.ndarray, if_true: str, if_false: str
        ) -> pa.Array:
            return pa.array([if_false, if_true, if_valid]).take(
                np.where(cells.valid, 2, condition).ravel()
            )

        num_sensors, num_instants = cells.raw.shape
        features = _GapFeatures(cells, np.arange(num_instants))
        return pa.record_batch(
            {
                "deviceid": np.tile(cells.device, num_sensors),
                "devicetimestamp": np.tile(cells.time, num_sensors),
                "sensordescription": pa.array(descriptions).take(
                    np.repeat(np.arange(num_sensors), num_instants)
                ),
                "value": np.where(
                    cells.valid, cells.raw, [*features.estimates(model)]
                ).ravel(),
                "state": label_cells(
                    "measured", np.isnan(cells.raw), "missing", "rejected"
                ),
                "basis": label_cells(
                    "reading", np.isnan(features.bridge), "fleet", "device"
                ),
            }
        )

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_imputed_batch(cells)
            for batch in batches
            for cells in _unpack_chunks(batch, bounds)
        )

    return chunks.rows.mapInArrow(impute_batches, _CELL_SCHEMA)


def learned_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the gap model, then impute every missing and rejected cell."""
    chunks = build_context_chunks(Telemetry.from_parquet(spark, data_dir))
    model = fit_gap_model(chunks)
    output = output or new_scratch_path(spark, "gap-model")
    Location(spark, f"{output}/model.json").write_text(json.dumps(asdict(model)))
    return impute_cells(chunks, model)
