"""Valid ranges estimated by sigma clipping, for sensors with or without a validation rule."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, from_json, lit, try_element_at

from tilth.operators.wide import pivot_device_readings
from tilth.scratch import materialize
from tilth.sources.tables import Telemetry

# A variance is numerically reliable only if computed around a point within this many standard deviations of the mean.
_MAX_CENTRE_DRIFT = 30
# Prevents rounding error from removing a value that lies exactly on a bound.
_ROUNDING_TOLERANCE = 1e-12


@dataclass
class _ClippingState:
    """Sigma clipping state for one sensor description."""

    floor: float = -math.inf
    ceiling: float = math.inf
    centre: float = 0.0
    rounds: int = 0
    recentred: bool = False
    done: bool = False

    def advance(self, stats: Row, sigmas: float, max_rounds: int) -> None:
        """Narrow the bounds using the summary statistics of the remaining values."""
        drift = stats.mean_value - self.centre
        stddev = math.sqrt(max(stats.mean_square - drift * drift, 0))
        self.centre = stats.mean_value
        self.recentred = abs(drift) > _MAX_CENTRE_DRIFT * stddev and not self.recentred
        if self.recentred:
            return
        half_width = sigmas * stddev * (1 + _ROUNDING_TOLERANCE)
        lower = self.centre - half_width
        upper = self.centre + half_width
        has_outliers = stats.lo < stats.hi and (stats.lo < lower or stats.hi > upper)
        if has_outliers:
            self.floor, self.ceiling = max(lower, stats.lo), min(upper, stats.hi)
            self.rounds += 1
        self.done = not has_outliers or self.rounds >= max_rounds


def compute_sigma_clipped_ranges(
    readings_df: DataFrame, sigmas: float = 3, max_rounds: int = 20
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their sensor description's mean.

    The remaining values always form an interval, so the state is two bounds per description. Each pass
    reads a histogram of the values, whose size depends on the probes' resolution.
    """
    finite_df = readings_df.filter("abs(value) < double('inf')")
    histogram_df = materialize(
        finite_df.groupBy("sensordescription", "value").agg(expr("count(*) AS n"))
    )
    states: dict[str, _ClippingState] = {}
    while True:
        for stats in _compute_clipped_stats(histogram_df, states).collect():
            state = states.setdefault(stats.sensordescription, _ClippingState())
            if not state.done:
                state.advance(stats, sigmas, max_rounds)
        if all(state.done for state in states.values()):
            return _compute_clipped_stats(histogram_df, states).drop("mean_square")


def _compute_clipped_stats(
    histogram_df: DataFrame, states: dict[str, _ClippingState]
) -> DataFrame:
    """Compute statistics of the in-range values for each sensor description.

    The state is passed as a single literal, so every pass reuses the same generated code.
    """
    state_map = from_json(
        lit(
            json.dumps(
                {description: vars(state) for description, state in states.items()}
            )
        ),
        "map<string,struct<floor:double,ceiling:double,centre:double,rounds:int>>",
    )
    range_filter = (
        "FILTER (WHERE clip IS NULL OR value >= clip.floor AND value <= clip.ceiling)"
    )
    agg_exprs = [
        "sum(n) AS readings",
        f"sum(n) {range_filter} AS kept",
        "max(clip.rounds) AS rounds",
        f"min(value) {range_filter} AS lo",
        f"max(value) {range_filter} AS hi",
        f"sum(n * value) {range_filter} / sum(n) {range_filter} AS mean_value",
        f"sum(n * pow(value - coalesce(clip.centre, 0), 2)) {range_filter} / sum(n) {range_filter} AS mean_square",
    ]
    return (
        histogram_df.withColumn("clip", try_element_at(state_map, "sensordescription"))
        .groupBy("sensordescription")
        .agg(*map(expr, agg_exprs))
    )


def sigma_clipped_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a valid range for every sensor by iterative sigma clipping."""
    return compute_sigma_clipped_ranges(
        pivot_device_readings(Telemetry.from_parquet(spark, data_dir)).readings()
    )
