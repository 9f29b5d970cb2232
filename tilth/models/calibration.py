"""Estimation of each device's constant bias, controlling for fleet-wide hourly variation.

Per sensor, the model is ``hourly mean = level(hour) + bias(device)``, fitted by least squares with
an L2 penalty on the biases. Eliminating the levels leaves a linear system ``A bias = b``. ``A`` is
never materialized: multiplying by it takes one aggregation by hour and one by device. The solver is
the Chronopoulos-Gear variant of preconditioned conjugate gradients, which needs one pass per
iteration for all sensors together. Only a few aggregates per sensor are collected to the driver.

``A`` has no positive off-diagonal entries and its rows sum to one, so the largest absolute residual
bounds the error of every bias. This gives a safe stopping criterion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.functions.numbers import sql_double
from tilth.operators.catalogue import Sensor
from tilth.operators.wide import HOUR, WideFrame, pivot_device_readings
from tilth.scratch import materialize, materialize_and_clean_up
from tilth.sources.tables import Telemetry

_AGG_TEMPLATES = {
    "devices": "count({s}_trial)",
    "mean": "avg({s}_trial)",
    "gain": "sum({s}_residual * {s}_trial)",
    "curvature": "sum({s}_response * {s}_trial)",
}


@dataclass
class _ConjugateGradientState:
    """Scalar state of the conjugate gradient solver for one sensor."""

    gain: float = 0.0
    stride: float = 0.0

    def step(
        self, s: Sensor, devices: int, mean: float, gain: float, curvature: float
    ) -> list[str]:
        """Advance one iteration and return the SQL expressions for the next state.

        The trial direction is mean-centred as part of the update. The exact biases sum to zero, and
        projecting out the constant component removes the system's only slowly converging mode.
        """
        beta = gain / self.gain if self.stride else 0.0
        curvature -= devices * mean**2 + (
            beta * gain / self.stride if self.stride else 0.0
        )
        self.gain, self.stride = gain, gain / curvature if curvature > 0 else 0.0
        mean_sql, beta_sql, alpha_sql = map(sql_double, (mean, beta, self.stride))
        direction_sql = f"({s}_trial - {mean_sql} + {beta_sql} * {s}_direction)"
        effect_sql = f"({s}_response - {mean_sql} + {beta_sql} * {s}_effect)"
        return [
            f"{s}_bias + {alpha_sql} * {direction_sql} AS {s}_bias",
            f"{s}_residual - {alpha_sql} * {effect_sql} AS {s}_residual",
            f"{direction_sql} AS {s}_direction",
            f"{effect_sql} AS {s}_effect",
        ]


def fit_biases(
    readings: WideFrame, tolerance: float = 1e-3, max_iterations: int = 1_000
) -> DataFrame:
    """Return ``hours`` and ``bias`` per series, accurate to ``tolerance`` times the sensor's standard deviation."""
    means = readings.valid().hourly_means().settled()
    stddevs = means.rows.selectExpr(*means.each("coalesce(stddev_pop({s}), 0)")).first()
    thresholds = [tolerance * stddev + 1e-9 for stddev in stddevs]
    solvers = {sensor: _ConjugateGradientState() for sensor in means.sensors}
    initial_state = _with_fleet_hourly_means(means, means).aggregate(
        ["deviceid"], "count({s}) AS {s}_hours", "sum({s} - {s}_level) AS {s}_residual"
    )
    state = materialize(
        initial_state.derive(bias="0D", direction="0D", effect="0D").rows
    )

    for _ in range(max_iterations):
        max_residuals = state.selectExpr(
            *means.each("coalesce(max(abs({s}_residual)), 0)")
        ).first()
        unconverged = [
            s
            for s, residual, limit in zip(means.sensors, max_residuals, thresholds)
            if residual > limit
        ]
        if not unconverged:
            biases_df = means.with_rows(state).unpivot(
                ["deviceid"], hours="{s}_hours", bias="{s}_bias"
            )
            return biases_df.filter("hours > 0")
        sums = Observation()
        trial_df = materialize_and_clean_up(
            _evaluate_search_direction, WideFrame(means.rows, unconverged), state, sums
        )
        metrics = sums.get
        update_exprs = [
            expr
            for s in unconverged
            for expr in solvers[s].step(
                s, **{name: metrics[f"{s}_{name}"] for name in _AGG_TEMPLATES}
            )
        ]
        converged = WideFrame(state, [s for s in means.sensors if s not in unconverged])
        state = trial_df.selectExpr(
            "deviceid",
            *means.each("{s}_hours"),
            *converged.each("{s}_bias", "{s}_residual"),
            *update_exprs,
        )
    raise ArithmeticError(f"the biases did not settle within {max_iterations} steps")


def _with_fleet_hourly_means(means: WideFrame, values: WideFrame) -> WideFrame:
    """Add ``{s}_level``, the fleet-wide mean of ``values`` in the same hour, to the hourly means."""
    levels_df = materialize(values.aggregate([HOUR], "avg({s}) AS {s}_level").rows)
    return means.with_rows(means.rows.join(levels_df, HOUR))


def _evaluate_search_direction(
    means: WideFrame, state: DataFrame, sums: Observation
) -> DataFrame:
    """Add the ``{s}_trial`` direction and its product with ``A``, ``{s}_response``; record aggregates in ``sums``."""
    trial_df = (
        means.with_rows(state).derive(trial="{s}_residual / ({s}_hours + 1)").rows
    )
    hourly_trial_df = means.rows.join(trial_df, "deviceid").selectExpr(
        HOUR, *means.each("IF({s} IS NULL, NULL, {s}_trial) AS {s}")
    )
    level_sums = _with_fleet_hourly_means(
        means, means.with_rows(hourly_trial_df)
    ).aggregate(
        ["deviceid"], "sum({s}_level) FILTER (WHERE {s} IS NOT NULL) AS {s}_absorbed"
    )
    responses = means.with_rows(trial_df.join(level_sums.rows, "deviceid")).derive(
        response="({s}_hours + 1) * {s}_trial - {s}_absorbed"
    )
    metric_exprs = means.each(
        *(f"{sql} AS {{s}}_{name}" for name, sql in _AGG_TEMPLATES.items())
    )
    return responses.rows.observe(sums, *map(F.expr, metric_exprs))


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's constant bias per sensor, accounting for devices reporting in different hours."""
    return fit_biases(pivot_device_readings(Telemetry.from_parquet(spark, data_dir)))
