"""Validate the models against dense solutions, simple baselines and held-out readings."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.samples import PH, RANGE_RULES, SENSORS
from tests.support import to_pandas, run_sql_definition, create_df, write_tables
from tilth.config import SOIL_RANGES, SOIL_SENSORS
from tilth.models import gap_fill
from tilth.models.anomalies import soil_anomaly_scores
from tilth.models.calibration import calibration_offsets
from tilth.models.clipping import compute_sigma_clipped_ranges
from tilth.models.conductivity import ec_soft_sensor
from tilth.models.features import TRAINING_CUTOFF
from tilth.models.soil_states import soil_state_clusters
from tilth.models.temperature import TEMPERATURE, temperature_forecast
from tilth.sources.tables import Telemetry

INSTANT_KEYS = ["deviceid", "devicetimestamp"]
DEVICE_HOUR_KEYS = ["deviceid", "hourly_interval"]
CELL_KEYS = [*INSTANT_KEYS, "sensordescription"]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pivot_soil_readings(
    definition: str, data_dir: str, index_cols: list[str], value_col: str
) -> pd.DataFrame:
    readings = run_sql_definition(definition, data_dir).to_pandas()
    wide = readings.pivot(
        index=index_cols, columns="sensordescription", values=value_col
    )
    return wide[list(SOIL_SENSORS)].dropna().sort_index()


def to_indexed_pandas(df, index_cols: list[str]) -> pd.DataFrame:
    return to_pandas(df).set_index(index_cols).sort_index()


def write_soil_tables(folder, messages: list[tuple[int, datetime, list[float]]]) -> str:
    return write_tables(
        folder,
        devices=[(device, "Tank") for device in {device for device, _, _ in messages}],
        sensors=list(enumerate(SOIL_SENSORS)),
        range_rules=RANGE_RULES,
        devicedata=[(n, device, time) for n, (device, time, _) in enumerate(messages)],
        sensordata=[
            (10 * n + s, n, s, x)
            for n, (_, _, xs) in enumerate(messages)
            for s, x in enumerate(xs)
        ],
    )


def assert_biases_are_optimal(spark, data_dir):
    result = to_indexed_pandas(
        calibration_offsets(spark, data_dir), ["sensordescription", "deviceid"]
    )
    means = run_sql_definition("valid_hourly_means", data_dir).to_pandas()
    assert (
        result.hours.to_dict()
        == means.groupby(["sensordescription", "deviceid"]).size().to_dict()
    )
    for description, sensor_means in means.groupby("sensordescription"):
        devices, hours = (
            pd.get_dummies(sensor_means[key]).to_numpy(float)
            for key in DEVICE_HOUR_KEYS
        )
        design = np.hstack([devices, hours])
        penalty = np.diag([1.0] * devices.shape[1] + [0.0] * hours.shape[1])
        expected = np.linalg.solve(
            design.T @ design + penalty, design.T @ sensor_means.mean_value
        )
        error = np.abs(result.bias[description] - expected[: devices.shape[1]])
        assert error.max() <= 0.001 * sensor_means.mean_value.std(ddof=0) + 1e-9


def test_biases_match_dense_solution(spark, data_dir):
    assert_biases_are_optimal(spark, data_dir)


def test_biases_are_optimal_with_minimal_device_overlap(spark, tmp_path):
    staggered = [
        (d, datetime(2024, 1, 1, 2 * d + h), [3.0 * d + h, 7.0])
        for d in range(6)
        for h in range(3)
    ]
    assert_biases_are_optimal(
        spark,
        write_soil_tables(
            tmp_path, [*staggered, (9, datetime(2000, 1, 1), [55.0, 7.0])]
        ),
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir, tmp_path):
    expected = []
    for _, readings in pivot_soil_readings(
        "valid_readings", data_dir, INSTANT_KEYS, "value"
    ).groupby("deviceid"):
        if len(readings) >= 30:
            deviations = readings - readings.mean()
            precision = np.linalg.inv(readings.cov(ddof=0) + 0.001 * np.eye(7))
            expected.append(
                (deviations.to_numpy() @ precision * deviations).sum(axis=1)
            )
    result = to_indexed_pandas(
        soil_anomaly_scores(spark, data_dir, str(tmp_path)), INSTANT_KEYS
    )
    assert result.score.to_dict() == pytest.approx(
        pd.concat(expected).to_dict(), rel=1e-8
    )
    assert result.anomalous.equals(result.score > 24.32)
    assert spark.read.parquet(str(tmp_path)).where(
        "size(covariance) = 49"
    ).count() == len(expected)


def test_soil_clusters_converge_and_are_tighter_than_ph_quartiles(
    spark, data_dir, tmp_path
):
    means = pivot_soil_readings(
        "valid_hourly_means", data_dir, DEVICE_HOUR_KEYS, "mean_value"
    )
    points = (means - means.mean()) / means.std(ddof=0)
    result = to_indexed_pandas(
        soil_state_clusters(spark, data_dir, str(tmp_path)), DEVICE_HOUR_KEYS
    )
    assert list(result.index) == list(points.index) and set(result.cluster) == {
        0,
        1,
        2,
        3,
    }

    centroids = points.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster], atol=1e-9
    )
    assert (result.distance - distances.min(axis=1)).max() <= 0.01
    ph_quartiles = np.array_split(
        points.sort_values("Soil - PH", kind="stable").to_numpy(), 4
    )
    assert (result.distance**2).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in ph_quartiles
    )

    stored = to_indexed_pandas(
        spark.read.parquet(str(tmp_path)).drop("device_hours"), ["cluster"]
    )
    np.testing.assert_allclose(stored, means.groupby(result.cluster).mean())


def test_soft_sensor_matches_least_squares(spark, data_dir, tmp_path):
    soil = pivot_soil_readings("valid_readings", data_dir, INSTANT_KEYS, "value")
    features = soil.drop(columns="Soil - EC").assign(intercept=1)
    target = soil["Soil - EC"]
    test_mask = soil.index.get_level_values("devicetimestamp") >= TRAINING_CUTOFF
    weights = np.linalg.lstsq(features[~test_mask], target[~test_mask])[0]

    result = to_indexed_pandas(
        ec_soft_sensor(spark, data_dir, str(tmp_path / "model")), INSTANT_KEYS
    )
    assert result.actual.to_dict() == target[test_mask].to_dict()
    np.testing.assert_allclose(
        result.predicted, features[test_mask] @ weights, rtol=1e-5
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages[-1].coefficients) == 6


def test_forecast_error_is_within_tolerance_of_fleet_profile_baseline(
    spark, data_dir, tmp_path
):
    means = run_sql_definition("valid_hourly_means", data_dir).to_pandas()
    means = means[means.sensordescription == TEMPERATURE]
    lagged = means.assign(hourly_interval=means.hourly_interval + pd.Timedelta(hours=3))
    targets = means.merge(
        lagged, on=DEVICE_HOUR_KEYS, suffixes=("", "_base")
    ).sort_values(DEVICE_HOUR_KEYS)
    change = targets.mean_value - targets.mean_value_base
    hour = targets.hourly_interval
    fleet_profile = change[hour < TRAINING_CUTOFF].groupby(hour.dt.hour).mean()
    test_mask = hour - pd.Timedelta(hours=3) >= TRAINING_CUTOFF
    baseline_mae = (
        (change - hour.dt.hour.map(fleet_profile).fillna(0))[test_mask].abs().mean()
    )

    result = to_indexed_pandas(
        temperature_forecast(spark, data_dir, str(tmp_path)), DEVICE_HOUR_KEYS
    )
    np.testing.assert_allclose(result.base_value, targets.mean_value_base[test_mask])
    np.testing.assert_allclose(result.actual, targets.mean_value[test_mask])
    assert (result.predicted - result.actual).abs().mean(
        skipna=False
    ) <= 1.1 * baseline_mae
    assert spark.read.parquet(str(tmp_path / "profile")).count() == len(fleet_profile)


@pytest.mark.parametrize("days, predicted", [([11], None), ([1, 2, 11], 7.0)])
def test_models_handle_small_constant_input(spark, tmp_path, days, predicted):
    data_dir = write_soil_tables(
        tmp_path, [(1, datetime(2024, 3, day), [7.0] * 7) for day in days]
    )
    assert [row.predicted for row in ec_soft_sensor(spark, data_dir).collect()] == [
        predicted
    ]
    assert [row.distance for row in soil_state_clusters(spark, data_dir).collect()] == [
        0.0
    ] * len(days)


def test_sigma_clipping_matches_brute_force_on_edge_cases(spark):
    samples = list(np.random.default_rng(2).normal(0, 1, 400))
    series = {
        "constant": [0.1] * 30,
        "single": [5.0],
        "far from zero": [1e9 + x for x in [*samples, 9.0]],
        "huge outlier": [*samples, 1e30],
        "never settles": [*samples, *(20.0**n for n in range(1, 30))],
    }
    rows = [
        (name, float(x)) for name, values in series.items() for x in [*values, np.inf]
    ]
    result = compute_sigma_clipped_ranges(
        create_df(spark, rows, "sensordescription string, value double")
    ).collect()
    assert len(result) == len(series)
    for name, *summary in result:
        inliers, iterations = np.array(series[name]), 0
        while (
            iterations < 20
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected = [
            len(series[name]),
            len(inliers),
            iterations,
            inliers.min(),
            inliers.max(),
            inliers.mean(),
        ]
        assert summary == pytest.approx(expected, rel=1e-12), name


def test_learned_imputation_beats_backfill_on_held_out_readings(spark, medium_dir):
    readings = (
        run_sql_definition("valid_readings", medium_dir)
        .to_pandas()
        .sort_values(CELL_KEYS)
    )
    held_out = readings.sample(frac=0.05, random_state=4)
    telemetry = Telemetry.from_parquet(spark, medium_dir)
    held_out_df = create_df(spark, [(seq,) for seq in held_out.seq], "seq bigint")
    telemetry = replace(
        telemetry, sensordata=telemetry.sensordata.join(held_out_df, "seq", "left_anti")
    )
    chunks = gap_fill.build_context_chunks(telemetry)
    imputed_df = gap_fill.impute_cells(chunks, gap_fill.fit_gap_model(chunks))

    observed = readings.value.mask(readings.seq.isin(held_out.seq))
    held_out = held_out.assign(
        copied=observed.groupby([readings.deviceid, readings.sensordescription]).bfill()
    )
    estimates = to_pandas(
        imputed_df.where("state = 'missing'").select(
            *CELL_KEYS, col("value").alias("learned")
        )
    )
    scored = held_out.merge(estimates, on=CELL_KEYS).dropna(subset=["copied", "lo"])
    abs_errors = scored[["learned", "copied"]].sub(scored.value, axis=0).abs()
    mae = abs_errors.groupby(scored.sensordescription).mean()
    assert len(mae) == len(SOIL_SENSORS)
    assert (mae.learned < mae.copied).all()


def test_learned_weights_beat_linear_interpolation_on_held_out_outages(
    spark, medium_dir
):
    readings = run_sql_definition("usable_readings", medium_dir).to_pandas()
    window_ids = readings.groupby(
        ["deviceid", "sensordescription", readings.devicetimestamp.dt.floor("9h")]
    ).ngroup()
    held_out = readings[
        (np.random.default_rng(2).random(window_ids.max() + 1) < 0.1)[window_ids]
    ]
    telemetry = Telemetry.from_parquet(spark, medium_dir)
    held_out_df = create_df(spark, [(seq,) for seq in held_out.seq], "seq bigint")
    chunks = gap_fill.build_context_chunks(
        replace(
            telemetry, sensordata=telemetry.sensordata.join(held_out_df, "seq", "anti")
        )
    )
    truth = (
        run_sql_definition("valid_readings", medium_dir)
        .to_pandas()
        .merge(held_out[["seq"]])
        .dropna(subset="lo")
    )

    def compute_mae(model: gap_fill.GapModel):
        imputed_df = gap_fill.impute_cells(chunks, model).where(
            "state = 'missing' AND basis = 'device'"
        )
        scored = truth.merge(
            to_pandas(imputed_df.select(*CELL_KEYS, col("value").alias("estimate"))),
            on=CELL_KEYS,
        )
        return (
            (scored.estimate - scored.value)
            .abs()
            .groupby(scored.sensordescription)
            .mean()
        )

    model = gap_fill.fit_gap_model(chunks)
    ratios = compute_mae(model) / compute_mae(
        replace(model, weights=np.zeros_like(model.weights).tolist())
    )
    assert (
        ratios["Soil - Temperature"] < 0.6
        and ratios.mean() < 0.95
        and ratios.max() < 1.05
    ), ratios.to_dict()


def test_gap_fill_preserves_valid_readings_and_imputes_values_in_range(
    harsh_spark, awkward_dir, tmp_path
):
    cells = to_indexed_pandas(
        gap_fill.learned_gap_fill(harsh_spark, awkward_dir, str(tmp_path)), CELL_KEYS
    )
    raw = (
        run_sql_definition("first_readings", awkward_dir)
        .to_pandas()
        .set_index(CELL_KEYS)
    )
    valid = (
        run_sql_definition("valid_readings", awkward_dir)
        .to_pandas()
        .set_index(CELL_KEYS)
    )
    assert (
        len(cells) == run_sql_definition("clean_readings", awkward_dir).num_rows
        and np.isfinite(cells.value).all()
    )
    assert cells.query("state == 'measured'").value.to_dict() == valid.value.to_dict()
    assert set(cells.query("state == 'rejected'").index) == set(raw.index) - set(
        valid.index
    )
    for description, bounds in SOIL_RANGES.items():
        assert (
            cells.xs(description, level="sensordescription")
            .value.between(*bounds)
            .all()
        )
    assert set(
        cells.query("deviceid == 10 and sensordescription == 'Soil - PH'").basis
    ) == {"fleet"}
    assert set(SOIL_SENSORS) < set(
        json.loads((tmp_path / "model.json").read_text())["sensors"]
    )


def test_interpolation_spans_chunks_without_storing_per_cell_neighbours(
    spark, harsh_spark, tmp_path
):
    minutes = np.arange(700)
    start = datetime(2024, 3, 1)
    valid = (minutes % 7 > 1) & ((minutes < 150) | (minutes > 500))
    values = {device: 7 + np.sin(device * minutes / 40) for device in (1, 2)}
    keys = [
        (1_000 * device + minute, device, minute)
        for device in values
        for minute in minutes.tolist()
    ]
    data_dir = write_tables(
        tmp_path,
        devices=[(1, "A"), (2, "B")],
        sensors=SENSORS,
        range_rules=RANGE_RULES,
        devicedata=[
            (key, device, start + timedelta(minutes=minute))
            for key, device, minute in keys
        ],
        sensordata=[
            (key, key, PH, values[device][minute] if valid[minute] else 99.0)
            for key, device, minute in keys
        ],
    )
    baseline = gap_fill.GapModel(
        ["Soil - PH"], [], [7.0], [(0.0, 14.0)], np.zeros((1, 2, 6)).tolist()
    )
    expected = np.concatenate(
        [
            np.interp(minutes, minutes[valid], series[valid])
            for series in values.values()
        ]
    )
    for session in (harsh_spark, spark):
        chunks = gap_fill.build_context_chunks(
            Telemetry.from_parquet(session, data_dir)
        )
        np.testing.assert_allclose(
            to_indexed_pandas(gap_fill.impute_cells(chunks, baseline), CELL_KEYS).value,
            expected,
        )
    assert chunks.rows.count() < len(keys) / 50
