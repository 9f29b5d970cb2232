"""Validate downsampling and segmentation against brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import PH, RANGE_RULES, SENSORS, at
from tests.support import (
    to_pandas,
    collect_sorted_tuples,
    run_sql_definition,
    write_tables,
)
from tilth.analytics.kernels import select_douglas_peucker_points, find_segment_starts
from tilth.analytics.segments import compress_series, level_shift_segments
from tilth.operators.timeline import BLOCK_ROWS_SETTING

SERIES_KEYS = ["deviceid", "sensordescription"]


def reference_douglas_peucker(times, values, tolerance, first, last) -> set[int]:
    def interpolation_error(i):
        fraction = (times[i] - times[first]) / (times[last] - times[first])
        return abs(
            values[i] - (values[first] + (values[last] - values[first]) * fraction)
        )

    farthest = max(range(first + 1, last), key=interpolation_error, default=None)
    if farthest is None or interpolation_error(farthest) <= tolerance:
        return {first, last}
    segments = [(first, farthest), (farthest, last)]
    return set().union(
        *(
            reference_douglas_peucker(times, values, tolerance, *segment)
            for segment in segments
        )
    )


def reference_binary_segmentation(values, min_shift, min_length, offset=0) -> list[int]:
    splits = range(min_length, len(values) - min_length + 1)
    costs = [
        split * np.var(values[:split]) + (len(values) - split) * np.var(values[split:])
        for split in splits
    ]
    best = next(
        (
            split
            for split, cost in zip(splits, costs)
            if cost <= min(costs) * (1 + 1e-9)
        ),
        None,
    )
    if (
        best is None
        or abs(np.mean(values[:best]) - np.mean(values[best:])) <= min_shift
    ):
        return [offset]
    left = reference_binary_segmentation(values[:best], min_shift, min_length, offset)
    return left + reference_binary_segmentation(
        values[best:], min_shift, min_length, offset + best
    )


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(-8, 8)), min_size=1, max_size=60)
)
def test_kernels_match_recursive_references(steps):
    times = np.cumsum([step for step, _ in steps])
    values = np.array([float(value) for _, value in steps])
    selected_indices = select_douglas_peucker_points(times, values, 2.0)
    assert set(selected_indices) == reference_douglas_peucker(
        times, values, 2.0, 0, len(steps) - 1
    )
    assert list(
        find_segment_starts(values, 2.0001, 3)
    ) == reference_binary_segmentation(values, 2.0001, 3)


def assert_valid_downsampling(downsampled_df, data_dir):
    downsampled = (
        to_pandas(downsampled_df).sort_values("devicetimestamp").groupby(SERIES_KEYS)
    )
    readings = (
        run_sql_definition("ruled_readings", data_dir)
        .to_pandas()
        .query("valid")
        .sort_values("devicetimestamp")
    )
    assert downsampled.groups.keys() == readings.groupby(SERIES_KEYS).groups.keys()
    reference_count = 0
    for key, series in readings.groupby(SERIES_KEYS):
        points, tolerance = (
            downsampled.get_group(key),
            (series.hi.iloc[0] - series.lo.iloc[0]) / 100,
        )
        times, point_times = (
            pdf.devicetimestamp.astype("int64").to_numpy() for pdf in (series, points)
        )
        assert (point_times[0], point_times[-1]) == (times[0], times[-1]) and (
            np.diff(point_times) > 0
        ).all()
        assert set(zip(point_times, points.value)) <= set(zip(times, series.value))
        assert (
            np.abs(np.interp(times, point_times, points.value) - series.value).max()
            <= tolerance + 1e-9
        )
        reference_count += len(
            reference_douglas_peucker(
                times, series.value.to_numpy(), tolerance, 0, len(times) - 1
            )
        )
    assert downsampled.size().sum() <= 1.5 * reference_count


@pytest.mark.parametrize(
    "session, tables", [("spark", "small_dir"), ("harsh_spark", "awkward_dir")]
)
def test_downsampled_series_stay_within_tolerance(request, session, tables):
    data_dir = request.getfixturevalue(tables)
    assert_valid_downsampling(
        compress_series(request.getfixturevalue(session), data_dir), data_dir
    )


def test_splitting_smooth_series_into_blocks_does_not_inflate_point_count(
    spark, tmp_path
):
    minutes = range(2_000)
    data_dir = write_tables(
        tmp_path,
        devices=[(1, "Tank")],
        sensors=SENSORS,
        range_rules=RANGE_RULES,
        devicedata=[(n, 1, at("00:00") + timedelta(minutes=n)) for n in minutes],
        sensordata=[
            (n, n, PH, 13.0 if n == 777 else 7 + 3 * np.sin(n / 400)) for n in minutes
        ],
    )
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "20")
    assert_valid_downsampling(compress_series(session, data_dir), data_dir)


def test_downsampling_long_series_is_independent_of_chunking(spark, tmp_path):
    rng = np.random.default_rng(1)
    minutes = np.arange(6_000)
    flat = [np.resize([7.0, 7.1, 7.0, 6.9], length) for length in (4_101, 10_001)]
    noisy = [
        rng.normal(7, noise, 6_000)
        + amplitude * np.sin(minutes / 700)
        + 3 * (rng.random(6_000) < spike_rate)
        for noise, spike_rate in [(0, 0), (0.007, 0), (0.014, 0.01), (0.14, 0)]
        for amplitude in (0, 2.8)
    ]
    series = dict(enumerate([*flat, *noisy, noisy[-1].round(1), noisy[-1][:500]]))
    rows = [
        (device, minute, value)
        for device, values in series.items()
        for minute, value in enumerate(values)
    ]
    data_dir = write_tables(
        tmp_path,
        devices=[(device, "Tank") for device in series],
        sensors=SENSORS,
        range_rules=RANGE_RULES,
        devicedata=[
            (n, device, at("00:00") + timedelta(minutes=minute))
            for n, (device, minute, _) in enumerate(rows)
        ],
        sensordata=[(n, n, PH, value) for n, (*_, value) in enumerate(rows)],
    )
    expected = [
        (
            device,
            "Soil - PH",
            at("08:00") + timedelta(minutes=int(minute)),
            values[minute],
        )
        for device, values in series.items()
        for minute in select_douglas_peucker_points(
            np.arange(len(values)), values, 0.14
        )
    ]
    assert [row[0] for row in expected[:5]] == [0, 0, 1, 1, 2]
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "2000")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_tuples(compress_series(spark, data_dir)) == expected
    assert (
        collect_sorted_tuples(compress_series(session, data_dir, chunk_rows=1_000))
        == expected
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_level_shifts_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = run_sql_definition("ruled_readings", data_dir).to_pandas().query("valid")
    expected = []
    for (*key, lo, hi), series in readings.groupby([*SERIES_KEYS, "lo", "hi"]):
        means = series.groupby(series.devicetimestamp.dt.floor("h")).value.mean()
        starts = reference_binary_segmentation(means.to_numpy(), (hi - lo) / 30, 12)
        for start, end in zip(starts, [*starts[1:], len(means)]):
            mean = pytest.approx(means.iloc[start:end].mean(), rel=1e-9)
            expected.append(
                (*key, means.index[start], means.index[end - 1], end - start, mean)
            )
    assert len(expected) > readings.groupby(SERIES_KEYS).ngroups
    assert collect_sorted_tuples(level_shift_segments(spark, data_dir)) == expected
