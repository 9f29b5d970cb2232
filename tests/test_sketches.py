"""Validate the approximate summaries against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql_definition
from tilth.analytics import sketches
from tilth.sources.tables import Fleet, Telemetry


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_error_codes_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    readings = run_sql_definition("ruled_readings", data_dir).to_pandas()
    rejected = (
        readings[~readings.valid & np.isfinite(readings.value)]
        .groupby("sensordescription")
        .value
    )
    counts = rejected.value_counts()
    frequencies = rejected.value_counts(normalize=True)
    totals = rejected.size()
    result = sketches.approx_error_codes(spark, data_dir).collect()
    required, allowed = (
        set(frequencies[frequencies >= threshold].index) for threshold in (0.02, 0.01)
    )
    assert required <= {row[:2] for row in result} <= allowed
    for row in result:
        assert row.rejected == totals[row.sensordescription]
        assert abs(row.occurrences - counts[row[:2]]) <= 0.01 * row.rejected


def test_coverage_sketch_size_is_bounded_for_large_fleet(spark, two_tanks_dir):
    ids = spark.range(100_000)
    base_fleet = Fleet.from_parquet(spark, two_tanks_dir)
    telemetry = Telemetry(
        Fleet(
            ids.selectExpr("id AS deviceid", "'Tank' AS devicename"),
            base_fleet.sensors,
            base_fleet.range_rules,
        ),
        ids.selectExpr(
            "id AS dataid",
            "id AS deviceid",
            "TIMESTAMP_NTZ '2024-01-01' AS devicetimestamp",
        ),
        ids.selectExpr("id AS seq", "id AS dataid", "1L AS sensorid", "20D AS value"),
    )
    daily_sketches_df = sketches.build_coverage_sketches(telemetry)
    register_bytes, header_bytes = 2**14, 40
    assert len(daily_sketches_df.first().devices) <= register_bytes + header_bytes
    estimates = [
        row.device_count
        for row in sketches.estimate_coverage(daily_sketches_df).collect()
    ]
    assert estimates == pytest.approx([100_000] * 2, rel=0.05)
