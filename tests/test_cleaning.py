"""Test the cleaning rules against hand-computed results."""

from __future__ import annotations

import json

import pytest

from tests.samples import HUMIDITY, PH, RANGE_RULES, SENSORS, at
from tests.support import collect_sorted_tuples, get_expected_documents, write_tables
from tilth.config import ALLOWED_DEVICES
from tilth.operators.cleaning import FillScope
from tilth.operators.documents import build_documents
from tilth.operators.readings import join_readings
from tilth.plans.reports import build_cleaned_cells_report, nest_hourly, nest_live
from tilth.sources.tables import Telemetry

FIELDS = ("Air - Humidity", "Soil - PH", "Soil - Temperature")
DOCUMENTS = {
    "Tank A/HourlyData/2024-01-01T22:00:00 - 23:00:00": [
        (20.2, 6.5, 10.2),
        (40.0, 6.5, 10.2),
    ],
    "Tank A/HourlyData/2024-01-01T23:00:00 - 00:00:00": [
        (0.3, 7.0, 60.0),
        (None, 6.5, 60.0),
    ],
    "Tank B/HourlyData/2024-01-01T23:00:00 - 00:00:00": [
        (0.3, 7.0, 60.0),
        (0.3, 7.0, 0.0),
    ],
    "Tank B/HourlyData/2024-01-02T00:00:00 - 01:00:00": [
        (50.0, 7.0, -10.0),
        (50.0, 7.0, -10.0),
    ],
    "Tank A/LiveData": [(0.3, 7.0, 60.0), (None, 6.5, 60.0)],
    "Tank B/LiveData": [(50.0, 7.0, -10.0), (50.0, 7.0, -10.0)],
}


@pytest.mark.parametrize(
    "column, scope", [(0, FillScope.GLOBAL), (1, FillScope.DEVICE)]
)
def test_builds_expected_documents_for_each_fill_scope(
    spark, two_tanks_dir, column, scope
):
    def serialize_body(values):
        return json.dumps(
            {k: v for k, v in zip(FIELDS, values) if v is not None},
            separators=(",", ":"),
        )

    telemetry = Telemetry.from_parquet(spark, two_tanks_dir).only_devices(
        ALLOWED_DEVICES
    )
    documents = {
        row.path: row.body for row in build_documents(telemetry, scope).collect()
    }
    assert documents == {
        f"Tanks/{path}": serialize_body(values[column])
        for path, values in DOCUMENTS.items()
    }


def test_backward_fill_runs_before_range_check(spark, tmp_path):
    series = [
        (-0.25, 0.0, "zero"),
        (None, 0.0, "next"),
        (0.0, 0.0, "measured"),
        (6.0, 6.0, "measured"),
        (None, 6.0, "previous"),
        (15.0, 6.0, "previous"),
        (14.0, 14.0, "measured"),
        (None, 14.0, "previous"),
    ]
    data_dir = write_tables(
        tmp_path,
        devices=[(1, "Tank")],
        sensors=SENSORS,
        range_rules=RANGE_RULES,
        devicedata=[(n, 1, at(f"10:0{n}")) for n in range(len(series))],
        sensordata=[
            reading
            for n, (raw, _, _) in enumerate(series)
            for reading in ((2 * n, n, PH, raw), (2 * n + 1, n, HUMIDITY, 50.0))
        ],
    )
    cells_df = build_cleaned_cells_report(
        Telemetry.from_parquet(spark, data_dir), FillScope.DEVICE
    )
    ph_rows = collect_sorted_tuples(cells_df.filter("sensordescription = 'Soil - PH'"))
    assert [row[-2:] for row in ph_rows] == [step[1:] for step in series]


def test_time_filter_is_exclusive_and_uses_device_time(harsh_spark, two_tanks_dir):
    filtered_telemetry = Telemetry.from_parquet(harsh_spark, two_tanks_dir).after(
        at("16:00")
    )
    assert collect_sorted_tuples(join_readings(filtered_telemetry).select("seq")) == [
        (12,),
        (13,),
    ]


def test_typed_maps_match_json_documents(spark, awkward_dir):
    readings_by_path = {
        f"Tanks/{name}/LiveData": readings
        for name, readings in nest_live(spark, awkward_dir).collect()
    }
    for name, label, readings in nest_hourly(spark, awkward_dir).collect():
        readings_by_path[f"Tanks/{name}/HourlyData/{label}"] = readings
    documents = get_expected_documents("full_refresh", awkward_dir)
    assert readings_by_path == {
        path: json.loads(body) for path, body in documents.items()
    }
