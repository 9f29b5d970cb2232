from __future__ import annotations

import json
import random
import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.fakes import RecordingFolderTransport
from tests.samples import HUMIDITY, PH, RANGE_RULES, SENSORS, TEMPERATURE, at
from tests.support import (
    get_expected_documents,
    create_df,
    read_stored_documents,
    write_tables,
)
from tilth.plans.history import History, prepare_feed_readings, prepare_stored_readings
from tilth.plans.incremental import (
    hourly_table,
    refresh_incrementally,
    upsert_hourly_means,
)
from tilth.sinks import state as state_tables
from tilth.sinks.state import StateTable
from tilth.sinks.store import DocumentStore
from tilth.sources.tables import SCHEMAS, Telemetry, read_table

# Tank A reports once a day. Its pH is out of range on days 3 and 4, and it has no humidity readings after day 6.
DAYS = range(1, 9)
TABLES = {
    "devices": [(1, "A"), (2, "B")],
    "sensors": SENSORS,
    "range_rules": RANGE_RULES,
    "devicedata": [*((day, 1, at("01:00", day)) for day in DAYS), (9, 2, at("01:00"))],
    "sensordata": [
        *((day, day, PH, 99.0 if day in (3, 4) else 6.0) for day in DAYS),
        *((10 + day, day, HUMIDITY, 50.0) for day in DAYS[:6]),
        (20, 9, PH, 7.0),
    ],
    "reading_feed": [
        (1, 1, PH, 8.0, at("01:30", 2), at("00:00", 9)),
        (2, 1, HUMIDITY, 60.0, at("01:00", 9), at("01:00", 9)),
    ],
}
AFFECTED_DAYS = (2, 3, 4, 7, 8, 9)


@pytest.fixture
def store(spark, tmp_path) -> DocumentStore:
    return DocumentStore(spark, RecordingFolderTransport(str(tmp_path / "store")))


def interrupt(*_, **__):
    raise KeyboardInterrupt


def test_incremental_scan_size_does_not_grow_with_history(
    spark, store, tmp_path, monkeypatch
):
    end = datetime(2024, 3, 10)
    original_scan = StateTable._scan
    rows_read = []
    late_readings = [
        (1, 1, PH, 8.0, end - timedelta(hours=50), end),
        (2, 1, PH, 8.0, datetime(2000, 1, 1), end),
    ]
    for days in (6, 60):
        hours = range(24 * days)
        tables = TABLES | {
            "devicedata": [
                (hour, 1, end - timedelta(hours=hour, minutes=30)) for hour in hours
            ],
            "sensordata": [(hour, hour, PH, 6.0) for hour in hours],
            "reading_feed": [*late_readings, (3, 1, PH, 7.0, end, end)],
        }
        data_dir = write_tables(tmp_path / f"tables-{days}", **tables)
        state_dir = str(tmp_path / f"state-{days}")
        telemetry, scanned_dfs = Telemetry.from_parquet(spark, data_dir), []
        refresh_incrementally(telemetry, store, state_dir)
        with monkeypatch.context() as patch:
            patch.setattr(
                StateTable,
                "_scan",
                lambda *args: scanned_dfs.append(original_scan(*args))
                or scanned_dfs[-1],
            )
            refresh_incrementally(
                telemetry, store, state_dir, read_table(spark, data_dir, "reading_feed")
            )
        files = [
            file.removeprefix("file:") for df in scanned_dfs for file in df.inputFiles()
        ]
        rows_read.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert read_stored_documents(store) == get_expected_documents(
        "incremental_refresh", data_dir
    )
    assert rows_read[1] <= 1.1 * rows_read[0]


def test_refresh_handles_late_readings_in_long_sparse_histories(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_tables, "_FAN_IN", 2)
    rng, feed_rows = random.Random(3), []
    seqs = iter(rng.sample(range(10_000), 10_000))

    def make_reading() -> tuple:
        ts = datetime(1969, 11, 1) + timedelta(
            days=5 * rng.randrange(24), minutes=40 * rng.randrange(3)
        )
        value = rng.choice([99.0, rng.randrange(56) / 4])
        return (
            next(seqs),
            rng.randrange(60),
            rng.choice([PH, TEMPERATURE, HUMIDITY]),
            value,
            ts,
            ts,
        )

    for run, batch_size in enumerate([4_000, 150, 150, 150]):
        batch_rows = [make_reading() for _ in range(batch_size)]
        devices = [
            (device, f"Tank {(device + run * (device % 10 == run)) % 50}")
            for device in range(run, 56 + run)
        ]
        feed_rows += batch_rows
        tables = {
            "devices": devices,
            "sensors": SENSORS,
            "range_rules": RANGE_RULES,
            "reading_feed": feed_rows,
        }
        data_dir = write_tables(tmp_path / str(run), **tables)
        batch_df = create_df(spark, batch_rows, SCHEMAS["reading_feed"])
        refresh_incrementally(
            Telemetry.from_parquet(spark, data_dir),
            store,
            str(tmp_path / "state"),
            batch_df,
        )
        assert read_stored_documents(store) == get_expected_documents(
            "incremental_refresh", data_dir
        )


def test_refresh_is_independent_of_batch_boundaries_and_order(
    spark, store, awkward_dir, tmp_path
):
    telemetry = Telemetry.from_parquet(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "reading_feed")
    bucket = expr("pmod(hash(seq), 20)")
    for batch_filter in (bucket > 4, bucket.between(1, 6), bucket == 0):
        refresh_incrementally(
            telemetry, store, str(tmp_path / "state"), feed_df.filter(batch_filter)
        )
    assert read_stored_documents(store) == get_expected_documents(
        "incremental_refresh", awkward_dir
    )


@pytest.mark.parametrize("lowest, highest", [(0, 5), (-(2**63), 2**63 - 1)])
def test_stored_readings_take_precedence_over_feed_with_bigint_seq(
    spark, store, tmp_path, lowest, highest
):
    tables = TABLES | {
        "sensordata": [(highest, 1, PH, 6.0)],
        "reading_feed": [
            (lowest, 1, PH, 7.0, at("01:00"), at("09:00")),
            (highest, 1, TEMPERATURE, 20.0, at("01:00"), at("09:00")),
        ],
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    state_dir = tmp_path / "state"
    for feed_df in (None, read_table(spark, data_dir, "reading_feed")):
        refresh_incrementally(
            Telemetry.from_parquet(spark, data_dir), store, str(state_dir), feed_df
        )
    assert json.loads(read_stored_documents(store)["Tanks/A/LiveData"]) == {
        "Soil - PH": 6.0,
        "Soil - Temperature": 20.0,
    }
    schemas = map(pq.read_schema, state_dir.rglob("*.parquet"))
    assert {
        str(schema.field("seq").type) for schema in schemas if "seq" in schema.names
    } == {"int64"}


def test_refresh_resumes_from_legacy_state_with_decimal_seq(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **TABLES)
    state_dir = tmp_path / "state"
    legacy_dir = tmp_path / "earlier"
    telemetry = Telemetry.from_parquet(spark, data_dir)
    feed_df = read_table(spark, data_dir, "reading_feed")
    for batch_df in (None, feed_df.filter("seq = 1")):
        refresh_incrementally(telemetry, store, str(state_dir), batch_df)
    shutil.copytree(state_dir, legacy_dir, ignore=shutil.ignore_patterns("arrivals"))
    readings_table = History(telemetry.fleet, str(state_dir))._readings
    legacy_schema = readings_table.schema.replace("seq bigint", "seq decimal(21,0)")
    legacy_seq = expr(f"CAST(seq + IF(dataid IS NULL, {2**64}BD, 0) AS decimal(21,0))")
    legacy_table = replace(
        readings_table, path=f"{legacy_dir}/readings", schema=legacy_schema
    )
    for run in range(2):
        legacy_table.save(
            run, readings_table.changes(run).withColumn("seq", legacy_seq)
        )

    assert not refresh_incrementally(
        telemetry, store, str(legacy_dir), feed_df.filter("seq = 1")
    )
    assert refresh_incrementally(telemetry, store, str(legacy_dir), feed_df)
    assert read_stored_documents(store) == get_expected_documents(
        "incremental_refresh", data_dir
    )


def test_hourly_upsert_compares_only_updated_hours(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(tmp_path / "tables", **TABLES)
    telemetry = Telemetry.from_parquet(spark, data_dir)
    history = History(telemetry.fleet, str(tmp_path / "history"))
    table = hourly_table(spark, str(tmp_path / "hourly"))
    upsert_hourly_means(history, prepare_stored_readings(telemetry), table)
    monkeypatch.setattr(
        type(table), "upsert", lambda _, changes, key: changes.explain()
    )
    upsert_hourly_means(
        history,
        prepare_feed_readings(
            read_table(spark, data_dir, "reading_feed"), telemetry.fleet
        ),
        table,
    )
    _, comparison_plan = capsys.readouterr().out.split("LeftOuter")
    assert "LeftSemi" in comparison_plan and "Window" not in comparison_plan
