"""Test streaming jobs on edge-case batch boundaries, replaying each batch to check idempotency."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.samples import HUMIDITY, PH, RANGE_RULES, SENSORS, TWO_TANK_TABLES, at
from tests.support import (
    collect_sorted_tuples,
    assert_same_rows,
    run_sql_definition,
    snapshot_file_versions,
    create_df,
    write_tables,
)
from tilth.scratch import scratch_scope
from tilth.sinks.logs import PART
from tilth.sinks.store import DocumentStore
from tilth.sources.tables import SCHEMAS, Fleet
from tilth.streaming.hourly import ClosedHoursJob, HourlyMeansJob
from tilth.streaming.ingest import IngestJob, MessageJoinJob
from tilth.streaming.jobs import MicroBatchJob, read_stream
from tilth.streaming.live import LatestReadingsJob, DocumentRefreshJob
from tilth.streaming.ranges import RangeAlertsJob, RangeRepairJob
from tilth.streaming.sessions import DeviceSessionsJob


def make_feed_row(
    seq: int,
    device_id: int | None,
    sensor_id: int | None,
    value: float,
    event_time: str,
) -> tuple:
    return seq, device_id, sensor_id, value, at(event_time), at("11:00")


BATCHES = [
    [
        make_feed_row(1, 1, PH, 6.0, "10:00"),
        make_feed_row(2, 1, PH, 6.5, "10:10"),
        make_feed_row(3, 1, PH, 20.0, "10:20"),
        make_feed_row(4, 2, PH, 7.0, "09:30"),
        make_feed_row(5, 2, PH, 99.0, "11:00"),
        make_feed_row(6, 2, HUMIDITY, 40.0, "09:30"),
        make_feed_row(7, 9, PH, 7.0, "10:00"),
    ],
    # Duplicates of earlier rows, a valid reading with the same timestamp as a rejected one, and a row hours late.
    [
        make_feed_row(1, 1, PH, 6.0, "10:00"),
        make_feed_row(3, 1, PH, 20.0, "10:20"),
        make_feed_row(7, 9, PH, 7.0, "10:00"),
        make_feed_row(8, 1, PH, 21.0, "10:30"),
        make_feed_row(9, 2, PH, 8.0, "11:00"),
        make_feed_row(10, 1, PH, 5.0, "03:00"),
    ],
    [],
    # The third consecutive out-of-range reading, which raises an alert, and a row exactly 45 minutes from two sessions.
    [
        make_feed_row(11, 1, PH, 22.0, "10:40"),
        make_feed_row(12, 1, PH, 23.0, "10:50"),
        make_feed_row(13, 2, None, 0.0, "10:15"),
    ],
    [make_feed_row(14, 1, PH, 24.0, "11:00"), make_feed_row(15, 1, PH, 7.5, "11:10")],
]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory) -> str:
    feed = [row for batch in BATCHES for row in batch]
    fleet = {
        "devices": [(1, "Tank"), (2, "Tank")],
        "sensors": SENSORS,
        "range_rules": RANGE_RULES,
    }
    return write_tables(tmp_path_factory.mktemp("feed"), reading_feed=feed, **fleet)


@pytest.fixture(scope="module")
def finished(spark, feed_dir, tmp_path_factory) -> dict[str, MicroBatchJob]:
    """Run each job on all batches and return the jobs keyed by SQL definition name."""
    fleet = Fleet.from_parquet(spark, feed_dir)
    folder = tmp_path_factory.mktemp("jobs")
    store = DocumentStore.in_folder(spark, f"{folder}/store")
    jobs = {
        "stream_refresh": DocumentRefreshJob(fleet, f"{folder}/refresh", store),
        "stream_ingest": IngestJob(fleet, f"{folder}/ingest"),
        "stream_repair_range": RangeRepairJob(fleet, f"{folder}/repair"),
        "stream_range_alerts": RangeAlertsJob(fleet, f"{folder}/alerts"),
        "stream_hourly_mean": HourlyMeansJob(fleet, f"{folder}/hourly"),
        "stream_latest": LatestReadingsJob(fleet, f"{folder}/latest"),
        "stream_device_sessions": DeviceSessionsJob(spark, f"{folder}/sessions"),
    }
    batches = [create_df(spark, rows, SCHEMAS["reading_feed"]) for rows in BATCHES]
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(lambda job: process_twice(job, batches), jobs.values()))
    return jobs


def process_twice(job: MicroBatchJob, batches) -> None:
    for batch_id, batch_df in enumerate(batches):
        for _ in range(2):
            with scratch_scope():
                job.process(batch_df, batch_id)


@pytest.mark.parametrize(
    "job",
    [
        "refresh",
        "ingest",
        "repair_range",
        "range_alerts",
        "hourly_mean",
        "latest",
        "device_sessions",
    ],
)
def test_batch_boundaries_and_replays_do_not_change_result(finished, feed_dir, job):
    assert_same_rows(
        finished[f"stream_{job}"].result(),
        run_sql_definition(f"stream_{job}", feed_dir),
    )


def test_alert_is_written_only_when_raised_or_cleared(finished):
    alerts_df = (
        finished["stream_range_alerts"]
        .alerts.read()
        .select(PART, "raised_at", "cleared_at")
    )
    assert collect_sorted_tuples(alerts_df) == [
        (3, at("18:40"), None),
        (4, at("18:40"), at("19:10")),
    ]


def test_late_row_merges_two_sessions(finished):
    sessions_df = finished["stream_device_sessions"].result().filter("deviceid = 2")
    assert collect_sorted_tuples(sessions_df) == [(2, at("17:30"), at("19:00"), 5)]


def test_unmatched_and_late_rows_are_quarantined(finished):
    unmatched_df = finished["stream_ingest"].set_aside.read().select("seq", "reason")
    assert collect_sorted_tuples(unmatched_df) == [(7, "no_device"), (13, "no_sensor")]
    assert collect_sorted_tuples(
        finished["stream_hourly_mean"].set_aside.read().select("seq")
    ) == [(10,)]
    for job in ("repair_range", "range_alerts", "hourly_mean", "latest"):
        quarantined_df = (
            finished[f"stream_{job}"].unknown.read().select("seq", "reason")
        )
        assert collect_sorted_tuples(
            quarantined_df.distinct()
        ) == collect_sorted_tuples(unmatched_df)


def test_single_device_batch_writes_only_changed_rows(finished):
    expected_writes = {
        "latest": ("live", 1),
        "repair_range": ("state", 1),
        "range_alerts": ("state", 1),
        "hourly_mean": ("means", 1),
        "device_sessions": ("sessions", 1),
        "ingest": ("delivered", 2),
    }
    for job, (table, num_rows) in expected_writes.items():
        assert (
            pq.read_table(f"{finished[f'stream_{job}'].folder}/{table}/0-4").num_rows
            == num_rows
        ), job
    assert collect_sorted_tuples(
        finished["stream_latest"].rejected.changes(4).select("seq")
    ) == [(14,)]


def test_device_registered_mid_stream_is_processed(spark, tmp_path):
    tables = {"sensors": SENSORS, "range_rules": RANGE_RULES, "devices": [(1, "Tank")]}
    data_dir = write_tables(tmp_path / "tables", **tables)
    load_fleet = partial(Fleet.from_parquet, spark, data_dir)
    latest_job = LatestReadingsJob(load_fleet, str(tmp_path / "latest"))
    refresh_job = DocumentRefreshJob(
        load_fleet,
        str(tmp_path / "refresh"),
        DocumentStore.in_folder(spark, str(tmp_path / "store")),
    )
    batches = [
        [make_feed_row(1, 1, PH, 6.0, "09:00"), make_feed_row(2, 2, PH, 5.0, "09:00")],
        [make_feed_row(3, 2, PH, 7.0, "10:00")],
    ]
    for batch_id, rows in enumerate(batches):
        for job in (latest_job, refresh_job):
            job.process(create_df(spark, rows, SCHEMAS["reading_feed"]), batch_id)
        tables |= {
            "devices": [(1, "Tank"), (2, "New")],
            "reading_feed": sum(batches, []),
        }
        write_tables(tmp_path / "tables", **tables)
    assert_same_rows(latest_job.result(), run_sql_definition("stream_latest", data_dir))
    assert_same_rows(
        refresh_job.result(), run_sql_definition("stream_refresh", data_dir)
    )
    assert collect_sorted_tuples(latest_job.unknown.read().select("seq")) == [(2,)]


def test_closed_hours_job_quarantines_excluded_rows(spark, feed_dir, tmp_path):
    job = ClosedHoursJob(Fleet.from_parquet(spark, feed_dir), str(tmp_path))
    job.catch_up(read_stream(spark, f"{feed_dir}/reading_feed*"))
    quarantined_df = job.set_aside.read().select("seq", "reason").distinct()
    assert collect_sorted_tuples(quarantined_df) == [
        (7, "no_device"),
        (10, "off_schedule"),
        (13, "no_sensor"),
    ]


def test_deduplication_keeps_lowest_seq_even_if_it_arrives_later(
    spark, feed_dir, tmp_path
):
    job = HourlyMeansJob(
        Fleet.from_parquet(spark, feed_dir), str(tmp_path), lateness=timedelta(hours=9)
    )
    first_batch = [
        make_feed_row(3, 1, PH, 6.0, "02:00"),
        make_feed_row(4, 1, PH, 6.0, "10:00"),
    ]
    second_batch = [
        make_feed_row(1, 1, PH, 7.0, "02:00"),
        make_feed_row(2, 1, PH, 99.0, "10:00"),
    ]
    for batch_id, rows in enumerate([first_batch, second_batch]):
        job.process(create_df(spark, rows, SCHEMAS["reading_feed"]), batch_id)
    assert collect_sorted_tuples(job.result()) == [
        (1, "Soil - PH", at("10:00"), 1, 7.0)
    ]


def test_live_table_reflects_device_rename(spark, feed_dir, tmp_path):
    fleet = Fleet.from_parquet(spark, feed_dir)
    renamed_fleet = replace(
        fleet, devices=create_df(spark, [(1, "Bed")], SCHEMAS["devices"])
    )
    batches = [
        (fleet, make_feed_row(1, 1, PH, 6.0, "10:00")),
        (renamed_fleet, make_feed_row(2, 1, PH, 99.0, "10:10")),
    ]
    for batch_id, (current_fleet, row) in enumerate(batches):
        job = LatestReadingsJob(current_fleet, str(tmp_path))
        job.process(create_df(spark, [row], SCHEMAS["reading_feed"]), batch_id)
    assert collect_sorted_tuples(job.result()) == [
        (1, "Bed", "Soil - PH", at("18:10"), 6.0)
    ]


def test_message_join_buffers_unmatched_readings_across_restarts(
    spark, two_tanks_dir, tmp_path
):
    readings = TWO_TANK_TABLES["sensordata"]
    messages = TWO_TANK_TABLES["devicedata"]
    tables = ("sensordata", "devicedata")

    def restart() -> MessageJoinJob:
        job = MessageJoinJob(spark, str(tmp_path / "job"))
        job.catch_up(
            job.interleave(
                *(read_stream(spark, str(tmp_path / table), table) for table in tables)
            )
        )
        return job

    for batch in [
        (readings[:6], messages[4:]),
        ([], messages[2:4]),
        (readings[6:], messages[:2]),
    ]:
        for table, rows in zip(tables, batch):
            create_df(spark, rows, SCHEMAS[table]).write.mode("append").parquet(
                str(tmp_path / table)
            )
        restart()
    versions_before = snapshot_file_versions(tmp_path / "job" / "matches")
    job = restart()
    assert snapshot_file_versions(tmp_path / "job" / "matches") == versions_before
    assert_same_rows(
        job.result(), run_sql_definition("stream_join_messages", two_tanks_dir)
    )
    assert collect_sorted_tuples(job.waiting.before(3).select("dataid")) == [(99,)]
