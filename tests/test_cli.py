from __future__ import annotations

import shutil

import pytest

from tests.samples import at
from tests.support import (
    collect_sorted_tuples,
    assert_same_rows,
    run_sql_definition,
    get_expected_documents,
    read_stored_documents,
)
from tilth.cli import main
from tilth.jobs import JOBS
from tilth.sinks.store import DocumentStore
from tilth.streaming import hourly


def test_refresh_accepts_root_and_devices_options(spark, two_tanks_dir, tmp_path):
    options = ["--root", "Farm/Tanks", "--devices", "7", "8"]
    main(["refresh", "--source", two_tanks_dir, "--store", str(tmp_path), *options])
    documents = get_expected_documents("allow_list_refresh", two_tanks_dir)
    store = DocumentStore.in_folder(spark, str(tmp_path))
    assert read_stored_documents(store) == {
        f"Farm/{path}": body for path, body in documents.items()
    }


def test_run_writes_job_output(spark, awkward_dir, tmp_path):
    main(["run", "late_messages", "--source", awkward_dir, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql_definition("late_messages", awkward_dir),
    )


def test_run_passes_since_devices_and_options_to_job(spark, two_tanks_dir, tmp_path):
    job_args = [
        "--since",
        "2024-01-01T16:00",
        "--devices",
        "8",
        "11",
        "--options",
        "shift_hours=1",
        "fallback=-1",
    ]
    main(
        [
            "run",
            "live_report",
            "--source",
            two_tanks_dir,
            "--output",
            str(tmp_path),
            *job_args,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (8, "Tank B", at("17:30"), "Air - Humidity", 50.0),
        (8, "Tank B", at("17:30"), "Soil - PH", -1.0),
    ]


def test_cursor_and_catch_up_read_hour_labels_from_store(
    spark, two_tanks_dir, tmp_path, caplog
):
    store = DocumentStore.in_folder(spark, str(tmp_path / "store"))
    existing_docs = {
        "Tanks/Tank B/HourlyData/2024-01-01T16:00:00 - 17:00:00": "{}",
        "Tanks/Tank B/HourlyData/junk": "{}",
    }
    for path, body in existing_docs.items():
        store.transport.put(path, body)
    common_args = [
        "--source",
        two_tanks_dir,
        "--store",
        str(tmp_path / "store"),
        "--shift-hours",
        "0",
        "--rules",
        "default",
    ]
    main(["catch-up", *common_args, "--devices", "8", "--output", str(tmp_path)])
    hourly_df = (
        spark.read.parquet(str(tmp_path / "hourly"))
        .select("deviceid", "since", "report_time")
        .distinct()
    )
    assert collect_sorted_tuples(hourly_df) == [(8, at("16:00"), at("16:00"))]
    assert (
        read_stored_documents(store) == existing_docs
        and "1 keys, such as 'junk'" in caplog.text
    )

    main(["cursor", *common_args, "--decimals", "2", "--fallback", "7"])
    body = '{"Air - Humidity":50.00,"Soil - PH":7.00}'
    assert read_stored_documents(store) == existing_docs | {
        min(existing_docs): body,
        "Tanks/Tank B/LiveData": body,
    }


def test_cursor_reports_truncated_dump(spark, two_tanks_dir, tmp_path, caplog):
    (dump_dir := tmp_path / "dumps").mkdir()
    (dump_dir / "whole.json").write_text(
        '{"Tank A":{"2031-01-01T00:00:00 - 01:00:00":{}}}'
    )
    # This dump is intentionally truncated.
    (dump_dir / "cut.json").write_text('{"Tank B":{"2032-01-01T00:00:00 - 01:00:00":{')
    main(
        [
            "cursor",
            "--source",
            two_tanks_dir,
            "--store",
            str(tmp_path / "store"),
            "--tree",
            str(dump_dir),
        ]
    )
    assert "1 malformed bodies and 0 keys, such as 'cut.json'" in caplog.text


def test_stream_defers_files_beyond_batch_size_limit(spark, awkward_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    state_dir = tmp_path / "state"
    spark.read.parquet(f"{awkward_dir}/reading_feed.parquet").repartition(
        2
    ).write.parquet(inbox)
    main(
        [
            "stream",
            "ingest",
            "--source",
            awkward_dir,
            "--inbox",
            inbox,
            "--state",
            str(state_dir),
            "--batch-bytes",
            "1",
        ]
    )
    ingested_df = spark.read.parquet(str(state_dir / "readings"))
    assert ingested_df.select("part").distinct().count() == 2
    assert_same_rows(
        ingested_df.drop("part"), run_sql_definition("stream_ingest", awkward_dir)
    )


def test_stream_ingests_inbox_and_deduplicates_redelivered_rows(
    spark, awkward_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    inbox.mkdir()
    for filename in ("first.parquet", "again.parquet"):
        shutil.copy(f"{awkward_dir}/reading_feed.parquet", inbox / filename)
        main(
            [
                "stream",
                "ingest",
                "--source",
                awkward_dir,
                "--inbox",
                str(inbox),
                "--state",
                str(state_dir),
            ]
        )
    ingested_df = spark.read.parquet(str(state_dir / "readings")).drop("part")
    assert_same_rows(ingested_df, run_sql_definition("stream_ingest", awkward_dir))


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
