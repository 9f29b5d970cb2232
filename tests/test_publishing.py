from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.fakes import (
    STORE_SECRET,
    STORE_URL,
    CrashingFolderTransport,
    FakeJsonTreeService,
    RecordingFolderTransport,
)
from tests.samples import RANGE_RULES, TWO_TANK_TABLES
from tests.support import (
    collect_sorted_tuples,
    get_expected_documents,
    create_df,
    read_stored_documents,
    write_tables,
)
from tilth.operators.documents import build_documents
from tilth.plans.exports import device_tree_export
from tilth.plans.publishing import refresh_all, refresh_from_cursor, resume_publish
from tilth.scratch import materialize
from tilth.sinks.journal import DeliveryJournal
from tilth.sinks.store import DocumentStore
from tilth.sinks.transports import RestTransport
from tilth.sources.tables import SCHEMAS, Telemetry
from tilth.sources.tree import read_tree

EXISTING_DOCUMENTS = {
    "Tanks/Gone/LiveData": "{}",
    "Tanks/Tank A/LiveData": "{}",
    "TanksArchive/x": "1",
    "Notes/y": "?",
}


@pytest.fixture
def store(spark, tmp_path) -> DocumentStore:
    transport = RecordingFolderTransport(str(tmp_path / "store"))
    for path, body in EXISTING_DOCUMENTS.items():
        transport.put(path, body)
    transport.take_puts()
    return DocumentStore(spark, transport, backoff_seconds=0)


@pytest.fixture
def telemetry(spark, two_tanks_dir) -> Telemetry:
    return Telemetry.from_parquet(spark, two_tanks_dir)


def with_failing_paths(store: DocumentStore, path_substring: str) -> DocumentStore:
    return replace(
        store,
        transport=RecordingFolderTransport(
            store.transport.location, refuse=path_substring
        ),
    )


def test_failed_refresh_deletes_nothing_and_completes_on_rerun(
    telemetry, store, two_tanks_dir
):
    documents = get_expected_documents("full_refresh", two_tanks_dir)
    hourly = {path: body for path, body in documents.items() if "HourlyData" in path}
    with pytest.raises(Exception, match="was refused"):
        refresh_all(telemetry, with_failing_paths(store, "LiveData"))
    assert read_stored_documents(store) == EXISTING_DOCUMENTS | hourly
    store.transport.take_puts()

    refresh_all(telemetry, store)
    *live_paths, last_path = store.transport.take_puts()
    assert (set(live_paths), last_path) == (
        documents.keys() - hourly.keys(),
        "Tanks/Gone/LiveData",
    )
    assert read_stored_documents(store) == documents | {
        "TanksArchive/x": "1",
        "Notes/y": "?",
    }

    refresh_all(telemetry, store)
    assert store.transport.take_puts() == []


def test_manifest_skips_store_scan_until_invalidated(spark, telemetry, store, tmp_path):
    store = replace(store, manifests=str(tmp_path / "manifests"))
    scan_log = tmp_path / "store.scans"
    documents_df = materialize(build_documents(telemetry))
    store.replace("Tanks", documents_df)
    published = read_stored_documents(store)
    store.transport.take_puts()
    scan_log.write_text("")
    store.replace("Tanks", documents_df)
    assert (store.transport.take_puts(), scan_log.read_text()) == ([], "")

    store.put(
        create_df(spark, [("Tanks/Tank A/LiveData", None)], SCHEMAS["stored_documents"])
    )
    store.replace("Tanks", documents_df)
    assert read_stored_documents(store) == published
    store.transport.put("Tanks/by hand", "1")
    store.replace("Tanks", documents_df, rescan=True)
    assert read_stored_documents(store) == published


def test_missing_rules_raise_unless_defaults_are_enabled(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TWO_TANK_TABLES)
    Path(data_dir, "range_rules.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="range_rules"):
        Telemetry.from_parquet(spark, data_dir)
    assert collect_sorted_tuples(
        Telemetry.from_parquet(spark, data_dir, default_rules=True).fleet.range_rules
    ) == sorted(RANGE_RULES)


def test_empty_or_unreadable_input_leaves_store_unchanged(
    spark, store, empty_dir, tmp_path
):
    refresh_all(Telemetry.from_parquet(spark, empty_dir), store)

    data_dir = write_tables(tmp_path / "tables", **TWO_TANK_TABLES)
    telemetry = Telemetry.from_parquet(spark, data_dir)
    readings_path = Path(data_dir, "sensordata.parquet")
    # The file is corrupted on purpose.
    readings_path.write_bytes(bytes(readings_path.stat().st_size))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_all(telemetry, store)
    assert store.transport.take_puts() == []


@pytest.mark.parametrize("root", ["", "/", "Tanks/..", "Tanks/"])
def test_read_rejects_invalid_root(store, root):
    with pytest.raises(ValueError, match="not a document root"):
        store.read(root)


def test_cursor_refresh_publishes_all_documents_when_tree_is_missing(
    spark, telemetry, store, two_tanks_dir, tmp_path
):
    refresh_from_cursor(telemetry, read_tree(spark, str(tmp_path / "missing")), store)
    assert read_stored_documents(store) == EXISTING_DOCUMENTS | get_expected_documents(
        "full_refresh", two_tanks_dir
    )


def test_cursor_refresh_logs_malformed_keys_and_skips_old_data(
    spark, telemetry, store, caplog
):
    nodes = [("Tank A", '{"2024-01-01T16:30:00 - 17:30:00":{},"junk":{}}')]
    refresh_from_cursor(
        telemetry, create_df(spark, nodes, SCHEMAS["stored_tree"]), store
    )
    assert store.transport.take_puts() == []
    assert "1 keys, such as 'junk'" in caplog.text


def test_journal_resumes_after_interruption_and_persistent_write_failure(
    spark, store, tmp_path
):
    rows = [(f"R/HourlyData/{n}", "hourly", str(n)) for n in range(20)] + [
        ("R/LiveData", "live", "0")
    ]
    documents_df = create_df(spark, rows, "path string, kind string, body string")
    journal = DeliveryJournal(spark, str(tmp_path / "journal"))

    assert not journal.deliver(documents_df, store, hourly_waves=2, stop_after=1)
    assert (
        len(EXISTING_DOCUMENTS)
        < len(read_stored_documents(store))
        < len(EXISTING_DOCUMENTS) + 20
    )
    with pytest.raises(Exception, match="was refused"):
        journal.deliver(
            documents_df, with_failing_paths(store, "LiveData"), hourly_waves=2
        )
    assert journal.deliver(documents_df, store, hourly_waves=2)

    puts = store.transport.take_puts()
    assert (len(puts), puts[-1]) == (len(rows), "R/LiveData")
    assert read_stored_documents(store) == EXISTING_DOCUMENTS | {
        path: body for path, _, body in rows
    }
    assert collect_sorted_tuples(journal.attempts()) == sorted(
        (path, 1) for path, _, _ in rows
    )


def test_task_retries_after_crash_are_idempotent(spark, tmp_path):
    rows = [(f"R/HourlyData/{n}", "hourly", str(n)) for n in range(40)]
    store = DocumentStore(spark, CrashingFolderTransport(str(tmp_path / "store")))
    journal = DeliveryJournal(spark, str(tmp_path / "journal"))
    assert journal.deliver(
        create_df(spark, rows, "path string, kind string, body string"),
        store,
        hourly_waves=1,
    )
    assert collect_sorted_tuples(store.read()) == sorted(
        (path, body) for path, _, body in rows
    )
    assert collect_sorted_tuples(journal.attempts()) == sorted(
        (path, 1) for path, _, _ in rows
    )


def test_failed_puts_are_retried_until_all_documents_are_published(spark, awkward_dir):
    rows = resume_publish(spark, awkward_dir).collect()
    documents = get_expected_documents("full_refresh", awkward_dir)
    assert sorted((row.path, row.body) for row in rows) == sorted(documents.items())
    assert {row.attempts for row in rows} == {1, 2}
    assert all(
        row.kind == ("live" if row.path.endswith("/LiveData") else "hourly")
        for row in rows
    )


def test_failed_job_does_not_leak_secret(spark):
    transport = RestTransport(
        STORE_URL, STORE_SECRET, http=FakeJsonTreeService(failures=[None] * 9)
    )
    store = DocumentStore(spark, transport, backoff_seconds=0)
    with pytest.raises(Exception, match="failed with ConnectionError") as exc_info:
        store.put(
            create_df(spark, [("Tanks/A/LiveData", "{}")], SCHEMAS["stored_documents"])
        )
    assert STORE_SECRET not in str(exc_info.value)


def test_exported_trees_flatten_to_expected_documents(spark, awkward_dir, tmp_path):
    device_tree_export(spark, awkward_dir, str(tmp_path / "trees"))
    flattened = {}
    for file in (tmp_path / "trees").glob("part-*"):
        for tree in map(json.loads, file.read_bytes().splitlines()):
            device_path = f"Tanks/{tree['devicename']}"
            flattened[f"{device_path}/LiveData"] = tree["body"]["LiveData"]
            for label, body in tree["body"]["HourlyData"].items():
                flattened[f"{device_path}/HourlyData/{label}"] = body
    documents = get_expected_documents("full_refresh", awkward_dir)
    assert flattened == {path: json.loads(body) for path, body in documents.items()}
