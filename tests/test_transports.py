from __future__ import annotations

import json
import traceback

import pytest

from tests.fakes import STORE_SECRET, STORE_URL, FakeJsonTreeService
from tilth.sinks.transports import (
    FolderTransport,
    RestTransport,
    StoreBusyError,
    StoreError,
    put_with_retries,
)

HOUR_LABELS = [
    f"2024-01-{day:02}T{h:02}:00:00 - {(h + 1) % 24:02}:00:00"
    for day in range(1, 31)
    for h in range(24)
]


def read_documents(transport, prefix=""):
    return {
        path: body
        for shard in transport.shards(prefix)
        for path, body in transport.scan(shard)
    }


def make_rest_transport(service: FakeJsonTreeService) -> RestTransport:
    return RestTransport(STORE_URL, STORE_SECRET, http=service)


def test_folder_transport_prevents_path_traversal(tmp_path):
    folder = tmp_path / "a b" / "store"
    transport = FolderTransport(f"file:{folder}")
    documents = {
        path: "{}"
        for path in ("../../x", "/etc/x", "Tanks/\0", "a", "A", "a/b", "é" * 5_000)
    }
    for path, body in documents.items():
        transport.put(path, body)
    assert read_documents(transport) == documents
    assert all(folder in file.parents for file in tmp_path.rglob("*") if file.is_file())


def test_put_overwrites_and_null_body_deletes(tmp_path):
    transport = FolderTransport(str(tmp_path))
    for path, body in [("a", "1"), ("b", "2"), ("a", "3"), ("b", None), ("c", None)]:
        transport.put(path, body)
    assert read_documents(transport) == {"a": "3"}
    assert (
        "".join(file.read_text() for file in tmp_path.rglob("*.json"))
        == '{"path": "a", "body": "3"}\n'
    )


def test_folder_transport_writes_one_file_per_day_and_filters_by_prefix(tmp_path):
    transport = FolderTransport(str(tmp_path))
    hourly_documents = {
        f"Tanks/A/HourlyData/{label}": "{}" for label in HOUR_LABELS[:24]
    }
    with transport.bundle(min(hourly_documents)):
        for path, body in hourly_documents.items():
            transport.put(path, body)
    transport.put("TanksArchive/x", "1")
    assert len(list(tmp_path.rglob("*.json"))) == 2
    assert read_documents(transport, "Tanks/") == hourly_documents


def test_rest_lists_paths_without_bodies_and_paginates_reads():
    service = FakeJsonTreeService(
        {
            "Tanks": {
                "A": {"HourlyData": dict.fromkeys([*HOUR_LABELS, "junk"], {"a": 1.5})}
            }
        }
    )
    paths = {f"Tanks/A/HourlyData/{key}" for key in [*HOUR_LABELS, "junk"]}
    assert set(
        make_rest_transport(service).paths("Tanks/A")
    ) == paths and "1.5" not in str(service.answers)
    assert read_documents(make_rest_transport(service), "Tanks/") == dict.fromkeys(
        paths, '{"a":1.5}'
    )
    assert max(str(response).count("1.5") for response in service.answers) < len(
        HOUR_LABELS
    )


def test_rest_escapes_paths_and_round_trips_documents():
    service = FakeJsonTreeService({"Tanks": {"note": "moved"}, "Other": {"x": 1}})
    documents = {
        "Tanks/50% #1?/LiveData": '{"a":{"nested":1},"₂":1.0}',
        "Tanks/Row 1/Tank 2/HourlyData/2024-01-01T23:00:00 - 00:00:00": '{"a":2.5}',
    }
    for path, body in documents.items():
        make_rest_transport(service).put(path, body)
    assert read_documents(make_rest_transport(service), "Tanks/") == documents | {
        "Tanks/note": '"moved"'
    }


def test_deleting_scalar_node_preserves_documents_that_replaced_it():
    transport = make_rest_transport(
        FakeJsonTreeService({"Tanks": {"A": "stray", "B": "stray"}})
    )
    transport.put("Tanks/A/LiveData", '{"a":1.0}')
    transport.put("Tanks/A", None)
    transport.put("Tanks/B", None)
    assert read_documents(transport, "Tanks/") == {"Tanks/A/LiveData": '{"a":1.0}'}


@pytest.mark.parametrize("path", ["Tanks/../Other/LiveData", "Tanks//LiveData", ""])
def test_rest_rejects_paths_resolving_to_another_node(path):
    service = FakeJsonTreeService()
    with pytest.raises(StoreError, match="another node"):
        make_rest_transport(service).put(path, "{}")
    assert service.tree == {}


def test_retries_only_transient_failures():
    assert (
        put_with_retries(
            make_rest_transport(FakeJsonTreeService(failures=[503, None, 429])),
            "a",
            "1",
            4,
            0,
        )
        == 4
    )
    with pytest.raises(StoreError, match="status 401"):
        put_with_retries(
            make_rest_transport(FakeJsonTreeService(failures=[401])), "a", "1", 4, 0
        )
    with pytest.raises(StoreBusyError) as exc_info:
        put_with_retries(
            make_rest_transport(FakeJsonTreeService(failures=[None] * 4)),
            "a",
            "1",
            4,
            0,
        )
    assert STORE_SECRET not in "".join(traceback.format_exception(exc_info.value))


def test_daily_file_with_special_characters_is_parsed_in_one_call(
    tmp_path, monkeypatch
):
    transport = FolderTransport(str(tmp_path))
    name = 'a "é" \\ \n\r\u2028 🌱 },{'
    paths = [
        f"Tanks/{name}/HourlyData/2024-01-01T{hour:02d}:00:00 - {hour + 1:02d}:00:00"
        for hour in range(23)
    ]
    documents = {path: json.dumps({name: hour}) for hour, path in enumerate(paths)}
    with transport.bundle(paths[0]):
        for path, body in documents.items():
            transport.put(path, body)
    loads_calls, original_loads = [], json.loads
    monkeypatch.setattr(
        json, "loads", lambda text: loads_calls.append(text) or original_loads(text)
    )
    assert {
        path: body
        for shard in transport.shards("")
        for path, body in transport.scan(shard)
    } == documents
    assert len(loads_calls) == 1
