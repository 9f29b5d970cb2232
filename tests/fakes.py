"""Test doubles for remote stores. This code runs inside Spark tasks."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace
from urllib.parse import unquote

from pyspark import TaskContext

from tilth.session import register_pickle_by_value
from tilth.sinks.transports import FolderTransport, StoreBusyError

register_pickle_by_value(__name__)

# Dummy URL and secret, used only in tests.
STORE_URL = "https://store.invalid"
STORE_SECRET = "made-up-secret-0000"


class RecordingFolderTransport(FolderTransport):
    """Logs puts and scans to files next to the store, and always rejects puts to paths containing ``refuse``."""

    def __init__(self, location: str, refuse: str | None = None) -> None:
        super().__init__(location)
        self.refuse = refuse

    def put(self, path: str, body: str | None) -> None:
        if self.refuse and self.refuse in path:
            raise StoreBusyError(f"PUT {path!r} was refused")
        super().put(path, body)
        with open(f"{self.location}.puts", "a") as log_file:
            log_file.write(json.dumps(path) + "\n")

    def scan(self, shard: str):
        with open(f"{self.location}.scans", "a") as log_file:
            log_file.write(f"{shard}\n")
        return super().scan(shard)

    def take_puts(self) -> list[str]:
        """Return the paths written since the last call, in order, and clear the log."""
        with open(f"{self.location}.puts", "a+") as log_file:
            log_file.seek(0)
            paths = [json.loads(line) for line in log_file]
            log_file.truncate(0)
        return paths


class CrashingFolderTransport(FolderTransport):
    """Simulates executor loss by killing each task's first attempt after three puts."""

    puts = 0

    def put(self, path: str, body: str | None) -> None:
        super().put(path, body)
        self.puts += 1
        if self.puts == 3 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)


class FakeJsonTreeService:
    """In-memory fake of a hosted JSON tree API; serves the queued ``failures`` before responding normally."""

    def __init__(
        self, tree: dict | None = None, failures: list[int | None] | None = None
    ) -> None:
        self.tree = tree or {}
        self.failures = failures or []
        self.answers: list = []

    def request(self, method, url, params, data, **_):
        if self.failures:
            status = self.failures.pop(0)
            if status is None:
                raise ConnectionError(f"could not reach {url}?auth={params['auth']}")
            return SimpleNamespace(status_code=status, content=b"")
        assert params["auth"] == STORE_SECRET
        *parents, leaf = map(
            unquote, url.removeprefix(f"{STORE_URL}/").removesuffix(".json").split("/")
        )
        node = self.tree
        for key in parents:
            if not isinstance(node.get(key), dict):
                node[key] = {}
            node = node[key]
        if method == "PUT":
            node[leaf] = json.loads(data)
        elif method == "DELETE":
            node.pop(leaf, None)
        payload = node.get(leaf)
        if isinstance(payload, dict) and "shallow" in params:
            payload = dict.fromkeys(payload, True)
        elif isinstance(payload, dict) and "orderBy" in params:
            start_key = json.loads(params["startAt"])
            end_key = json.loads(params["endAt"])
            payload = {
                key: child
                for key, child in payload.items()
                if start_key <= key <= end_key
            }
        self.answers.append(payload)
        return SimpleNamespace(status_code=200, content=json.dumps(payload).encode())
