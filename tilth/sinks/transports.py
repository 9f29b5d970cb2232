"""Transports for key-value document stores. This code runs on Spark executors."""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cached_property
from itertools import batched
from typing import Any
from urllib.parse import quote

from pyarrow import fs

from tilth.config import HOURLY_NODE, LIVE_NODE
from tilth.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Paths that differ only in this suffix form a bundle, e.g. a device's hourly documents for one day.
TIME_OF_DAY = r"T[0-9:]{8} - [0-9:]{8}(?![\s\S])"


class StoreError(RuntimeError):
    """A store operation failed. Error messages never include the store's URL or secret."""


class StoreBusyError(StoreError):
    """A transient store failure that may succeed on retry."""


class Transport(ABC):
    """Key-value interface to a store. Writes must be idempotent because Spark retries failed tasks."""

    @abstractmethod
    def put(self, path: str, body: str | None) -> None:
        """Overwrite the document at ``path``, or delete it if ``body`` is None."""

    @abstractmethod
    def shards(self, prefix: str) -> Iterable[str]:
        """Return the shards that together cover all paths starting with ``prefix``."""

    @abstractmethod
    def scan(self, shard: str) -> Iterator[tuple[str, str]]:
        """Yield ``(path, body)`` for every document in a shard."""

    def paths(self, shard: str) -> Iterator[str]:
        return (path for path, _ in self.scan(shard))

    def bundle(self, path: str) -> AbstractContextManager[None]:
        """Return a context manager that may buffer writes to the bundle of ``path`` until exit.

        Bundles are written concurrently, but each bundle is written by a single thread.
        """
        return nullcontext()


def put_with_retries(
    transport: Transport,
    path: str,
    body: str | None,
    max_attempts: int,
    backoff_seconds: float,
) -> int:
    """Write a document, retrying with exponential backoff, and return the number of attempts."""
    for attempt in range(1, max_attempts):
        try:
            transport.put(path, body)
            return attempt
        except StoreBusyError:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    transport.put(path, body)
    return max_attempts


class FolderTransport(Transport):
    """Stores documents in a shared folder or bucket as JSON Lines records of ``{"path", "body"}``.

    Each bundle is one file, so a day of hourly documents takes a single write, and each top-level node
    has its own folder. File and folder names are hashed, which prevents path traversal and overlong
    names. Deleting a document removes its line, and scans skip empty files.
    """

    def __init__(self, location: str, shard_digits: int = 2) -> None:
        self.location = location
        self.shard_digits = shard_digits
        self._held: dict[str, dict[str, str | None]] = {}

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        scheme, separator, rest = self.location.partition(":/")
        if not separator:
            return fs.LocalFileSystem(), self.location
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        return fs.FileSystem.from_uri(self.location.replace("s3a://", "s3://", 1))

    def put(self, path: str, body: str | None) -> None:
        bundle_key = re.sub(TIME_OF_DAY, "", path)
        if bundle_key in self._held:
            self._held[bundle_key][path] = body
        else:
            self._revise(bundle_key, {path: body})

    @contextmanager
    def bundle(self, path: str) -> Iterator[None]:
        bundle_key = re.sub(TIME_OF_DAY, "", path)
        changes = self._held[bundle_key] = {}
        try:
            yield
            self._revise(bundle_key, changes)
        finally:
            del self._held[bundle_key]

    def shards(self, prefix: str) -> Iterable[str]:
        node_dirs = (
            [self._node(prefix)] if "/" in prefix else self._folders(self._mount[1])
        )
        return [shard for node_dir in node_dirs for shard in self._folders(node_dir)]

    def scan(self, shard: str) -> Iterator[tuple[str, str]]:
        for entry in self._mount[0].get_file_info(fs.FileSelector(shard)):
            if entry.path.endswith(".json") and entry.size:
                yield from self._read(entry.path).items()

    def _node(self, path: str) -> str:
        return f"{self._mount[1]}/{_digest(path.partition('/')[0])[:16]}"

    def _folders(self, parent: str) -> list[str]:
        entries = self._mount[0].get_file_info(
            fs.FileSelector(parent, allow_not_found=True)
        )
        return [entry.path for entry in entries if entry.type == fs.FileType.Directory]

    def _read(self, file_path: str) -> dict[str, str]:
        try:
            with self._mount[0].open_input_file(file_path) as stream:
                lines = stream.read().splitlines()
        except FileNotFoundError:
            return {}
        return {
            record["path"]: record["body"]
            for record in json.loads(b"[%b]" % b",".join(lines))
        }

    def _revise(self, bundle_key: str, changes: dict[str, str | None]) -> None:
        filesystem = self._mount[0]
        digest = _digest(bundle_key)
        shard = f"{self._node(bundle_key)}/{digest[: self.shard_digits]}"
        file_path = f"{shard}/{digest}.json"
        existing = self._read(file_path)
        documents = {
            path: body
            for path, body in sorted((existing | changes).items())
            if body is not None
        }
        if documents == existing:
            return
        # Object store writes are atomic; other filesystems need a temporary file and a rename.
        write_path = (
            file_path
            if filesystem.type_name in ("s3", "gcs")
            else f"{shard}/.{uuid.uuid4().hex}"
        )
        try:
            stream = filesystem.open_output_stream(write_path, compression=None)
        except FileNotFoundError:
            filesystem.create_dir(shard)
            stream = filesystem.open_output_stream(write_path, compression=None)
        to_json = json.JSONEncoder(ensure_ascii=False).encode
        lines = (
            f'{{"path": {to_json(path)}, "body": {to_json(body)}}}\n'
            for path, body in documents.items()
        )
        with stream:
            stream.write("".join(lines).encode())
        if write_path != file_path:
            filesystem.move(write_path, file_path)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class RestTransport(Transport):
    """Reads and writes the nodes of a hosted JSON tree at ``URL/PATH.json?auth=SECRET``.

    ``http`` is any object with a ``request`` method compatible with ``requests.Session``. By default,
    each task creates one session and reuses its connection.
    """

    _BUSY = (408, 429, 500, 502, 503, 504)
    _PAGE_DOCUMENTS = 500

    def __init__(
        self, url: str, secret: str, timeout_seconds: float = 30, http: Any = None
    ) -> None:
        self._url = url.rstrip("/")
        self._secret = secret
        self._timeout_seconds = timeout_seconds
        self._http = http

    def put(self, path: str, body: str | None) -> None:
        if body is not None:
            self._request("PUT", path, body.encode())
        elif _is_document(path) or not self._children(path):
            # Deletes are recursive, and a non-document leaf may have gained children since it was listed.
            self._request("DELETE", path)

    def shards(self, prefix: str) -> Iterable[str]:
        return [prefix + child for child in self._children(prefix.removesuffix("/"))]

    def scan(self, shard: str) -> Iterator[tuple[str, str]]:
        """Yield the documents in a shard, paginating the hourly ones."""
        for parent, keys in self._documents(shard):
            # The store sorts integer keys first, so range queries are only used for hour labels.
            labels = sorted(key for key in keys if re.search(TIME_OF_DAY, key))
            for page in batched(labels, self._PAGE_DOCUMENTS):
                bounds = {
                    "orderBy": '"$key"',
                    "startAt": json.dumps(page[0]),
                    "endAt": json.dumps(page[-1]),
                }
                nodes = json.loads(self._request("GET", parent, **bounds)) or {}
                yield from (
                    (f"{parent}/{key}", _to_compact_json(nodes[key]))
                    for key in page
                    if key in nodes
                )
            for path in (
                f"{parent}/{key}".removeprefix("/") for key in {*keys} - {*labels}
            ):
                if (node := json.loads(self._request("GET", path))) is not None:
                    yield path, _to_compact_json(node)

    def paths(self, shard: str) -> Iterator[str]:
        return (
            f"{parent}/{key}".removeprefix("/")
            for parent, keys in self._documents(shard)
            for key in keys
        )

    def _documents(self, path: str) -> Iterator[tuple[str, list[str]]]:
        """Yield parent paths with their document keys. A leaf outside any document counts as a document."""
        parent, _, key = path.rpartition("/")
        if _is_document(path) or not (children := self._children(path)):
            yield parent, [key]
        elif key == HOURLY_NODE:
            yield path, children
        else:
            for child in children:
                yield from self._documents(f"{path}/{child}")

    def _children(self, path: str) -> list[str]:
        node = json.loads(self._request("GET", path, shallow="true"))
        return list(node) if isinstance(node, dict) else []

    def _request(
        self, method: str, path: str, data: bytes | None = None, **params: str
    ) -> bytes:
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise StoreError(f"{path!r} would address another node")
        if self._http is None:
            import requests

            self._http = requests.Session()
        try:
            response = self._http.request(
                method,
                f"{self._url}/{quote(path)}.json",
                params={"auth": self._secret, **params},
                data=data,
                headers={"Content-Type": "application/json"},
                timeout=self._timeout_seconds,
            )
        except OSError as error:
            # The original message contains the URL and secret, so report only the exception type.
            store_error = StoreBusyError(
                f"{method} {path!r} failed with {type(error).__name__}"
            )
        else:
            if response.status_code < 300:
                return response.content
            error_cls = (
                StoreBusyError if response.status_code in self._BUSY else StoreError
            )
            store_error = error_cls(
                f"{method} {path!r} was answered with status {response.status_code}"
            )
        raise store_error


def _to_compact_json(node: Any) -> str:
    return json.dumps(node, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _is_document(path: str) -> bool:
    *parents, leaf = path.split("/")
    return leaf == LIVE_NODE or parents[-1:] == [HOURLY_NODE]


class FaultInjectingTransport(Transport):
    """Simulates an overloaded store by failing the first write attempt for one in ``one_in`` paths."""

    def __init__(self, inner: Transport, one_in: int = 10) -> None:
        self._inner = inner
        self._one_in = one_in
        self._refused: set[str] = set()

    def put(self, path: str, body: str | None) -> None:
        if path not in self._refused and zlib.crc32(path.encode()) % self._one_in == 0:
            self._refused.add(path)
            raise StoreBusyError(f"PUT {path!r} was refused")
        self._refused.discard(path)
        self._inner.put(path, body)

    def bundle(self, path: str) -> AbstractContextManager[None]:
        return self._inner.bundle(path)

    def shards(self, prefix: str) -> Iterable[str]:
        return self._inner.shards(prefix)

    def scan(self, shard: str) -> Iterator[tuple[str, str]]:
        return self._inner.scan(shard)
