"""A keyed document store, written and read in parallel by the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tilth.files import Location
from tilth.operators.documents import HOURLY, LIVE, STALE, root_prefix
from tilth.scratch import materialize_with_metrics
from tilth.sinks.tables import Table
from tilth.sinks.transports import (
    TIME_OF_DAY,
    FolderTransport,
    Transport,
    put_with_retries,
)

_ROWS_PER_BATCH = 2_000
# Write hourly documents first so live ones are never ahead of them, and delete only after replacements exist.
_PUT_ORDER = (HOURLY, LIVE, STALE)


@dataclass(frozen=True)
class DocumentStore:
    """A store of ``path`` and ``body`` rows, accessed through a `Transport`.

    A rejected write is attempted up to ``max_attempts`` times before failing the job. ``connections`` is the
    number of tasks that access the store concurrently, by default one per cluster core, and each task
    runs up to ``in_flight`` concurrent writes. If ``manifests`` is set to a shared directory, `replace`
    saves a manifest there of the documents under each root.
    """

    spark: SparkSession
    transport: Transport
    max_attempts: int = 6
    backoff_seconds: float = 0.25
    connections: int | None = None
    in_flight: int = 4
    manifests: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> DocumentStore:
        """Open a store in a shared directory. A new store uses many shards per core and persists that layout."""
        layout_file = Location(spark, f"{path}/_shard_digits")
        if not layout_file.read_text():
            layout_file.write_text(
                str(1 + len(f"{spark.sparkContext.defaultParallelism:x}"))
            )
        transport = FolderTransport(
            Location(spark, f"{path}/documents").qualified(),
            int(layout_file.read_text()),
        )
        return cls(spark, transport, manifests=f"{path}/manifests")

    def read(self, root: str | None = None) -> DataFrame:
        """Read the documents under ``root``, or all documents if it is omitted."""
        return self._scan(root, self.transport.scan, ["path", "body"])

    def paths(self, root: str | None = None) -> DataFrame:
        """List document paths, which a remote store can do without transferring the bodies."""
        transport = self.transport
        return self._scan(root, lambda shard: zip(transport.paths(shard)), ["path"])

    def receipts(self, documents_df: DataFrame) -> DataFrame:
        """Return lazy ``path``, ``body`` and ``attempts`` rows; evaluating a row writes its document."""
        transport = self.transport
        retry_args = (self.max_attempts, self.backoff_seconds)
        in_flight = self.in_flight
        self._trust([])

        def put_bundle(rows: list[tuple[str, str, str | None]]) -> list[int]:
            with transport.bundle(rows[0][1]):
                return [
                    put_with_retries(transport, path, body, *retry_args)
                    for _, path, body in rows
                ]

        def put_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(in_flight) as pool:
                for batch in batches:
                    rows = zip(*(column.to_pylist() for column in batch.columns))
                    bundles = [list(group) for _, group in groupby(rows, itemgetter(0))]
                    attempts = pa.array(
                        chain.from_iterable(pool.map(put_bundle, bundles)), pa.int64()
                    )
                    yield batch.drop_columns("bundle").append_column(
                        "attempts", attempts
                    )

        bundled_df = documents_df.select(
            regexp_replace("path", TIME_OF_DAY, "").alias("bundle"), "path", "body"
        )
        partitioned_df = bundled_df.repartition(
            self._tasks, "bundle"
        ).sortWithinPartitions("bundle")
        return partitioned_df.mapInArrow(
            put_partition, "path string, body string, attempts bigint"
        )

    def put(self, documents_df: DataFrame) -> None:
        """Write documents with distinct paths, in any order; a null body deletes the document."""
        self.receipts(documents_df).write.format("noop").mode("append").save()

    def upsert(self, documents_df: DataFrame) -> None:
        """Write documents in ``kind`` order: hourly, then live, then deletes."""
        documents_df, metrics = materialize_with_metrics(
            documents_df.select("path", "kind", "body"), kinds="collect_set(kind)"
        )
        self._put_in_order(documents_df, metrics["kinds"])

    def replace(self, root: str, documents_df: DataFrame, rescan: bool = False) -> None:
        """Replace all documents under ``root`` with ``documents_df``.

        The diff is materialized before the first write and stale documents are deleted last, so readers
        never see an emptied store. Unchanged documents are skipped, so a rerun resumes where an
        interrupted run stopped. Empty input leaves the store unchanged.

        The diff uses the root's manifest, provided nothing has been written since it was saved.
        Otherwise the store is scanned. Set ``rescan`` to force a scan after external changes.
        """
        prefix = root_prefix(root)
        valid_roots = self._trusted()
        manifest = Table(
            self.spark,
            f"{self.manifests}/{root.encode().hex()}",
            "path string, digest bigint",
        )
        use_manifest = root in valid_roots and not rescan
        existing_df = manifest.read() if use_manifest else _digests(self.read(root))
        is_unchanged = "body IS NOT NULL AND xxhash64(body) = digest"
        diff_df = documents_df.join(existing_df, "path", "full").selectExpr(
            "path",
            "body",
            f"IF({is_unchanged}, NULL, coalesce(kind, '{STALE}')) AS kind",
        )
        diff_df, metrics = materialize_with_metrics(
            diff_df, wanted="count(body)", kinds="collect_set(kind)"
        )
        if not metrics["wanted"] or (use_manifest and not metrics["kinds"]):
            return
        self._trust([])
        self._put_in_order(diff_df, metrics["kinds"])
        if self.manifests:
            manifest.replace(_digests(diff_df.filter("body IS NOT NULL")))
            disjoint_roots = (
                other
                for other in valid_roots
                if not (prefix.startswith(f"{other}/") or other.startswith(prefix))
            )
            self._trust([root, *disjoint_roots])

    @property
    def _tasks(self) -> int:
        return self.connections or self.spark.sparkContext.defaultParallelism

    def _put_in_order(self, documents_df: DataFrame, kinds: list[str]) -> None:
        for kind in _PUT_ORDER:
            if kind in kinds:
                self.put(documents_df.filter(col("kind") == kind))

    def _trusted(self) -> list[str]:
        """Return the roots whose manifests are up to date."""
        text = (
            Location(self.spark, f"{self.manifests}/_trusted").read_text()
            if self.manifests
            else ""
        )
        return json.loads(text) if text.endswith("\n") else []

    def _trust(self, roots: list[str]) -> None:
        if roots != self._trusted():
            Location(self.spark, f"{self.manifests}/_trusted").write_text(
                json.dumps(roots) + "\n"
            )

    def _scan(
        self,
        root: str | None,
        read_shard: Callable[[str], Iterable[tuple]],
        columns: list[str],
    ) -> DataFrame:
        transport = self.transport
        prefix = "" if root is None else root_prefix(root)

        def list_shards(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shards in batched(transport.shards(prefix), _ROWS_PER_BATCH):
                yield pa.record_batch({"shard": shards})

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = (
                shard for batch in batches for shard in batch["shard"].to_pylist()
            )
            for chunk in batched(
                chain.from_iterable(map(read_shard, shards)), _ROWS_PER_BATCH
            ):
                yield pa.record_batch(dict(zip(columns, zip(*chunk))))

        return (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(list_shards, "shard string")
            .repartition(self._tasks, "shard")
            .mapInArrow(
                scan_shards, ", ".join(f"{column} string" for column in columns)
            )
            .filter(col("path").startswith(prefix))
        )


def _digests(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr("path", "xxhash64(body) AS digest")
