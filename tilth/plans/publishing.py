"""Publish hourly and live documents to a key-value store."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from tilth.config import ALLOWED_DEVICES, DOCUMENT_ROOT
from tilth.files import Location
from tilth.functions.clock import floor_hour
from tilth.operators.cleaning import FillScope
from tilth.operators.documents import build_documents, document_path, root_prefix
from tilth.operators.readings import get_usable_messages
from tilth.operators.wide import HOUR
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.sinks.journal import DeliveryJournal
from tilth.sinks.store import DocumentStore
from tilth.sinks.transports import FaultInjectingTransport
from tilth.sources.tables import Telemetry, has_table, read_table
from tilth.sources.tree import (
    find_cursor,
    read_tree,
    parse_stored_keys,
    parse_tree_keys,
    write_tree,
)


@scratch_scope()
def refresh_all(
    telemetry: Telemetry,
    store: DocumentStore,
    root: str = DOCUMENT_ROOT,
    devices: Iterable[int] | None = None,
    scope: FillScope = FillScope.GLOBAL,
    rescan: bool = False,
) -> None:
    """Rebuild the documents of all devices, or the listed ones, and replace everything under ``root``."""
    store.replace(
        root, build_documents(telemetry.only_devices(devices), scope, root), rescan
    )


def refresh_from_cursor(
    telemetry: Telemetry,
    tree: DataFrame | None,
    store: DocumentStore,
    root: str = DOCUMENT_ROOT,
    scope: FillScope = FillScope.GLOBAL,
) -> DataFrame:
    """Upsert and return the documents for messages after the cursor, the tree's latest hour label.

    If ``tree`` is None, labels are listed from the store. If there is no label, all messages are
    processed. The cursor is in report time but is compared with device time, it is shared by all
    devices, and gap filling ignores data before it. This mode exists for deployments that depend on
    that behaviour; use `refresh_incrementally` to avoid data loss.
    """
    keys = (
        parse_stored_keys(store.paths(root), root)
        if tree is None
        else parse_tree_keys(tree)
    )
    documents = materialize(
        build_documents(telemetry.after(find_cursor(keys)), scope, root)
    )
    store.upsert(documents)
    return documents


def plan_changes(
    telemetry: Telemetry, stored_documents: DataFrame, root: str = DOCUMENT_ROOT
) -> DataFrame:
    """Return the paths that `refresh_all` would add, replace or delete, without running the cleaning step."""
    hour_or_live = explode(array(floor_hour(col("devicetimestamp")), lit(None))).alias(
        HOUR
    )
    target_paths = (
        telemetry.fleet.with_names(
            get_usable_messages(telemetry).select("deviceid", hour_or_live).distinct()
        )
        .groupBy(document_path(root, col("devicename"), col(HOUR)).alias("path"))
        .agg(expr("max(deviceid) AS deviceid"), expr("count(*) AS claims"))
    )
    existing = stored_documents.filter(col("path").startswith(root_prefix(root)))
    return target_paths.join(
        existing.selectExpr("path", "true AS stored"), "path", "full"
    ).selectExpr(
        "path",
        "CASE WHEN claims IS NULL THEN 'delete' WHEN stored THEN 'replace' ELSE 'add' END AS change",
        "deviceid",
        "coalesce(claims, 0) AS claims",
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: FillScope = FillScope.GLOBAL,
) -> DataFrame:
    """Rebuild all documents in a folder store seeded from ``stored_documents``."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    store = open_or_restore_store(
        spark, data_dir, output or new_scratch_path(spark, "full-refresh")
    )
    refresh_all(telemetry, store, scope=scope)
    return store.read(DOCUMENT_ROOT)


def full_refresh_device(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all documents with per-device gap filling."""
    return full_refresh(spark, data_dir, output, FillScope.DEVICE)


def allow_list_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    devices: Iterable[int] = ALLOWED_DEVICES,
) -> DataFrame:
    """Publish documents to a folder store for the allow-listed devices only."""
    store = DocumentStore.in_folder(
        spark, output or new_scratch_path(spark, "allow-list")
    )
    refresh_all(Telemetry.from_parquet(spark, data_dir), store, devices=devices)
    return store.read(DOCUMENT_ROOT)


def cursor_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `refresh_from_cursor` on the stored tree and documents, and flag the documents it wrote."""
    output = output or new_scratch_path(spark, "cursor-refresh")
    store = open_or_restore_store(spark, data_dir, f"{output}/store")
    if has_table(spark, data_dir, "stored_tree"):
        write_tree(read_table(spark, data_dir, "stored_tree"), f"{output}/tree")
    tree = read_tree(spark, f"{output}/tree")
    written = refresh_from_cursor(Telemetry.from_parquet(spark, data_dir), tree, store)
    return (
        store.read()
        .join(written.select("path", "kind"), "path", "left")
        .selectExpr("path", "body", "kind IS NOT NULL AS written")
    )


def resume_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all documents through a transport that fails some puts, stopping and resuming once."""
    output = output or new_scratch_path(spark, "resume-publish")
    store = DocumentStore.in_folder(spark, f"{output}/store")
    flaky_store = replace(
        store, transport=FaultInjectingTransport(store.transport), backoff_seconds=0
    )
    journal = DeliveryJournal(spark, f"{output}/journal")
    documents = materialize(build_documents(Telemetry.from_parquet(spark, data_dir)))
    for stop_after in (1, None):
        journal.deliver(documents, flaky_store, hourly_waves=2, stop_after=stop_after)
    return (
        store.read()
        .join(documents.select("path", "kind"), "path", "left")
        .join(journal.attempts(), "path", "left")
        .select("path", "kind", "body", "attempts")
    )


def publish_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full refresh against ``stored_documents``."""
    stored_documents = read_table(spark, data_dir, "stored_documents")
    return plan_changes(Telemetry.from_parquet(spark, data_dir), stored_documents)


def open_or_restore_store(
    spark: SparkSession, data_dir: str, path: str
) -> DocumentStore:
    """Open the folder store at ``path``, seeding it from ``stored_documents`` on first use."""
    store = DocumentStore.in_folder(spark, path)
    restore_marker = Location(spark, f"{path}/_restored")
    if not restore_marker.exists():
        store.put(read_table(spark, data_dir, "stored_documents"))
        restore_marker.write_text("")
    return store
