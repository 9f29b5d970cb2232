"""Incrementally update published documents and the hourly table with new and late-arriving readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilth.config import DOCUMENT_ROOT
from tilth.functions.numbers import means_differ
from tilth.operators.joins import filter_by_keys
from tilth.operators.wide import DEVICE_HOUR_KEY, HOUR
from tilth.plans.history import (
    Commit,
    History,
    prepare_feed_readings,
    prepare_stored_readings,
)
from tilth.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from tilth.sinks.store import DocumentStore
from tilth.sinks.tables import (
    DAY,
    Table,
    partition_filter,
    repartition_by_day,
    with_day,
)
from tilth.sources.tables import Telemetry, read_table

_HOURLY_KEY = (*DEVICE_HOUR_KEY, "sensordescription")


@scratch_scope()
def refresh_incrementally(
    telemetry: Telemetry,
    store: DocumentStore,
    state_dir: str,
    feed: DataFrame | None = None,
    root: str = DOCUMENT_ROOT,
) -> bool:
    """Publish the changes since the last run and return whether there were any.

    An empty ``state_dir`` triggers a full load. The result matches a full refresh with per-device
    gap filling, even if devices or rules have changed. Progress is committed after the documents
    are written, and puts are idempotent, so a run can safely be interrupted at any point.
    """
    history = History(telemetry.fleet, state_dir)
    incoming = prepare_stored_readings(
        _get_unprocessed_telemetry(telemetry, history.last_commit())
    )
    if feed is not None:
        incoming = incoming.unionByName(prepare_feed_readings(feed, telemetry.fleet))
    if revision := history.revise(incoming):
        store.upsert(revision.documents(root))
        history.commit(revision)
    return revision is not None


def _get_unprocessed_telemetry(telemetry: Telemetry, last_commit: Commit) -> Telemetry:
    """Return readings that are new since the last commit or belong to a new message, with their messages.

    ``seq`` and ``dataid`` increase in arrival order, so both filters are pushed down to the source,
    which is read once.
    """
    if last_commit.last_seq is None:
        return telemetry
    is_new_message = col("dataid") > last_commit.last_dataid
    processed_dataid_sql = f"IF(dataid <= {last_commit.last_dataid:d}, dataid, NULL)"
    readings, late_dataid_range = materialize_with_metrics(
        telemetry.sensordata.filter(
            (col("seq") > last_commit.last_seq) | is_new_message
        ),
        first=f"min({processed_dataid_sql})",
        last=f"max({processed_dataid_sql})",
    )
    message_filter = is_new_message | col("dataid").between(
        lit(late_dataid_range["first"]), lit(late_dataid_range["last"])
    )
    return Telemetry(
        telemetry.fleet, telemetry.devicedata.filter(message_filter), readings
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored readings, apply the delivery feed in a second run, and return the store's contents."""
    output = output or new_scratch_path(spark, "incremental-refresh")
    telemetry = Telemetry.from_parquet(spark, data_dir)
    store = DocumentStore.in_folder(spark, f"{output}/store")
    for feed in (None, read_table(spark, data_dir, "reading_feed")):
        refresh_incrementally(telemetry, store, f"{output}/state", feed)
    return store.read()


def rename_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish, refresh with the feed and updated devices and rules, and return each path's old and new body."""
    output = output or new_scratch_path(spark, "rename-refresh")
    telemetry = Telemetry.from_parquet(spark, data_dir)
    store = DocumentStore.in_folder(spark, f"{output}/store")
    refresh_incrementally(telemetry, store, f"{output}/state")
    old_documents = materialize(store.read().withColumnRenamed("body", "old_body"))

    updated_tables = {
        table: read_table(spark, data_dir, f"{table}_next")
        for table in ("devices", "range_rules")
    }
    updated_telemetry = replace(
        telemetry, fleet=replace(telemetry.fleet, **updated_tables)
    )
    refresh_incrementally(
        updated_telemetry,
        store,
        f"{output}/state",
        read_table(spark, data_dir, "reading_feed"),
    )
    return old_documents.join(store.read(), "path", "full")


def hourly_table(spark: SparkSession, path: str) -> Table:
    """Return the table of cleaned hourly means, with each row's last ``change`` and previous mean."""
    schema = (
        f"deviceid bigint, {HOUR} timestamp_ntz, sensordescription string, mean_value double, "
        f"old_mean double, change string, {DAY} date"
    )
    return Table(spark, path, schema, (DAY,))


@scratch_scope()
def upsert_hourly_means(history: History, offered: DataFrame, table: Table) -> None:
    """Add readings to the history and upsert their hourly means, rewriting only the changed day partitions."""
    revision = history.revise(offered, dense=True)
    if revision is None:
        return

    def unpivot_means(hourly_rows: DataFrame) -> DataFrame:
        return revision.hourly.with_rows(hourly_rows).unpivot(
            [*DEVICE_HOUR_KEY, DAY], mean_value="{s}"
        )

    if revision.commit.run == 0:
        initial_means = unpivot_means(repartition_by_day(revision.hourly.rows, HOUR))
        table.replace(
            initial_means.selectExpr(
                "*", "mean_value AS old_mean", "'unchanged' AS change"
            ),
            rebalance=False,
        )
    else:
        revised = materialize(with_day(revision.hourly.rows, HOUR))
        existing = filter_by_keys(
            table.read_for_update().filter(partition_filter(DAY, revision.days)),
            revised,
            DEVICE_HOUR_KEY,
        )
        existing = existing.selectExpr(
            *_HOURLY_KEY, "mean_value AS old_mean", "true AS stored"
        )
        changes = (
            unpivot_means(revised)
            .join(existing, list(_HOURLY_KEY), "left")
            .filter(f"stored IS NULL OR {means_differ('mean_value', 'old_mean')}")
            .selectExpr("*", "IF(stored, 'updated', 'inserted') AS change")
        )
        table.upsert(changes, _HOURLY_KEY)
    history.commit(revision)


def hourly_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hourly means, upsert the delivery feed, and return each mean with its change type."""
    output = output or new_scratch_path(spark, "hourly-table")
    telemetry = Telemetry.from_parquet(spark, data_dir)
    history = History(telemetry.fleet, f"{output}/history")
    table = hourly_table(spark, f"{output}/hourly")
    feed = read_table(spark, data_dir, "reading_feed")
    for batch in (
        prepare_stored_readings(telemetry),
        prepare_feed_readings(feed, telemetry.fleet),
    ):
        upsert_hourly_means(history, batch, table)
    return table.read().drop(DAY)
