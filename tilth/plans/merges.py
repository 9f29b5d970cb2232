"""Merge the delivery feed into stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilth.operators.readings import INSTANT_KEY, READING_KEY, SERIES_KEY
from tilth.operators.wide import WideFrame, pivot_device_readings, pivot_feed_readings
from tilth.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from tilth.sinks.state import StateTable
from tilth.sinks.tables import (
    DAY,
    Table,
    partition_filter,
    repartition_by_day,
    partition_values_sql,
)
from tilth.sources.tables import Telemetry, read_table


def readings_table(spark: SparkSession, path: str) -> Table:
    """Return the readings table, partitioned by day and load ID so that loads never rewrite existing files."""
    schema = (
        "deviceid bigint, devicetimestamp timestamp_ntz, sensordescription string, value double, "
        f"origin string, {DAY} date, load_id string"
    )
    return Table(spark, path, schema, (DAY, "load_id"))


def _to_load_rows(instants: WideFrame, origin: str) -> DataFrame:
    audit_columns = {"origin": lit(origin), "load_id": lit(uuid.uuid4().hex)}
    by_day = instants.with_rows(repartition_by_day(instants.rows, "devicetimestamp"))
    return by_day.readings([*INSTANT_KEY, DAY]).withColumns(audit_columns)


@scratch_scope()
def insert_new_readings(
    table: Table, instants: WideFrame, origin: str = "feed"
) -> None:
    """Insert readings whose key is not in the table, scanning only the affected day partitions."""
    incoming, metrics = materialize_with_metrics(
        _to_load_rows(instants, origin), days=partition_values_sql(DAY)
    )
    existing = table.read().filter(partition_filter(DAY, metrics["days"]))
    table.replace_partitions(incoming.join(existing, list(READING_KEY), "left_anti"))


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the readings, then merge in the feed, keeping the first value for each reading key."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    table = readings_table(spark, output or new_scratch_path(spark, "history"))
    table.replace(
        _to_load_rows(pivot_device_readings(telemetry), "history"), rebalance=False
    )
    feed = read_table(spark, data_dir, "reading_feed")
    insert_new_readings(table, pivot_feed_readings(feed, telemetry.fleet))
    return table.read().drop(*table.partition_by)


def last_valid_table(spark: SparkSession, path: str) -> StateTable:
    """Return the state table holding each series' last valid reading and its ``change`` type."""
    schema = "deviceid bigint, sensordescription string, devicetimestamp timestamp_ntz, value double, change string"
    return StateTable(spark, path, schema, "deviceid", SERIES_KEY)


def get_last_valid_readings(instants: WideFrame) -> DataFrame:
    """Return the latest finite, in-range reading for each device and sensor description."""
    latest = instants.valid().aggregate(
        ["deviceid"],
        "max_by({s}, devicetimestamp) FILTER (WHERE {s} IS NOT NULL) AS {s}",
        "max(devicetimestamp) FILTER (WHERE {s} IS NOT NULL) AS {s}_at",
    )
    return latest.readings(["deviceid"], devicetimestamp="{s}_at")


@scratch_scope()
def merge_last_valid(table: StateTable, instants: WideFrame) -> None:
    """Upsert each series' latest valid reading if it is newer than any stored one. Only changed rows are written."""
    batch_id = table.batches()
    incoming = materialize(get_last_valid_readings(instants))
    existing = table.lookup(batch_id, incoming, SERIES_KEY).selectExpr(
        *SERIES_KEY, "devicetimestamp AS stored_at"
    )
    changes, metrics = materialize_with_metrics(
        incoming.join(existing, list(SERIES_KEY), "left")
        .filter("stored_at IS NULL OR devicetimestamp > stored_at")
        .selectExpr("*", "IF(stored_at IS NULL, 'inserted', 'updated') AS change"),
        rows="count(*)",
    )
    if metrics["rows"]:
        table.save(batch_id, changes)


def live_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sensor's last valid reading, then merge in the delivery feed."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    table = last_valid_table(spark, output or new_scratch_path(spark, "last-valid"))
    initial_state = get_last_valid_readings(pivot_device_readings(telemetry))
    table.save(
        table.batches(),
        initial_state.withColumn("change", lit("unchanged")),
        complete=True,
    )
    feed = read_table(spark, data_dir, "reading_feed")
    merge_last_valid(table, pivot_feed_readings(feed, telemetry.fleet))
    return table.read()
