"""Query the published JSON tree for its cursor, contents and publishing backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tilth.config import CLOCK_SHIFT_HOURS
from tilth.functions.clock import shift_time
from tilth.operators.readings import join_readings
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.sinks.tables import write_table
from tilth.sources.tables import Telemetry, read_table
from tilth.sources.tree import (
    summarise_cursor,
    find_cursor,
    read_tree,
    parse_tree_keys,
    find_tree_problems,
    extract_tree_values,
    write_tree,
)


def latest_cursor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
) -> DataFrame:
    """Export the stored tree as JSON files and find the latest parseable hour label in them."""
    output = output or new_scratch_path(spark, "tree")
    write_tree(read_table(spark, data_dir, "stored_tree"), output)
    return summarise_cursor(parse_tree_keys(read_tree(spark, output)), shift_hours)


def explode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per key of the stored tree's object nodes, with the start time if it is an hour label."""
    keys = parse_tree_keys(read_table(spark, data_dir, "stored_tree"))
    return keys.filter("hour_key IS NOT NULL").drop("payload")


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined readings that a refresh from the stored tree's cursor would fetch."""
    cursor = find_cursor(parse_tree_keys(read_table(spark, data_dir, "stored_tree")))
    return join_readings(Telemetry.from_parquet(spark, data_dir).after(cursor))


@scratch_scope()
def flatten_stored_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tree's numeric values to the ``values`` table and skipped entries to ``problems``."""
    output = output or new_scratch_path(spark, "flat-tree")
    keys = materialize(parse_tree_keys(read_table(spark, data_dir, "stored_tree")))
    write_table(find_tree_problems(keys), f"{output}/problems")
    return write_table(extract_tree_values(keys), f"{output}/values")


def compute_backlog(
    tree: DataFrame, devices: DataFrame, devicedata: DataFrame, shift_hours: int
) -> DataFrame:
    """Return each device's last published hour, pending message count, and how many a shared cursor skips."""
    node_cursors = parse_tree_keys(tree).groupBy(col("nodename").alias("devicename"))
    node_cursors = materialize(
        node_cursors.agg(expr("max(hour_start) AS latest_start"))
    )
    device_cursors = devices.join(node_cursors, "devicename", "left").select(
        "deviceid", "latest_start"
    )
    shared_cursor = node_cursors.agg(F.max("latest_start")).scalar()

    event_time = col("devicetimestamp")
    latest_start = col("latest_start")
    is_pending = event_time.isNotNull() & (
        latest_start.isNull() | (shift_time(event_time, shift_hours) >= latest_start)
    )
    # Spark can split a skewed device's partition in an inner join, but not on the right side of a
    # left join. The union adds back the devices without messages.
    return (
        device_cursors.join(devicedata, "deviceid")
        .unionByName(device_cursors, allowMissingColumns=True)
        .withColumns(
            {
                "pending": is_pending,
                "skipped": is_pending & (event_time <= shared_cursor),
            }
        )
        .groupBy("deviceid", "latest_start")
        .agg(expr("count_if(pending) AS pending"), expr("count_if(skipped) AS skipped"))
    )


def device_backlog(
    spark: SparkSession, data_dir: str, shift_hours: int = CLOCK_SHIFT_HOURS
) -> DataFrame:
    """Report each device's publishing progress and pending message count."""
    tables = ("stored_tree", "devices", "devicedata")
    return compute_backlog(
        *(read_table(spark, data_dir, table) for table in tables), shift_hours
    )
