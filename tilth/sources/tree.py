"""Read and write JSON tree exports, nested as device name -> hour label -> sensor -> value.

An export is a folder of JSON Lines files with one ``{"nodename", "body"}`` record per top-level node,
so Spark can read it in parallel. Bodies are untrusted input, and malformed ones never raise an error.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    lit,
    map_entries,
    posexplode_outer,
    regexp_extract,
)

from tilth.config import CLOCK_SHIFT_HOURS, DOCUMENT_ROOT, HOURLY_NODE
from tilth.files import Location
from tilth.functions.clock import label_start, shift_time
from tilth.functions.json_text import (
    parse_object_members,
    tag_strings,
    untag,
    untag_strings,
)
from tilth.scratch import materialize_with_metrics
from tilth.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_SKIPPED_METRICS = (
    "count_if(hour_key IS NULL) AS bodies",
    "count(hour_key) FILTER (WHERE hour_start IS NULL) AS keys",
    "max(coalesce(hour_key, nodename)) FILTER (WHERE hour_start IS NULL) AS example",
)


def write_tree(nodes: DataFrame, path: str) -> None:
    nodes.select("nodename", "body").write.mode("overwrite").json(path)


def read_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of an export, returning an empty DataFrame if the path does not exist."""
    if not Location(spark, path).exists():
        return spark.createDataFrame([], SCHEMAS["stored_tree"])
    return spark.read.schema(SCHEMAS["stored_tree"]).json(path)


def read_tree_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read nodes from store dumps, where each file is a JSON object mapping names to nodes.

    Each file is parsed by a single task, so large trees should be split across many files. A truncated
    or non-object file produces one node with a null body, named after the file.
    """
    if not Location(spark, path).exists():
        return spark.createDataFrame([], SCHEMAS["stored_tree"])
    fallback_node = create_map(
        concat(lit("s"), "_metadata.file_name"), lit(None).cast("string")
    )
    nodes = explode(
        coalesce(parse_object_members(tag_strings(col("value"))), "unreadable")
    )
    return (
        spark.read.text(path, wholetext=True)
        .select("value", fallback_node.alias("unreadable"))
        .select(nodes.alias("name", "node"))
        .select(
            untag(col("name")).alias("nodename"),
            untag_strings(col("node")).alias("body"),
        )
    )


def parse_stored_keys(paths: DataFrame, root: str = DOCUMENT_ROOT) -> DataFrame:
    """Parse hourly document paths into `parse_tree_keys` rows without payloads. Names may contain slashes."""
    pattern = rf"(?s)\A{re.escape(root)}/(.*)/{HOURLY_NODE}/([^/]*)\z"
    name, key = (regexp_extract("path", pattern, group) for group in (1, 2))
    keys = paths.filter(col("path").rlike(pattern)).select(
        name.alias("nodename"), key.alias("hour_key")
    )
    return keys.withColumn("hour_start", label_start(col("hour_key")))


def parse_tree_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per node and key, with ``hour_key``, ``hour_start`` and the tagged ``payload``.

    ``hour_start`` is null if the key is not a valid hour label. Duplicate keys keep the last occurrence.
    A node whose body is not a valid JSON object produces a single row with a null key.
    """
    members = parse_object_members(tag_strings(col("body")))
    entries = coalesce(map_entries(members), array(lit(None)))
    return (
        nodes.select("nodename", posexplode_outer(entries).alias("place", "member"))
        .filter("place IS NOT NULL")
        .groupBy("nodename", untag(col("member.key")).alias("hour_key"))
        .agg(expr("max_by(member.value, place) AS payload"))
        .withColumn("hour_start", label_start(col("hour_key")))
    )


def find_tree_problems(keys: DataFrame) -> DataFrame:
    """Return a row for each malformed body or key, with the reason in ``problem``."""
    problem_expr = "IF(hour_key IS NULL, 'malformed_body', 'malformed_key') AS problem"
    return keys.filter("hour_start IS NULL").selectExpr(
        "nodename", "hour_key", problem_expr
    )


def extract_tree_values(keys: DataFrame) -> DataFrame:
    """Return one row per top-level numeric field in the payload of each valid hour label."""
    hour_cols = ("nodename", "hour_key", "hour_start")
    fields = posexplode_outer(parse_object_members(col("payload"))).alias(
        "place", "field", "text"
    )
    return (
        keys.filter("hour_start IS NOT NULL")
        .select(*hour_cols, fields)
        .groupBy(*hour_cols, untag(col("field")).alias("sensordescription"))
        .agg(expr("max_by(try_cast(text AS double), place) AS value"))
        .filter("value IS NOT NULL")
    )


def summarise_cursor(
    keys: DataFrame, shift_hours: int = CLOCK_SHIFT_HOURS
) -> DataFrame:
    """Return one row with the latest hour start in report and source time, plus valid and invalid key counts."""
    latest_start = F.max("hour_start")
    return keys.agg(
        latest_start.alias("latest_start"),
        shift_time(latest_start, -shift_hours).alias("source_time"),
        expr("count(hour_start) AS good_keys"),
        expr("count(hour_key) - count(hour_start) AS bad_keys"),
    )


def find_cursor(keys: DataFrame) -> datetime | None:
    """Return the latest hour start, if any, and log a warning about skipped bodies and keys."""
    cursor, *metrics = keys.selectExpr("max(hour_start)", *_SKIPPED_METRICS).first()
    _log_skipped(*metrics)
    return cursor


def find_cursors_by_name(keys: DataFrame) -> DataFrame:
    """Return the cursor for each ``nodename`` as ``latest_start``. See `find_cursor`."""
    cursors = keys.groupBy("nodename").agg(
        *map(expr, ("max(hour_start) AS latest_start", *_SKIPPED_METRICS))
    )
    cursors, metrics = materialize_with_metrics(
        cursors, bodies="sum(bodies)", keys="sum(keys)", example="max(example)"
    )
    _log_skipped(**metrics)
    return cursors.select("nodename", "latest_start")


def _log_skipped(bodies: int | None, keys: int | None, example: str | None) -> None:
    if bodies or keys:
        log.warning(
            "skipped %d malformed bodies and %d keys, such as %r", bodies, keys, example
        )
