"""Convert hourly and live rows to JSON documents keyed by path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    sort_array,
    transform,
)

from tilth.config import DECIMALS, DOCUMENT_ROOT, HOURLY_NODE, LIVE_NODE
from tilth.functions.clock import hour_label
from tilth.functions.json_text import (
    join_json_members,
    build_json_object,
    quote_json_string,
    serialize_readings,
)
from tilth.functions.numbers import round_reading
from tilth.operators.cleaning import NAMED_DEVICE_KEY, FillScope, clean
from tilth.operators.wide import HOUR, WideFrame, pivot_readings_with_names
from tilth.scratch import materialize
from tilth.sources.tables import Telemetry

HOURLY = "hourly"
LIVE = "live"
STALE = "stale"


def root_prefix(root: str) -> str:
    """Validate ``root`` and return the prefix shared by all paths under it."""
    if any(segment in ("", ".", "..") for segment in root.split("/")):
        raise ValueError(f"not a document root: {root!r}")
    return f"{root}/"


def document_path(root: str, device_name: Column, hour: Column) -> Column:
    """Return the hourly document path, or the live document path where ``hour`` is null."""
    suffix = coalesce(
        concat(lit(f"/{HOURLY_NODE}/"), hour_label(hour)), lit(f"/{LIVE_NODE}")
    )
    return concat(lit(root_prefix(root)), device_name, suffix)


def compute_hourly_and_live(
    telemetry: Telemetry, scope: FillScope
) -> tuple[WideFrame, WideFrame]:
    """Clean the readings once and return each device's hourly means and latest row."""
    cleaned = clean(pivot_readings_with_names(telemetry).settled(), scope)
    max_timestamp_expr = "max(devicetimestamp) AS devicetimestamp"
    hourly = cleaned.with_hour().aggregate(
        [*NAMED_DEVICE_KEY, HOUR],
        "avg({s}) AS {s}",
        "max_by({s}, devicetimestamp) AS {s}_latest",
        also=max_timestamp_expr,
    )
    hourly = hourly.with_rows(materialize(hourly.rows))
    return hourly, hourly.aggregate(
        NAMED_DEVICE_KEY,
        f"max_by({{s}}_latest, {HOUR}) AS {{s}}",
        also=max_timestamp_expr,
    )


def deduplicate_by_name(devices: WideFrame, *keys: str) -> WideFrame:
    """Deduplicate by device name and ``keys``, taking all values from the row with the highest device id."""
    return devices.aggregate(["devicename", *keys], "max_by({s}, deviceid) AS {s}")


def readings_map(readings: WideFrame, decimals: int = DECIMALS) -> Column:
    """Return a row's published values as a map from sensor description to rounded value, omitting nulls."""
    descriptions = lit([sensor.description for sensor in readings.sensors])
    rounded = map_from_arrays(
        descriptions,
        transform(readings.values(), lambda value: round_reading(value, decimals)),
    )
    return map_filter(rounded, lambda _, value: value.isNotNull())


def to_documents(
    readings: WideFrame, root: str = DOCUMENT_ROOT, decimals: int = DECIMALS
) -> DataFrame:
    """Return one row per path with ``path``, ``kind``, ``body``, ``devicename`` and the hour (null for live rows)."""
    descriptions = [sensor.description for sensor in readings.sensors]
    return deduplicate_by_name(readings, HOUR).rows.select(
        document_path(root, col("devicename"), col(HOUR)).alias("path"),
        expr(f"IF({HOUR} IS NULL, '{LIVE}', '{HOURLY}') AS kind"),
        serialize_readings(descriptions, readings.values(), decimals).alias("body"),
        "devicename",
        HOUR,
    )


def build_documents(
    telemetry: Telemetry, scope: FillScope = FillScope.GLOBAL, root: str = DOCUMENT_ROOT
) -> DataFrame:
    """Build the hourly and live documents for every device."""
    hourly, live = compute_hourly_and_live(telemetry, scope)
    combined = hourly.with_rows(
        hourly.rows.unionByName(live.rows, allowMissingColumns=True)
    )
    return to_documents(combined, root, telemetry.fleet.decimals)


def build_device_trees(documents_df: DataFrame) -> DataFrame:
    """Nest the documents for each device name into one JSON string, with hour labels in ascending order.

    A tree has one member per clock hour, regardless of how many readings or devices share the name.
    """
    member = concat(quote_json_string(hour_label(col(HOUR))), lit(":"), col("body"))
    hourly_json = join_json_members(sort_array(collect_list(member)))
    live_json = expr(f"max(body) FILTER (WHERE kind = '{LIVE}')")
    return documents_df.groupBy("devicename").agg(
        count(HOUR).alias("hours"),
        build_json_object({HOURLY_NODE: hourly_json, LIVE_NODE: live_json}).alias(
            "body"
        ),
    )
