"""Standalone plans for each cleaning step: join, pivot, ordering, gap filling and range repair."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tilth.config import SOIL_SENSORS
from tilth.files import Location
from tilth.functions.clock import duration_seconds
from tilth.functions.numbers import nan_to_null
from tilth.operators.catalogue import Sensor
from tilth.operators.cleaning import (
    NAMED_DEVICE_KEY,
    FillScope,
    build_fill_timeline,
    resolve_cells,
)
from tilth.operators.joins import skew_join
from tilth.operators.readings import (
    INSTANT_KEY,
    READING_KEY,
    join_readings,
    get_usable_messages,
)
from tilth.operators.timeline import Scan, Timeline, following, previous, sum_before
from tilth.operators.wide import (
    HOUR,
    RangeRuleTemplate,
    WideFrame,
    pivot_device_readings,
    build_device_timeline,
    pivot_readings_with_names,
)
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.sinks.tables import write_by_day
from tilth.sources.tables import Telemetry


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a matching sensor, message and device, including names and the raw timestamp."""
    return join_readings(Telemetry.from_parquet(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the joined readings on all columns except ``seq`` and count the copies of each."""
    joined = join_readings(Telemetry.from_parquet(spark, data_dir))
    dedup_columns = joined.drop("seq").columns
    return (
        joined.withColumn("value", nan_to_null(col("value")) + 0.0)
        .groupBy(*dedup_columns)
        .agg(expr("min(seq) AS first_seq"), expr("count(*) AS copies"))
        .select("first_seq", *dedup_columns, "copies")
    )


@scratch_scope()
def pivot_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per device and timestamp, with a column per sensor description found in the data.

    ``_columns.json`` in the table directory maps descriptions to column names. The returned DataFrame
    has the seven soil sensor columns and a count of the other sensors with a value.
    """
    pivoted = (
        pivot_readings_with_names(Telemetry.from_parquet(spark, data_dir))
        .settled()
        .with_hour()
    )
    keys = (*NAMED_DEVICE_KEY, "devicetimestamp", HOUR)
    sensor_columns = {sensor.description: str(sensor) for sensor in pivoted.sensors}
    output = output or new_scratch_path(spark, "wide")
    stored = write_by_day(
        pivoted.rows.selectExpr(*keys, *sensor_columns.values()), output, HOUR
    )
    Location(spark, f"{output}/_columns.json").write_text(
        json.dumps(sensor_columns, indent=2)
    )

    soil_exprs = [
        f"double({sensor_columns.pop(name, 'NULL')}) AS {Sensor(name).slug}"
        for name in SOIL_SENSORS
    ]
    other_count_sql = " + ".join(
        ["0L", *(f"int({column} IS NOT NULL)" for column in sensor_columns.values())]
    )
    return stored.selectExpr(*keys, *soil_exprs, f"{other_count_sql} AS other_sensors")


def ordered_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-device row numbers to distinct (device, timestamp) pairs in gap-filling order."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    device_timestamps = materialize(
        telemetry.fleet.with_names(get_usable_messages(telemetry).distinct())
    )
    device_counts = materialize(device_timestamps.groupBy(*NAMED_DEVICE_KEY).count())
    name_timeline = Timeline.fit(
        device_counts, ["devicename"], "deviceid", chained=True
    )
    offsets = materialize(
        name_timeline.scan(device_counts, {"offset": sum_before("count")}).select(
            "deviceid", "offset"
        )
    )
    numbered = build_fill_timeline(
        WideFrame(device_timestamps, []), FillScope.DEVICE
    ).scan(
        skew_join(device_timestamps, offsets, ["deviceid"]),
        {"earlier": sum_before("1")},
    )
    return numbered.selectExpr(
        "deviceid",
        "devicename",
        "devicetimestamp",
        "offset + earlier + 1 AS position",
        "earlier + 1 AS device_position",
    )


def fill_cells(
    pivoted: WideFrame, scope: FillScope, neighbour_scan: Callable[[str], Scan]
) -> DataFrame:
    """Fill null cells with the raw value found by ``neighbour_scan`` and record each value's source reading."""
    reading_sql = (
        "IF({s} IS NULL, NULL, struct({s} AS value, deviceid, devicetimestamp))"
    )
    with_neighbours = pivoted.scan(
        build_fill_timeline(pivoted, scope), neighbour=neighbour_scan(reading_sql)
    )
    return with_neighbours.derive(
        source=f"coalesce({reading_sql}, {{s}}_neighbour)"
    ).unpivot(
        INSTANT_KEY,
        value="{s}_source.value",
        source_deviceid="{s}_source.deviceid",
        source_time="{s}_source.devicetimestamp",
    )


def backward_fill(
    spark: SparkSession, data_dir: str, scope: FillScope = FillScope.GLOBAL
) -> DataFrame:
    """Fill each gap with the sensor's next raw value and record the source reading."""
    return fill_cells(
        pivot_readings_with_names(Telemetry.from_parquet(spark, data_dir)).settled(),
        scope,
        following,
    )


def forward_fill(
    spark: SparkSession, data_dir: str, scope: FillScope = FillScope.GLOBAL
) -> DataFrame:
    """Fill each gap with the sensor's previous raw value and record the source reading."""
    return fill_cells(
        pivot_readings_with_names(Telemetry.from_parquet(spark, data_dir)).settled(),
        scope,
        previous,
    )


def repair_range(
    spark: SparkSession, data_dir: str, scope: FillScope = FillScope.GLOBAL
) -> DataFrame:
    """Apply the range rules without backward filling, so no cell takes its value from a later reading."""
    pivoted = pivot_readings_with_names(
        Telemetry.from_parquet(spark, data_dir)
    ).settled()
    with_previous = pivoted.scan(
        build_fill_timeline(pivoted, scope),
        previous=previous(RangeRuleTemplate("{s.accepted}")),
    )
    return resolve_cells(with_previous.derive(next="double(NULL)")).unpivot(
        INSTANT_KEY, value="{s}", origin="{s}_origin"
    )


def forward_fill_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each sensor's raw values per device and report the age of each value."""
    telemetry = Telemetry.from_parquet(spark, data_dir)
    measured_at_sql = "IF({s} IS NULL, NULL, devicetimestamp)"
    cells = (
        pivot_device_readings(telemetry)
        .scan(
            build_device_timeline(telemetry),
            last=previous("{s}"),
            last_at=previous(measured_at_sql),
            next=following("{s}"),
        )
        .unpivot(
            INSTANT_KEY,
            value="coalesce({s}, {s}_last)",
            measured_at=f"coalesce({measured_at_sql}, {{s}}_last_at)",
            next="{s}_next",
        )
    )
    age_seconds = duration_seconds(expr("devicetimestamp - measured_at")).alias(
        "age_seconds"
    )
    return cells.filter("value IS NOT NULL OR next IS NOT NULL").select(
        *READING_KEY, "value", age_seconds
    )
