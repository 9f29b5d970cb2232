"""Readings in wide format: one row per device and timestamp, and one column per sensor.

A message carries about ten readings, so sorting and shuffling wide rows moves a tenth as many rows
as the long format would. Jobs keep the wide format for as long as possible and unpivot at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

from tilth.functions.clock import floor_hour
from tilth.operators.catalogue import Sensor, sensor_filter_sql, load_catalogue
from tilth.operators.readings import (
    HAS_VALUE,
    INSTANT_KEY,
    get_known_device_feed,
    to_report_time,
)
from tilth.operators.timeline import Scan, Timeline
from tilth.scratch import materialize_with_metrics
from tilth.sources.tables import Fleet, Telemetry

HOUR = "hourly_interval"
DEVICE_HOUR_KEY = ("deviceid", HOUR)

# Used when the sensor list is empty: it matches no readings, but keeps the column types defined.
_PLACEHOLDER_SENSOR = Sensor("", (), 0.0, 0.0)


class RangeRuleTemplate(str):
    """A SQL template that is only applied to sensors with a range rule."""


@dataclass(frozen=True)
class WideFrame:
    """A DataFrame wrapper with one column per sensor.

    Methods take SQL templates that are rendered once per `Sensor`, with ``{s}`` as the placeholder:
    ``avg({s})``, ``{s.accepted}``, or ``{s}_next`` for a derived column.
    """

    rows: DataFrame
    sensors: Sequence[Sensor]
    row_count: int | None = None

    def with_rows(self, df: DataFrame) -> WideFrame:
        return WideFrame(df, self.sensors)

    def each(self, *templates: str) -> list[str]:
        return [sql.format(s=sensor) for sql in templates for sensor in self._for(sql)]

    def values(self) -> Column:
        """Combine the sensor columns into a single array column."""
        return expr(f"array({', '.join(self.each('{s}'))})")

    def derive(self, **templates: str) -> WideFrame:
        """Add a derived column ``{s}_NAME`` for each template."""
        derived_exprs = [
            f"{sql.format(s=sensor)} AS {sensor}_{name}"
            for name, sql in templates.items()
            for sensor in self._for(sql)
        ]
        return self.with_rows(self.rows.selectExpr("*", *derived_exprs))

    def scans(self, **scans: Scan) -> dict[str, Scan]:
        """Build the per-sensor scans for the ``{s}_NAME`` columns, as one step of `Timeline.scan`."""
        return {
            f"{sensor}_{name}": replace(scan, value=scan.value.format(s=sensor))
            for name, scan in scans.items()
            for sensor in self._for(scan.value)
        }

    def scan(
        self, timeline: Timeline, *prior_steps: Mapping[str, Scan], **scans: Scan
    ) -> WideFrame:
        """Run ``prior_steps`` over the timeline, then add ``{s}_NAME`` for each scan."""
        return self.with_rows(
            timeline.scan(self.rows, *prior_steps, self.scans(**scans))
        )

    def aggregate(
        self, keys: Sequence[str | Column], *templates: str, also: str | None = None
    ) -> WideFrame:
        """Group by ``keys`` and evaluate the templates per sensor, plus the single aggregate ``also``."""
        agg_exprs = ([also] if also else []) + self.each(*templates)
        return self.with_rows(self.rows.groupBy(*keys).agg(*map(expr, agg_exprs)))

    def valid(self) -> WideFrame:
        """Replace infinite and out-of-range values with null."""
        sensor_cols = set(self.each("{s}"))
        other_cols = [
            column for column in self.rows.columns if column not in sensor_cols
        ]
        return self.with_rows(
            self.rows.selectExpr(*other_cols, *self.each("{s.valid} AS {s}"))
        )

    def complete(self) -> WideFrame:
        """Keep the rows in which every sensor has a value."""
        return self.with_rows(self.rows.dropna(subset=self.each("{s}")))

    def with_hour(self) -> WideFrame:
        return self.with_rows(
            self.rows.withColumn(HOUR, floor_hour(col("devicetimestamp")))
        )

    def hourly_means(self, device_keys: Sequence[str] = ("deviceid",)) -> WideFrame:
        """Compute the unweighted mean of each sensor's values per device and clock hour."""
        return self.with_hour().aggregate([*device_keys, HOUR], "avg({s}) AS {s}")

    def settled(self, count_template: str = "{s}") -> WideFrame:
        """Materialize and count the rows, and prune all-null sensors from the list unless none would remain."""
        count_exprs = {
            str(sensor): f"count({count_template.format(s=sensor)})"
            for sensor in self.sensors
        }
        df, metrics = materialize_with_metrics(
            self.rows, row_count="count(*)", **count_exprs
        )
        populated_sensors = [sensor for sensor in self.sensors if metrics[str(sensor)]]
        return WideFrame(df, populated_sensors or self.sensors, metrics["row_count"])

    def unpivot(self, keys: Sequence[str], **fields: str) -> DataFrame:
        """Unpivot to one row per input row and sensor, with ``keys``, ``sensordescription`` and ``fields``."""
        stack_args = ", ".join(
            ", ".join(
                [str(index), *(field.format(s=sensor) for field in fields.values())]
            )
            for index, sensor in enumerate(self.sensors)
        )
        stack_expr = (
            f"stack({len(self.sensors)}, {stack_args}) AS (_slot, {', '.join(fields)})"
        )
        descriptions = lit([sensor.description for sensor in self.sensors])
        description = get(descriptions, "_slot").alias("sensordescription")
        return self.rows.selectExpr(*keys, stack_expr).select(
            *keys, description, *fields
        )

    def readings(self, keys: Sequence[str] = INSTANT_KEY, **fields: str) -> DataFrame:
        """Unpivot and drop rows with a null ``value``, which defaults to the sensor column."""
        return self.unpivot(keys, **{"value": "{s}", **fields}).filter(
            "value IS NOT NULL"
        )

    def _for(self, template: str) -> list[Sensor]:
        return [
            s
            for s in self.sensors
            if s.ruled or not isinstance(template, RangeRuleTemplate)
        ]


def pivot_first(
    measurements: DataFrame, sensors: Sequence[Sensor], with_seq: bool = False
) -> WideFrame:
    """Pivot to one row per device and timestamp, keeping each sensor's value with the lowest ``seq``.

    Null and NaN values are ignored. Partial aggregation deduplicates before the shuffle, so each task
    emits one row per key however many duplicates it has. ``with_seq`` adds the lowest ``seq`` as ``{s}_seq``.
    """
    sensors = sensors or [_PLACEHOLDER_SENSOR]
    aggs_by_suffix = {"": "min_by(value, seq)"} | (
        {"_seq": "min(seq)"} if with_seq else {}
    )
    agg_exprs = [
        expr(
            f"{agg_sql} FILTER (WHERE {sensor_filter_sql([sensor])}) AS {sensor}{suffix}"
        )
        for suffix, agg_sql in aggs_by_suffix.items()
        for sensor in sensors
    ]
    filtered = measurements.filter(f"{HAS_VALUE} AND {sensor_filter_sql(sensors)}")
    return WideFrame(filtered.groupBy(*INSTANT_KEY).agg(*agg_exprs), sensors)


def get_known_device_measurements(telemetry: Telemetry) -> DataFrame:
    """Return the ``sensordata`` rows of named devices, with each message's device and report time."""
    return _join_messages(
        telemetry, telemetry.fleet.of_named_devices(telemetry.devicedata)
    )


def _join_messages(telemetry: Telemetry, messages: DataFrame) -> DataFrame:
    messages = messages.filter("deviceid IS NOT NULL AND devicetimestamp IS NOT NULL")
    return telemetry.sensordata.join(
        to_report_time(messages, telemetry.fleet), "dataid"
    )


def pivot_device_readings(
    telemetry: Telemetry,
    sensors: Sequence[Sensor] | None = None,
    with_seq: bool = False,
) -> WideFrame:
    """Pivot the raw readings of registered, named devices for the given sensors (all by default)."""
    sensors = load_catalogue(telemetry.fleet) if sensors is None else sensors
    return pivot_first(get_known_device_measurements(telemetry), sensors, with_seq)


def pivot_all_readings(telemetry: Telemetry, with_seq: bool = False) -> WideFrame:
    """Pivot the readings of all devices, registered or not, for jobs that join devices after aggregating."""
    return pivot_first(
        _join_messages(telemetry, telemetry.devicedata),
        load_catalogue(telemetry.fleet),
        with_seq,
    )


def pivot_readings_with_names(
    telemetry: Telemetry, with_seq: bool = False
) -> WideFrame:
    """Like `pivot_device_readings`, with ``devicename`` joined last to keep it out of the large shuffles."""
    pivoted = pivot_all_readings(telemetry, with_seq)
    return pivoted.with_rows(telemetry.fleet.with_names(pivoted.rows))


def pivot_feed_readings(feed: DataFrame, fleet: Fleet) -> WideFrame:
    """Like `pivot_device_readings`, for rows of the delivery feed."""
    return pivot_first(get_known_device_feed(feed, fleet), load_catalogue(fleet))


def build_device_timeline(telemetry: Telemetry) -> Timeline:
    """Build a per-device timeline, with split points computed from the narrow message table."""
    messages = to_report_time(telemetry.devicedata, telemetry.fleet)
    return Timeline.fit(messages, ["deviceid"], "devicetimestamp")
