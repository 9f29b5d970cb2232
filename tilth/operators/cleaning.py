"""Fill missing values and replace out-of-range values.

Cleaning has two steps, and their order affects the result. First, nulls are back-filled with the
sensor's next raw value. Then, if the sensor has a range rule, cells that are still null or out of
range are forward-filled with the previous valid value, or set to the fallback if there is none.
For example, the pH series 6, null, 15, 8 becomes 6, 6, 6, 8.

The previous valid value is always a measured one, because a back-filled cell is followed by the
reading it copies. Both steps can therefore be computed from the raw columns in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from tilth.functions.numbers import sql_double
from tilth.operators.catalogue import Sensor
from tilth.operators.timeline import Timeline, following, previous
from tilth.operators.wide import RangeRuleTemplate, WideFrame, pivot_all_readings
from tilth.sources.tables import Telemetry

NAMED_DEVICE_KEY = ("devicename", "deviceid")


class FillScope(StrEnum):
    """The set of rows that fill values can come from."""

    # The whole table ordered by name, id and time, so fills can cross device boundaries.
    GLOBAL = "global"
    # Only rows from the same device.
    DEVICE = "device"


def build_fill_timeline(readings: WideFrame, scope: FillScope) -> Timeline:
    """Build the row ordering used for fills. Names sort by code point: ``Tank 10`` precedes ``Tank 7``."""
    chained = FillScope(scope) is FillScope.GLOBAL
    series_cols = NAMED_DEVICE_KEY if chained else ("deviceid",)
    return Timeline.fit(
        readings.rows, series_cols, "devicetimestamp", chained, readings.row_count
    )


def clean(readings: WideFrame, scope: FillScope) -> WideFrame:
    """Clean every cell of a frame returned by `WideFrame.settled`; see `resolve_cells` for the output columns."""
    timeline = build_fill_timeline(readings, scope)
    accepted = RangeRuleTemplate("{s.accepted}")
    return resolve_cells(
        readings.scan(timeline, next=following("{s}"), previous=previous(accepted))
    )


def resolve_cells(fill_candidates: WideFrame) -> WideFrame:
    """Resolve each cell from its raw value, ``{s}_next`` and, for sensors with a range rule, ``{s}_previous``.

    Returns the cleaned ``{s}``, its ``{s}_origin`` (measured, next, previous, zero or empty) and
    ``{s}_rejected``, which flags whether the original reading was out of range.
    """
    cell_exprs = [
        expr
        for sensor in fill_candidates.sensors
        for expr in _resolve_cell_exprs(sensor)
    ]
    return fill_candidates.with_rows(
        fill_candidates.rows.selectExpr(
            *NAMED_DEVICE_KEY, "devicetimestamp", *cell_exprs
        )
    )


def _resolve_cell_exprs(sensor: Sensor) -> list[str]:
    backfilled = f"coalesce({sensor}, {sensor}_next)"
    if sensor.ruled:
        replacement = f"coalesce({sensor}_previous, {sql_double(sensor.fallback)})"
        replacement_origin = f"IF({sensor}_previous IS NULL, 'zero', 'previous')"
    else:
        replacement = "NULL"
        replacement_origin = "'empty'"
    is_in_range = sensor.in_range(backfilled)
    return [
        f"IF({is_in_range}, {backfilled}, {replacement}) AS {sensor}",
        f"IF({is_in_range}, IF({sensor} IS NULL, 'next', 'measured'), {replacement_origin}) AS {sensor}_origin",
        f"{sensor.rejected} IS NOT NULL AS {sensor}_rejected",
    ]


def aggregate_boundary_values(
    readings: WideFrame, group_keys: Sequence[str]
) -> WideFrame:
    """Aggregate each group of readings to the boundary values needed to fill across groups.

    These are the last row (``devicetimestamp`` and ``{s}``), the first non-null raw value
    (``{s}_first``) and, for sensors with a range rule, the last in-range value (``{s}_last_valid``).
    """
    return readings.aggregate(
        group_keys,
        "max_by({s}, devicetimestamp) AS {s}",
        "min_by({s}, devicetimestamp) FILTER (WHERE {s} IS NOT NULL) AS {s}_first",
        RangeRuleTemplate(
            "max_by({s}, devicetimestamp) FILTER (WHERE {s.accepted} IS NOT NULL) AS {s}_last_valid"
        ),
        also="max(devicetimestamp) AS devicetimestamp",
    )


def get_latest_cleaned(telemetry: Telemetry, scope: FillScope) -> WideFrame:
    """Return each device's latest row as `clean` would produce it, aggregating to avoid sorting its history."""
    boundary_values = aggregate_boundary_values(
        pivot_all_readings(telemetry), ["deviceid"]
    )
    devices = boundary_values.with_rows(
        telemetry.fleet.with_names(boundary_values.rows)
    ).settled("{s}_first")
    last_valid = RangeRuleTemplate("{s}_last_valid")
    if FillScope(scope) is FillScope.DEVICE:
        return resolve_cells(devices.derive(next="double(NULL)", previous=last_valid))
    timeline = build_fill_timeline(devices, scope)
    fill_candidates = devices.scan(
        timeline, next=following("{s}_first"), earlier=previous(last_valid)
    )
    return resolve_cells(
        fill_candidates.derive(
            previous=RangeRuleTemplate("coalesce({s}_last_valid, {s}_earlier)")
        )
    )
