"""A bitmap index of the days on which each series has readings, used to find the days to recompute.

A calendar has one row per series and 64-day period, with one bit per day in ``heard`` (any reading)
and ``accepted`` (an accepted reading). A new reading can affect values back to the series' previous
reading and forward to its next accepted one. The ``accepted`` bitmap may have false negatives, which
only widen that range, but never false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tilth.operators.readings import SERIES_KEY
from tilth.operators.wide import HOUR, WideFrame
from tilth.sinks.state import StateTable
from tilth.sinks.tables import DAY

_PERIOD_KEY = (*SERIES_KEY, "period")
# Sentinel day numbers outside the range of any date a device can report.
_NEVER_BEFORE, _NEVER_AFTER = -(10**9), 10**9


def calendar_table(spark: SparkSession, path: str) -> StateTable:
    schema = "deviceid bigint, sensordescription string, period int, heard bigint, accepted bigint"
    return StateTable(spark, path, schema, "deviceid", _PERIOD_KEY)


def compute_calendar_updates(
    summaries: WideFrame, stored: DataFrame | None
) -> DataFrame:
    """Compute the rows to upsert into the ``stored`` calendar from the given hourly summaries."""
    accepted_exprs = [
        f"{s}_{'last_valid' if s.ruled else 'first'} AS {s}_accepted"
        for s in summaries.sensors
    ]
    hourly = summaries.with_rows(
        summaries.rows.selectExpr(
            "*", f"unix_date(date({HOUR})) AS day", *accepted_exprs
        )
    )
    updates = (
        hourly.readings(["deviceid", "day"], value="{s}_first", accepted="{s}_accepted")
        .selectExpr(
            "*", "shiftright(day, 6) AS period", "shiftleft(1L, day & 63) AS bit"
        )
        .groupBy(*_PERIOD_KEY)
        .agg(
            expr("bit_or(bit) AS heard"),
            expr("bit_or(IF(accepted IS NULL, 0, bit)) AS accepted"),
        )
    )
    if stored is None:
        return updates
    existing = stored.withColumnsRenamed(
        {"heard": "was_heard", "accepted": "was_accepted"}
    )
    return updates.join(existing, list(_PERIOD_KEY), "left").selectExpr(
        *_PERIOD_KEY,
        "heard | coalesce(was_heard, 0) AS heard",
        "accepted | (coalesce(was_accepted, 0) & ~heard) AS accepted",
    )


def find_affected_days(
    calendar: DataFrame, new_readings: DataFrame, devices_to_rebuild: DataFrame | None
) -> DataFrame:
    """Return the device-days that ``new_readings`` can affect, plus all days of ``devices_to_rebuild``.

    Consecutive days in a device's history share a ``stretch`` id, and ``final`` flags its last day.
    A device has one row per series and day here, so window partitions stay small at any message volume.
    """
    exploded = calendar.selectExpr(
        "*", "explode(filter(sequence(0, 63), b -> getbit(heard, b) = 1)) AS bit"
    )
    stored_days = exploded.selectExpr(
        *SERIES_KEY, "64 * period + bit AS day", "getbit(accepted, bit) = 1 AS accepted"
    )
    new_days = new_readings.selectExpr(
        *SERIES_KEY, "unix_date(date(devicetimestamp)) AS day"
    ).distinct()
    if devices_to_rebuild is not None:
        new_days = new_days.union(
            devices_to_rebuild.selectExpr("deviceid", "NULL", str(_NEVER_BEFORE))
        )

    def nearest_day_sql(
        agg_func: str, condition: str, direction: str, default: int
    ) -> str:
        frame = f"ORDER BY day {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        nearest_day = f"{agg_func}(IF({condition}, day, NULL)) OVER (PARTITION BY deviceid, sensordescription {frame})"
        return f"IF(accepted IS NULL, coalesce({nearest_day}, {default}), NULL)"

    asc_window, desc_window = (
        f"OVER (PARTITION BY deviceid ORDER BY day {order})"
        for order in ("ASC", "DESC")
    )
    return (
        stored_days.unionByName(new_days, allowMissingColumns=True)
        .repartition("deviceid")
        .selectExpr(
            "deviceid",
            "day",
            f"{nearest_day_sql('max', 'accepted IS NOT NULL', 'ASC', _NEVER_BEFORE)} AS since",
            f"{nearest_day_sql('min', 'accepted', 'DESC', _NEVER_AFTER)} AS until",
        )
        .groupBy("deviceid", "day")
        .agg(expr("min(since) AS since"), expr("max(until) AS until"))
        .selectExpr(
            "*",
            f"(min(since) {desc_window} <= day OR max(until) {asc_window} >= day) IS TRUE AS reached",
        )
        .selectExpr(
            "*",
            f"count_if(NOT reached) {asc_window} AS stretch",
            f"lead(day) {asc_window} IS NULL AS final",
            f"min(day) {asc_window} = {_NEVER_BEFORE} AS rebuilt",
        )
        .filter(f"reached AND day > {_NEVER_BEFORE}")
        .selectExpr(
            "deviceid",
            f"date_from_unix_date(day) AS {DAY}",
            "stretch",
            "final",
            "rebuilt",
        )
    )
