"""Wall-clock timestamp arithmetic and formatting.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``to_timestamp`` convert
through the session time zone and shift timestamps that fall into a daylight-saving gap, so none of them
is used here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    replace,
    rpad,
    substring_index,
    when,
)

from tilth.config import CLOCK_SHIFT_HOURS

LABEL_SEPARATOR = " - "
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LABEL_START_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"
_EXPORT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.[0-9]{{1,6}})?\z"


def hours(count: int) -> Column:
    return expr(f"INTERVAL {count:d} HOURS")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def shift_time(time: Column, by_hours: int = CLOCK_SHIFT_HOURS) -> Column:
    """Shift a timestamp by a fixed offset; this is not a time zone conversion."""
    return time + hours(by_hours)


def day_of(time: Column) -> Column:
    return time.cast("date")


def floor_day(time: Column) -> Column:
    return day_of(time).cast("timestamp_ntz")


def floor_hour(time: Column) -> Column:
    return floor_day(time) + hour(time) * hours(1)


def hour_end(start: Column) -> Column:
    return start + hours(1)


def duration_seconds(duration: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return duration.cast("decimal(18,6)").cast("double")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    elapsed = time - timestamp_ntz_literal(datetime(1970, 1, 1))
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def iso_timestamp(time: Column) -> Column:
    """Format as ``2024-01-01T23:05:00``, adding six-digit microseconds only if they are non-zero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def hour_label(start: Column) -> Column:
    """``2024-01-01T23:00:00 - 00:00:00``; the end has no date and wraps at midnight."""
    return concat(
        replace(start.cast("string"), lit(" "), lit("T")),
        lit(LABEL_SEPARATOR),
        substring_index(hour_end(start).cast("string"), " ", -1),
    )


def label_start(label: Column) -> Column:
    """Parse the start timestamp of an hour label; return null unless it is valid and zero-padded."""
    return _parse_if_matches(
        substring_index(label, LABEL_SEPARATOR, 1), _LABEL_START_PATTERN
    )


def parse_timestamp(text: Column) -> Column:
    """Read ``2024-03-04 08:15:00``, also with ``T`` or up to six decimals; otherwise null."""
    return _parse_if_matches(text, _EXPORT_TIMESTAMP_PATTERN)


def _parse_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
