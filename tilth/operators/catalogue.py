"""The sensor catalogue, which defines the columns of every wide table."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from tilth.config import FALLBACK_VALUE
from tilth.functions.numbers import sql_double
from tilth.sources.tables import Fleet

# Matches Spark's default limit on the number of pivot columns.
MAX_DESCRIPTIONS = 10_000


@dataclass(frozen=True)
class Sensor:
    """A measured quantity with its description, sensor ids and valid range.

    A sensor formats as its column name, so ``f"avg({sensor})"`` is valid SQL. Raw descriptions are
    treated as data and never interpolated into SQL.
    """

    description: str
    ids: tuple[int, ...] = ()
    lo: float | None = None
    hi: float | None = None
    fallback: float = FALLBACK_VALUE

    def __str__(self) -> str:
        """Return a stable column name, distinct even for descriptions that differ only in case or punctuation."""
        digest = hashlib.sha256(self.description.encode()).hexdigest()
        return f"s_{self.slug[:32]}_{digest[:10]}"

    @property
    def slug(self) -> str:
        """A readable but non-unique name, e.g. ``soil_ph`` for ``Soil - PH``."""
        return "_".join(re.findall("[a-z0-9]+", self.description.lower()))

    @property
    def ruled(self) -> bool:
        return self.lo is not None

    @property
    def span(self) -> float:
        return self.hi - self.lo

    def in_range(self, value: str) -> str:
        """Return a SQL predicate checking that ``value`` is non-null and within the inclusive bounds, if any."""
        if not self.ruled:
            return f"({value} IS NOT NULL)"
        return (
            f"({value} >= {sql_double(self.lo)} AND {value} <= {sql_double(self.hi)})"
        )

    @property
    def accepted(self) -> str:
        """SQL expression for this sensor's value if it is in range, otherwise null."""
        return f"IF({self.in_range(str(self))}, {self}, NULL)"

    @property
    def rejected(self) -> str:
        """SQL expression for this sensor's value if it is out of range, otherwise null."""
        return f"IF({self.in_range(str(self))}, NULL, {self})"

    @property
    def valid(self) -> str:
        """SQL expression for this sensor's value if it is in range and finite, otherwise null."""
        return f"IF(abs({self}) < double('inf'), {self.accepted}, NULL)"


def load_catalogue(fleet: Fleet) -> list[Sensor]:
    """Return a sensor for each description that has a sensor id or a range rule, in code point order."""
    entries = (
        fleet.sensors.unionByName(fleet.range_rules, allowMissingColumns=True)
        .filter("sensordescription IS NOT NULL")
        .coalesce(1)
        .groupBy("sensordescription")
        .agg(collect_set("sensorid"), F.max("lo"), F.max("hi"))
        .take(MAX_DESCRIPTIONS + 1)
    )
    if len(entries) > MAX_DESCRIPTIONS:
        raise ValueError(
            f"more than {MAX_DESCRIPTIONS} descriptions can't become columns"
        )
    return [
        Sensor(description, tuple(sorted(ids)), lo, hi, fleet.fallback)
        for description, ids, lo, hi in sorted(entries)
    ]


def get_sensors_with_rules(fleet: Fleet) -> list[Sensor]:
    return [sensor for sensor in load_catalogue(fleet) if sensor.ruled]


def get_sensors_by_description(
    fleet: Fleet, descriptions: Sequence[str]
) -> list[Sensor]:
    """Look up sensors in the given order. An unknown description yields a sensor with no readings."""
    sensors_by_description = {
        sensor.description: sensor for sensor in load_catalogue(fleet)
    }
    return [
        sensors_by_description.get(description, Sensor(description))
        for description in descriptions
    ]


def sensor_filter_sql(sensors: Iterable[Sensor]) -> str:
    """Return a SQL predicate checking that ``sensorid`` belongs to one of the sensors."""
    ids = ", ".join(f"{sensor_id}L" for sensor in sensors for sensor_id in sensor.ids)
    return f"sensorid IN ({ids})" if ids else "false"
