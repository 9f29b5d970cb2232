"""Input features shared by several models."""

from __future__ import annotations

from datetime import datetime

from tilth.config import SOIL_SENSORS
from tilth.operators.catalogue import get_sensors_by_description
from tilth.operators.wide import WideFrame, pivot_device_readings
from tilth.sources.tables import Telemetry

# Models train on data before this timestamp (in the reporting time zone) and score data at or after it.
TRAINING_CUTOFF = datetime(2024, 3, 10)


def get_valid_soil_readings(telemetry: Telemetry) -> WideFrame:
    """Return the valid readings of the seven soil sensors."""
    return pivot_device_readings(
        telemetry, get_sensors_by_description(telemetry.fleet, SOIL_SENSORS)
    ).valid()
