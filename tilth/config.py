"""Default configuration values."""

# Offset added to device time in reports and hour labels.
CLOCK_SHIFT_HOURS = 8

# Document paths are ROOT/NAME/HourlyData/LABEL and ROOT/NAME/LiveData.
DOCUMENT_ROOT = "Tanks"
HOURLY_NODE = "HourlyData"
LIVE_NODE = "LiveData"

# Default devices to publish in an allow-list refresh.
ALLOWED_DEVICES = (7, 8, 9, 10)

# Published numbers are rounded to this many decimal places.
DECIMALS = 1

# Fill value for a rejected reading when there is no earlier valid reading.
FALLBACK_VALUE = 0.0

# Valid (min, max) range per soil sensor, used when a source provides no range rules.
SOIL_RANGES = {
    "Soil - Temperature": (-10.0, 60.0),
    "Soil - PH": (0.0, 14.0),
    "Soil - Moisture": (0.0, 155.0),
    "Soil - EC": (0.0, 1023.0),
    "Soil - Nitrogen": (0.0, 300.0),
    "Soil - Potassium": (0.0, 300.0),
    "Soil - Phosphorus": (0.0, 300.0),
}
SOIL_SENSORS = tuple(SOIL_RANGES)
