"""Statistics and time-series views of the valid readings."""
