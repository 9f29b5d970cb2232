"""Spark pipelines to clean, aggregate and publish soil-probe telemetry."""

__version__ = "0.1.0"
