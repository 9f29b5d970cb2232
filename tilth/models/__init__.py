"""Fitted and iterative models for sensor readings."""
