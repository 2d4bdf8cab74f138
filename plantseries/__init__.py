"""Summaries, validation and incremental export of renewable-plant sensor data on Apache Spark."""

__version__ = "0.1.0"
