"""Starmart: build an audited star schema and dashboard metrics from a raw title catalog with Spark."""

__version__ = "0.1.0"
