"""Cleaning steps and data quality reports for the raw catalogue."""
