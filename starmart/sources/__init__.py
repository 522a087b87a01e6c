"""Readers and writers for Parquet tables, CSV files, star schemas and incrementally updated tables."""
