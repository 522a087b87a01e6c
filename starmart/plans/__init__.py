"""Catalogue jobs and reports, organized as one package per subject area.

Each package keeps its logic in modules that take DataFrames or a ``Star``. Its ``queries`` module
exposes that logic as functions of ``(spark, data_dir)``, and its ``sql`` module provides equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
