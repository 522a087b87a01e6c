"""Data profiling for the raw catalog: data types, null counts and distinct values."""
