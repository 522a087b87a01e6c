"""Shared utilities for corpus operators: vectorized tokenization, row keys, shared storage and task-local grouping."""
