"""Iterative graph algorithms. Each step is checkpointed to a table, so losing an executor costs at most one step."""
