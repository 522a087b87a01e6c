"""Exact substring deduplication with a sparse suffix array: `sampling` selects the suffixes, `doubling` ranks
them, and `removal` converts the ranks into exact byte spans."""
