"""Aggregates over sets that may be too large to collect."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_signature(member: Column | str) -> Column:
    """Fingerprint a group of distinct members by their count (`size`) and an order-independent 128-bit digest."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(half), member)).alias(half)
        for half in ("high", "low")
    ]
    return F.struct(F.count("*").alias("size"), *digests)
