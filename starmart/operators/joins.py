"""Joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join adjacent to an aggregation on the same key breaks that
    condition and silently sends the hot key to a single task. Adding the key's hash to the join keys gives the
    join its own partitioning. A side that Spark measures to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Keys of different types have different hashes; cast {mismatched} first."
        )
    helper_cols = {"_key_hash": F.xxhash64(*keys)}
    if match_nulls:
        helper_cols["_key"] = F.struct(*keys)
        joined = left.withColumns(helper_cols).join(
            right.withColumns(helper_cols).drop(*keys), list(helper_cols), how
        )
    else:
        joined = left.withColumns(helper_cols).join(
            right.withColumns(helper_cols), [*helper_cols, *keys], how
        )
    return joined.drop(*helper_cols)


def semi_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`. The key may be skewed on either side."""
    return join_skewed(left, right.select(key).distinct(), key, "left_semi").select(
        left.columns
    )
