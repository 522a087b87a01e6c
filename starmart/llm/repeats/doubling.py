"""Prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008), implemented with Spark sorts.

A suffix's `rank` identifies its first `length` bytes. Each pass pairs it with the rank of the suffix `offset`
bytes ahead and sorts the pairs to assign new ranks, doubling the offset. A suffix leaves the active set as soon
as its rank is unique or its prefix length reaches the threshold.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.operators.ordering import add_row_numbers
from starmart.runtime.scratch import Workspace

# Each pass uses a disjoint rank range, because finished suffixes keep their ranks from earlier passes.
RANKS_PER_PASS = 1 << 56


def rerank(
    suffixes: DataFrame, sort_cols: Sequence[str], first_rank: int = 0
) -> DataFrame:
    """Replace `sort_cols` with their `rank` in sort order, and drop suffixes whose sort key is unique.

    `is_copy` is true for all but the lowest `position` of each rank. Equal keys are aggregated before sorting,
    so a passage shared by most documents contributes only one row to the sort.
    """
    key_counts = suffixes.groupBy(*sort_cols).agg(
        F.count("*").alias("n"), F.min("position").alias("earliest")
    )
    ranks = add_row_numbers(
        key_counts.filter("n > 1").drop("n"), sort_cols, "rank", first_rank
    )
    ranked = join_skewed(suffixes, ranks, sort_cols)
    return ranked.withColumn("is_copy", F.col("position") != F.col("earliest")).drop(
        "earliest", *sort_cols
    )


def double_prefixes(
    ranked: DataFrame, initial_length: int, workspace: Workspace
) -> DataFrame:
    """Find the suffixes that share a prefix of at least `goal` bytes with another suffix.

    The input must be ranked by its first `initial_length` bytes. Returns `position`, `length` (the prefix length
    known to be shared) and `is_copy`.
    """
    active = ranked.select(
        "position",
        "rank",
        "is_copy",
        "hop",
        "offset",
        "goal",
        F.lit(initial_length).alias("length"),
    )
    finished = active.limit(0)
    for pass_number in count(1):
        if active.isEmpty():
            return finished.select("position", "length", "is_copy")
        pairs = workspace.save(
            _join_partner_ranks(active, active.unionByName(finished))
        )
        reranked = workspace.save(
            rerank(
                pairs,
                ["own_rank", "own_offset", "later_rank"],
                pass_number * RANKS_PER_PASS,
            )
        )
        active = reranked.filter("length < goal")
        finished = finished.unionByName(reranked.filter("length >= goal"))


def _join_partner_ranks(active: DataFrame, repeated: DataFrame) -> DataFrame:
    """Join each active suffix to its partner, the suffix at `position + hop`.

    A suffix whose partner was discarded is also unique, so the inner join drops it.
    """
    join_condition = F.col("own.position") + F.col("own.hop") == F.col("later.position")
    return (
        active.alias("own")
        .join(repeated.alias("later"), join_condition)
        .selectExpr(
            "own.position",
            "own.goal",
            "own.rank AS own_rank",
            "own.offset AS own_offset",
            "later.rank AS later_rank",
            "own.hop + later.hop AS hop",
            "own.offset + later.offset AS offset",
            "own.offset + later.length AS length",
        )
    )
