"""Co-occurrence counts for items from a small vocabulary, such as genres or countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import materialize


def count_cooccurrences(baskets_df: DataFrame, column: str) -> DataFrame:
    """Count each ordered pair of items `a`, `b` that share a basket (an array without duplicates).

    `n_both` counts the baskets with both items, `n_a` and `n_b` those with each item, and `n_all` all non-empty ones.
    Identical baskets are aggregated first, so pairs are generated per distinct itemset rather than per row.
    """
    itemsets_df = materialize(
        baskets_df.filter(F.size(column) > 0)
        .groupBy(F.sort_array(column).alias("members"))
        .count()
    )
    exploded_df = itemsets_df.withColumn("a", F.explode("members"))
    item_counts_df = exploded_df.groupBy("a").agg(F.sum("count"))
    pairs_df = (
        exploded_df.withColumn("b", F.explode("members"))
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_both"))
    )
    for side in ("a", "b"):
        pairs_df = join_skewed(pairs_df, item_counts_df.toDF(side, f"n_{side}"), side)
    return pairs_df.withColumn("n_all", itemsets_df.agg(F.sum("count")).scalar())
