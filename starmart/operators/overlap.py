"""Exact top-k set similarity join: for every set, find the k sets that share the most items with it,
without generating all pairs of a common item's owners.

Items are classified as *rare* or *common* by frequency, and an owner's common items form its *signature*.

* Owners that share a rare item are paired directly; the item's low frequency bounds the number of pairs.
* All other overlaps depend only on the two signatures. A signature's few most frequent items are its *top items*
  (the `stars` column), which are never used to generate all pairs. Since ties go to the smaller owner, only the
  k + 1 smallest owners of each subset of top items can be a best match.
* Distinct signatures are joined on their remaining items, and these candidate pairs are verified by comparing
  their top items.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sets import set_signature
from starmart.operators.graph.edges import symmetrize_edges
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import top_k_per_group
from starmart.operators.reshape import union_all
from starmart.runtime.parallel import estimate_num_partitions
from starmart.runtime.scratch import Workspace, materialize

MIN_SHARED = 2
# Each pair generated by a rare item counts as an additional membership.
MEMBERSHIPS_PER_TASK = 500_000


def top_overlaps(
    memberships: DataFrame, k: int, max_rare_owners: int = 32, n_top_items: int = 6
) -> DataFrame:
    """Return the top k matches for each `owner` in the `owner`-`item` rows, as `place`, `other` and `n_shared`.

    A match must share at least 2 items. Items with up to `max_rare_owners` owners are rare, and each signature
    has up to `n_top_items` top items. Both settings affect only performance.
    """
    with Workspace(memberships.sparkSession, "overlaps") as workspace:
        items = workspace.save(_group_owners_by_item(memberships, max_rare_owners))
        n_owners = F.size("owners").cast("long")
        n_pairs = F.when(F.col("is_rare"), n_owners * (n_owners - 1) / 2).otherwise(0)
        n_partitions = estimate_num_partitions(
            items, MEMBERSHIPS_PER_TASK, weight=n_owners + n_pairs
        )
        owners = F.explode("owners").alias("owner")
        rare_items = items.filter("is_rare").select(
            owners, F.col("item_no").alias("item")
        )
        common_items = workspace.save(
            items.filter("NOT is_rare").select(owners, "item").distinct()
        )

        signatures = workspace.save(
            common_items.groupBy("owner").agg(set_signature("item").alias("signature"))
        )
        signature_items = (
            join_skewed(common_items, signatures, "owner").drop("owner").distinct()
        )
        signature_items = workspace.save(
            join_skewed(signature_items, common_items.groupBy("item").count(), "item")
        )

        rare_pairs = workspace.save_split(
            _find_rare_item_pairs(rare_items, signatures, n_partitions), "both_signed"
        )
        matches = [
            _add_common_item_counts(rare_pairs, signature_items.drop("count")),
            _top_matches_by_signature(
                signatures, signature_items, k + 1, n_top_items, n_partitions, workspace
            ),
        ]
        # Signature matches ignore rare items, so the maximum count for a pair is the correct one.
        pairs = (
            union_all(matches)
            .filter("owner != other")
            .repartition(n_partitions, "owner")
            .groupBy("owner", "other")
        )
        overlaps = pairs.agg(F.max("n_shared").alias("n_shared"))
        return materialize(
            top_k_per_group(overlaps, ["owner"], [F.desc("n_shared"), "other"], k)
        )


def _group_owners_by_item(memberships: DataFrame, max_rare_owners: int) -> DataFrame:
    """Build an inverted index of `item`, `owners` and `is_rare`, dropping rare items with a single owner.

    A rare item has exactly one row, so `item_no` can serve as its compact surrogate key. To avoid collecting a very
    common item in one task, each input partition adds just enough owners to the item's main row to classify it as
    common, and each remaining owner gets a separate row.
    """
    non_null = memberships.filter("owner IS NOT NULL AND item IS NOT NULL").withColumn(
        "partition", F.spark_partition_id()
    )
    partition_window = Window.partitionBy("item", "partition").orderBy("owner")
    overflow_owner = F.when(
        F.dense_rank().over(partition_window) > max_rare_owners + 1, F.col("owner")
    )
    is_duplicate = F.lag("owner").over(partition_window).eqNullSafe(F.col("owner"))
    deduplicated = non_null.withColumns(
        {"surplus": overflow_owner, "is_repeat": is_duplicate}
    ).filter("NOT is_repeat")

    # A window sorts the many small groups once, whereas an aggregation would sort them twice.
    item_window = Window.partitionBy("item", "surplus").orderBy("owner")
    owners = F.collect_set("owner").over(
        item_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    items = deduplicated.withColumns(
        {"owners": owners, "place": F.row_number().over(item_window)}
    ).filter("place = 1")
    is_rare = F.isnull("surplus") & (F.size("owners") <= max_rare_owners)
    shared_items = items.select("item", "owners", is_rare.alias("is_rare")).filter(
        "NOT is_rare OR size(owners) > 1"
    )
    return shared_items.withColumn("item_no", F.monotonically_increasing_id())


def _find_rare_item_pairs(
    rare_items: DataFrame, signatures: DataFrame, n_partitions: int
) -> DataFrame:
    """Return owner pairs that share rare items and could reach `MIN_SHARED`, with their shorter and longer signature."""
    item_owners = join_skewed(rare_items, signatures, "owner", "left")
    preceding_window = (
        Window.partitionBy("item")
        .orderBy("owner")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_preceding = item_owners.withColumn(
        "earlier", F.collect_list(F.struct("owner", "signature")).over(preceding_window)
    )
    cooccurrences = with_preceding.select(
        "owner", "signature", F.inline("earlier")
    ).toDF("src", "a", "dst", "b")
    # Pairs rarely repeat within a task, so repartition first rather than aggregating map-side.
    pairs = (
        cooccurrences.repartition(n_partitions, "src", "dst")
        .groupBy("src", "dst", "a", "b")
        .agg(F.count("*").alias("n_rare"))
    )
    both_have_signatures = F.col("a").isNotNull() & F.col("b").isNotNull()
    return pairs.filter(both_have_signatures | (F.col("n_rare") >= MIN_SHARED)).select(
        "src",
        "dst",
        "n_rare",
        F.when(both_have_signatures, F.least("a", "b")).alias("shorter"),
        F.when(both_have_signatures, F.greatest("a", "b")).alias("longer"),
        both_have_signatures.alias("both_signed"),
    )


def _add_common_item_counts(
    rare_pairs: DataFrame, signature_items: DataFrame
) -> DataFrame:
    """Add shared common items to each pair's count by looking up the shorter signature's items in the longer one."""
    pairs_with_signatures = rare_pairs.filter("both_signed")
    signature_pairs = pairs_with_signatures.select("shorter", "longer").distinct()
    probes = join_skewed(
        signature_pairs,
        signature_items.withColumnRenamed("signature", "shorter"),
        "shorter",
    )
    shared_items = join_skewed(
        probes,
        signature_items.withColumnRenamed("signature", "longer"),
        ["longer", "item"],
    )
    common_counts = shared_items.groupBy("shorter", "longer").agg(
        F.count("*").alias("n_common")
    )
    enriched = join_skewed(
        pairs_with_signatures, common_counts, ["shorter", "longer"], "left"
    )
    # Most pairs have no signatures. They bypass the join because their null keys would all hash to one partition.
    pairs = union_all([enriched, rare_pairs.filter("NOT both_signed")])
    overlaps = pairs.select(
        "src", "dst", (F.col("n_rare") + F.coalesce("n_common", F.lit(0))).alias("n")
    )
    return symmetrize_edges(overlaps.filter(F.col("n") >= MIN_SHARED)).toDF(
        "owner", "other", "n_shared"
    )


def _top_matches_by_signature(
    signatures: DataFrame,
    signature_items: DataFrame,
    n_matches: int,
    n_top_items: int,
    n_partitions: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each owner's top `n_matches` matches by common items only, possibly including the owner itself."""
    signature_size = F.col("signature.size")
    signature_items = signature_items.filter(signature_size >= MIN_SHARED)
    smallest_owners = top_k_per_group(
        signatures.filter(signature_size >= MIN_SHARED),
        ["signature"],
        ["owner"],
        n_matches,
    )
    representatives = smallest_owners.select("signature", F.col("owner").alias("other"))

    most_frequent = top_k_per_group(
        signature_items, ["signature"], [F.desc("count"), "item"], n_top_items
    )
    top_items = workspace.save(
        most_frequent.groupBy("signature").agg(
            F.sort_array(F.collect_list("item")).alias("stars")
        )
    )
    matches = [
        _match_by_subsets(top_items, representatives, n_matches, workspace),
        _match_by_items(
            top_items, signature_items, representatives, n_partitions, workspace
        ),
    ]
    pairs = (
        union_all(matches)
        .repartition(n_partitions, "signature", "other")
        .groupBy("signature", "other")
    )
    overlaps = pairs.agg(F.max("n_shared").alias("n_shared"))
    top_matches = top_k_per_group(
        overlaps, ["signature"], [F.desc("n_shared"), "other"], n_matches
    )
    return join_skewed(signatures, top_matches, "signature").select(
        "owner", "other", "n_shared"
    )


def _match_by_subsets(
    top_items: DataFrame,
    representatives: DataFrame,
    n_matches: int,
    workspace: Workspace,
) -> DataFrame:
    """Match signatures with the `n_matches` smallest owners of each subset of their top items."""
    masks = top_items.withColumn(
        "mask", F.explode(F.expr("sequence(1, shiftleft(1, size(stars)) - 1)"))
    )
    subset = F.filter("stars", lambda _, index: F.bit_get("mask", index) == 1).alias(
        "subset"
    )
    subsets = workspace.save(
        masks.filter(F.bit_count("mask") >= MIN_SHARED).select("signature", subset)
    )
    subset_owners = join_skewed(subsets, representatives, "signature").select(
        "subset", "other"
    )
    smallest_owners = top_k_per_group(subset_owners, ["subset"], ["other"], n_matches)
    matches = join_skewed(subsets, smallest_owners, "subset")
    return matches.select(
        "signature", "other", F.size("subset").cast("long").alias("n_shared")
    )


def _match_by_items(
    top_items: DataFrame,
    signature_items: DataFrame,
    representatives: DataFrame,
    n_partitions: int,
    workspace: Workspace,
) -> DataFrame:
    """Match signatures that share an item which is not a top item of both, and count their full overlap."""
    is_top_item = F.coalesce(
        F.array_contains("stars", F.col("item")), F.lit(False)
    ).alias("is_star")
    item_index = join_skewed(signature_items, top_items, "signature", "left")
    item_index = workspace.save(
        item_index.select("item", "signature", "stars", is_top_item)
    )
    non_top_items = (
        item_index.filter("NOT is_star").drop("is_star").toDF("item", "a", "a_stars")
    )
    cooccurrences = join_skewed(
        non_top_items, item_index.toDF("item", "b", "b_stars", "is_star"), "item"
    ).filter("is_star OR a <= b")
    candidates = cooccurrences.select(
        F.least("a", "b").alias("src"),
        F.greatest("a", "b").alias("dst"),
        F.coalesce(
            F.array_size(F.array_intersect("a_stars", "b_stars")), F.lit(0)
        ).alias("shared_stars"),
    )
    grouped = candidates.repartition(n_partitions, "src", "dst").groupBy("src", "dst")
    overlaps = grouped.agg((F.count("*") + F.max("shared_stars")).alias("n_shared"))
    pairs = symmetrize_edges(overlaps.filter(F.col("n_shared") >= MIN_SHARED))
    matches = join_skewed(
        pairs, representatives.withColumnRenamed("signature", "dst"), "dst"
    )
    return matches.select(F.col("src").alias("signature"), "other", "n_shared")
