"""Shortest paths through shared groups, such as casts, without expanding each group into pairwise edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph.edges import symmetrize_edges
from starmart.operators.joins import join_skewed
from starmart.operators.reshape import union_all
from starmart.runtime.scratch import Workspace, materialize

# Prune and rewrite the graph once the fraction of active groups drops below this. A low value keeps total writes small.
SHRINK_BELOW = 0.125

# Compact the distance updates into one table after this many iterations to keep query plans small in deep searches.
PASSES_PER_FOLD = 12


def compute_hop_counts(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` with its minimum number of `hops` from any origin, or null if it is unreachable.

    `memberships` must hold materialized, distinct `group`-`node` rows. Nodes in the same group are one hop apart,
    and search depth is unlimited. In each iteration, the frontier (nodes whose distance just improved) propagates
    candidate distances to its groups and, via shortcuts, to entire chains at once. Only these candidates are
    shuffled; the graph stays cached by node and by group. Groups with a final distance are pruned whenever they
    make up most of the graph, so the cost of an iteration is proportional to the unexplored part.
    """
    with Workspace(memberships.sparkSession, "distances") as workspace:
        by_node, by_group = (
            workspace.cache_by(memberships, key) for key in ("node", "group")
        )
        nodes = by_node.select("node").distinct()
        frontier = workspace.save(
            origins.select("node", F.lit(0).cast("long").alias("hops")).distinct()
        )
        shortcuts = _build_chain_shortcuts(by_node, by_group, frontier, workspace)
        updates, settled_groups = [workspace.cache_by(frontier, "node")], []
        n_groups = n_active = by_group.select("group").distinct().count()
        for iteration in count(1):
            group_hops = (
                by_node.join(updates[-1], "node")
                .groupBy("group")
                .agg((F.min("hops") + 1).alias("hops"))
            )
            reached = workspace.save(
                group_hops.join(union_all(settled_groups), "group", "left_anti")
                if settled_groups
                else group_hops
            )
            via_groups = by_group.join(reached, "group").select("node", "hops")
            via_shortcuts = join_skewed(shortcuts, frontier, "node").selectExpr(
                "dst AS node", "hops + length AS hops"
            )
            frontier = workspace.save(
                _filter_improved_distances(via_groups.union(via_shortcuts), updates)
            )
            if frontier.isEmpty():
                break
            if len(updates) == PASSES_PER_FOLD:
                updates = [
                    workspace.cache_by(
                        workspace.save(_min_hops_per_node(union_all(updates))), "node"
                    )
                ]
            updates.append(workspace.cache_by(frontier, "node"))

            # After n iterations, every distance of up to n hops is final.
            settled_groups.append(
                reached.filter(F.col("hops") <= iteration).select("group")
            )
            n_active -= settled_groups[-1].count()
            if n_active < SHRINK_BELOW * n_groups:
                unexplored = workspace.save(
                    by_group.join(union_all(settled_groups), "group", "left_anti")
                )
                by_node, by_group = (
                    workspace.cache_by(unexplored, key) for key in ("node", "group")
                )
                n_groups, settled_groups = n_active, []
        return materialize(_min_hops_per_node(union_all([nodes, *updates])))


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("hops").alias("hops"))


def _filter_improved_distances(
    candidates: DataFrame, updates: list[DataFrame]
) -> DataFrame:
    """Return each node's shortest candidate distance if it improves on all previous updates.

    The updates are anti-joined one at a time because joining their union would shuffle them.
    """
    best = _min_hops_per_node(candidates.dropna(subset="node"))
    for update in updates:
        not_improved = F.expr("node = known_node AND hops >= known_hops")
        best = best.join(
            update.toDF("known_node", "known_hops"), not_improved, "left_anti"
        )
    return best


def _build_chain_shortcuts(
    by_node: DataFrame, by_group: DataFrame, origins: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build shortcut edges from each chain endpoint (`node`) to every `dst` on the chain, with the path `length`.

    Uses pointer jumping: every chain node has a pointer in each direction, and each iteration replaces a
    pointer with its target's pointer, so a chain of n nodes takes log n iterations.
    """
    pointers = workspace.save(_build_chain_steps(by_node, by_group, origins, workspace))
    n_resolved = pointers.filter("onward IS NULL").count()
    prev_n_resolved = 0
    # Stop when no new pointer reaches an endpoint; any unresolved pointers are then on cycles.
    while n_resolved > prev_n_resolved:
        successors = pointers.toDF(
            "dst", "onward", "next_dst", "next_onward", "next_length"
        )
        advanced = pointers.filter("onward IS NOT NULL").join(
            successors, ["dst", "onward"]
        )
        advanced = advanced.selectExpr(
            "src", "group", "next_dst", "next_onward", "length + next_length"
        )
        pointers = workspace.save(pointers.filter("onward IS NULL").union(advanced))
        n_resolved, prev_n_resolved = (
            pointers.filter("onward IS NULL").count(),
            n_resolved,
        )
    return pointers.filter("onward IS NULL AND length > 1").selectExpr(
        "dst AS node", "src AS dst", "length"
    )


def _build_chain_steps(
    by_node: DataFrame, by_group: DataFrame, origins: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build one-hop edges from `src` through a `group` to `dst`, with the `onward` group if the chain continues.

    Non-origin nodes that belong to a single group are leaves and are ignored. A group with exactly two non-leaf
    members acts as an edge, and a chain passes through the non-origin nodes that belong to exactly two groups,
    both of them edges.
    """
    group_bounds = F.min("group").alias("one"), F.max("group").alias("other")
    degrees = (
        by_node.groupBy("node")
        .agg(F.count("*").alias("n"), *group_bounds)
        .join(origins, "node", "left")
    )
    non_leaves = degrees.withColumn(
        "n", F.col("n") + F.col("hops").isNotNull().cast("long")
    ).filter("n > 1")
    edge_groups = (
        by_node.join(non_leaves.select("node"), "node", "left_semi")
        .groupBy("group")
        .count()
        .filter("count = 2")
    )
    pairs = by_group.join(edge_groups, "group", "left_semi").join(
        non_leaves.select("node"), "node", "left_semi"
    )
    pairs = pairs.groupBy("group").agg(
        F.min("node").alias("src"), F.max("node").alias("dst")
    )
    edges = symmetrize_edges(workspace.save(pairs))

    degree_two_nodes = (
        edges.groupBy(F.col("src").alias("node")).count().filter("count = 2")
    )
    interior_nodes = (
        non_leaves.filter("n = 2")
        .join(degree_two_nodes, "node")
        .select(F.col("node").alias("dst"), "one", "other")
    )
    next_group = (
        F.when(F.col("group") == F.col("one"), F.col("other"))
        .otherwise(F.col("one"))
        .alias("onward")
    )
    length = F.lit(1).cast("long").alias("length")
    return join_skewed(edges, interior_nodes, "dst", "left").select(
        "src", "group", "dst", next_group, length
    )
