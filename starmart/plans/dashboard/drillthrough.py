"""Precomputed drill-through metrics for every member of every bridge table.

A *pair* is two members of different bridges that share a title. Each distinct pair is computed once and counted for
both members. Each member also has a self-pair, which carries its fact row counts.

A title is *wide* if it has more than `WIDE_ABOVE_PAIRS` pairs. A member's *anchor title* (the `home` column) is its
wide title with the most pairs per bridge row. Members with the same anchor all co-occur in that title, so they are
counted instead of paired. This avoids a Cartesian product for a skewed id that accounts for much of two bridges.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import equals_ignore_case
from starmart.operators.joins import join_skewed
from starmart.operators.reshape import union_with_label, total, union_all
from starmart.runtime.output import write_and_reload
from starmart.runtime.parallel import estimate_num_partitions
from starmart.runtime.scratch import Workspace
from starmart.star import Star

CLICK = ["bridge", "member"]
OTHER = ["other", "other_member"]
TITLE_COUNTS = ["n_titles", "n_movies", "n_series"]

# Both settings affect performance only, not results.
WIDE_ABOVE_PAIRS = 10_000
PAIRS_PER_TASK = 250_000


def refresh_drillthrough(star: Star, folder: str) -> DataFrame:
    """Overwrite the `drillthrough` table in `folder` and return it.

    The table has one row per bridge and lowercased member that joins to a fact row. Each row holds the member's
    fact row, movie and series counts, and the number of distinct members in each bridge across its titles.
    The member's own bridge is filtered to that member, so its count is 1.
    """
    with Workspace(star.fact.sparkSession, "drillthrough") as workspace:
        links = _union_bridges(star)
        is_wide = F.col("n_pairs") > WIDE_ABOVE_PAIRS
        titles = workspace.save(_compute_title_stats(star, links))
        wide_titles = workspace.save(titles.filter(is_wide))
        wide_links = workspace.save(
            join_skewed(links, wide_titles.filter("n_titles > 0"), "show_id").distinct()
        )
        anchor_id = F.max_by(
            "show_id", F.struct(F.col("n_pairs") / F.col("n_links"), "show_id")
        )
        anchors = workspace.save(
            wide_links.groupBy(*CLICK).agg(anchor_id.alias("home"))
        )

        narrow_links = join_skewed(links, wide_titles, "show_id", "left_anti")
        pairs = union_all(
            [
                _build_narrow_title_pairs(
                    narrow_links, titles.filter(~is_wide), anchors
                ),
                _build_wide_title_pairs(wide_links, anchors),
            ]
        )
        grouped_counts = union_all(
            [_count_distinct_pairs(pairs), _count_colocated_members(anchors)]
        ).groupBy(*CLICK)
        member_counts = (
            total(F.when(F.col("other") == bridge_index, F.col("n"))).alias(
                f"n_{schemas.PLURALS[name]}"
            )
            for bridge_index, name in enumerate(schemas.BRIDGES)
        )
        bridge_name = F.lit(list(schemas.BRIDGES))[F.col("bridge")]
        return write_and_reload(
            grouped_counts.agg(*_sum_title_counts(), *member_counts).withColumn(
                "bridge", bridge_name
            ),
            folder,
            "drillthrough",
        )


def _sum_title_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in TITLE_COUNTS]


def _union_bridges(star: Star) -> DataFrame:
    """Union all bridge tables, keeping duplicates. `bridge` is encoded as an index to keep pair rows small."""
    members = {
        name: df.select("show_id", F.lower(name).alias("member"))
        for name, df in star.bridges().items()
    }
    bridge_index = F.array_position(F.lit(list(schemas.BRIDGES)), F.col("bridge")) - 1
    return (
        union_with_label(members, "bridge").dropna().withColumn("bridge", bridge_index)
    )


def _compute_title_stats(star: Star, links: DataFrame) -> DataFrame:
    """Return fact row counts, the bridge row count and an upper bound on pairs for each id in the fact or a bridge."""
    link_counts = [
        F.count_if(F.col("bridge") == bridge_index).cast("double")
        for bridge_index in range(len(schemas.BRIDGES))
    ]
    rows = union_all([star.denormalized("type").dropna(subset="show_id"), links])
    return rows.groupBy("show_id").agg(
        F.count_if(F.isnull("bridge")).alias("n_titles"),
        F.count_if(equals_ignore_case("show_type", schemas.MOVIE)).alias("n_movies"),
        F.count_if(equals_ignore_case("show_type", schemas.SERIES_TYPE)).alias(
            "n_series"
        ),
        sum(link_counts).alias("n_links"),
        (sum(link_counts) + sum(a * b for a, b in combinations(link_counts, 2))).alias(
            "n_pairs"
        ),
    )


def _build_narrow_title_pairs(
    links: DataFrame, titles: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Build self-pairs and pairs with no shared anchor for titles with few enough members to collect into one row."""
    num_partitions = estimate_num_partitions(
        titles, PAIRS_PER_TASK, weight=F.col("n_pairs")
    )
    rows = union_all([join_skewed(links, anchors, CLICK, "left"), titles]).repartition(
        num_partitions, "show_id"
    )
    members = F.collect_set(
        F.when(F.isnotnull("member"), F.struct(*CLICK, "home"))
    ).alias("members")
    title_members = (
        rows.groupBy("show_id")
        .agg(members, *_sum_title_counts())
        .filter("n_titles > 0")
    )

    candidate_pairs = title_members.select("*", F.inline("members")).select(
        "*", F.inline("members").alias(*OTHER, "other_home")
    )
    is_self_pair = F.expr("bridge = other AND member = other_member")
    pairs = candidate_pairs.filter(
        is_self_pair | F.expr("bridge < other AND (home = other_home) IS NOT TRUE")
    )
    return pairs.select(
        *CLICK,
        *OTHER,
        *(F.when(is_self_pair, F.col(name)).alias(name) for name in TITLE_COUNTS),
    )


def _build_wide_title_pairs(links: DataFrame, anchors: DataFrame) -> DataFrame:
    """Build self-pairs and pairs with no shared anchor for wide titles.

    Each bridge row is joined only to the member groups of its title that have a different anchor.
    """
    anchored_links = join_skewed(links, anchors, CLICK).select(
        "show_id", *CLICK, "home"
    )
    other_links = anchored_links.toDF("show_id", *OTHER, "other_home")
    group_keys = ["show_id", "other", "other_home"]
    candidate_groups = join_skewed(
        anchored_links, other_links.select(group_keys).distinct(), "show_id"
    )
    cross_pairs = join_skewed(
        candidate_groups.filter("bridge < other AND home != other_home"),
        other_links,
        group_keys,
    )
    self_pairs = links.withColumns(
        {"other": F.col("bridge"), "other_member": F.col("member")}
    )
    return union_all([cross_pairs, self_pairs]).select(*CLICK, *OTHER, *TITLE_COUNTS)


def _count_distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs and emit one row per member of each, with `n` = 1 and the paired member's bridge as `other`."""
    reversed_pair = F.expr(
        "struct(other AS bridge, other_member AS member, bridge AS other)"
    )
    directions = F.array(
        F.struct(*CLICK, "other"),
        F.when(F.col("bridge") != F.col("other"), reversed_pair),
    )
    distinct_pairs = pairs.groupBy(*CLICK, *OTHER).agg(*_sum_title_counts())
    return distinct_pairs.select(
        F.inline(directions), *TITLE_COUNTS, F.lit(1).alias("n")
    ).dropna(subset="member")


def _count_colocated_members(anchors: DataFrame) -> DataFrame:
    """For each member with an anchor title, count the members `n` of each `other` bridge that share that anchor."""
    member_counts = anchors.groupBy("home", F.col("bridge").alias("other")).agg(
        F.count("*").alias("n")
    )
    return join_skewed(anchors, member_counts, "home").filter("bridge != other")
