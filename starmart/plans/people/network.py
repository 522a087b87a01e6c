"""Graph analytics on co-star and director-actor relationships. Casts are never expanded into all actor pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import distinct_items
from starmart.operators.graph.communities import find_communities
from starmart.operators.graph.components import connected_components
from starmart.operators.graph.distances import compute_hop_counts
from starmart.operators.graph.pagerank import pagerank
from starmart.operators.overlap import top_overlaps
from starmart.plans.people.credits import explode_collaborations
from starmart.runtime.scratch import Workspace


def _explode_cast(raw: DataFrame, group_id: Column) -> DataFrame:
    """Return one row per listing and actor, with the actor as `node` and the cast's `group_id` as `group`."""
    casts = raw.select("cast_list", group_id.alias("group"))
    return casts.select("group", F.explode(distinct_items("cast_list")).alias("node"))


def costar_components(raw: DataFrame) -> DataFrame:
    """Return each actor's connected component in the co-star graph, labelled by its minimum name, and its size."""
    casts = raw.select(distinct_items("cast_list").alias("cast")).withColumn(
        "src", F.array_min("cast")
    )
    edges = casts.select("src", F.explode_outer("cast").alias("dst")).dropna(
        subset="dst"
    )
    return connected_components(edges).toDF("actor", "component", "n_actors")


def costar_distances(raw: DataFrame) -> DataFrame:
    """Return each actor's degrees of separation from the actor with the most titles, or null if unreachable."""
    with Workspace(raw.sparkSession, "casts") as workspace:
        # Deduplicate identical casts into one group so repeated listings do not mask a chain in the graph.
        memberships = workspace.save(
            _explode_cast(
                raw.select("cast_list").distinct(), F.monotonically_increasing_id()
            )
        )
        title_counts = (
            _explode_cast(raw, F.col("show_id"))
            .groupBy("node")
            .agg(F.count_distinct("group").alias("n"))
        )
        return compute_hop_counts(
            memberships, title_counts.orderBy(F.desc("n"), "node").limit(1)
        ).toDF("actor", "hops")


def detect_actor_communities(raw: DataFrame) -> DataFrame:
    """Return each actor's community, labelled by its minimum name, its size, and the share of their work in it."""
    with Workspace(raw.sparkSession, "casts") as workspace:
        # Identical casts hash to the same group, so a cast listed many times counts as one co-occurrence.
        memberships = workspace.save(_explode_cast(raw, F.xxhash64("cast_list")))
        return find_communities(memberships).toDF(
            "actor", "community", "n_actors", "loyalty"
        )


def compute_person_pagerank(raw: DataFrame) -> DataFrame:
    """Compute each person's PageRank in the director-actor graph."""
    return pagerank(explode_collaborations(raw).toDF("src", "dst")).withColumnRenamed(
        "node", "person"
    )


def find_related_titles(raw: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k titles by cast overlap for each title, requiring at least two shared actors."""
    title_actors = raw.dropna(subset="show_id").select(
        "show_id", F.explode(distinct_items("cast_list"))
    )
    return top_overlaps(title_actors.toDF("owner", "item"), k).toDF(
        "show_id", "place", "related_id", "n_shared"
    )
