"""Connected components by graph contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph.edges import (
    symmetrize_edges,
    assign_node_ids,
    remap_values,
    translate,
    to_undirected_edges,
)
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` of the `src`-`dst` edges with its component's minimum node and `n_nodes`.

    A self-loop only declares its node. Each iteration contracts every node into a random nearby
    node and drops the edges within contracted nodes. The graph shrinks as it runs, and the number
    of iterations is logarithmic in the path length.
    """
    with Workspace(links.sparkSession, "components") as workspace:
        nodes_df, edges_df = assign_node_ids(links, workspace)
        contractions = []
        while not edges_df.isEmpty():
            representatives_df = workspace.save(_find_representatives(edges_df))
            contractions.append(representatives_df)
            edges_df = workspace.save(
                to_undirected_edges(
                    translate(
                        translate(edges_df, "src", representatives_df),
                        "dst",
                        representatives_df,
                    )
                )
            )

        # Compose the mappings from the last (smallest) one to keep the total work linear in the number of nodes.
        members_df = nodes_df.toDF("node", "leader")
        if contractions:
            roots_df = contractions.pop()
            for mapping_df in reversed(contractions):
                roots_df = remap_values(mapping_df, "leader", roots_df)
            members_df = workspace.save(remap_values(members_df, "leader", roots_df))
        return relabel_by_min_node(members_df, "leader")


def relabel_by_min_node(members_df: DataFrame, label_col: str) -> DataFrame:
    """Replace `label_col` with `component` (the minimum `node` per label) and `n_nodes` (the node count per label)."""
    components_df = members_df.groupBy(label_col).agg(
        F.min("node").alias("component"), F.count("*").alias("n_nodes")
    )
    other_cols = [
        name for name in members_df.columns if name not in ("node", label_col)
    ]
    return materialize(
        join_skewed(members_df, components_df, label_col, "left").select(
            "node", "component", "n_nodes", *other_cols
        )
    )


def _find_representatives(edges_df: DataFrame) -> DataFrame:
    """Map each node to its representative by taking two hops, each to the minimum id among a node and its neighbours."""
    min_neighbour_df = (
        symmetrize_edges(edges_df)
        .groupBy("src")
        .agg(F.least(F.min("dst"), F.col("src")).alias("leader"))
    )
    return translate(min_neighbour_df, "leader", min_neighbour_df)
