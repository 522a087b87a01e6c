"""Graph preprocessing: integer node ids and undirected edge lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace


def translate(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map a column's values using a two-column (old, new) lookup table. Unmapped values become null."""
    joined = join_skewed(rows, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.col("_new")).select(rows.columns)


def remap_values(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map a column's values like `translate`, but leave unmapped values unchanged."""
    joined = join_skewed(rows, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(rows.columns)


def to_undirected_edges(links: DataFrame) -> DataFrame:
    """Normalize edges so that `src` < `dst`, dropping self-loops and duplicates."""
    normalized = links.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return normalized.filter("src != dst").distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving all other columns."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


def even_hash(node: str) -> Column:
    """Hash a node to its default, even id. Odd ids are reserved for resolving hash collisions."""
    return F.xxhash64(node).bitwiseAND(~1)


def assign_node_ids(
    links: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Assign a unique bigint `id` to each `node` in the `src`-`dst` links; return the nodes and the edges by id.

    Ids are hashes, so their order is random and edges do not need a join with the full node table. They are
    joined only with the few nodes whose id was reassigned after a hash collision.
    """
    distinct_nodes = links.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    is_first = F.row_number().over(Window.partitionBy("id").orderBy("node")) == 1
    hashed = distinct_nodes.withColumn("id", even_hash("node")).withColumn(
        "is_first", is_first
    )
    unique_id = F.when(F.col("is_first"), F.col("id")).otherwise(
        2 * F.monotonically_increasing_id() + 1
    )
    nodes = workspace.save(hashed.select("node", unique_id.alias("id")))

    collisions = workspace.save(nodes.filter("id % 2 != 0"))
    for endpoint in ("src", "dst"):
        links = join_skewed(links, collisions.toDF(endpoint, "id"), endpoint, "left")
        links = links.withColumn(endpoint, F.coalesce("id", even_hash(endpoint))).drop(
            "id"
        )
    return nodes, workspace.save(to_undirected_edges(links))
