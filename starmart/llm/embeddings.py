"""Exact near-duplicate detection by cosine similarity, using a tiled self-join in the principal component basis.

After rotation onto the principal axes, most of a vector's norm is in its leading dimensions. Dot products are
accumulated from those first, and the remainder is bounded by the product of the two suffix norms. A vector is
pruned once none of its upper bounds reaches the threshold. Tiles are range partitions along the first axis, so
distant tiles are never compared. Vectors without any dominant direction still take quadratic time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.groups import union_groups
from starmart.llm.core.rows import stepwise
from starmart.operators.graph.components import connected_components
from starmart.operators.graph.edges import remap_values
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace, materialize

# Number of histogram cells along the first axis. Their row counts determine the tile boundaries.
N_CELLS = 1024
BLOCK_ROWS = 256
N_STAGES = 4
# Bounds are computed in single precision, so they are relaxed by a margin well above the rounding error.
PRUNING_MARGIN = 1e-3
LINK_SUMMARY_SCHEMA = "node long, n_links long, leader long"


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, tile_values: int = 1 << 18
) -> DataFrame:
    """Return each `vec_id` with its degree (`n_links`), its component's smallest id, and whether it has that id.

    Rows are linked if the cosine similarity of their `embedding`, in double precision, is at least `min_cosine`;
    identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or non-finite
    value, have no links, and vectors of different dimensions are never linked. A null id is never `kept`. Each
    tile holds about `tile_values` numbers, and each task holds two tiles.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be in (0, 1].")
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    rows = vectors.select(
        "vec_id",
        F.when(is_valid, F.xxhash64(vector)).alias("node"),
        vector.alias("vector"),
    )
    with stepwise(spark, "similar-vectors") as workspace:
        by_node = rows.filter("node IS NOT NULL").groupBy("node")
        nodes = workspace.save(
            by_node.agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
        )
        links = nodes.select(
            "node",
            (F.col("copies") - 1).alias("n_links"),
            F.col("node").alias("leader"),
        )
        for dim, _ in (
            nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
        ):
            dim_nodes = nodes.filter(F.size("vector") == dim)
            comparator = TileComparator(
                compute_principal_axes(dim_nodes, dim), min_cosine
            )
            links = links.union(
                _compare_tiles(
                    dim_nodes, comparator, max(tile_values // dim, 1), workspace
                )
            )
        links = workspace.save(links)

        components = connected_components(
            links.filter("node != leader").select("node", "leader").toDF("src", "dst")
        )
        degrees = (
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .withColumn("group", F.col("node"))
        )
        degrees = remap_values(degrees, "group", components.select("node", "component"))
        members = materialize(join_skewed(rows.drop("vector"), degrees, "node", "left"))
    min_ids = members.groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component_id = F.coalesce("smallest", "vec_id")
    return join_skewed(members, min_ids, "group", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def compute_principal_axes(nodes: DataFrame, dim: int) -> np.ndarray:
    """Return the unit vectors' principal axes as columns, strongest first. Uncentred, to preserve cosines."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    sums = (
        nodes.select("vector")
        .mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    moments = sums.toArrow().sort_by("cell")[1].to_numpy().reshape(dim, dim)
    return np.linalg.eigh(moments)[1][:, ::-1].copy()


@dataclass(frozen=True)
class TileComparator:
    """Finds the vector pairs from two tiles whose cosine similarity is at least `min_cosine`."""

    axes: np.ndarray
    min_cosine: float

    def stages(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split the rotated unit vectors by dimension range and return each slice with its suffix norms."""
        parts = np.array_split(
            (_normalize_rows(vectors) @ self.axes).astype(np.float32), N_STAGES, axis=1
        )
        sq_norms = np.array([(part**2).sum(axis=1) for part in parts])
        return [
            (part.copy(), np.sqrt(sq_norms[stage:].sum(axis=0)))
            for stage, part in enumerate(parts, start=1)
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray, same: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of linked pairs, block by block. Within a single tile, each pair is yielded once."""
        stages = list(zip(self.stages(left), self.stages(right)))
        left_sq_norms = (left**2).sum(axis=1)
        right_sq_norms = (right**2).sum(axis=1)
        for start in range(0, len(left), BLOCK_ROWS):
            rows = np.arange(start, min(start + BLOCK_ROWS, len(left)))
            cols = np.arange(start * same, len(right))
            dots = np.float32(0)
            for (left_part, left_suffix), (right_part, right_suffix) in stages:
                dots = dots + left_part[rows] @ right_part[cols].T
                candidates = (
                    dots + np.outer(left_suffix[rows], right_suffix[cols])
                    >= self.min_cosine - PRUNING_MARGIN
                )
                row_mask = candidates.any(axis=1)
                col_mask = candidates.any(axis=0)
                rows, cols = rows[row_mask], cols[col_mask]
                if not len(rows):
                    break
                dots = dots[row_mask].compress(col_mask, axis=1)
            cosines = (
                left[rows]
                @ right[cols].T
                / np.sqrt(np.outer(left_sq_norms[rows], right_sq_norms[cols]))
            )
            is_linked = cosines >= self.min_cosine
            if same:
                is_linked &= rows[:, None] < cols
            linked_rows, linked_cols = np.nonzero(is_linked)
            yield rows[linked_rows], cols[linked_cols]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares do not overflow or underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    nodes: DataFrame, comparison: TileComparator, tile_rows: int, workspace: Workspace
) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        projection = _normalize_rows(_to_scaled_matrix(vectors)) @ comparison.axes[:, 0]
        return pa.array(
            np.clip((projection + 1) / 2 * N_CELLS, 0, N_CELLS - 1).astype(np.int32)
        )

    def cell_lookup(values: np.ndarray) -> Column:
        return F.from_json(F.lit(str(values.tolist())), "array<long>")[F.col("cell")]

    binned = workspace.save(nodes.withColumn("cell", assign_cell("vector")))
    counts = np.zeros(N_CELLS, np.int64)
    for cell, count in binned.groupBy("cell").count().collect():
        counts[cell] = count
    ends = np.cumsum(counts)
    # Linked unit vectors are at most sqrt(2 - 2 cos) apart, which also bounds their distance along any axis.
    cell_radius = math.ceil(
        math.sqrt(2 - 2 * comparison.min_cosine + PRUNING_MARGIN) / 2 * N_CELLS
    )
    last_partner = (
        ends[np.minimum(np.arange(N_CELLS) + cell_radius, N_CELLS - 1)] - 1
    ) // tile_rows
    # Spread a skewed cell by hash across as many tiles as its rows fill.
    tile = F.floor(
        (cell_lookup(ends - counts) + F.pmod("node", cell_lookup(counts))) / tile_rows
    ).alias("tile")
    content = F.collect_list(F.struct("node", "copies", "vector")).alias("content")
    tiles = workspace.save(
        binned.groupBy(tile).agg(
            content, F.max(cell_lookup(last_partner)).alias("last_partner")
        )
    )

    pairs = tiles.select(
        "tile",
        F.explode(F.sequence("tile", "last_partner")).alias("partner"),
        "content",
    )
    partners = tiles.select(
        F.col("tile").alias("partner"), F.col("content").alias("partner_content")
    )
    return pairs.join(partners, "partner").mapInArrow(
        partial(_compare_tile_pairs, comparison), LINK_SUMMARY_SCHEMA
    )


def _compare_tile_pairs(
    comparison: TileComparator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per linked vector in each tile pair, with its link count and union-find root in that pair."""
    for batch in batches:
        for tile, partner, *contents in zip(
            *batch.select(["tile", "partner", "content", "partner_content"])
        ):
            left, right = (content.values for content in contents)
            combined = pa.concat_arrays([left, right])
            nodes = combined.field("node").to_numpy()
            copies = combined.field("copies").to_numpy()
            n_links = np.zeros(len(combined), np.int64)
            roots = np.arange(len(combined))
            matrices = _to_scaled_matrix(left.field("vector")), _to_scaled_matrix(
                right.field("vector")
            )
            for rows, cols in comparison.links(*matrices, same=tile == partner):
                cols = cols + len(left)
                np.add.at(n_links, rows, copies[cols])
                np.add.at(n_links, cols, copies[rows])
                union_groups(roots, rows, cols)
            linked = np.flatnonzero(n_links)
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "n_links": n_links[linked],
                    "leader": nodes[roots[linked]],
                }
            )
