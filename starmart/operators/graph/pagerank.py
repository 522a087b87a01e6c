"""PageRank for undirected graphs, with a guaranteed error bound on every score.

The transition matrix of an undirected graph has real eigenvalues, so the Chebyshev semi-iterative method (Golub
and Varga, 1961) applies. It needs about a third as many iterations as plain power iteration.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from types import SimpleNamespace

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph.edges import symmetrize_edges, assign_node_ids
from starmart.operators.graph.shards import (
    Columns,
    ShardBlocks,
    Shards,
    partition_by_shard,
    map_shards,
    concat_blocks,
)
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace, materialize

# Nodes above this degree are hubs. A hub's edges are stored in its neighbours' shards to avoid skew.
NEIGHBOURS_PER_SLICE = 2048

STEPS_PER_CHECK = 5

# Tasks serialize their lineage back to the last shuffle, so long runs periodically shuffle the scores to truncate it.
CHECKS_PER_SHUFFLE = 5


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return `node`, `n_neighbours` and PageRank `score` for each non-isolated node in the `src`-`dst` links.

    Scores average 1, and each is within the relative `tolerance` of the exact solution.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance must be positive."
        )
    with Workspace(links.sparkSession, "pagerank") as workspace:
        nodes, edges = assign_node_ids(links, workspace)
        with Shards(edges) as shards:
            scores_rdd = _compute_scores(
                shards,
                shards.load(_orient_toward_hubs(edges, workspace), "src"),
                damping,
                tolerance,
            )
            scores = shards.table(
                scores_rdd, "id long, n_neighbours long, score double"
            )
            return materialize(
                scores.join(nodes, "id").select("node", "n_neighbours", "score")
            )


def _orient_toward_hubs(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Orient edges so that `dst` is the hub, or the higher-degree hub if both endpoints are hubs."""
    hubs = workspace.save(
        symmetrize_edges(edges)
        .groupBy("src")
        .count()
        .filter(F.col("count") > NEIGHBOURS_PER_SLICE)
    )
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges, hubs.toDF(endpoint, f"{endpoint}_degree"), endpoint, "left"
        )
    should_swap = "coalesce(src_degree, 0) > coalesce(dst_degree, 0)"
    return edges.selectExpr(
        f"if({should_swap}, dst, src) AS src", f"if({should_swap}, src, dst) AS dst"
    )


def _compute_scores(
    shards: Shards, edges: RDD, damping: float, tolerance: float
) -> RDD:
    """Iterate to convergence and return the ids, degrees and scores of the nodes each shard owns."""
    n_shards = shards.count
    requested_ids = shards.exchange(
        lambda edges: partition_by_shard(
            dst_ids := np.unique(edges[1]), n_shards, dst_ids
        ),
        edges,
    )
    graph = shards.cache(
        map_shards(partial(_build_shard_layout, n_shards), edges, requested_ids)
    )
    ones = map_shards(lambda graph: np.ones(len(graph.ids)), graph)
    degrees = shards.cache(
        map_shards(
            _sum_neighbor_values,
            graph,
            shards.exchange(_build_outgoing_messages, graph, ones),
        )
    )
    total_degree, n_nodes = (
        degrees.values().map(lambda degree: np.array([degree.sum(), len(degree)])).sum()
    )

    def init_state(degree: np.ndarray) -> SimpleNamespace:
        initial_score = 1 - damping + damping * degree * n_nodes / max(total_degree, 1)
        return SimpleNamespace(
            degree=degree, score=initial_score, previous=initial_score
        )

    state, weights = map_shards(init_state, degrees), _chebyshev_weights(damping)
    for n_checks in count(1):
        for _ in range(STEPS_PER_CHECK):
            messages = shards.exchange(
                lambda graph, state: _build_outgoing_messages(
                    graph, state.score / state.degree
                ),
                graph,
                state,
            )
            state = shards.cache(
                map_shards(
                    partial(_run_iteration, damping, next(weights)),
                    graph,
                    state,
                    messages,
                )
            )
        if _has_converged(state, damping, tolerance):
            break
        shards.release_all_but(graph, state)
        if n_checks % CHECKS_PER_SHUFFLE == 0:
            state = map_shards(
                lambda state: state, state.map(tuple).partitionBy(n_shards)
            )
    return map_shards(
        lambda graph, state: (graph.ids, state.degree.astype(np.int64), state.estimate),
        graph,
        state,
    )


def _build_shard_layout(
    n_shards: int, edges: Columns, asked: ShardBlocks
) -> SimpleNamespace:
    """Build a shard's node `ids`, edge index arrays and routing tables.

    For each edge, `near` indexes its source in `ids` and `far` indexes its destination among the shard's distinct
    destinations. For each peer shard, `wants` indexes the destinations that the peer owns, and `owes` indexes the
    local ids that the peer requested in `asked` because they are destinations of its edges.
    """
    ids = np.union1d(edges[0], concat_blocks(asked, 1)[0])
    dst_ids, dst_indices = np.unique(edges[1], return_inverse=True)
    order = np.lexsort((dst_indices, edges[0]))
    return SimpleNamespace(
        ids=ids,
        near=np.searchsorted(ids, edges[0][order]).astype(np.int32),
        far=dst_indices[order].astype(np.int32),
        n_far=len(dst_ids),
        wants={
            peer: indices
            for peer, (indices,) in partition_by_shard(
                dst_ids, n_shards, np.arange(len(dst_ids), dtype="i4")
            ).items()
        },
        owes={
            peer: np.searchsorted(ids, requested_ids).astype(np.int32)
            for peer, (requested_ids,) in asked.items()
        },
    )


def _build_outgoing_messages(graph: SimpleNamespace, values: np.ndarray) -> ShardBlocks:
    """Build a message for each peer shard: the node values its edges need and partial sums for the nodes it owns."""
    partial_sums = np.bincount(graph.far, values[graph.near], graph.n_far)
    peers = graph.owes.keys() | graph.wants.keys()
    return {
        peer: (
            values[graph.owes.get(peer, [])],
            partial_sums[graph.wants.get(peer, [])],
        )
        for peer in peers
    }


def _sum_neighbor_values(graph: SimpleNamespace, mail: ShardBlocks) -> np.ndarray:
    """Sum the neighbours' values for each node in a shard, using the incoming messages in `mail`."""
    dst_values = np.zeros(graph.n_far)
    incoming_sums = np.zeros(len(graph.ids))
    for sender, (values, partial_sums) in mail.items():
        dst_values[graph.wants.get(sender, [])] = values
        incoming_sums[graph.owes.get(sender, [])] += partial_sums
    return incoming_sums + np.bincount(
        graph.near, dst_values[graph.far], len(graph.ids)
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev weight for each iteration, rounded up to three decimals."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield math.ceil(weight * 1000) / 1000


def _run_iteration(
    damping: float,
    weight: float,
    graph: SimpleNamespace,
    state: SimpleNamespace,
    mail: ShardBlocks,
) -> SimpleNamespace:
    """Compute the power iteration `estimate` and set `score` to a weighted combination of it and `previous`."""
    estimate = 1 - damping + damping * _sum_neighbor_values(graph, mail)
    score = weight * estimate + (1 - weight) * state.previous
    return SimpleNamespace(
        degree=state.degree, estimate=estimate, score=score, previous=state.score
    )


def _has_converged(state: RDD, damping: float, tolerance: float) -> bool:
    """Return whether the last iteration guarantees that every estimate is within the tolerance.

    If no residual exceeds r, no relative error exceeds r * damping / (1 - damping). If no residual exceeds
    r per neighbour, the same expression bounds the absolute error per neighbour, which is the tighter
    bound for graphs with hubs.
    """

    def compute_error_stats(state: SimpleNamespace) -> list[float]:
        error = np.abs(state.estimate - state.previous) * damping / (1 - damping)
        return [
            values.max(initial=-np.inf)
            for values in (error, error / state.degree, -state.estimate / state.degree)
        ]

    max_error, max_error_per_degree, neg_min_score_per_degree = (
        state.values().map(compute_error_stats).reduce(np.maximum)
    )
    return max_error <= tolerance or max_error_per_degree <= tolerance * (
        -neg_min_score_per_degree - max_error_per_degree
    )
