"""Community detection on a bipartite node-group graph, using label propagation and merging.

Labels propagate from groups to their nodes and back (based on Raghavan, Albert and Kumara, 2007), so the cost
is linear in the number of memberships rather than node pairs. Two extensions address the method's known
weaknesses. Nodes spread across many communities get a lower vote weight, so hub labels do not dominate the
graph. Fragments of one community that propagation leaves separate are merged.

Each membership is stored in both its node's shard and its group's shard, in the same order. Both sides cache the
last message received over it, so each iteration shuffles only the labels and weights that changed.
"""

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph.components import relabel_by_min_node
from starmart.operators.graph.shards import (
    Columns,
    ShardBlocks,
    Shards,
    partition_by_shard,
    map_shards,
    find_run_starts,
    concat_blocks,
)
from starmart.runtime.scratch import Workspace

# Weights are fixed-point integers (thousandths), so sums and tie-breaking do not depend on row order.
UNIT = 1000

# Below this loyalty, a node's vote weight is scaled down proportionally.
FULL_VOICE_LOYALTY = 0.125
MERGE_SHARE = 0.12

# Tasks carry their lineage back to the last shuffle, so long runs periodically resend all labels to truncate it.
UPDATES_PER_RESEND = 32

LABELS = "id long, label long, loyalty double"


def find_communities(
    memberships: DataFrame, merge_share: float = MERGE_SHARE
) -> DataFrame:
    """Return each `node` of the materialised `group`-`node` rows with its community's minimum node and `n_nodes`.

    A node's `loyalty` is the weighted fraction of its groups in which its own community has the most votes.

    A fragment merges into a larger one that accounts for more than `merge_share` of its edge weight; lower values give
    coarser communities. The memberships of any one group or node must fit in a task's memory as numeric arrays.
    """
    with Workspace(memberships.sparkSession, "communities") as workspace:
        # A 64-bit hash collision would only put the two nodes in the same community.
        hashed_df = memberships.select(
            F.xxhash64("group").alias("group"), F.xxhash64("node").alias("id")
        )
        labels_df = propagate_labels(hashed_df, merge_share, workspace)
        nodes_df = (
            memberships.select("node").distinct().withColumn("id", F.xxhash64("node"))
        )
        relabelled_df = relabel_by_min_node(
            workspace.save(nodes_df.join(labels_df, "id").drop("id")), "label"
        )
        return relabelled_df.withColumnRenamed("component", "community")


def propagate_labels(
    members: DataFrame, merge_share: float, workspace: Workspace
) -> DataFrame:
    """Propagate labels over the `group`-`id` rows until convergence and return each `id`'s `label` and `loyalty`.

    Convergence means that nothing is left to merge and only oscillating nodes still change label. Termination is
    guaranteed because every merge removes a label, and between merges the number of changes must strictly decrease.
    """
    with Shards(members) as shards:
        graph = _BipartiteGraph(shards, members)
        labels, min_changed = graph.choose(graph.tally(graph.first_labels)), math.inf
        while True:
            refined, n_merged = graph.refine(labels, merge_share)
            n_changed = (
                math.inf
                if n_merged
                else map_shards(_count_label_changes, labels, refined).values().sum()
            )
            if not n_merged and not 0 < n_changed < min_changed:
                return workspace.save(graph.table(labels))
            labels, min_changed = refined, n_changed


def refine(
    members: DataFrame, labels: DataFrame, merge_share: float, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Run one iteration: merge fragments, then relabel every node. Return the labels and the number of merges."""
    with Shards(members) as shards:
        graph = _BipartiteGraph(shards, members)
        input_labels = shards.load(labels.select("id", "label", "loyalty"), "id")
        sorted_labels = map_shards(
            lambda block: tuple(column[np.argsort(block[0])] for column in block[1:]),
            input_labels,
        )
        refined, n_merged = graph.refine(shards.cache(sorted_labels), merge_share)
        return workspace.save(graph.table(refined)), n_merged


class _MessageChannel:
    """Sends a label and a weight from each node to its groups, or from each group to its nodes."""

    def __init__(self, shards: Shards, senders: RDD):
        self._shards = shards
        self._senders = senders
        self._n_updates = 0
        self.said = self.heard = None

    def send(self, values: RDD) -> RDD:
        """Send the values and return the updated state on the receiving side of every membership."""
        last_sent, last_received = (
            ([self.said], [self.heard])
            if self._n_updates % UPDATES_PER_RESEND
            else ([], [])
        )
        deltas = self._shards.exchange(
            _encode_deltas, self._senders, self._shards.cache(values), *last_sent
        )
        self.said, self.heard = values, self._shards.cache(
            map_shards(_apply_deltas, deltas, *last_received)
        )
        self._n_updates += 1
        return self.heard


class _BipartiteGraph:
    """Memberships partitioned by node and by group. Labels are per-shard columns of node label and loyalty."""

    def __init__(self, shards: Shards, members: DataFrame):
        self._shards = shards
        by_node, by_group = (
            shards.load(members.select("group", "id"), key) for key in ("id", "group")
        )
        self._nodes = shards.cache(
            map_shards(partial(_build_shard_layout, shards.count, 1), by_node)
        )
        self._groups = shards.cache(
            map_shards(partial(_build_shard_layout, shards.count, 0), by_group)
        )
        self._votes, self._offers = _MessageChannel(
            shards, self._nodes
        ), _MessageChannel(shards, self._groups)
        self.first_labels = shards.cache(map_shards(_initial_labels, by_node))

    def tally(self, labels: RDD) -> RDD:
        """Sum the votes for each label in each group."""
        return self._shards.cache(
            map_shards(
                _sum_received_votes,
                self._groups,
                self._votes.send(map_shards(_node_votes, labels)),
            )
        )

    def choose(self, tally: RDD) -> RDD:
        """Assign each node the label with the highest total weight across its groups."""
        label_weights = map_shards(
            _sum_received_votes,
            self._nodes,
            self._offers.send(map_shards(_group_votes, tally)),
        )
        return self._shards.cache(map_shards(_top_label_by_weight, label_weights))

    def refine(self, labels: RDD, merge_share: float) -> tuple[RDD, int]:
        """Run one iteration and return the new labels and the number of merged fragments."""
        shards, tally = self._shards, self.tally(labels)
        volumes = shards.cache(
            shards.exchange(partial(_label_volumes, shards.count), self._nodes, labels)
        )
        merges = shards.cache(_find_merges(shards, tally, volumes, merge_share))
        n_merged = merges.values().map(lambda merges: len(merges[0])).sum()
        channel_state = (
            self._votes.said,
            self._votes.heard,
            self._offers.said,
            self._offers.heard,
        )
        shards.release_all_but(
            self._nodes, self._groups, *channel_state, labels, tally, volumes, merges
        )
        if n_merged:
            label_updates = shards.exchange(
                _route_merges_to_shards, volumes, _resolve_merge_chains(shards, merges)
            )
            merged = map_shards(
                lambda labels, updates: (
                    _update_values(labels[0], labels[0], updates),
                    labels[1],
                ),
                labels,
                label_updates,
            )
            tally = self.tally(shards.cache(merged))
        return self.choose(tally), n_merged

    def table(self, labels: RDD) -> DataFrame:
        """Convert the labels to a DataFrame with `id`, `label` and `loyalty` columns."""
        return self._shards.table(
            map_shards(lambda nodes, labels: (nodes.ids, *labels), self._nodes, labels),
            LABELS,
        )


def _sum_by_key(*columns: np.ndarray) -> Columns:
    """Group by all columns but the last and sum the last. The result is sorted by key."""
    order = np.lexsort(columns[-2::-1])
    *keys, weights = (column[order] for column in columns)
    starts = find_run_starts(*keys)
    return *(key[starts] for key in keys), np.add.reduceat(
        weights.astype(np.int64), starts
    )


def _top_label_by_weight(sums: Columns) -> Columns:
    """Return each key's top label and its weight share from sorted key-label-weight rows. Ties go to the largest."""
    keys, labels, weights = sums
    starts = find_run_starts(keys)
    max_weights = np.maximum.reduceat(weights, starts)
    is_max = weights == np.repeat(max_weights, np.diff(starts, append=len(keys)))
    return labels[
        np.maximum.reduceat(is_max * np.arange(len(keys)), starts)
    ], max_weights / np.add.reduceat(weights, starts)


def _lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> Columns:
    """Return a mask of the `query_keys` found in the sorted `keys`, and the matching values."""
    indices = np.searchsorted(keys, query_keys)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == query_keys[found]
    return found, values[indices[found]]


def _update_values(
    keys: np.ndarray, values: np.ndarray, news: ShardBlocks
) -> np.ndarray:
    """Return a copy of `values` with the key-value updates in `news` applied. Update keys must be unique."""
    found, new_values = _lookup_sorted(keys, *_sum_by_key(*concat_blocks(news, 2)))
    values = values.copy()
    values[found] = new_values
    return values


def _deduplicate_members(members: Columns) -> Columns:
    return _sum_by_key(*members, np.zeros(len(members[0]), np.int8))[:-1]


def _build_shard_layout(n_shards: int, own: int, members: Columns) -> SimpleNamespace:
    """Return the distinct `ids` in column `own`, and `links`: indices into them, partitioned by the other endpoint."""
    members = _deduplicate_members(members)
    ids, indices = np.unique(members[own], return_inverse=True)
    return SimpleNamespace(
        ids=ids,
        links=partition_by_shard(members[1 - own], n_shards, indices.astype(np.int32)),
    )


def _initial_labels(members: Columns) -> Columns:
    nodes, groups = _deduplicate_members(members[::-1])
    return _top_label_by_weight((nodes, groups, np.ones(len(nodes), np.int64)))


def _encode_deltas(
    senders: SimpleNamespace, values: Columns, said: Columns | None = None
) -> ShardBlocks:
    """Return, for each destination shard, a bitmap of the links whose values changed, and the new values."""
    labels, weights = values
    changed = (
        (labels != said[0]) | (weights != said[1])
        if said
        else np.ones(len(labels), bool)
    )
    deltas = {}
    for dst_shard, (indices,) in senders.links.items():
        if (mask := changed[indices]).any():
            deltas[dst_shard] = (
                np.packbits(mask),
                labels[indices[mask]],
                weights[indices[mask]],
            )
    return deltas


def _apply_deltas(news: ShardBlocks, before: ShardBlocks | None = None) -> ShardBlocks:
    if before is None:
        return {src_shard: delta[1:] for src_shard, delta in news.items()}
    received = dict(before)
    for src_shard, (bitmap, new_labels, new_weights) in news.items():
        labels, weights = received[src_shard] = tuple(
            column.copy() for column in before[src_shard]
        )
        changed = np.flatnonzero(np.unpackbits(bitmap))
        labels[changed], weights[changed] = new_labels, new_weights
    return received


def _sum_received_votes(listeners: SimpleNamespace, heard: ShardBlocks) -> Columns:
    return _sum_by_key(*concat_blocks(listeners.links, 1), *concat_blocks(heard, 2))


def _count_label_changes(before: Columns, after: Columns) -> int:
    return int(np.count_nonzero(before[0] != after[0]))


def _node_votes(labels: Columns) -> Columns:
    label, loyalty = labels
    return label, np.ceil(UNIT * np.minimum(loyalty / FULL_VOICE_LOYALTY, 1)).astype(
        np.int16
    )


def _group_votes(tally: Columns) -> Columns:
    """Return each group's top label, weighted by that label's share of the group's votes."""
    top_label, share = _top_label_by_weight(tally)
    return top_label, np.ceil(UNIT * share).astype(np.int16)


def _label_volumes(
    n_shards: int, nodes: SimpleNamespace, labels: Columns
) -> ShardBlocks:
    """Sum each label's vote weight over all memberships of a shard's nodes, and partition the sums by label."""
    label, vote_weight = _node_votes(labels)
    label, volume = _sum_by_key(
        label, vote_weight * np.bincount(concat_blocks(nodes.links, 1)[0])
    )
    return partition_by_shard(label, n_shards, label, volume)


def _find_merges(shards: Shards, tally: RDD, volumes: RDD, merge_share: float) -> RDD:
    """Return the sorted fragments to merge, each with the larger fragment it is most strongly connected to."""
    n_shards = shards.count

    def build_label_edges(tally: Columns) -> ShardBlocks:
        top_labels, shares = _top_label_by_weight(tally)
        group, label, votes = (
            column[tally[1] != top_labels[tally[0]]] for column in tally
        )
        top_label = top_labels[group]
        weight = np.ceil(votes * shares[group])
        edges = _sum_by_key(
            np.append(label, top_label), np.append(top_label, label), np.tile(weight, 2)
        )
        return partition_by_shard(edges[0], n_shards, *edges)

    def filter_strong_edges(edges: ShardBlocks, total_volumes: Columns) -> ShardBlocks:
        src, dst, weight = _sum_by_key(*concat_blocks(edges, 3))
        volume = _lookup_sorted(src, *total_volumes)[1]
        mask = weight > merge_share * volume
        return partition_by_shard(
            dst[mask], n_shards, src[mask], dst[mask], weight[mask], volume[mask]
        )

    def filter_larger_targets(
        edges: ShardBlocks, total_volumes: Columns
    ) -> ShardBlocks:
        src, dst, weight, src_volume = concat_blocks(edges, 4)
        dst_volume = _lookup_sorted(dst, *total_volumes)[1]
        mask = (dst_volume > src_volume) | ((dst_volume == src_volume) & (dst > src))
        return partition_by_shard(
            src[mask], n_shards, src[mask], dst[mask], weight[mask]
        )

    def select_merge_targets(edges: ShardBlocks) -> Columns:
        sums = _sum_by_key(*concat_blocks(edges, 3))
        return sums[0][find_run_starts(sums[0])], _top_label_by_weight(sums)[0]

    total_volumes = shards.cache(
        map_shards(lambda volumes: _sum_by_key(*concat_blocks(volumes, 2)), volumes)
    )
    strong_edges = shards.exchange(
        filter_strong_edges, shards.exchange(build_label_edges, tally), total_volumes
    )
    return map_shards(
        select_merge_targets,
        shards.exchange(filter_larger_targets, strong_edges, total_volumes),
    )


def _resolve_merge_chains(shards: Shards, merges: RDD) -> RDD:
    """Resolve chained merges by pointer jumping. Merges always point to a larger fragment, so there are no cycles."""
    n_shards = shards.count

    def lookup_next_targets(requests: ShardBlocks, merges: Columns) -> ShardBlocks:
        src, dst = concat_blocks(requests, 2)
        found, next_dst = _lookup_sorted(dst, *merges)
        return partition_by_shard(src[found], n_shards, src[found], next_dst)

    while True:
        requests = shards.exchange(
            lambda merges: partition_by_shard(merges[1], n_shards, *merges), merges
        )
        updates = shards.exchange(lookup_next_targets, requests, merges)
        if not updates.values().map(len).sum():
            return merges
        merges = shards.cache(
            map_shards(
                lambda merges, news: (merges[0], _update_values(*merges, news)),
                merges,
                updates,
            )
        )


def _route_merges_to_shards(volumes: ShardBlocks, merges: Columns) -> ShardBlocks:
    """Return, for each shard, the merged labels that its nodes use and their replacements."""
    label_updates = {}
    for shard, (labels, _) in volumes.items():
        found, new_labels = _lookup_sorted(labels, *merges)
        if found.any():
            label_updates[shard] = labels[found], new_labels
    return label_updates
