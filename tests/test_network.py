"""Test the cast graph algorithms against brute-force results on synthetic catalogs with hubs, chains and duplicates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators.graph import communities, edges, pagerank
from starmart.operators.graph.components import connected_components
from starmart.operators.graph.distances import compute_hop_counts
from starmart.operators.overlap import top_overlaps
from starmart.plans.people import network, queries, sql
from starmart.runtime.scratch import Workspace
from starmart.schemas import CATALOG_SCHEMA
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.made_up import make_df
from tests.work import counting_rows, recording_plans


def make_catalog_df(spark, casts):
    return make_df(
        spark,
        [
            {"show_id": f"s{n}", "cast_list": ", ".join(cast)}
            for n, cast in enumerate(casts)
        ],
        CATALOG_SCHEMA,
    )


@pytest.fixture(scope="module")
def long_chain(spark):
    edge_list = [(f"a{n:04}", f"a{n + 1:04}") for n in range(1500)]
    return make_catalog_df(
        spark, [*edge_list, ["a0000"], ["A0000"], ["loner"], ["x", "y"], []]
    )


def test_connected_components_handle_long_chain(long_chain):
    actual = collect_sorted_rows(network.costar_components(long_chain))
    chain_rows = [(f"a{n:04}", "a0000", 1501) for n in range(1501)]
    assert actual == [*chain_rows, ("loner", "loner", 1), ("x", "x", 2), ("y", "x", 2)]


def test_distances_on_long_chain_need_few_iterations(spark, long_chain):
    with recording_plans(spark) as plans:
        actual = dict(network.costar_distances(long_chain).collect())
    assert actual == {
        **{f"a{n:04}": n for n in range(1501)},
        "loner": None,
        "x": None,
        "y": None,
    }
    assert len(plans) < 60


def test_distances_match_bfs_with_cycles_branches_and_alternate_paths(spark):
    rng = random.Random(7)
    groups = [{n, n + 1} for n in range(150) if n % 50 != 49] + [
        {200 + n, 200 + (n + 1) % 8} for n in range(8)
    ]
    groups += [set(rng.sample(range(150), rng.choice([2, 2, 3]))) for _ in range(8)] + [
        {7, 8},
        {0, 49},
    ]
    for extra_node, group in enumerate(rng.sample(groups, 30), start=300):
        group.add(extra_node)
    expected, frontier = dict.fromkeys(set().union(*groups)), {20}
    for hops in range(len(expected)):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {
            node
            for group in groups
            if group & frontier
            for node in group
            if expected[node] is None
        }
    members_df = make_df(
        spark,
        [(n, node) for n, group in enumerate(groups) for node in group],
        "group long, node long",
    )
    assert (
        dict(compute_hop_counts(members_df, members_df.filter("node = 20")).collect())
        == expected
    )


def test_hash_collisions_do_not_merge_nodes(spark, monkeypatch):
    monkeypatch.setattr(edges, "even_hash", lambda node: F.xxhash64(node).bitwiseAND(6))
    edges_df = make_df(
        spark, [(f"a{n}", f"b{n}") for n in range(30)], "src string, dst string"
    )
    expected = sorted(
        (f"{prefix}{n}", f"a{n}", 2) for n in range(30) for prefix in "ab"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def assert_matches_pagerank(result_df, edge_list):
    directed_edges = {edge for a, b in edge_list if a != b for edge in ((a, b), (b, a))}
    nodes, endpoint_indices = np.unique(
        np.array(list(directed_edges), dtype=object), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(-1, 2).T
    degrees = np.bincount(src)
    scores = np.ones(len(nodes))
    for _ in range(300):
        scores = 0.15 + 0.85 * np.bincount(dst, (scores / degrees)[src])
    actual = collect_sorted_rows(result_df)
    assert [row[:2] for row in actual] == list(zip(nodes, degrees))
    assert np.abs(np.array([row[2] for row in actual]) / scores - 1).max() < 0.01


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_influence_rank_is_within_one_percent_of_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edge_list = fetch_sql_rows(
        f"SELECT director, actor FROM ({sql.COLLABORATIONS})", data_dir
    )
    assert_matches_pagerank(queries.person_influence_rank(spark, data_dir), edge_list)


def test_splitting_hub_adjacency_list_preserves_pagerank(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "NEIGHBOURS_PER_SLICE", 2)
    edge_list = [("hub", f"n{n}") for n in range(300)] + [
        (f"n{n}", f"n{n + 1}") for n in range(290, 340)
    ]
    edge_list += [("self", "self"), ("p", "q"), ("q", "p")]
    assert_matches_pagerank(
        pagerank.pagerank(make_df(spark, edge_list, "src string, dst string")),
        edge_list,
    )


@pytest.mark.parametrize(("rare_up_to", "n_stars"), [(32, 6), (4, 3), (0, 0)])
def test_top_overlaps_match_all_pairs_comparison(spark, rare_up_to, n_stars):
    rng = random.Random(4)
    item_pool = [f"p{n}" for n in range(150)]
    shared_items = {f"t{n}" for n in range(9)}
    base_sets = [
        set(),
        {"star"},
        {"star", "partner"},
        shared_items,
        shared_items,
        {"star", "t0", "t1"},
    ]
    items_by_owner = {
        f"o{n}": rng.choice(base_sets) | set(rng.sample(item_pool, rng.randrange(7)))
        for n in range(300)
    }
    items_by_owner["o150 with everyone"] = {*item_pool, *shared_items, "star"}

    expected = []
    for owner, items in items_by_owner.items():
        ranked = sorted(
            (-len(items & other_items), other)
            for other, other_items in items_by_owner.items()
            if other != owner
        )
        expected += [
            (owner, rank, other, -n)
            for rank, (n, other) in enumerate(ranked[:5], 1)
            if n <= -2
        ]
    memberships_df = make_df(
        spark,
        [(o, item) for o, items in items_by_owner.items() for item in items],
        "owner string, item string",
    )
    assert collect_sorted_rows(
        top_overlaps(memberships_df, 5, rare_up_to, n_stars)
    ) == sorted(expected)


@pytest.mark.parametrize(("rare_up_to", "n_stars"), [(32, 6), (3, 1), (1, 0)])
def test_top_overlaps_ignore_nulls_and_duplicates_across_partitions(
    spark, rare_up_to, n_stars
):
    items_by_owner = {
        "": "xy",
        "a": "xyzw",
        "b": "xyzw",
        "c": "xz",
        "d": "x",
        "e": "xy",
        None: "xyzw",
    }
    rows = [
        (owner, item)
        for owner, items in items_by_owner.items()
        for item in [*items, None]
    ]
    first_df, second_df = (
        make_df(spark, part, "owner string, item string").coalesce(1)
        for part in (rows * 2, rows[8:])
    )
    assert collect_sorted_rows(
        top_overlaps(first_df.union(second_df), 2, rare_up_to, n_stars)
    ) == [
        ("", 1, "a", 2),
        ("", 2, "b", 2),
        ("a", 1, "b", 4),
        ("a", 2, "", 2),
        ("b", 1, "a", 4),
        ("b", 2, "", 2),
        ("c", 1, "a", 2),
        ("c", 2, "b", 2),
        ("e", 1, "", 2),
        ("e", 2, "a", 2),
    ]


def test_related_titles_shuffle_scales_linearly_with_hub_actors(spark, many_partitions):
    def count_shuffled_rows(n_titles):
        rng = random.Random(8)
        casts = [
            ["star", "partner", *map(str, rng.sample(range(n_titles // 6), 7))]
            for _ in range(n_titles)
        ]
        with counting_rows(spark) as row_counts:
            network.find_related_titles(make_catalog_df(spark, casts))
        return row_counts["shuffled"]

    assert count_shuffled_rows(1600) < 2.5 * count_shuffled_rows(800)


def test_label_propagation_converges(spark):
    rng = random.Random(9)
    rows = [
        (group, 40 * (group % 6) + n)
        for group in range(420)
        for n in rng.sample(range(40), 4)
    ]
    with Workspace(spark, "test") as workspace:
        members_df = workspace.save(
            make_df(spark, rows, "group long, id long").withColumn(
                "group", F.xxhash64("group")
            )
        )
        converged_df = communities.propagate_labels(
            members_df, communities.MERGE_SHARE, workspace
        )
        refined_df, n_merged = communities.refine(
            members_df, converged_df, communities.MERGE_SHARE, workspace
        )
        assert n_merged == 0 and collect_sorted_rows(
            refined_df.drop("loyalty")
        ) == collect_sorted_rows(converged_df.drop("loyalty"))
        assert converged_df.select("label").distinct().count() == 6


def test_recovers_planted_communities_despite_hub_and_cross_community_edges(spark):
    rng = random.Random(5)
    actor_groups = [[f"t{group_id}-{n}" for n in range(15)] for group_id in range(20)]
    casts = [rng.sample(group, 5) for group in actor_groups for _ in range(20)]
    for cast in rng.sample(casts, len(casts) // 3):
        cast.append("the star")
    for cast in rng.sample(casts, len(casts) // 10):
        cast.append(rng.choice(rng.choice(actor_groups)))

    rows = network.detect_actor_communities(
        make_catalog_df(spark, [*casts, *[casts[0]] * 200, ["loner"], []])
    ).collect()
    community_by_actor = {row.actor: row.community for row in rows}
    dominant_communities = [
        Counter(map(community_by_actor.get, group)).most_common(1)[0]
        for group in actor_groups
    ]
    assert len({name for name, _ in dominant_communities}) == len(actor_groups)
    assert sum(size for _, size in dominant_communities) >= 0.95 * len(
        community_by_actor
    )
    assert community_by_actor["loner"] == "loner"
    assert {row.community: row.n_actors for row in rows} == Counter(
        community_by_actor.values()
    )


def test_most_costars_in_sample_share_a_small_community(spark, sample_dir):
    community_by_actor = {
        row.actor: row.community
        for row in queries.actor_communities(spark, sample_dir).collect()
    }
    edge_list = fetch_sql_rows(sql.COSTAR_LINKS, sample_dir)
    assert set(community_by_actor) == {actor for actor, _ in edge_list}
    internal_degree = Counter(
        a for a, b in edge_list if community_by_actor[a] == community_by_actor[b]
    )
    total_degree = Counter(a for a, _ in edge_list)
    assert (
        np.mean(
            [internal_degree[actor] / total_degree[actor] for actor in total_degree]
        )
        > 0.8
    )
    assert max(Counter(community_by_actor.values()).values()) < 0.1 * len(
        community_by_actor
    )


@pytest.mark.parametrize(
    "query", [queries.actor_communities, queries.person_influence_rank]
)
def test_empty_catalog_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
