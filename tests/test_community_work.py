"""Tests for sharding and shuffle volume in community detection."""

import random

from starmart.operators.graph import communities, shards
from starmart.runtime.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.made_up import make_df
from tests.work import counting_rows


def test_iterations_do_not_reshuffle_memberships_and_sharding_preserves_results(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(9)
    pairs = [
        (group, 40 * (group % 6) + n)
        for group in range(420)
        for n in rng.sample(range(40), 4)
    ]
    memberships_df = materialize(
        make_df(spark, pairs + pairs[:100], "group long, node long")
    )
    with counting_rows(spark) as row_counts:
        single_shard_rows = collect_sorted_rows(
            communities.find_communities(memberships_df)
        )
    assert row_counts["shuffled"] < 3 * len(pairs)
    assert {community for _, community, *_ in single_shard_rows} == {
        0,
        40,
        80,
        120,
        160,
        200,
    }

    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 600)
    monkeypatch.setattr(communities, "UPDATES_PER_RESEND", 3)
    assert (
        collect_sorted_rows(communities.find_communities(memberships_df))
        == single_shard_rows
    )
