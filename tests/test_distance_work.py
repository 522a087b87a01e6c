"""Tests for shuffle volume in the shortest-path search."""

from starmart.operators.graph import distances
from starmart.runtime.scratch import materialize
from tests.made_up import make_df
from tests.work import counting_rows


def test_unvisited_groups_are_not_shuffled_in_every_iteration(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(distances, "PASSES_PER_FOLD", 3)
    reachable = [(group, 2 * group + n) for group in range(6) for n in range(4)]
    unreachable = [
        (100 + group, 100 + group + n) for group in range(1000) for n in range(5)
    ]
    memberships_df = materialize(
        make_df(spark, reachable + unreachable, "group long, node long")
    )
    with counting_rows(spark) as row_counts:
        hop_counts = dict(
            distances.compute_hop_counts(
                memberships_df, memberships_df.filter("node = 0")
            ).collect()
        )
    assert hop_counts == {
        0: 0,
        1: 1,
        **{n: n // 2 for n in range(2, 14)},
        **{node: None for _, node in unreachable},
    }
    assert row_counts["shuffled"] < 5 * len(unreachable)
