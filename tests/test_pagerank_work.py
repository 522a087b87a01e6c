"""Tests for the correctness and shuffle volume of sharded PageRank."""

import random

from starmart.operators.graph import pagerank, shards
from tests.made_up import make_df
from tests.test_network import assert_matches_pagerank
from tests.work import counting_rows


def test_iterations_do_not_shuffle_one_row_per_edge(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 1500)
    monkeypatch.setattr(pagerank, "NEIGHBOURS_PER_SLICE", 50)
    monkeypatch.setattr(pagerank, "CHECKS_PER_SHUFFLE", 2)
    rng = random.Random(3)
    edge_list = [
        (f"n{rng.randrange(2000)}", f"n{rng.randrange(2000)}") for _ in range(4000)
    ]
    edge_list += [("hub", f"n{n}") for n in range(300)]
    with counting_rows(spark) as row_counts:
        result_df = pagerank.pagerank(
            make_df(spark, edge_list, "src string, dst string")
        )
    assert_matches_pagerank(result_df, edge_list)
    assert row_counts["shuffled"] < 10 * len(edge_list)
