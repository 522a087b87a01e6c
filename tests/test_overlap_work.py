"""Tests for task skew and scan volume in the overlap operator."""

import pytest

from starmart.operators import overlap
from tests.work import counting_rows, recording_shuffle_reads


def test_pairs_without_frequent_items_are_distributed_across_tasks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(overlap, "MEMBERSHIPS_PER_TASK", 250)
    memberships_df = spark.range(4000).selectExpr(
        "id DIV 2 AS owner", "2 * (id DIV 40) + id % 2 AS item"
    )
    n_pairs = 100 * (20 * 19 // 2)
    with recording_shuffle_reads(spark) as shuffle_reads:
        result_df = overlap.top_overlaps(memberships_df, 5)
    assert (
        result_df.filter("n_shared = 2 AND owner DIV 20 = other DIV 20").count()
        == result_df.count()
        == 2000 * 5
    )
    assert max(shuffle_reads) < n_pairs / 2


def test_memberships_are_not_rescanned_for_each_step(spark):
    n_memberships = 12_000
    memberships_df = spark.range(n_memberships).selectExpr(
        "id DIV 30 AS owner", "30 * (id DIV 120) + id % 30 AS item"
    )
    with counting_rows(spark) as row_counts:
        result_df = overlap.top_overlaps(memberships_df, 5)
    assert (
        result_df.filter("n_shared = 30 AND owner DIV 4 = other DIV 4").count()
        == result_df.count()
        == 400 * 3
    )
    assert row_counts["read"] < 2 * n_memberships


@pytest.mark.parametrize("owner", ["id", "0L"])
def test_hot_item_or_duplicate_memberships_do_not_cause_skew(
    spark, many_partitions, owner
):
    n_memberships = 20_000
    memberships_df = spark.range(0, n_memberships, 1, 32).selectExpr(
        f"{owner} AS owner", "string(id DIV 100000) AS item"
    )
    with recording_shuffle_reads(spark) as shuffle_reads:
        items = overlap._group_owners_by_item(memberships_df, 32).collect()
    assert {owner_id for item in items for owner_id in item.owners} == (
        set(range(n_memberships)) if owner == "id" else set()
    )
    assert max(shuffle_reads) < n_memberships / 3
