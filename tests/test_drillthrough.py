"""Tests for drill-through metrics and their shuffle volume on synthetic star schemas."""

import pytest

from starmart import schemas
from starmart.plans.dashboard import drillthrough
from starmart.plans.dashboard.queries import member_drillthrough
from starmart.plans.dashboard.sql import MEMBER_DRILLTHROUGH
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import write_data_dir
from tests.work import counting_rows

TYPES = [
    {"type_key": 1, "show_type": "MOVIE"},
    {"type_key": 2, "show_type": "TV Show"},
    {"type_key": 3},
]


def write_mart(data_dir, facts, **bridges) -> str:
    """Write a data directory from (show_id, type_key) fact rows and (show_id, member) bridge rows."""
    bridge_tables = {
        f"mart_{name}": [
            {"show_id": show_id, name: member} for show_id, member in bridges[name]
        ]
        for name in bridges
    }
    fact_rows = [
        {"show_id": show_id, "type_key": type_key} for show_id, type_key in facts
    ]
    return write_data_dir(
        data_dir, mart_fact=fact_rows, mart_type=TYPES, **bridge_tables
    )


@pytest.mark.parametrize("wide_above", [0, 8, 10_000])
def test_null_duplicate_and_orphan_handling_is_independent_of_fanout_threshold(
    spark, tmp_path, monkeypatch, wide_above
):
    monkeypatch.setattr(drillthrough, "WIDE_ABOVE_PAIRS", wide_above)
    data_dir = write_mart(
        tmp_path,
        [
            ("a", 1),
            ("a", 1),
            ("a", 2),
            ("b", 3),
            ("b", None),
            ("", 9),
            ("unlinked", 1),
            (None, 1),
        ],
        genre=[
            ("a", "Drama"),
            ("a", "drama"),
            ("b", "DRAMA"),
            ("b", None),
            (None, "lost"),
            ("orphan", "drama"),
        ],
        country=[("A", "nowhere")],
        director=[("a", "Ana"), ("", "alone")],
        actor=[
            ("a", "ana"),
            ("a", ""),
            ("b", "ana"),
            ("b", "ana "),
            ("orphan", "extra"),
            (None, None),
        ],
    )
    assert collect_sorted_rows(member_drillthrough(spark, data_dir)) == [
        ("actor", "", 3, 2, 1, 1, 0, 1, 1),
        ("actor", "ana", 5, 2, 1, 1, 0, 1, 1),
        ("actor", "ana ", 2, 0, 0, 1, 0, 0, 1),
        ("director", "alone", 1, 0, 0, 0, 0, 1, 0),
        ("director", "ana", 3, 2, 1, 1, 0, 1, 2),
        ("genre", "drama", 5, 2, 1, 1, 0, 1, 3),
    ]


@pytest.mark.parametrize("wide_above", [0, 30, 100])
def test_high_fanout_titles_can_share_members_with_other_titles(
    spark, many_partitions, awkward_dir, monkeypatch, wide_above
):
    monkeypatch.setattr(drillthrough, "WIDE_ABOVE_PAIRS", wide_above)
    assert_matches_sql(
        member_drillthrough(spark, awkward_dir), MEMBER_DRILLTHROUGH, awkward_dir
    )


def test_each_pair_is_shuffled_once_for_both_members(spark, tmp_path):
    titles = range(300)
    actors = range(20)
    directors = range(10)
    data_dir = write_mart(
        tmp_path,
        [(f"s{n}", 1) for n in titles],
        director=[
            (f"s{n}", f"director {n % 30}-{i}") for n in titles for i in directors
        ],
        actor=[(f"s{n}", f"actor {n // 10}-{i}") for n in titles for i in actors],
    )
    with counting_rows(spark) as row_counts:
        metrics_df = member_drillthrough(spark, data_dir)
    assert_matches_sql(metrics_df, MEMBER_DRILLTHROUGH, data_dir)
    assert row_counts["shuffled"] < 1.5 * len(titles) * len(actors) * len(directors)


def test_hot_key_in_two_bridges_does_not_cause_join_explosion(
    spark, many_partitions, tmp_path
):
    n_people = 1000
    bridge_rows = [
        (show_id, f"person {n}")
        for n in range(n_people)
        for show_id in ("hot", "hot orphan", f"s{n}")
    ]
    data_dir = write_mart(
        tmp_path,
        [("hot", 2), *((f"s{n}", 1) for n in range(n_people))],
        director=bridge_rows,
        actor=bridge_rows,
    )
    with counting_rows(spark) as row_counts:
        metrics_df = member_drillthrough(spark, data_dir)
    assert collect_sorted_rows(
        metrics_df.groupBy(*metrics_df.drop("member").columns).count()
    ) == [
        ("actor", 2, 1, 1, 0, 0, n_people, 1, n_people),
        ("director", 2, 1, 1, 0, 0, 1, n_people, n_people),
    ]
    assert row_counts["shuffled"] < 100 * n_people
