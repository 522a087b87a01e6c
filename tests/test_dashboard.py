"""Tests for dashboard filters and visuals on a synthetic star schema."""

import datetime as dt

import pytest

from starmart.plans.dashboard import visuals
from starmart.plans.dashboard.refresh import compute_dashboard_metrics
from starmart.plans.dashboard.selection import filter_star
from starmart.plans.model.build import build_star_schema
from starmart.sources.star_files import simulate_csv_round_trip
from starmart.sources.tables import read_mart
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def star(edge_catalog):
    return simulate_csv_round_trip(build_star_schema(edge_catalog))


@pytest.mark.parametrize(
    ("selection", "titles"),
    [
        ({}, "s1 s2 s3 s4 s5 s6"),
        ({"cal_year": [2021], "show_type": ["MOVIE"]}, "s3 s6"),
        ({"cal_year": [2021], "is_weekend": [True]}, "s2"),
        ({"release_year": [2021]}, "s5 s6"),
        ({"genre": ["dramas", "comedies"]}, "s1 s3 s6"),
        ({"actor": ["ana roy"], "country": ["India"]}, "s1"),
        ({"genre": []}, ""),
    ],
)
def test_filter_returns_each_matching_title_once(star, selection, titles):
    assert [
        row[0] for row in collect_sorted_rows(filter_star(star, selection).fact)
    ] == titles.split()


def test_filter_on_one_bridge_propagates_to_other_bridges(star):
    filtered_star = filter_star(star, {"director": ["flo ray"]})
    assert collect_sorted_rows(filtered_star.bridge("director")) == [("s4", "Flo Ray")]
    assert collect_sorted_rows(filtered_star.bridge("actor")) == [
        ("s4", "ÉVA SOL"),
        ("s4", "Éva Sol"),
    ]
    assert tuple(visuals.kpi_cards(filtered_star).first()) == (1, 1, 0, 1)


def test_rejects_invalid_arguments(star):
    with pytest.raises(ValueError, match="no column 'colour'"):
        filter_star(star, {"colour": ["red"]})
    with pytest.raises(TypeError):
        filter_star(star, {"genre": "dramas"})
    with pytest.raises(ValueError, match="decade"):
        visuals.additions_trend(star, ["decade"])


def test_weekly_trend_handles_week_spanning_two_years(star):
    weekly_df = visuals.additions_trend(star, ["week"])
    assert collect_sorted_rows(weekly_df) == [
        ("week", dt.date(2020, 12, 28), 3),
        ("week", dt.date(2021, 1, 4), 1),
    ]


def test_rank_members_ignores_case_and_breaks_ties_by_name(star):
    ranked_df = visuals.rank_members(star, "country", k=2)
    assert collect_sorted_rows(ranked_df) == [
        (1, "france", "France", 3),
        (2, "india", "India", 3),
    ]


def test_precomputed_slice_matches_filtered_star(spark, sample_dir):
    mart = read_mart(spark, sample_dir)
    precomputed_rows = (
        compute_dashboard_metrics(mart)
        .filter("slice_year = 2013 AND slice_type = 'movie'")
        .collect()
    )
    filtered_star = filter_star(mart, {"cal_year": [2013], "show_type": ["movie"]})
    cards = visuals.kpi_cards(filtered_star).first()
    assert {
        f"n_{row.label}": row.n for row in precomputed_rows if row.visual == "cards"
    } == cards.asDict()
    genres_df = (
        visuals.compute_breakdowns(filtered_star)
        .filter("visual = 'genre'")
        .drop("visual")
    )
    assert {
        row.label: row.n for row in precomputed_rows if row.visual == "genre"
    } == dict(genres_df.collect())
