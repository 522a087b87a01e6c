"""Tests comparing sketch-based approximate queries with exact results."""

from collections import Counter

import pytest

from starmart.plans.insights import queries as insights
from starmart.plans.insights.sql import EXACT_ACTOR_ROLLUP, RUNNING_TIMES_BY_GENRE
from starmart.plans.people.credits import find_frequent_people
from starmart.plans.people.queries import approx_frequent_people
from starmart.plans.people.sql import EXACT_CREDIT_COUNTS
from starmart.plans.profiling.queries import approx_column_cardinality
from starmart.plans.profiling.sql import CATALOG_PROFILE
from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_is_close(estimates_df, exact_rows):
    assert collect_sorted_rows(estimates_df) == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2))
        for row in sort_rows(exact_rows)
    ]


def test_column_cardinalities(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"SELECT column_name, n_filled, n_distinct FROM ({CATALOG_PROFILE})", data_dir
    )
    assert_last_column_is_close(approx_column_cardinality(spark, data_dir), exact_rows)


def test_actor_rollup(spark, data_dir):
    assert_last_column_is_close(
        insights.approx_actor_rollup(spark, data_dir),
        fetch_sql_rows(EXACT_ACTOR_ROLLUP, data_dir),
    )


def test_duration_quantiles(spark, data_dir):
    durations = dict(fetch_sql_rows(RUNNING_TIMES_BY_GENRE, data_dir))
    actual = collect_sorted_rows(insights.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (genre, pct) for genre in sorted(durations) for pct in (10, 50, 90, 99)
    ]
    for genre, pct, n_titles, estimate in actual:
        assert n_titles == len(durations[genre]) and estimate in durations[genre]
        assert (
            100 * sum(duration < estimate for duration in durations[genre])
            <= (pct + 1) * n_titles
        )
        assert (
            100 * sum(duration <= estimate for duration in durations[genre])
            >= (pct - 1) * n_titles
        )


def assert_finds_frequent_people(result_df, exact_counts):
    totals = Counter()
    for (credit, _), count in exact_counts.items():
        totals[credit] += count
    actual = {(row.credit, row.person): row for row in result_df.collect()}
    assert {
        key for key, count in exact_counts.items() if 2000 * count >= totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.total_credits == totals[row.credit]
        assert (
            abs(row.approx_credits - exact_counts[key])
            <= row.total_credits / 4000
            <= exact_counts[key]
        )


def test_frequent_people(spark, data_dir):
    exact_counts = {
        (credit, person): count
        for credit, person, count in fetch_sql_rows(EXACT_CREDIT_COUNTS, data_dir)
    }
    assert_finds_frequent_people(approx_frequent_people(spark, data_dir), exact_counts)


def test_frequent_people_when_cardinality_far_exceeds_sketch_capacity(spark):
    # Synthetic names: most occur once, and the rest occur between 1 and about 600 times.
    name_expr = (
        "if(id % 4 = 0, concat('star ', floor(sqrt(id / 4))), concat('extra ', id))"
    )
    raw_df = spark.range(0, 400_000, 1, 4).selectExpr(
        f"{name_expr} AS cast_list", "string(NULL) AS director"
    )
    exact_counts = Counter(
        ("actor", person) for person in raw_df.toArrow()["cast_list"].to_pylist()
    )
    assert_finds_frequent_people(find_frequent_people(raw_df), exact_counts)
