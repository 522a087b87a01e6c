"""Test queries on a small synthetic dataset against hand-computed expected rows."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart import schemas
from starmart.discovery import discover_queries
from starmart.operators import cleaning
from starmart.plans.cleaning.rules import compare_null_counts
from starmart.plans.maintenance.stored_star import extend_published_dimensions
from starmart.plans.model.build import lookup_published_keys
from starmart.sources.tables import read_mart, read_table
from tests.compare import sort_rows, collect_sorted_rows
from tests.made_up import write_data_dir

DECEMBER_31, JANUARY_27, JANUARY_28 = DAYS = (
    dt.date(2020, 12, 31),
    dt.date(2021, 1, 27),
    dt.date(2021, 1, 28),
)
FORECAST_MONTHS = [
    dt.date(2021 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
]


def make_timestamp(day, month=1):
    return dt.datetime(2026, month, day)


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


CATALOG = rows_to_dicts(
    "show_id show_type title director cast_list release_year rating duration description",
    ("a", "Movie", "Dawn", "Ann", "Bob, ann,", 2000, "PG", "90 min", "first"),
    ("a", "Movie", "Dawn", "Ann", "Bob, ann,", 2000, "PG", "90 min", "first"),
    ("b", "TV Show", " DAWN\n", "ANN ", "Bob", 2000, "61 min", None, "second"),
    ("c", None, "N/A", None, "Cy", 2000, "N/A", "70 min", "Second"),
    ("d", "Short", "N/A", "Ann", "Bob", 2007, "R", "2 Seasons", "second"),
    (None, "Movie", "Dawn", "Dee", None, 9999, "PG", "long", None),
)
TABLES = {
    "catalog_raw": CATALOG,
    "catalog_csv": [
        (1, "f", 0, "x,y,z"),
        (2, "f", 1, '1,"2",NA'),
        (3, "f", 2, "-3, 4"),
        (4, "f", 3, '"bad"x,5'),
    ],
    "catalog_changes": [
        *rows_to_dicts(
            "change_id change_kind changed_at received_at show_id show_type rating",
            (1, "upsert", make_timestamp(1), make_timestamp(9), "n", "Movie", "G"),
            (2, "upsert", make_timestamp(1), make_timestamp(1), "n", "Movie", "PG"),
            (3, "upsert", make_timestamp(2), make_timestamp(2), "n", "Movie", "PG"),
            (4, "delete", make_timestamp(3), make_timestamp(3), "n", None, None),
            (5, "upsert", make_timestamp(5), make_timestamp(5), "n", "Movie", "R"),
            (6, "delete", make_timestamp(2), make_timestamp(2), "b", None, None),
            (7, "delete", make_timestamp(1, 3), make_timestamp(1, 3), "c", None, None),
            (
                8,
                "delete",
                make_timestamp(2),
                make_timestamp(2),
                "never listed",
                None,
                None,
            ),
        ),
        {
            **CATALOG[4],
            "change_id": 9,
            "change_kind": "upsert",
            "changed_at": make_timestamp(5),
            "title": "x",
            "rating": None,
        },
    ],
    "mart_source": rows_to_dicts(
        "show_id date_added",
        ("a", " december 31, 2020"),
        ("c ", "soon"),
        ("c", None),
        ("e", "January 28, 2021"),
        ("f", None),
    ),
    "mart_fact": rows_to_dicts(
        "show_id title release_year type_key rating_key date_key",
        ("a", "A", 2020, 1, 1, 20201231),
        ("b", "B", 2011, 1, 1, 20210127),
        ("b", "B", 2011, 1, 1, 20210127),
        ("d", "D", 2022, 3, 1, 20210127),
        ("c", "C", None, 2, 9, None),
        ("e", "E", None, 2, 1, None),
        ("f", "F", None, 2, 1, None),
        (None, "X", None, None, 1, None),
    ),
    "mart_type": rows_to_dicts(
        "type_key show_type", (1, "Movie"), (2, "TV Show"), (3, "movie"), (4, None)
    ),
    "mart_rating": rows_to_dicts("rating_key rating", (1, "PG"), (2, None)),
    "mart_date": rows_to_dicts(
        "date_key cal_date cal_year cal_month day_of_week",
        *(
            (int(f"{day:%Y%m%d}"), day, day.year, day.month, day.isoweekday())
            for day in DAYS
        ),
    ),
    "mart_genre": [
        ("a", "Drama"),
        ("a", "Fun"),
        ("b", "drama"),
        ("b", "drama"),
        ("d", "Drama"),
        ("d", None),
        ("z", "Fun"),
    ],
    "mart_country": [
        ("a", "Ur"),
        ("a", "Oz"),
        ("b", "UR"),
        ("d", "Ur"),
        ("c", "Unknown"),
    ],
    "mart_director": [("a", "Ann"), ("b", "ANN"), ("d", "Unknown")],
    "mart_actor": [("a", "Cy"), ("b", "Bob")],
}

EXPECTED = {
    "catalog_growth_daily": [
        (DECEMBER_31, "movie", 1, 1, 1),
        (JANUARY_27, "movie", 3, 4, 4),
        (JANUARY_28, "movie", 0, 3, 4),
    ],
    "additions_calendar_pattern": [
        (12, 4, 1, 1, 1.0, 1),
        (1, 3, 1, 3, 3.0, 3),
        (1, 4, 1, 0, 0.0, 0),
    ],
    "genre_year_over_year": [
        ("drama", 2020, 1, 1.0, 0, None),
        ("fun", 2020, 1, 1.0, 0, None),
        ("drama", 2021, 2, 1.0, 1, 1.0),
    ],
    "release_lag": [(2020, "movie", 1, 1, 0, 0, 0), (2021, "movie", 3, 0, 1, 10, 10)],
    "forecast_additions": [
        *(("ur", month, 1.0, 3.0 + step) for step, month in enumerate(FORECAST_MONTHS)),
        *(("oz", month, -1.0, 0.0) for month in FORECAST_MONTHS),
    ],
    "genre_country_matrix": [
        ("drama", "ur", 3),
        ("drama", "oz", 1),
        ("fun", "ur", 1),
        ("fun", "oz", 1),
        ("drama", None, 3),
        ("fun", None, 1),
        (None, "ur", 3),
        (None, "oz", 1),
        (None, None, 3),
    ],
    "allocated_titles": [
        ("genre", "drama", 3, 2.5),
        ("genre", "fun", 1, 0.5),
        ("country", "ur", 3, 2.5),
        ("country", "oz", 1, 0.5),
        ("country", "unknown", 1, 1.0),
    ],
    "top_people_per_country": [
        ("ur", "director", 1, "ann", 2),
        ("ur", "actor", 1, "bob", 1),
        ("ur", "actor", 2, "cy", 1),
        ("oz", "director", 1, "ann", 1),
        ("oz", "actor", 1, "cy", 1),
    ],
    "coproduction_pairs": [("oz", "ur", 1, 1 / 3)],
    "genre_affinity": [("drama", "fun", 1, 1 / 3, 1.0), ("fun", "drama", 1, 1.0, 1.0)],
    "duration_stats": [
        ("minutes", 2000, 4, 61, 90, 77.75, 80.0),
        ("seasons", 2007, 1, 2, 2, 2.0, 2.0),
        ("unreadable", 9999, 1, None, None, None, None),
    ],
    "dim_person": [
        (1, "ann", 4, 2),
        (2, "bob", 0, 4),
        (3, "cy", 0, 1),
        (4, "dee", 1, 0),
    ],
    "director_actor_pairs": [("ann", "bob", 3, 2000, 2007)],
    "person_careers": [
        ("ann", 3, 1, 3, 2, 2000, 2007, 7),
        ("bob", 0, 3, 3, 2, 2000, 2007, 7),
        ("cy", 0, 1, 1, 1, 2000, 2000, None),
    ],
    "title_history": [
        ("n", make_timestamp(1), make_timestamp(3), "Movie", "PG"),
        ("n", make_timestamp(5), None, "Movie", "R"),
        ("d", make_timestamp(5), None, "Short", None),
    ],
    "titles_as_of": [
        (make_timestamp(1).date(), "Movie", "PG", 1, 1),
        (make_timestamp(3).date(), "Movie", "PG", -1, 0),
        (make_timestamp(5).date(), "Movie", "R", 1, 1),
        (make_timestamp(5).date(), "Short", None, 1, 1),
    ],
    "catalog_snapshot_diff": [
        ("n", "added", 5, None),
        ("b", "removed", 6, None),
        ("d", "changed", 9, "title,rating"),
    ],
    "relisted_title_groups": [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)],
    "undated_titles": [
        ("c", "C", "unreadable"),
        ("e", "E", "lost"),
        ("f", "F", "missing"),
        (None, "X", "no_source"),
    ],
    "star_coverage_gaps": [
        *(
            (table, "unused_rows", 1)
            for table in ("mart_type", "mart_rating", "mart_date")
        ),
        *(
            (f"mart_{bridge}", issue, n)
            for bridge, counts in zip(
                schemas.BRIDGES, [(3, 1, 1), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
            )
            for issue, n in zip(
                ("titles_without_rows", "repeated_rows", "null_members"), counts
            )
        ),
    ],
    "primary_key_violations": [("b", 2, 1), (None, 1, 1)],
    "title_wide_table": [
        (
            "a",
            "A",
            2020,
            "Movie",
            "PG",
            DECEMBER_31,
            ["Drama", "Fun"],
            ["Oz", "Ur"],
            ["Ann"],
            ["Cy"],
        ),
        *[
            (
                "b",
                "B",
                2011,
                "Movie",
                "PG",
                JANUARY_27,
                ["drama"],
                ["UR"],
                ["ANN"],
                ["Bob"],
            )
        ]
        * 2,
        ("d", "D", 2022, "movie", "PG", JANUARY_27, ["Drama"], ["Ur"], ["Unknown"], []),
        ("c", "C", None, "TV Show", None, None, [], ["Unknown"], [], []),
        ("e", "E", None, "TV Show", "PG", None, [], [], [], []),
        ("f", "F", None, "TV Show", "PG", None, [], [], [], []),
        (None, "X", None, None, "PG", None, [], [], [], []),
    ],
    "csv_infer_schema": [
        ("f", 1, 2, 2, "bigint"),
        ("f", 2, 2, 1, "string"),
        *(("f", column, 0, 0, "string") for column in range(3, 13)),
    ],
    "implausible_listings": [
        ("b", "series_in_minutes", "TV Show", None, 2000, "61 min"),
        ("nan", "implausible_year", "Movie", None, 9999, "long"),
        ("nan", "unreadable_duration", "Movie", None, 9999, "long"),
    ],
    "value_patterns": [
        ("show_id", "a", 5, "a"),
        ("show_id", None, 1, None),
        ("date_added", None, 6, None),
        ("show_type", "a", 4, "Movie"),
        ("show_type", "a a", 1, "TV Show"),
        ("show_type", None, 1, None),
        ("rating", "a", 4, "PG"),
        ("rating", "9 a", 1, "61 min"),
        ("rating", "a/a", 1, "N/A"),
        ("duration", "9 a", 4, "2 Seasons"),
        ("duration", "a", 1, "long"),
        ("duration", None, 1, None),
    ],
    "dashboard_reconciliation": [
        ("titles", 8, 8, 0),
        ("movies", 3, 4, 1),
        ("series", 3, 3, 0),
        ("directors", 3, 2, -1),
    ],
    "member_drillthrough": [
        ("genre", "drama", 4, 4, 0, 1, 2, 2, 2),
        ("genre", "fun", 1, 1, 0, 1, 2, 1, 1),
        ("country", "ur", 4, 4, 0, 2, 1, 2, 2),
        ("country", "oz", 1, 1, 0, 2, 1, 1, 1),
        ("country", "unknown", 1, 0, 1, 0, 1, 0, 0),
        ("director", "ann", 3, 3, 0, 2, 2, 1, 2),
        ("director", "unknown", 1, 1, 0, 1, 1, 1, 0),
        ("actor", "cy", 1, 1, 0, 2, 2, 1, 1),
        ("actor", "bob", 2, 2, 0, 1, 1, 1, 1),
    ],
    "lookup_keys": [
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 2, None),
        ("c", 4, 2),
        ("d", None, None),
        (None, 1, 1),
    ],
    "lookup_date_key": [
        ("a", 20201231),
        ("c", None),
        ("c", None),
        ("e", 20210128),
        ("f", None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    queries = discover_queries()
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, data_dir)), queries[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in sort_rows(EXPECTED[name])
    ]
    assert results[name].result() == expected


def test_all_keys_resolve_after_extending_dimensions(spark, data_dir, tmp_path):
    raw_df = read_table(spark, data_dir, "catalog_raw")
    mart = read_mart(spark, data_dir)
    extend_published_dimensions(mart, raw_df, str(tmp_path))
    extended_dims = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("dim_type", "dim_rating")
    }
    expected = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 2, 3),
        ("c", 4, 2),
        ("d", 5, 4),
        (None, 1, 1),
    ]
    assert (
        collect_sorted_rows(
            lookup_published_keys(raw_df, mart.with_tables(**extended_dims))
        )
        == expected
    )


def test_profiles_report_remaining_nulls_when_fill_is_noop(
    spark, data_dir, monkeypatch
):
    raw_df = read_table(spark, data_dir, "catalog_raw")
    assert {("country", 6, 0), ("show_id", 1, 1)} <= set(
        collect_sorted_rows(compare_null_counts(raw_df))
    )
    monkeypatch.setattr(cleaning, "fill_missing", lambda df, _defaults: df)
    assert ("country", 6, 6) in collect_sorted_rows(compare_null_counts(raw_df))
    assert (
        discover_queries()["catalog_profile"](spark, data_dir)
        .filter("column_name = 'country'")
        .first()
        .n_null_after
        == 6
    )
