"""Tests for building and persisting the star schema from a synthetic catalog."""

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.modeling import (
    build_dimension,
    lookup_surrogate_key,
    get_new_dimension_rows,
)
from starmart.operators.ordering import add_row_numbers
from starmart.plans.audit.checks import validate_star
from starmart.plans.model.build import rebuild_star, build_star_schema
from starmart.plans.model.sql import build_star_sql
from starmart.sources.star_files import UnfinishedStarError, read_star, write_star
from starmart.sources.tables import get_table_path
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import generate_edge_case_tables, make_df


@pytest.fixture(scope="module")
def star(edge_catalog):
    return build_star_schema(edge_catalog)


def test_tables_match_declared_schemas(star):
    for name, df in star.tables().items():
        assert df.schema.simpleString() == schemas.STAR_SCHEMAS[name].simpleString()


def test_fact_and_dimensions_have_expected_rows_and_keys(star):
    assert collect_sorted_rows(star.fact) == [
        ("s1", "Alpha", 2019, "90 min", "Plain", 1, 3, 20201231),
        ("s2", "Beta Two", 2020, "2 Seasons", 'Says "hi", then leaves', 2, 4, 20210103),
        ("s3", "Gamma", 2017, "74 min", "Padded", 1, 2, 20210101),
        ("s4", "Delta", 2018, "101 min", "nan", 1, 2, None),
        ("s5", "Epsilon", 2021, "Not specified", "Bad date", 2, 1, None),
        ("s6", "Zeta", 2021, "88 min", "Two spaces", 1, 3, 20210104),
    ]
    assert collect_sorted_rows(star.dimension("type")) == [(1, "Movie"), (2, "TV Show")]
    assert collect_sorted_rows(star.dimension("rating")) == [
        (1, "NR"),
        (2, "Not specified"),
        (3, "PG"),
        (4, "TV-MA"),
    ]


def test_date_dimension_pairs_iso_week_with_calendar_year(star):
    dates_df = star.dimension("date").select(
        "date_key", "cal_year", "iso_week", "day_of_week", "is_weekend"
    )
    assert collect_sorted_rows(dates_df) == [
        (20201231, 2020, 53, 4, False),
        (20210101, 2021, 53, 5, False),
        (20210102, 2021, 53, 6, True),
        (20210103, 2021, 53, 7, True),
        (20210104, 2021, 1, 1, False),
    ]


@pytest.mark.parametrize(
    ("bridge", "show_id", "members"),
    [
        ("genre", "s4", ["Dramas,Comedies"]),
        ("genre", "s6", [" Comedies", "Dramas"]),
        ("country", "s3", ["", "France"]),
        ("director", "s4", ["Ed Oak", "Flo Ray"]),
        ("director", "s5", []),
        ("actor", "s2", ["Not specified"]),
        ("actor", "s3", ["Ana Roy", "Ana Roy"]),
    ],
)
def test_each_bridge_applies_its_own_split_rules(star, bridge, show_id, members):
    assert [
        member
        for title_id, member in collect_sorted_rows(star.bridge(bridge))
        if title_id == show_id
    ] == members


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    names_df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("name"))
    expected = list(enumerate(sorted(row.name for row in names_df.collect()), start=7))
    assert (
        collect_sorted_rows(add_row_numbers(names_df, ["name"], "key", first=7))
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_star_build_is_consistent_regardless_of_source_partitioning(spark, tmp_path):
    raw_df = make_df(
        spark, generate_edge_case_tables(seed=2)["catalog_raw"], schemas.CATALOG_SCHEMA
    )
    write_star(build_star_schema(raw_df.repartition(5)), str(tmp_path))
    stored_star = read_star(spark, str(tmp_path))
    assert collect_sorted_rows(stored_star.fact) == collect_sorted_rows(
        build_star_schema(raw_df.coalesce(1)).fact
    )
    failed_checks_df = (
        validate_star(raw_df, stored_star).filter("NOT passed").select("check_name")
    )
    assert collect_sorted_rows(failed_checks_df) == [
        ("missing_date",),
        ("primary_key",),
    ]


def test_null_label_gets_its_own_surrogate_key(spark):
    df = make_df(
        spark, [(1, "b"), (2, None), (3, "a"), (4, "b")], "id long, label string"
    )
    dimension_df = build_dimension(df, "label", "key")
    assert collect_sorted_rows(
        lookup_surrogate_key(df, dimension_df, "label", "key")
    ) == [(1, 2), (2, 3), (3, 1), (4, 2)]
    incoming_df = make_df(spark, [(None,), ("A",), ("b",)], "label string")
    assert collect_sorted_rows(
        get_new_dimension_rows(dimension_df, incoming_df, "label", "key")
    ) == [(4, "A")]


def test_incomplete_star_is_rejected_until_rebuilt(spark, star, awkward_dir, tmp_path):
    target_dir = str(tmp_path)
    write_star(star, target_dir)
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("show_id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_star(star.with_tables(bridge_actor=failing_df), target_dir)
    with pytest.raises(UnfinishedStarError):
        read_star(spark, target_dir)

    rebuilt_star = rebuild_star(
        spark, get_table_path(awkward_dir, "catalog_raw"), target_dir
    )
    for name, statement in build_star_sql("catalog_raw").items():
        assert_matches_sql(rebuilt_star.table(name), statement, awkward_dir)
