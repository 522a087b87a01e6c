"""Tests for cleaning and profiling. All rows are synthetic, and the data quality issues are intentional."""

import datetime as dt
import sys
from unicodedata import category

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmart.functions.text import WHITESPACE, folded_items, tidy, words
from starmart.operators import cleaning, profiling
from starmart.plans.cleaning.quarantine import quarantine_invalid_keys
from starmart.plans.cleaning.rules import clean_titles
from starmart.schemas import CATALOG_SCHEMA
from tests.compare import collect_sorted_rows
from tests.made_up import make_df


def evaluate_expression(spark, expression, texts):
    return [
        row[0]
        for row in make_df(spark, [(t,) for t in texts], "t string")
        .select(expression("t"))
        .collect()
    ]


def test_whitespace_matches_unicode_definition(spark):
    assert WHITESPACE == "".join(
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    )
    invisible_chars = [
        char
        for char in map(chr, range(0x10000))
        if category(char) in ("Cc", "Cf", "Zs", "Zl", "Zp")
    ]
    texts = [f"{char}a{char}" for char in invisible_chars]
    assert evaluate_expression(spark, tidy, texts) == [text.strip() for text in texts]
    assert evaluate_expression(spark, folded_items, texts) == [
        [text.strip().lower()] for text in texts
    ]


def test_tidy_replaces_line_breaks_and_preserves_other_inner_whitespace(spark):
    texts = ["a\r\n\nb", "a \n b", "a\t\tb", "\n", None]
    assert evaluate_expression(spark, tidy, texts) == [
        "a b",
        "a   b",
        "a\t\tb",
        "",
        None,
    ]


def test_folded_items_lowercases_unicode_and_keeps_duplicates(spark):
    texts = ["ΟΔΟΣ, İz,, İz ,", "a" + " " * 200_000 + "b", None]
    assert evaluate_expression(spark, folded_items, texts) == [
        ["ΟΔΟΣ".lower(), *["İz".lower()] * 2],
        [texts[1]],
        None,
    ]


def test_words_deduplicates_tokens_and_supports_non_latin_scripts(spark):
    assert evaluate_expression(spark, words, ["The cat; the Кот!", None]) == [
        ["the", "cat", "кот"],
        [],
    ]


def test_parse_dates_requires_default_format_unless_others_are_given(spark):
    raw_df = make_df(
        spark,
        [("\xa0MARCH 07, 2021",), (" 2021-03-07",), ("Mar 7, 2021",), (None,)],
        "d string",
    )
    expected = dt.date(2021, 3, 7)
    assert [row.d for row in cleaning.parse_dates(raw_df, "d").collect()] == [
        expected,
        None,
        None,
        None,
    ]
    lenient_df = cleaning.parse_dates(
        raw_df, "d", ["MMMM d, yyyy", "yyyy-MM-dd", "MMM d, yyyy"]
    )
    assert [row.d for row in lenient_df.collect()] == [
        expected,
        expected,
        expected,
        None,
    ]


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Kiritimati"])
def test_parse_dates_is_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    raw_df = make_df(
        spark,
        [("November 4, 2018",), ("January 1, 0001",), ("December 31, 9999",)],
        "d string",
    )
    parsed_df = cleaning.parse_dates(raw_df, "d").select(F.col("d").cast("string"))
    assert [row.d for row in parsed_df.collect()] == [
        "2018-11-04",
        "0001-01-01",
        "9999-12-31",
    ]


def test_clean_titles_applies_every_rule(edge_catalog):
    rows = {row.show_id: row for row in clean_titles(edge_catalog).collect()}
    assert rows["s2"][2:7] == (
        "Beta Two",
        "Unknown",
        "Not specified",
        "Unknown",
        dt.date(2021, 1, 3),
    )
    assert (rows["s3"].rating, rows["s3"].duration, rows["s3"].description) == (
        "Not specified",
        "74 min",
        "Padded",
    )
    assert (rows["s5"].date_added, rows["s5"].listed_in, rows["s5"].director) == (
        None,
        "nan",
        "",
    )


def test_duration_in_rating_column_fails_the_job(edge_catalog):
    with pytest.raises(
        SparkRuntimeException, match="rating still contains 'min': 74 min"
    ):
        cleaning.assert_not_contains(edge_catalog, "rating", "min").collect()


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    rows = [(1.5, "", True), (None, "x", None), (1.5, None, None)]
    df = make_df(spark, rows, "`a.b` double, `c d` string, e boolean")
    assert collect_sorted_rows(profiling.null_counts(df)) == [
        ("a.b", 1),
        ("c d", 1),
        ("e", 2),
    ]
    assert collect_sorted_rows(profiling.distinct_values(df, ["a.b"])) == [
        ("a.b", "1.5", 2),
        ("a.b", None, 1),
    ]
    assert collect_sorted_rows(profiling.approx_cardinality(df)) == [
        ("a.b", 2, 1),
        ("c d", 2, 2),
        ("e", 1, 1),
    ]
    assert collect_sorted_rows(profiling.profile_values(df))[2] == (
        "e",
        3,
        "boolean",
        3,
        1,
        2,
        1,
    )


def test_quarantines_invalid_keys_and_removes_exact_duplicates(spark, tmp_path):
    rows = [
        ("s1", "A"),
        ("s1", "A"),
        ("s2", "B"),
        (" s2", "B"),
        ("s3", None),
        (None, "C"),
        ("N/A", "D"),
    ]
    raw_df = make_df(
        spark,
        [{"show_id": show_id, "title": title} for show_id, title in rows],
        CATALOG_SCHEMA,
    )
    quarantine_invalid_keys(raw_df, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/accepted").select("show_id")
    ) == [("s1",), ("s3",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantined").select("title", "reason")
    ) == [
        ("B", "conflicting_id"),
        ("B", "conflicting_id"),
        ("C", "missing_id"),
        ("D", "missing_id"),
    ]
