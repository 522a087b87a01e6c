"""Tests for the audit, using a synthetic star schema with faults injected one at a time."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.integrity import verdict
from starmart.operators.spelling import (
    case_variant_counts,
    find_one_edit_pairs,
    build_spelling_corrections,
    count_spellings,
)
from starmart.plans.audit import figures, sql
from starmart.plans.audit.checks import validate_star
from starmart.plans.audit.reconciliation import reconcile_bridges, reconcile_fact
from starmart.plans.audit.repair import repair_star
from starmart.plans.audit.report import audit_mart
from starmart.plans.audit.spellings import canonicalize_spellings
from starmart.plans.model.build import build_star_schema
from starmart.sources.star_files import simulate_csv_round_trip, read_star, write_star
from starmart.sources.tables import MissingTablesError, read_mart
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_df, write_parquet_file


@pytest.fixture(scope="module")
def star(spark, edge_catalog, tmp_path_factory):
    star_dir = str(tmp_path_factory.mktemp("published"))
    write_star(simulate_csv_round_trip(build_star_schema(edge_catalog)), star_dir)
    return read_star(spark, star_dir)


def corrupt_two_titles(column, value):
    corrupted_col = F.expr(f"if(show_id IN ('s1', 's2'), {value}, {column})")
    return lambda fact: fact.withColumn(column, corrupted_col)


def test_valid_star_passes_with_one_warning(edge_catalog, star):
    assert tuple(verdict(validate_star(edge_catalog, star)).first()) == (0, 1, True)
    assert reconcile_fact(edge_catalog, star).isEmpty()
    assert reconcile_bridges(edge_catalog, star).isEmpty()


def test_each_injected_fault_fails_expected_checks(edge_catalog, star):
    faults = [
        (
            lambda fact: fact.union(fact.filter("show_id < 's3'")),
            {"row_count": 2, "primary_key": 2},
        ),
        (
            lambda fact: fact.filter("show_id != 's1'"),
            {"row_count": 1, **dict.fromkeys(schemas.BRIDGES, 1)},
        ),
        (
            corrupt_two_titles("show_id", "NULL"),
            {"primary_key": 2, **dict.fromkeys(schemas.BRIDGES, 2)},
        ),
        (corrupt_two_titles("type_key", 99), {"type_key": 1}),
        (corrupt_two_titles("rating_key", 99), {"rating_key": 1}),
        (corrupt_two_titles("date_key", 19000101), {"date_key": 1}),
        (corrupt_two_titles("date_key", "NULL"), {"missing_date": 4}),
    ]
    for inject_fault, expected in faults:
        corrupted_star = star.with_tables(fact_title=inject_fault(star.fact))
        failed_df = (
            validate_star(edge_catalog, corrupted_star)
            .filter("NOT passed")
            .select("check_name", "violations")
        )
        assert dict(failed_df.collect()) == {"missing_date": 2, **expected}


def test_report_metrics_are_sorted_for_display(star):
    assert [tuple(row) for row in figures.titles_by_year(star).collect()] == [
        (2020, 1),
        (2021, 3),
        (None, 2),
    ]
    assert [row.genre for row in figures.top_members(star, "genre", 3).collect()] == [
        "Comedies",
        "Dramas",
        " Comedies",
    ]


def test_audit_writes_every_section(spark, awkward_dir, tmp_path):
    sections = {
        "orphan_keys": sql.ORPHAN_FOREIGN_KEYS,
        "case_variant_counts": sql.CASE_VARIANT_COUNTS,
        "case_variant_examples": sql.CASE_VARIANT_EXAMPLES,
        "titles_by_year": sql.TITLES_BY_YEAR,
        "top_genres": sql.TOP_GENRES,
        "titles_by_rating": sql.TITLES_BY_RATING,
        "reconciliation": sql.RECONCILIATION_SUMMARY,
        "verdict": sql.VALIDATION_VERDICT,
    }
    assert set(audit_mart(spark, awkward_dir, str(tmp_path))) == {"checks", *sections}
    for name, statement in sections.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), statement, awkward_dir
        )


def test_audit_fails_fast_and_lists_all_missing_inputs(spark, tmp_path):
    write_parquet_file(
        tmp_path / "mart_fact.parquet", [], schemas.STAR_SCHEMAS["fact_title"]
    )
    with pytest.raises(MissingTablesError) as exc_info:
        audit_mart(spark, str(tmp_path), str(tmp_path / "report"))
    assert len(exc_info.value.names) == 8 and "mart_fact" not in exc_info.value.names
    assert not (tmp_path / "report").exists()


def test_repaired_star_passes_every_key_check(spark, awkward_dir, tmp_path):
    mart = read_mart(spark, awkward_dir)
    assert verdict(validate_star(mart.fact, mart)).first()["n_errors"] == 8
    repair_star(mart, str(tmp_path))
    repaired = read_star(spark, f"{tmp_path}/star")
    assert verdict(validate_star(repaired.fact, repaired)).first()["passed"]
    assert (
        not repaired.fact.isEmpty()
        and not spark.read.parquet(f"{tmp_path}/quarantined").isEmpty()
    )


def test_canonicalized_bridges_keep_row_counts_and_have_one_spelling_per_member(
    spark, awkward_dir, tmp_path
):
    mart = read_mart(spark, awkward_dir)
    assert not canonicalize_spellings(mart, str(tmp_path)).isEmpty()
    for name, original_df in mart.bridges().items():
        canonical_counts_df = count_spellings(
            spark.read.parquet(f"{tmp_path}/bridge_{name}"), name
        )
        n_rows, _, n_case_folded = case_variant_counts(
            count_spellings(original_df, name)
        ).first()
        assert tuple(case_variant_counts(canonical_counts_df).first()) == (
            n_rows,
            n_case_folded,
            n_case_folded,
        )
        assert build_spelling_corrections(canonical_counts_df).isEmpty()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(3)
    names = sorted(
        {"".join(rng.choices("abé🎬 ", k=rng.randrange(6))) for _ in range(500)}
    )
    expected = [
        pair for pair in itertools.combinations(names, 2) if edit_distance(*pair) == 1
    ]
    long_names = ["xy" * 1500 + suffix for suffix in ("1", "2")]
    df = make_df(spark, [(name,) for name in names + long_names], "name string")
    assert collect_sorted_rows(find_one_edit_pairs(df, "name")) == sorted(
        [*expected, tuple(long_names)]
    )
