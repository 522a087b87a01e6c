"""Audit queries over the mart in a data directory and its source table, `mart_source`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import integrity
from starmart.plans.audit import (
    checks,
    figures,
    reconciliation,
    repair,
    report,
    spellings,
)
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import MART_TABLES, read_catalog, read_mart, read_table
from starmart.star import Star


def _read_source_and_mart(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Star]:
    return read_table(spark, data_dir, "mart_source"), read_mart(spark, data_dir)


def _read_name_spellings(spark: SparkSession, data_dir: str) -> spellings.Spellings:
    return spellings.count_bridge_spellings(
        read_mart(spark, data_dir), spellings.NAME_BRIDGES
    )


def verify_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit, write its report and return the ten check results with the verdict."""
    report_tables = report.audit_mart(spark, data_dir, new_scratch_path(spark, "audit"))
    return integrity.with_verdict_row(report_tables["checks"])


def build_and_verify_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from `catalog_raw`, export it as CSV, and validate the reloaded files against the source."""
    report_tables = report.export_and_validate(
        read_catalog(spark, data_dir), new_scratch_path(spark, "publish")
    )
    return integrity.with_verdict_row(report_tables["checks"])


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the mart that passes every key check, and return row counts before and after the repair."""
    return repair.repair_star(
        read_mart(spark, data_dir), new_scratch_path(spark, "repaired")
    )


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and warning counts, and whether the mart can be published."""
    return integrity.verdict(
        checks.validate_star(*_read_source_and_mart(spark, data_dir))
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table has the same row count as its source."""
    source_df, mart = _read_source_and_mart(spark, data_dir)
    return integrity.check_row_count(source_df, mart.fact)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row has a unique, non-null `show_id`."""
    return integrity.check_primary_key(read_mart(spark, data_dir).fact, "show_id")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table's type, rating and date keys exist in their dimensions."""
    return checks.check_dimension_keys(read_mart(spark, data_dir))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row has a non-null date key."""
    return checks.check_dates_present(read_mart(spark, data_dir))


def check_bridge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four bridge tables reference only titles in the fact table."""
    return checks.check_bridge_titles(read_mart(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that violate the fact table's primary key, distinguishing exact duplicates from conflicts."""
    return integrity.find_key_violations(read_mart(spark, data_dir).fact, "show_id")


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's type, rating and date keys that are missing from their dimensions."""
    return checks.find_orphan_dimension_keys(read_mart(spark, data_dir))


def bridge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title IDs that a bridge table references but that are missing from the fact table."""
    return checks.find_orphan_bridge_titles(read_mart(spark, data_dir))


def star_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unused dimension rows, titles without bridge rows, duplicate bridge rows and null members."""
    return checks.count_coverage_gaps(read_mart(spark, data_dir)).replace(
        MART_TABLES, subset="table_name"
    )


def undated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each undated title whether its date was missing, unparseable or lost during the load."""
    return reconciliation.undated_titles(*_read_source_and_mart(spark, data_dir))


def source_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that were dropped, duplicated or modified between the source and the fact table."""
    return reconciliation.reconcile_fact(*_read_source_and_mart(spark, data_dir))


def source_bridge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that were dropped or added between the source's list columns and the bridge tables."""
    return reconciliation.reconcile_bridges(*_read_source_and_mart(spark, data_dir))


def case_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive and case-insensitive distinct counts of directors, actors and countries."""
    return spellings.case_variant_counts(_read_name_spellings(spark, data_dir))


def case_variant_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four case variants each for directors, actors and countries."""
    return spellings.case_variant_examples(_read_name_spellings(spark, data_dir))


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge tables with one canonical spelling per member, and return the replaced spellings."""
    return spellings.canonicalize_spellings(
        read_mart(spark, data_dir), new_scratch_path(spark, "canonical")
    )


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of person names that differ by one character."""
    return spellings.find_similar_names(read_mart(spark, data_dir))


def titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by year added, including undated titles."""
    return figures.titles_by_year(read_mart(spark, data_dir))


def titles_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by age rating, including unrated titles, ranked by descending count."""
    return figures.titles_by_rating(read_mart(spark, data_dir))


def titles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by content type."""
    return figures.count_titles_by_type(read_mart(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the most titles."""
    return figures.top_members(read_mart(spark, data_dir), "genre")


def bridge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct titles and distinct members of each bridge table."""
    return figures.bridge_stats(read_mart(spark, data_dir))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourteen control totals for the dashboard."""
    mart = read_mart(spark, data_dir)
    return figures.reconciliation_summary(mart, spellings.count_bridge_spellings(mart))


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPI cards with the audit's control totals and their differences."""
    return figures.reconcile_kpi_cards(read_mart(spark, data_dir))
