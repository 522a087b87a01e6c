"""Cleaning queries over the `catalog_raw` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import cleaning
from starmart.plans.cleaning import plausibility, rules
from starmart.plans.cleaning.quarantine import quarantine_invalid_keys
from starmart.plans.cleaning.relistings import find_relisted_titles
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.tables import read_catalog, read_table


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with all cleaning steps applied."""
    return rules.clean_titles(read_catalog(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with placeholders, leaving all other values unchanged."""
    return cleaning.fill_missing(
        read_table(spark, data_dir, "catalog_raw"), rules.FILL_VALUES
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks and surrounding whitespace from the catalogue, preserving nulls."""
    return cleaning.normalize_text(read_catalog(spark, data_dir))


def repair_misplaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced durations from `rating` to `duration`, leaving all other values unchanged."""
    return rules.move_durations(read_table(spark, data_dir, "catalog_raw"))


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose `rating` contains a duration, with all columns."""
    raw = read_table(spark, data_dir, "catalog_raw")
    return cleaning.filter_contains(raw, "rating", rules.DURATION_MARKER)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date strings parse as is, parse only after trimming, fail to parse or are missing."""
    return rules.classify_date_parsing(read_table(spark, data_dir, "catalog_raw"))


def repair_misplaced_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duration moved out of `rating`, with the value that it overwrites."""
    return rules.find_duration_repairs(read_table(spark, data_dir, "catalog_raw"))


def catalog_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with valid and invalid ids to separate tables and return the quarantined rows."""
    raw = read_table(spark, data_dir, "catalog_raw")
    return quarantine_invalid_keys(raw, new_scratch_path(spark, "keys"))["quarantined"]


def relisted_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works listed under multiple ids, which pass the primary key check but inflate the title count."""
    return find_relisted_titles(read_catalog(spark, data_dir))


def implausible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that cleaning cannot fix: implausible years and unparseable or wrong-unit durations."""
    return plausibility.implausible_listings(read_table(spark, data_dir, "catalog_raw"))
