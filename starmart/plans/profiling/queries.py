"""Profiling queries over the `catalog_raw` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import profiling
from starmart.operators.cleaning import fill_missing
from starmart.plans.cleaning.rules import FILL_VALUES, count_nulls_after_fill
from starmart.sources.tables import read_catalog, read_table

# Columns expected to follow a fixed format, as opposed to free text and lists.
FORMATTED_COLUMNS = ("show_id", "show_type", "date_added", "rating", "duration")


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type, exact cardinality, and null counts before and after filling."""
    remaining_nulls_df = count_nulls_after_fill(
        read_table(spark, data_dir, "catalog_raw")
    )
    return profiling.profile_values(read_catalog(spark, data_dir)).join(
        remaining_nulls_df, "column_name"
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and non-null count. This quick profile avoids a wide shuffle."""
    return profiling.profile_schema(read_table(spark, data_dir, "catalog_raw"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return profiling.null_counts(read_table(spark, data_dir, "catalog_raw"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's distinct values after filling nulls, to help find misplaced and misspelled entries."""
    return profiling.distinct_values(
        fill_missing(read_catalog(spark, data_dir), FILL_VALUES)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact non-null counts and approximate distinct counts, for very large inputs."""
    return profiling.approx_cardinality(read_table(spark, data_dir, "catalog_raw"))


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value patterns in each formatted column, to detect padded dates and shifted values."""
    return profiling.value_patterns(
        read_table(spark, data_dir, "catalog_raw"), FORMATTED_COLUMNS
    )
