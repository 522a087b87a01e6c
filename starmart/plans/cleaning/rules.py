"""Cleaning rules for the title catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DEFAULT_DATE_FORMATS, parse_long_date
from starmart.functions.text import strip, tidy
from starmart.operators import cleaning
from starmart.operators.profiling import null_counts
from starmart.operators.reshape import union_all
from starmart.schemas import CATALOG_SCHEMA, NOT_SPECIFIED, UNKNOWN

# Placeholders for the columns that are expected to have missing values.
FILL_VALUES = {
    "director": UNKNOWN,
    "cast_list": NOT_SPECIFIED,
    "country": UNKNOWN,
    "date_added": NOT_SPECIFIED,
    "rating": NOT_SPECIFIED,
    "duration": NOT_SPECIFIED,
}

# Replaces nulls in all other text columns. It is a missing-value token, so exports reload it as null.
NULL_TEXT = "nan"

# A rating that contains this substring is a duration that was shifted one column to the left.
DURATION_MARKER = "min"

TEXT_COLUMNS = [
    name for name in CATALOG_SCHEMA.names if name not in ("date_added", "release_year")
]


def clean_titles(
    raw: DataFrame, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Fill missing values, parse dates, normalize text and move misplaced durations out of `rating`.

    Preserves all rows, passes through columns outside the catalogue schema and requires no shuffle.
    """
    return (
        raw.transform(cleaning.fill_missing, FILL_VALUES)
        .transform(cleaning.parse_dates, "date_added", date_formats)
        .transform(cleaning.normalize_text, TEXT_COLUMNS, NULL_TEXT)
        .transform(move_durations)
    )


def move_durations(titles: DataFrame) -> DataFrame:
    """Move misplaced durations from `rating` to `duration` and assert that none remain."""
    repaired = cleaning.fix_misplaced_values(
        titles, "rating", "duration", DURATION_MARKER, NOT_SPECIFIED
    )
    return cleaning.assert_not_contains(repaired, "rating", DURATION_MARKER)


def rating_is_duration() -> Column:
    """Return a predicate for raw rows whose `rating` contains a duration."""
    return F.col("rating").contains(DURATION_MARKER)


def raw_duration_text() -> Column:
    """Return a raw row's trimmed duration, taken from `rating` if misplaced and from `duration` otherwise."""
    return strip(
        F.when(rating_is_duration(), F.col("rating")).otherwise(F.col("duration"))
    )


def count_nulls_after_fill(raw: DataFrame) -> DataFrame:
    """Count the nulls remaining in each column after filling missing values, as `n_null_after`."""
    filled = cleaning.fill_missing(raw, FILL_VALUES)
    return null_counts(filled, CATALOG_SCHEMA.names).withColumnRenamed(
        "n_null", "n_null_after"
    )


def compare_null_counts(raw: DataFrame) -> DataFrame:
    """Return each column's null count before (`n_null`) and after (`n_null_after`) filling, to detect failed fills."""
    counts = union_all(
        [null_counts(raw, CATALOG_SCHEMA.names), count_nulls_after_fill(raw)]
    ).groupBy("column_name")
    return counts.agg(*(F.max(name).alias(name) for name in ("n_null", "n_null_after")))


def classify_date_parsing(raw: DataFrame) -> DataFrame:
    """Classify each distinct date string as `parsed`, `rescued` (parsed after trimming), `failed` or `missing`."""
    date_counts = raw.groupBy(F.col("date_added").alias("date_text")).agg(
        F.count("*").alias("n_rows")
    )
    outcome = (
        F.when(F.col("date_text").isNull(), "missing")
        .when(F.col("parsed_date").isNull(), "failed")
        .when(F.col("date_text") == strip("date_text"), "parsed")
        .otherwise("rescued")
    )
    parsed = date_counts.withColumn("parsed_date", parse_long_date("date_text"))
    return parsed.select("date_text", "parsed_date", outcome.alias("outcome"), "n_rows")


def find_duration_repairs(raw: DataFrame) -> DataFrame:
    """Return the rows whose `rating` contains a duration, with their values before and after the repair."""
    return raw.filter(rating_is_duration()).select(
        "show_id",
        F.col("rating").alias("old_rating"),
        F.col("duration").alias("old_duration"),
        F.lit(NOT_SPECIFIED).alias("rating"),
        tidy("rating").alias("duration"),
        F.col("duration").isNotNull().alias("overwritten"),
    )
