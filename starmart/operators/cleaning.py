"""Data cleaning transformations. Each is a projection or filter, so any chain of them runs in the scan stage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.dates import DEFAULT_DATE_FORMATS, parse_date
from starmart.functions.text import MISSING_TOKENS, named, null_if_missing, tidy


def get_string_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def fill_missing(table: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each given column with its default. Empty strings are left unchanged."""
    return table.fillna(dict(defaults))


def parse_dates(
    table: DataFrame, column: str, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse a string column as dates using the first matching format. Unparseable values become null."""
    return table.withColumn(
        column,
        F.coalesce(*(parse_date(column, date_format) for date_format in formats)),
    )


def normalize_text(
    table: DataFrame, columns: Sequence[str] | None = None, null_text: str | None = None
) -> DataFrame:
    """Remove line breaks and trim whitespace in the given columns (all string columns by default).

    Nulls are preserved unless `null_text` is given.
    """
    columns = get_string_columns(table) if columns is None else columns
    return table.withColumns(
        {name: F.coalesce(tidy(named(name)), F.lit(null_text)) for name in columns}
    )


def fix_misplaced_values(
    table: DataFrame, source: str, target: str, marker: str, replacement: str
) -> DataFrame:
    """Where `source` contains `marker`, move its value to `target` and set `source` to `replacement`."""
    is_misplaced = F.col(source).contains(marker)
    return table.withColumns(
        {
            target: F.when(is_misplaced, F.col(source)).otherwise(F.col(target)),
            source: F.when(is_misplaced, replacement).otherwise(F.col(source)),
        }
    )


def filter_contains(table: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep the rows where `column` contains a match for the regex. Nulls never match."""
    return table.filter(F.col(column).rlike(pattern))


def assert_not_contains(table: DataFrame, column: str, marker: str) -> DataFrame:
    """Add a lazy check that fails any job reading a `column` value that contains `marker`. Needs no extra scan."""
    value = F.col(column)
    error = F.raise_error(
        F.concat(F.lit(f"{column} still contains '{marker}': "), value)
    )
    return table.withColumn(
        column, F.when(value.contains(marker), error).otherwise(value)
    )


def nullify_missing_tokens(
    table: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in every string column, as a CSV round trip does."""
    return table.withColumns(
        {
            name: null_if_missing(named(name), tokens)
            for name in get_string_columns(table)
        }
    )
