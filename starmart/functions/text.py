"""Column expressions for normalizing text and splitting delimited lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as literal characters and as regex class ranges. Spark's `trim` only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_RANGES = r"\t-\r\x1c-\x20\x85\p{Z}"

# Strings that spreadsheets and DataFrame libraries use to represent missing values in CSV.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that external files may use."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def single_line(text: Column | str) -> Column:
    """Replace each run of CR and LF with a single space. Most values have no line breaks and skip the regex."""
    text = as_column(text)
    has_line_break = text.contains("\n") | text.contains("\r")
    return F.when(
        has_line_break, F.concat_ws(" ", F.split(text, r"[\r\n]+"))
    ).otherwise(text)


def tidy(text: Column | str) -> Column:
    """Replace line breaks with spaces and trim surrounding whitespace."""
    return strip(single_line(text))


def null_if_missing(
    text: Column | str, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check whether the text equals `expected`, ignoring case."""
    return F.lower(text) == expected.lower()


def folded_items(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, lowercase, non-empty items. Duplicates are kept; null stays null."""
    boundary_char = f"[^,{WHITESPACE_RANGES}]"
    return F.regexp_extract_all(
        F.lower(single_line(text)),
        F.lit(f"{boundary_char}(?:[^,]*{boundary_char})?"),
        0,
    )


def distinct_items(text: Column | str) -> Column:
    """Return the deduplicated result of `folded_items`."""
    return F.array_distinct(folded_items(text))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into distinct lowercase words. Null input returns an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
