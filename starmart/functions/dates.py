"""Column expressions for parsing dates and deriving calendar attributes."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip

# Dates such as "March 7, 2021".
LONG_DATE_FORMAT = "MMMM d, yyyy"
DEFAULT_DATE_FORMATS = (LONG_DATE_FORMAT,)

MONTHS = "January February March April May June July August September October November December".split()

# Regex for each date format token. These reject values that Spark's parser would otherwise accept:
# three-digit days, signed years and the year 0000.
DATE_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": f"(?i:{'|'.join(MONTHS)})",
    "MMM": f"(?i:{'|'.join(month[:3] for month in MONTHS)})",
    **dict.fromkeys(["MM", "dd"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d"], "[0-9]{1,2}"),
}


def date_format_to_regex(date_format: str) -> str:
    """Convert a date format made of `DATE_PART_PATTERNS` tokens and punctuation to an anchored regex."""
    tokens = [match[0] for match in re.finditer(r"(.)\1*", date_format)]
    if unsupported := [
        token for token in tokens if token.isalpha() and token not in DATE_PART_PATTERNS
    ]:
        raise ValueError(
            f"A date format may hold {', '.join(DATE_PART_PATTERNS)}, but not {', '.join(unsupported)}."
        )
    return (
        r"\A"
        + "".join(DATE_PART_PATTERNS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse a date in the given format, ignoring case and surrounding whitespace. Invalid input returns null."""
    return F.try_to_date(
        F.regexp_substr(strip(text), F.lit(date_format_to_regex(date_format))),
        date_format,
    )


def parse_long_date(text: Column | str) -> Column:
    """Parse a date such as "March 7, 2021". Invalid input returns null."""
    return parse_date(text, LONG_DATE_FORMAT)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, such as 20210307."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("long")


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. The week is the ISO week, but the year is the calendar year."""
    day_of_week = (F.weekday(date_col) + 1).cast("long")
    return {
        "date_key": date_key(date_col),
        "cal_year": F.year(date_col).cast("long"),
        "cal_quarter": F.concat(F.lit("Q"), F.quarter(date_col).cast("string")),
        "cal_month": F.month(date_col).cast("long"),
        "month_name": F.date_format(date_col, "MMMM"),
        "iso_week": F.weekofyear(date_col).cast("long"),
        "cal_day": F.dayofmonth(date_col).cast("long"),
        "day_name": F.date_format(date_col, "EEEE"),
        "day_of_week": day_of_week,
        "is_weekend": day_of_week >= 6,
    }


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return (F.year(date_col) * 12 + F.month(date_col) - 1).cast("long")


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.make_date(
        F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)
    )
