"""Plausibility checks for out-of-range, inconsistent or unparseable listing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.durations import minutes, seasons
from starmart.functions.text import equals_ignore_case
from starmart.plans.cleaning.rules import clean_titles
from starmart.schemas import MOVIE, NOT_SPECIFIED, SERIES_TYPE

# From the year of the oldest surviving film to well beyond any announced release.
VALID_YEAR_RANGE = (1888, 2100)


def implausible_listings(raw: DataFrame) -> DataFrame:
    """Return one row per cleaned listing and violated `rule`, with the columns that the rules check."""
    in_minutes = minutes("duration").isNotNull()
    in_seasons = seasons("duration").isNotNull()
    has_plausible_year = F.col("release_year").between(*VALID_YEAR_RANGE)
    rules = {
        "implausible_year": ~has_plausible_year,
        "added_before_release": has_plausible_year
        & (F.year("date_added") < F.col("release_year")),
        "film_in_seasons": equals_ignore_case("show_type", MOVIE) & in_seasons,
        "series_in_minutes": equals_ignore_case("show_type", SERIES_TYPE) & in_minutes,
        "unreadable_duration": ~in_minutes
        & ~in_seasons
        & (F.col("duration") != NOT_SPECIFIED),
    }
    violated_rule = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    checked_columns = ["show_type", "date_added", "release_year", "duration"]
    return (
        clean_titles(raw)
        .select("show_id", violated_rule.alias("rule"), *checked_columns)
        .dropna(subset="rule")
    )
