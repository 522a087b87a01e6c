"""Per-person aggregations over a raw catalogue's director and cast lists. Names are case-insensitive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import distinct_items, folded_items
from starmart.operators.ordering import add_row_numbers


def explode_credits(raw: DataFrame, *columns: str) -> DataFrame:
    """Explode the director and cast lists into one row per name, with `columns`, `credit` (role) and `person`."""
    role_cols = [
        F.col(column).alias(role) for role, column in schemas.ROLE_COLUMNS.items()
    ]
    unpivoted = raw.unpivot(list(columns), role_cols, "credit", "names")
    return unpivoted.select(
        *columns, "credit", F.explode(folded_items("names")).alias("person")
    )


def explode_collaborations(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing, `director` and `actor`, keeping `columns` and excluding self-pairs."""
    directors = raw.select(
        *columns, "cast_list", F.explode(distinct_items("director")).alias("director")
    )
    pairs = directors.select(
        *columns, "director", F.explode(distinct_items("cast_list")).alias("actor")
    )
    return pairs.filter(F.col("director") != F.col("actor"))


def build_person_dimension(raw: DataFrame) -> DataFrame:
    """Build the person dimension, with dense surrogate keys in name order and credit counts per role."""
    credit_counts = [
        F.count_if(F.col("credit") == role).alias(f"n_{role}_credits")
        for role in schemas.ROLE_COLUMNS
    ]
    return add_row_numbers(
        explode_credits(raw).groupBy("person").agg(*credit_counts),
        ["person"],
        "person_key",
    )


def find_frequent_collaborators(raw: DataFrame, min_titles: int = 2) -> DataFrame:
    """Return director-actor pairs sharing at least `min_titles` titles, with their first and last release years.

    Pairs are exploded within each listing instead of joined, then grouped by both names. This avoids
    skew when a single director, such as a studio, is credited on much of the catalogue.
    """
    pairs_per_title = (
        explode_collaborations(raw.dropna(subset="show_id"), "show_id", "release_year")
        .groupBy("director", "actor", "show_id")
        .agg(
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    pairs = pairs_per_title.groupBy("director", "actor").agg(
        F.count("*").alias("n_titles"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return pairs.filter(F.col("n_titles") >= min_titles)


def summarize_careers(raw: DataFrame) -> DataFrame:
    """Return each person's title counts by role, active years, and longest gap between active years."""
    credits = explode_credits(raw.dropna(subset="show_id"), "show_id", "release_year")
    roles_per_title = credits.groupBy("person", "show_id").agg(
        *(
            F.bool_or(F.col("credit") == role).alias(role)
            for role in schemas.ROLE_COLUMNS
        )
    )
    title_counts = roles_per_title.groupBy("person").agg(
        F.count_if("director").alias("n_directed"),
        F.count_if("actor").alias("n_acted"),
        F.count("*").alias("n_titles"),
    )
    # Deduplicate first so each window partition has one row per year, regardless of the person's credit count.
    active_years = (
        credits.select("person", F.col("release_year").alias("year"))
        .dropna()
        .distinct()
    )
    gaps = active_years.withColumn(
        "gap",
        F.col("year")
        - F.lag("year").over(Window.partitionBy("person").orderBy("year")),
    )
    career_spans = gaps.groupBy("person").agg(
        F.count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("gap").alias("longest_gap"),
    )
    return title_counts.join(career_spans, "person", "left").fillna({"n_years": 0})


def find_frequent_people(raw: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return everyone with at least `min_share` of the director or actor credits, and no one below half of that.

    Each task keeps one fixed-size frequent-items sketch per role, and only the sketches are shuffled.
    A sketch tracking m names has an error below 3.5 / m of the total credits, here a quarter of `min_share`.
    """
    max_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(14 / min_share)
    credits_by_role = explode_credits(raw).groupBy("credit")
    top_k_by_role = credits_by_role.agg(
        F.call_function(
            "approx_top_k",
            F.col("person"),
            F.lit(max_candidates),
            F.lit(max_items_tracked),
        ).alias("top"),
        F.count("*").alias("total_credits"),
    )
    candidates = top_k_by_role.select(
        "credit", F.inline("top").alias("person", "approx_credits"), "total_credits"
    )
    return candidates.filter(
        F.col("approx_credits") >= 0.75 * min_share * F.col("total_credits")
    )
