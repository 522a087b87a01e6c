"""Queries for the dashboard's cards and charts. Text is grouped case-insensitively, as in BI tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import equals_ignore_case
from starmart.operators.ordering import add_row_numbers, top_k
from starmart.operators.reshape import union_with_label
from starmart.star import Star

GRAINS = ("year", "quarter", "month", "week")
TOP_GENRES = 10


def kpi_cards(star: Star) -> DataFrame:
    """Return a single row with the title, movie, series and distinct director counts."""
    director_count = star.bridge("director").agg(F.count_distinct(F.lower("director")))
    title_counts = star.denormalized("type").agg(
        F.count("*").alias("n_titles"),
        F.count_if(equals_ignore_case("show_type", schemas.MOVIE)).alias("n_movies"),
        F.count_if(equals_ignore_case("show_type", schemas.SERIES_TYPE)).alias(
            "n_series"
        ),
    )
    return title_counts.withColumn("n_directors", director_count.scalar())


def additions_trend(star: Star, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count the titles added per period at each grain, excluding undated titles. Weeks start on Monday."""
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"Unknown grains {sorted(unknown)}; choose from {GRAINS}.")
    daily_counts = star.fact.dropna(subset="show_id").groupBy("date_key").count()
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("cal_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    exploded = daily_counts.join(star.dimension("date"), "date_key").select(
        F.inline(F.array(*periods)), "count"
    )
    return exploded.groupBy("grain", "period_start").agg(
        F.sum("count").alias("n_titles")
    )


def rank_members(star: Star, bridge: str, k: int | None = None) -> DataFrame:
    """Rank a bridge table's members by row count and return all of them, or the top k.

    Case variants are merged and labeled with the spelling that sorts first.
    """
    variant_counts = star.bridge(bridge).dropna().groupBy(bridge).count()
    member_counts = variant_counts.groupBy(F.lower(bridge).alias("folded")).agg(
        F.min(bridge).alias(bridge), F.sum("count").alias("n_titles")
    )
    order_by = [F.desc("n_titles"), "folded"]
    return (
        add_row_numbers(member_counts, order_by, "place")
        if k is None
        else top_k(member_counts, order_by, k)
    )


def compute_breakdowns(star: Star) -> DataFrame:
    """Count titles for the two lower charts: the top genres, and all ratings including unrated titles."""

    def count_by(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(F.lower(column).alias("label")).agg(
            F.count("*").alias("n_titles")
        )

    genre_counts = count_by(star.bridge("genre").dropna(subset="genre"), "genre")
    visuals = {
        "genre": top_k(genre_counts, [F.desc("n_titles"), "label"], TOP_GENRES).drop(
            "place"
        ),
        "rating": count_by(star.denormalized("rating"), "rating"),
    }
    return union_with_label(visuals, "visual")
