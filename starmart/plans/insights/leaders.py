"""The busiest directors and actors of each country.

A title multiplies its people by its countries, and an id that stands on much of the star has nearly all
of both. Such *wide* titles are therefore not counted per person. People who are in the same wide titles
gain the same from them, so that gain is counted once for all of them. Of those people, only the first k
by name can place in a country where they have no other title.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.sets import set_signature
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import top_k_per_group
from starmart.operators.reshape import union_with_label
from starmart.plans.insights.titles import collect_title_members
from starmart.runtime.scratch import materialize
from starmart.star import Star

PLACEHOLDERS = [schemas.UNKNOWN.lower(), schemas.NOT_SPECIFIED.lower()]
PERSON_COLUMNS = ["credit", "person"]


def top_people(star: Star, k: int = 5, wide_above: int = 16) -> DataFrame:
    """The k people with the most titles per country and kind of credit, placeholders left out.

    Titles with more than `wide_above` countries are wide. That setting affects only the speed.
    """
    credits = _credits(star)
    titles = materialize(collect_title_members(star, "country"))
    wide = materialize(titles.filter(F.size("country") > wide_above))
    narrow = titles.filter(F.size("country") <= wide_above)

    wide_credits = materialize(
        join_skewed(credits, wide, "show_id", "left_semi").distinct()
    )
    signatures = wide_credits.groupBy(PERSON_COLUMNS).agg(
        set_signature("show_id").alias("signature")
    )
    shared_titles = (
        join_skewed(wide_credits, signatures, PERSON_COLUMNS)
        .select("signature", "show_id")
        .distinct()
    )
    gains = _count_per_country(shared_titles, wide, ["signature"]).withColumnRenamed(
        "n_titles", "gain"
    )

    def best(rows: DataFrame) -> DataFrame:
        counts = rows.select("country", *PERSON_COLUMNS, "n_titles")
        return top_k_per_group(
            counts, ["country", "credit"], [F.desc("n_titles"), "person"], k
        )

    own = join_skewed(
        _count_per_country(credits.distinct(), narrow, PERSON_COLUMNS),
        signatures,
        PERSON_COLUMNS,
        "left",
    )
    own = join_skewed(own, gains, ["signature", "country"], "left").fillna({"gain": 0})
    with_other_titles = best(
        own.withColumn("n_titles", F.col("n_titles") + F.col("gain"))
    )

    first_by_name = top_k_per_group(signatures, ["credit", "signature"], ["person"], k)
    by_wide_titles_alone = best(
        join_skewed(first_by_name, gains, "signature").withColumnRenamed(
            "gain", "n_titles"
        )
    )

    candidates = with_other_titles.union(by_wide_titles_alone).groupBy(
        "country", *PERSON_COLUMNS
    )
    return best(candidates.agg(F.max("n_titles").alias("n_titles")))


def _credits(star: Star) -> DataFrame:
    people = {
        role: star.bridge(role).select("show_id", F.lower(role).alias("person"))
        for role in schemas.ROLE_COLUMNS
    }
    return union_with_label(people, "credit").filter(
        ~F.col("person").isin(PLACEHOLDERS)
    )


def _count_per_country(
    rows: DataFrame, titles: DataFrame, groups: list[str]
) -> DataFrame:
    """Each group's rows per country of their titles."""
    placed = join_skewed(rows, titles, "show_id").withColumn(
        "country", F.explode("country")
    )
    known = placed.filter(~F.col("country").isin(PLACEHOLDERS))
    return known.groupBy("country", *groups).agg(F.count("*").alias("n_titles"))
