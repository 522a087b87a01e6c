"""Counts and co-occurrence metrics for genres and countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import distinct_items, folded_items
from starmart.operators.cooccurrence import count_cooccurrences
from starmart.operators.profiling import distinct_sketch
from starmart.operators.reshape import create_single_row_df, union_all
from starmart.plans.insights.titles import explode_with_total, collect_title_members
from starmart.star import Star

UNKNOWN = schemas.UNKNOWN.lower()


def genre_country_matrix(star: Star) -> DataFrame:
    """Count titles per genre and country. A null key marks a subtotal, which counts each title once."""
    titles = collect_title_members(star, "genre", "country").filter(
        "size(genre) > 0 AND size(country) > 0"
    )
    cells = titles.withColumn("genre", explode_with_total("genre")).withColumn(
        "country", explode_with_total("country")
    )
    grand_total = create_single_row_df(
        titles.sparkSession, F.lit(None).cast("string").alias("show_id")
    )
    matrix = union_all([cells, grand_total]).groupBy("genre", "country")
    return matrix.agg(F.count("show_id").alias("n_titles"))


def allocated_titles(star: Star) -> DataFrame:
    """Count titles per genre and per country, with an `allocated` count that splits each title equally among them.

    Unlike the plain counts, the allocated counts sum to the number of titles, as a pie chart requires.
    """
    unpivoted = collect_title_members(star, "genre", "country").unpivot(
        [], ["genre", "country"], "bridge", "members"
    )
    shares = unpivoted.select(
        "bridge",
        F.explode("members").alias("member"),
        (1 / F.size("members")).alias("share"),
    )
    return shares.groupBy("bridge", "member").agg(
        F.count("*").alias("n_titles"), F.sum("share").alias("allocated")
    )


def find_coproductions(star: Star) -> DataFrame:
    """Return the country pairs that share titles, with the shared title count and Jaccard similarity."""
    titles = collect_title_members(star, "country").withColumn(
        "country", F.array_remove("country", UNKNOWN)
    )
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    pairs = (
        count_cooccurrences(titles, "country")
        .filter("a < b")
        .select("a", "b", "n_both", jaccard)
    )
    return pairs.toDF("country_a", "country_b", "n_titles", "overlap")


def genre_association_rules(star: Star) -> DataFrame:
    """Compute association rule confidence and lift for each ordered pair of co-occurring genres."""
    confidence = F.col("n_both") / F.col("n_a")
    lift = confidence / (F.col("n_b") / F.col("n_all"))
    rules = count_cooccurrences(collect_title_members(star, "genre"), "genre").select(
        "a", "b", "n_both", confidence, lift
    )
    return rules.toDF("genre", "other_genre", "n_titles", "confidence", "lift")


def actor_rollup(raw: DataFrame) -> DataFrame:
    """Estimate distinct actor counts per country and release year, with all subtotals.

    Distinct counts are not additive, but HLL sketches are mergeable, so rows are only aggregated at the finest grain.
    """
    countries = raw.withColumn("country", F.explode_outer(distinct_items("country")))
    credits = countries.fillna({"country": UNKNOWN}).withColumn(
        "actor", F.explode(folded_items("cast_list"))
    )
    sketches = credits.groupBy("country", "release_year").agg(
        distinct_sketch(F.col("actor")).alias("actors")
    )
    totals = sketches.cube("country", "release_year").agg(
        F.lit(["country_year", "country", "year", "all"])[F.grouping_id()].alias(
            "grain"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("approx_actors"),
    )
    return totals.select("grain", "country", "release_year", "approx_actors")
