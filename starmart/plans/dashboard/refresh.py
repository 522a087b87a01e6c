"""Precomputed dashboard metrics for every combination of the year and type slicers.

A null `slice_year` or `slice_type` means "all". The number of passes does not depend on the number of
slices: rows are aggregated first and then exploded into their slices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import equals_ignore_case
from starmart.operators.joins import join_skewed
from starmart.operators.ordering import top_k_per_group
from starmart.operators.reshape import union_with_label, union_all
from starmart.plans.dashboard.visuals import TOP_GENRES
from starmart.runtime.output import write_and_reload
from starmart.star import Star

SLICE_COLUMNS = ["slice_year", "slice_type"]


def refresh_dashboard(star: Star, output_dir: str) -> DataFrame:
    """Overwrite the `figures` table in `output_dir` with the result of `compute_dashboard_metrics` and return it."""
    return write_and_reload(compute_dashboard_metrics(star), output_dir, "figures")


def compute_dashboard_metrics(star: Star) -> DataFrame:
    """Compute the count `n` per non-empty slice, `visual` and `label`."""
    facts = star.denormalized(*schemas.DIMENSIONS)
    metrics = union_all([_compute_fact_metrics(facts), _compute_bridge_metrics(star)])
    return metrics.groupBy(*SLICE_COLUMNS, "visual", "label").agg(F.sum("n").alias("n"))


def _explode_slices() -> Column:
    """Return an array of the distinct slices (at most four) that a fact row belongs to."""
    slices = [
        F.struct(year.alias("slice_year"), show_type.alias("slice_type"))
        for year in (F.col("cal_year"), F.lit(None).cast("long"))
        for show_type in (F.lower("show_type"), F.lit(None).cast("string"))
    ]
    return F.array_distinct(F.array(*slices))


def _compute_fact_metrics(facts: DataFrame) -> DataFrame:
    """Compute partial aggregates for the cards, trend and ratings, with a default of zero for the directors card."""
    counts = facts.groupBy("cal_year", "show_type", "rating").agg(
        F.count("*").alias("n_rows"), F.count("show_id").alias("n_identified")
    )

    def build_metric(visual: str, label: Column, value: Column) -> Column:
        return F.struct(
            F.lit(visual).alias("visual"),
            label.alias("label"),
            value.cast("long").alias("n"),
        )

    def count_for_type(show_type: str) -> Column:
        return F.when(
            equals_ignore_case("show_type", show_type), F.col("n_rows")
        ).otherwise(0)

    metrics = F.array(
        build_metric("cards", F.lit("titles"), F.col("n_rows")),
        build_metric("cards", F.lit("movies"), count_for_type(schemas.MOVIE)),
        build_metric("cards", F.lit("series"), count_for_type(schemas.SERIES_TYPE)),
        build_metric("cards", F.lit("directors"), F.lit(0)),
        build_metric("trend", F.col("cal_year").cast("string"), F.col("n_identified")),
        build_metric("rating", F.lower("rating"), F.col("n_identified")),
    )
    sliced = counts.select("*", F.inline(_explode_slices())).select(
        *SLICE_COLUMNS, F.inline(metrics)
    )
    return sliced.filter(
        "visual = 'cards' OR (n > 0 AND (visual = 'rating' OR label IS NOT NULL))"
    )


def _compute_bridge_metrics(star: Star) -> DataFrame:
    """Compute country counts, top genres and the distinct director count for each slice."""
    # The array stays bounded for duplicate ids: at most one entry per year and type combination in the dimensions.
    title_slices = (
        star.denormalized("type", "date")
        .dropna(subset="show_id")
        .groupBy("show_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(_explode_slices()))).alias(
                "slices"
            )
        )
    )

    def count_links_per_member(bridge: str) -> DataFrame:
        links = join_skewed(star.bridge(bridge).dropna(), title_slices, "show_id")
        # Aggregate first so that a hot key's rows are spread across all tasks before they are exploded by slice.
        counts = links.groupBy("slices", F.lower(bridge).alias("label")).count()
        sliced = counts.select(F.inline_outer("slices"), "label", "count")
        return sliced.groupBy(*SLICE_COLUMNS, "label").agg(F.sum("count").alias("n"))

    directors = (
        count_links_per_member("director")
        .groupBy(*SLICE_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    genres = top_k_per_group(
        count_links_per_member("genre"),
        SLICE_COLUMNS,
        [F.desc("n"), "label"],
        TOP_GENRES,
    )
    visuals = {
        "cards": directors.withColumn("label", F.lit("directors")),
        "country": count_links_per_member("country"),
        "genre": genres.drop("place"),
    }
    return union_with_label(visuals, "visual")
