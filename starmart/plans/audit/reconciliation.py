"""Reconcile a published star schema with its source value by value, to catch mismatches that row counts miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import parse_long_date
from starmart.functions.text import tidy
from starmart.operators.cleaning import nullify_missing_tokens
from starmart.operators.joins import join_skewed
from starmart.operators.reshape import count_rows_by_key, union_with_label
from starmart.plans.cleaning.rules import clean_titles
from starmart.plans.model.build import build_star_schema
from starmart.sources.star_files import simulate_csv_round_trip
from starmart.star import Star

COMPARED_COLUMNS = (
    "show_id",
    "title",
    "release_year",
    "duration",
    "description",
    "show_type",
    "rating",
    "date_added",
)

# Causes of a null date key, in ascending priority: from the weakest evidence in the source to the strongest.
UNDATED_CAUSES = ("no_source", "missing", "unreadable", "lost")


def reconcile_fact(source_df: DataFrame, star: Star) -> DataFrame:
    """Return the IDs with dropped, duplicated or modified fact rows, with total and unmatched row counts per side."""
    sides = {
        "source": nullify_missing_tokens(clean_titles(source_df)),
        "fact": star.denormalized(*schemas.DIMENSIONS).withColumnRenamed(
            "cal_date", "date_added"
        ),
    }
    n_matched = F.least("n_source", "n_fact")
    title_counts_df = (
        count_rows_by_key(sides, COMPARED_COLUMNS)
        .groupBy("show_id")
        .agg(
            F.sum("n_source").alias("n_source"),
            F.sum("n_fact").alias("n_fact"),
            F.sum(F.col("n_source") - n_matched).alias("n_source_only"),
            F.sum(F.col("n_fact") - n_matched).alias("n_fact_only"),
        )
    )
    return title_counts_df.filter("n_source_only > 0 OR n_fact_only > 0")


def reconcile_bridges(source_df: DataFrame, star: Star) -> DataFrame:
    """Return the links whose row count in the bridge tables differs from the count expected from the source."""

    def union_bridges(star_schema: Star) -> DataFrame:
        bridges = {
            name: bridge_df.toDF("show_id", "member")
            for name, bridge_df in star_schema.bridges().items()
        }
        return union_with_label(bridges, "bridge")

    sides = {
        "expected": union_bridges(
            simulate_csv_round_trip(build_star_schema(source_df))
        ),
        "actual": union_bridges(star),
    }
    return count_rows_by_key(sides, ["bridge", "show_id", "member"]).filter(
        "n_expected != n_actual"
    )


def undated_titles(source_df: DataFrame, star: Star) -> DataFrame:
    """Return each fact row with a null date key, with the `cause` inferred from its source rows."""
    cause_index = (
        F.when(parse_long_date("date_added").isNotNull(), UNDATED_CAUSES.index("lost"))
        .when(F.col("date_added").isNotNull(), UNDATED_CAUSES.index("unreadable"))
        .otherwise(UNDATED_CAUSES.index("missing"))
    )
    title_causes_df = source_df.groupBy(tidy("show_id").alias("show_id")).agg(
        F.max(cause_index).alias("evidence")
    )
    undated_df = star.fact.filter(F.col("date_key").isNull())
    cause = F.lit(list(UNDATED_CAUSES))[F.coalesce("evidence", F.lit(0))]
    return join_skewed(undated_df, title_causes_df, "show_id", "left").select(
        "show_id", "title", cause.alias("cause")
    )
