"""Duplicate detection for works listed under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import null_if_missing, tidy
from starmart.operators.graph.components import connected_components
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import Workspace

MATCH_COLUMNS = ("title", "description")


def find_relisted_titles(raw: DataFrame) -> DataFrame:
    """Return each id of a relisted work, with the work's minimum id `work_id` and its id count `n_ids`.

    Ids match if they share the release year and either the title or the description, ignoring case and
    surrounding whitespace. Matching is transitive. Each id gets an edge only to the minimum id with the
    same text, so the edge count is linear rather than quadratic in the number of matching listings.
    """
    listings = raw.dropna(subset=["show_id", "release_year"])
    normalized_texts = F.array(
        *(F.lower(null_if_missing(tidy(name))) for name in MATCH_COLUMNS)
    )
    fingerprints = (
        listings.select(
            "show_id",
            "release_year",
            F.posexplode(normalized_texts).alias("field", "text"),
        )
        .filter(F.col("text").isNotNull())
        .select(
            "show_id",
            F.unhex(
                F.sha2(F.concat_ws(" ", "release_year", "field", "text"), 256)
            ).alias("mark"),
        )
    )
    with Workspace(raw.sparkSession, "relistings") as workspace:
        fingerprints = workspace.save(fingerprints)
        id_bounds = fingerprints.groupBy("mark").agg(
            F.min("show_id").alias("dst"), F.max("show_id").alias("last")
        )
        shared_fingerprints = workspace.save(
            id_bounds.filter("dst != last").select("mark", "dst")
        )
        edges = join_skewed(fingerprints, shared_fingerprints, "mark").select(
            F.col("show_id").alias("src"), "dst"
        )
        return connected_components(edges).toDF("show_id", "work_id", "n_ids")
