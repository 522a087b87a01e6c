"""Spelling variants in the bridge tables. BI tools ignore case, so case variants change their distinct counts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import spelling
from starmart.operators.reshape import union_with_label, union_all
from starmart.runtime.output import write_and_reload
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.scratch import materialize
from starmart.star import Star

# Bridge tables whose members are free text, unlike genres.
NAME_BRIDGES = ("director", "actor", "country")

Spellings = Mapping[str, DataFrame]


def count_bridge_spellings(
    star: Star, bridge_names: Iterable[str] = schemas.BRIDGES
) -> Spellings:
    """Count the rows per distinct spelling in each bridge table. All member metrics derive from these counts."""
    return {
        name: spelling.count_spellings(star.bridge(name), name) for name in bridge_names
    }


def case_variant_counts(spelling_counts: Spellings) -> DataFrame:
    """Return case-sensitive and case-insensitive distinct member counts per bridge table, and their difference."""
    count_dfs = {
        name: spelling.case_variant_counts(spelling_counts[name])
        for name in NAME_BRIDGES
    }
    n_surplus = F.col("n_sensitive") - F.col("n_insensitive")
    return (
        union_with_label(count_dfs, "bridge")
        .drop("n_rows")
        .withColumn("n_surplus", n_surplus)
    )


def case_variant_examples(spelling_counts: Spellings, limit: int = 4) -> DataFrame:
    """Return the first `limit` case variants of each free-text bridge table."""
    return union_with_label(
        {
            name: spelling.find_case_variants(spelling_counts[name], limit)
            for name in NAME_BRIDGES
        },
        "bridge",
    )


def canonicalize_spellings(star: Star, output_dir: str) -> DataFrame:
    """Write the four bridge tables with each member's most frequent spelling, and return the corrections applied."""
    spelling_counts = count_bridge_spellings(star)

    def canonicalize_bridge(name: str) -> DataFrame:
        corrections_df = materialize(
            spelling.build_spelling_corrections(spelling_counts[name])
        )
        write_and_reload(
            spelling.correct_spellings(star.bridge(name), name, corrections_df),
            output_dir,
            f"bridge_{name}",
        )
        return corrections_df

    return union_with_label(
        run_concurrently(
            spelling_counts["genre"].sparkSession, spelling_counts, canonicalize_bridge
        ),
        "bridge",
    )


def find_similar_names(star: Star) -> DataFrame:
    """Find director and actor names at edit distance 1, ignoring case, to catch typos and dropped accents."""
    credits_df = union_all(
        star.bridge(role).select(F.lower(role).alias("name")).dropna()
        for role in schemas.ROLE_COLUMNS
    )
    name_counts_df = materialize(
        credits_df.groupBy("name").agg(F.count("*").alias("n_rows"))
    )
    return spelling.find_one_edit_pairs(name_counts_df, "name").select(
        "name_a", "name_b", "n_rows_a", "n_rows_b"
    )
