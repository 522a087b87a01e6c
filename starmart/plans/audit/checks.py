"""Integrity checks for a star schema: row counts, keys and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import integrity
from starmart.operators.reshape import (
    count_rows_by_key,
    union_with_label,
    total,
    union_all,
)
from starmart.star import DIMENSION_KEYS, Star

ORPHAN_FLAGS = [f"orphan_{name}" for name in schemas.DIMENSIONS]


def validate_star(source_df: DataFrame, star: Star) -> DataFrame:
    """Run all ten checks on a star schema and the source catalogue it was built from."""
    return run_all_checks(
        source_df, star, star.counted(), find_orphan_dimension_keys(star)
    )


def run_all_checks(
    source_df: DataFrame, star: Star, aggregated_star: Star, orphans_df: DataFrame
) -> DataFrame:
    """Run the `validate_star` checks using precomputed `Star.key_counts` and `find_orphan_dimension_keys` results."""
    return union_all(
        [
            integrity.check_row_count(source_df, star.fact),
            integrity.check_key_and_references(star.bridges(), star.fact, "show_id"),
            integrity.check_violations_by_name(orphans_df, "key_name", DIMENSION_KEYS),
            check_dates_present(aggregated_star),
        ]
    )


def check_dimension_keys(star: Star) -> DataFrame:
    """Check, for each foreign key of the fact table, that its non-null values exist in the dimension."""
    return integrity.check_violations_by_name(
        find_orphan_dimension_keys(star), "key_name", DIMENSION_KEYS
    )


def check_dates_present(star: Star) -> DataFrame:
    """Check for null date keys. These are only a warning, since the source itself may lack the date."""
    return integrity.check_not_null(
        star.counted().fact, "date_key", "missing_date", n_rows="n_rows"
    )


def check_bridge_titles(star: Star) -> DataFrame:
    """Check, for each bridge table, that every `show_id`, including null, exists in the fact table."""
    return integrity.check_foreign_key(
        star.bridges(), star.fact, "show_id", ignore_null=False
    )


def find_orphan_dimension_keys(star: Star) -> DataFrame:
    """Return the keys that fail `check_dimension_keys`, each with its fact row count."""
    fact_keys_df = (
        star.counted()
        .fact.unpivot("n_rows", DIMENSION_KEYS, "key_name", "key_value")
        .dropna(subset="key_value")
    )
    dim_key_dfs = {
        f"{name}_key": star.dimension(name).selectExpr(f"{name}_key AS key_value")
        for name in schemas.DIMENSIONS
    }
    grouped_keys = union_all(
        [
            fact_keys_df,
            union_with_label(dim_key_dfs, "key_name").withColumn("known", F.lit(True)),
        ]
    ).groupBy("key_name", "key_value")
    return (
        grouped_keys.agg(F.sum("n_rows").alias("n_rows"), F.max("known").alias("known"))
        .filter("known IS NULL")
        .drop("known")
    )


def flag_orphans(fact_df: DataFrame, star: Star) -> DataFrame:
    """Add one flag per dimension, true where the row's foreign key is non-null and missing from that dimension."""
    flagged_df = fact_df
    for name, flag in zip(schemas.DIMENSIONS, ORPHAN_FLAGS):
        key = f"{name}_key"
        dim_keys_df = star.dimension(name).select(key, F.lit(False).alias(flag))
        flagged_df = flagged_df.join(dim_keys_df, key, "left").withColumn(
            flag, F.coalesce(flag, F.isnotnull(key))
        )
    return flagged_df.select(*fact_df.columns, *ORPHAN_FLAGS)


def find_orphan_bridge_titles(star: Star) -> DataFrame:
    """Return the IDs that fail `check_bridge_titles`, each with its bridge row count."""
    orphans_df = integrity.orphan_keys(
        star.bridges(), star.fact, "show_id", ignore_null=False
    )
    return orphans_df.withColumnRenamed("child", "bridge")


def count_coverage_gaps(star: Star) -> DataFrame:
    """Count the data quality issues that orphan checks miss, as `n` per `table_name` and `issue`."""
    return union_all(
        [
            _count_unused_dimension_rows(star),
            _count_unlinked_titles(star),
            _count_invalid_links(star),
        ]
    )


def _count_unused_dimension_rows(star: Star) -> DataFrame:
    def count_unused(name: str) -> DataFrame:
        key = f"{name}_key"
        unused_df = star.dimension(name).join(
            star.fact.select(key).distinct(), key, "left_anti"
        )
        return unused_df.agg(
            F.lit("unused_rows").alias("issue"), F.count("*").alias("n")
        )

    return union_with_label(
        {f"dim_{name}": count_unused(name) for name in schemas.DIMENSIONS}, "table_name"
    )


def _count_unlinked_titles(star: Star) -> DataFrame:
    id_counts_df = count_rows_by_key({"fact": star.fact, **star.bridges()}, ["show_id"])
    unlinked_counts_df = id_counts_df.filter("show_id IS NOT NULL AND n_fact > 0").agg(
        *(
            F.count_if(F.col(f"n_{name}") == 0).alias(f"bridge_{name}")
            for name in schemas.BRIDGES
        )
    )
    return unlinked_counts_df.unpivot([], None, "table_name", "n").withColumn(
        "issue", F.lit("titles_without_rows")
    )


def _count_invalid_links(star: Star) -> DataFrame:
    def count_issues(name: str) -> DataFrame:
        link_counts_df = star.bridge(name).groupBy("show_id", name).count()
        issue_counts_df = link_counts_df.agg(
            total(F.col("count") - 1).alias("repeated_rows"),
            total(F.when(F.col(name).isNull(), F.col("count"))).alias("null_members"),
        )
        return issue_counts_df.unpivot([], None, "issue", "n")

    return union_with_label(
        {f"bridge_{name}": count_issues(name) for name in schemas.BRIDGES}, "table_name"
    )
