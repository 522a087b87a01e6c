"""Repair key violations in a star schema when its source is no longer available for a rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import semi_join_skewed
from starmart.operators.reshape import count_rows_by_key, union_with_label
from starmart.plans.audit.checks import flag_orphans
from starmart.plans.cleaning.quarantine import split_by_key_validity
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import Workspace
from starmart.sources.star_files import read_star, write_star
from starmart.star import Star


def repair_star(star: Star, output_dir: str) -> DataFrame:
    """Write a copy without key violations to `<output_dir>/star`, and return row counts before and after.

    Exact duplicate fact rows are dropped, and rows with a missing or conflicting ID are written to `quarantined`.
    Orphan foreign keys are set to null. Each bridge table is deduplicated to one row per remaining title and member.
    """
    spark = star.fact.sparkSession
    fact_splits = split_by_key_validity(star.fact)
    write_and_reload(fact_splits["quarantined"], output_dir, "quarantined")

    repaired_keys = {
        f"{name}_key": F.when(~F.col(f"orphan_{name}"), F.col(f"{name}_key"))
        for name in schemas.DIMENSIONS
    }
    fact_df = (
        flag_orphans(fact_splits["accepted"], star)
        .withColumns(repaired_keys)
        .select(star.fact.columns)
    )
    with Workspace(spark, "repair") as workspace:
        valid_ids_df = workspace.save(fact_splits["accepted"].select("show_id"))
        bridges = {
            f"bridge_{name}": semi_join_skewed(
                bridge_df.dropna().distinct(), valid_ids_df, "show_id"
            )
            for name, bridge_df in star.bridges().items()
        }
        write_star(
            star.with_tables(fact_title=fact_df, **bridges), f"{output_dir}/star"
        )

    repaired_star = read_star(spark, f"{output_dir}/star")
    row_counts = {
        name: count_rows_by_key(
            {"before": star.table(name), "after": repaired_star.table(name)}, []
        )
        for name in ("fact_title", *bridges)
    }
    return union_with_label(row_counts, "table_name")
