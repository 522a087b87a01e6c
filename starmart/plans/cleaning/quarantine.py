"""Quarantine rows that violate the `show_id` primary key before the catalogue is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import null_if_missing, tidy
from starmart.operators.integrity import get_row_versions, find_invalid_keys
from starmart.operators.joins import join_skewed
from starmart.runtime.output import write_tables
from starmart.runtime.scratch import materialize


def split_by_key_validity(raw: DataFrame) -> dict[str, DataFrame]:
    """Split a catalogue into `accepted` rows with unique ids and `quarantined` rows with a reason.

    Exact duplicates count as one row. A first pass over the id column finds the few null or duplicate
    ids, so only their rows are compared across all columns.
    """
    keyed_rows = raw.withColumn("id", null_if_missing(tidy("show_id")))
    suspect_keys = materialize(find_invalid_keys(keyed_rows, "id"))
    valid_rows = join_skewed(
        keyed_rows, suspect_keys, "id", "left_anti", match_nulls=True
    )
    versions = materialize(get_row_versions(keyed_rows, "id", suspect_keys))
    reason = F.when(F.col("id").isNull(), "missing_id").otherwise("conflicting_id")
    invalid_keys = find_invalid_keys(versions, "id").withColumn("reason", reason)
    classified = join_skewed(versions, invalid_keys, "id", "left", match_nulls=True)
    return {
        "accepted": valid_rows.select(raw.columns).union(
            classified.filter("reason IS NULL").select(raw.columns)
        ),
        "quarantined": classified.filter("reason IS NOT NULL").select(
            *raw.columns, "n_copies", "reason"
        ),
    }


def quarantine_invalid_keys(raw: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write both tables from `split_by_key_validity` under `output_dir` and return them."""
    return write_tables(split_by_key_validity(raw), output_dir)
